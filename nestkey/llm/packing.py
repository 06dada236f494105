"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import heapq
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestkey.llm.words import WordMemo
from nestkey.session import scratch_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long, open boolean"


class WordIds:
    """Token ids of texts under a lower-casing word BPE that drops white space.

    Such a tokenizer never joins two words, so the ids of a text are those of its words in
    order, and each distinct word is encoded once. Words of Latin letters are one pre-token each
    and go straight to the BPE model, spelt in its alphabet of bytes. Texts in which lower-casing
    a word first could change the result (combining marks, special tokens) are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {c: spell(chr(c).lower())[0][0] for c in range(0x250)
                         if chr(c).isalpha() and len(chr(c).lower()) == 1}
        self.memo = WordMemo(self._word, limit=600_000)

    def _encode(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: bytes) -> bytes:
        letters = word.decode()
        if not word.isalpha():  # beyond ASCII letters
            stem = letters.rstrip(".,")
            if 0 < len(stem) < len(letters) and ord(stem[-1]) in self.spelling:
                stem = stem.encode()
                return self.memo[stem] + self.memo[word[len(stem):]]
            if not self.spelling.keys() >= set(map(ord, letters)):
                return self._encode(word)
            letters = letters.translate(self.spelling)
        ids = [t.id for t in self.model.tokenize(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids of the text, one after the other."""
        raw = (text or "").encode()
        if b"\xcc" in raw or b"\xcd" in raw or b"<|" in raw:
            return self._encode(raw)
        self.memo.trim()
        return b"".join(map(self.memo.__getitem__, raw.lower().split()))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids and the end id, cut into pieces of at most ``capacity`` tokens."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of, end = WordIds(tokenizer_file), np.uint32(end_id).astype("<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                ids = ids_of(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest item first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has r tokens of room
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        room -= size
        if room:
            with_room[room].append(chosen)
            rooms |= 1 << room
    return bins


def best_exchange(own: list[int], room: int, others: int) -> tuple[int, tuple[int, ...], int]:
    """The exchange that fills a bin with ``room`` best: gain, sizes to give, size to take.

    ``own`` are the sizes in the bin and bit s of ``others`` tells that a document of s tokens can be
    had. Given away are no document, one or two.
    """
    best, counts = (0, (), 0), Counter(own)
    sizes = sorted(counts)
    pairs = ((a, b) for i, a in enumerate(sizes) for b in sizes[i:] if a != b or counts[a] > 1)
    for given in chain([()], ((s,) for s in sizes), pairs):
        most = sum(given) + room
        taken = (others & ((1 << most + 1) - 1)).bit_length() - 1
        gain = taken - sum(given)
        if gain > best[0]:
            best = gain, given, taken
            if gain == room:
                break
    return best


def exchange(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty bins by local search, in rounds until one empties none."""
    while len(fewer := exchange_round(bins, lengths, capacity)) < len(bins):
        bins = fewer
    return fewer


def exchange_round(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """One round of the search, in which every underfull bin has its turn.

    The fullest underfull bin takes a document from a less full one, for nothing or in exchange for
    one or two smaller ones, as long as that fills it further; then the next one does. Every step
    raises the sum of squared fills, and room gathers in few bins, which run empty. It isn't begun if there are as few bins as the tokens need.
    """
    size = lengths.tolist()
    fill = [sum(size[i] for i in b) for b in bins]
    if len(bins) <= -(-sum(fill) // capacity):
        return bins
    bins = [list(b) for b in bins]
    offered: dict[int, dict[int, int]] = defaultdict(dict)  # size -> document -> bin
    sizes = 0  # bit s is set while a document of s tokens is offered

    def offer(item: int, at: int) -> None:
        nonlocal sizes
        offered[size[item]][item] = at
        sizes |= 1 << size[item]

    def withdraw(item: int) -> int:
        nonlocal sizes
        same = offered[size[item]]
        at = same.pop(item)
        if not same:
            sizes ^= 1 << size[item]
        return at

    waiting = [(-f, n) for n, f in enumerate(fill) if f < capacity]
    heapq.heapify(waiting)
    for _, n in waiting:
        for item in bins[n]:
            offer(item, n)
    settled = set()
    while waiting:
        known, n = heapq.heappop(waiting)
        if n in settled or -known != fill[n]:
            continue  # it has given documents away since
        settled.add(n)
        for item in bins[n]:
            withdraw(item)
        while fill[n] and fill[n] < capacity:
            gain, given, taken = best_exchange([size[i] for i in bins[n]], capacity - fill[n], sizes)
            if not gain:
                break
            item = next(iter(offered[taken]))
            other = withdraw(item)
            bins[other].remove(item)
            for s in given:
                back = next(i for i in bins[n] if size[i] == s)
                bins[n].remove(back)
                bins[other].append(back)
                offer(back, other)
            bins[n].append(item)
            fill[n] += gain
            fill[other] -= gain
            heapq.heappush(waiting, (-fill[other], other))
    return [b for b in bins if b]


def pack_block(pieces: pd.DataFrame, capacity: int, first_id: int, carried: float) -> pd.DataFrame:
    """Sequences of one block; ``open`` marks the least full ones, at most a share ``carried``."""
    lengths = pieces["length"].to_numpy()
    bins = exchange(best_fit(lengths, capacity), lengths, capacity)
    bins.sort(key=lambda b: int(lengths[b].sum()))
    order = np.array([i for b in bins for i in b])
    number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
    out = pieces.iloc[order].copy()
    ends = out["length"].groupby(number).cumsum() if len(out) else out["length"]
    out["sequence_id"] = first_id + number
    out["offset"] = ends - out["length"]
    fills = out["length"].groupby(number).transform("sum")
    out["open"] = (number < np.ceil(len(bins) * carried)) & (fills < capacity)
    return out


def pack_round(pieces: DataFrame, capacity: int, turn: int, blocks: int) -> DataFrame:
    """Deal pieces at random into blocks and pack each; with several, a sixteenth is carried on."""
    carried = 1 / 16 if blocks > 1 else 0.0

    def pack(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        first_id = (turn << 56) + (int(key[0]) << 24)
        return pack_block(block.drop(columns="block"), capacity, first_id, carried)

    deal = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(blocks))
    return (pieces.select("*", deal.alias("block")).groupBy("block")
            .applyInPandas(pack, PACKED))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                   block_pieces: int = 50_000) -> DataFrame:
    """Pack every document into as few sequences of at most ``capacity`` tokens as it can.

    ``docs`` needs doc_id and text; other columns are ignored. A null or empty text is the end
    id alone; repeated rows are packed as often as they occur; no rows give no sequences. Only
    documents longer than ``capacity`` are cut. Returns one row per piece: doc_id, piece, start,
    length, ids_crc32, sequence_id and offset.

    Pieces are dealt at random into blocks of about ``block_pieces``, which are packed apart, so
    no task holds more than a block. Each block passes its few least full sequences on to a next
    round, until one block is left; the loss against packing everything at once is a few
    sequences.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "packing")
    token_pieces(docs, tokenizer_file, capacity, end_id).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    done, rest, turn = [full], pieces.where(F.col("length") < capacity), 0
    while True:
        blocks = -(-rest.count() // block_pieces)
        path = f"{folder}/round-{turn}"
        pack_round(rest, capacity, turn, max(1, blocks)).write.parquet(path)
        packed = spark.read.parquet(path)
        done.append(packed.where(~F.col("open")).drop("open"))
        if blocks <= 1:
            break
        rest, turn = packed.where("open").drop("sequence_id", "offset", "open"), turn + 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out
