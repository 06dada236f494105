"""Benchmark items that leaked into documents, word for word or reworded."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL, CELLS = 10, 3  # a passage is three cells of ten words; one starts at every cell
PASSAGE = CELL * CELLS
SPACED = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
FOUND = "doc_id long, item_id long, cosine double, common double, answered boolean"


def fold(text: str | None) -> list[bytes]:
    """Lower-cased words; ASCII punctuation separates."""
    return (text or "").lower().encode().translate(SPACED).split()


def common_words(pattern: list[bytes], text: list[bytes]) -> int:
    """Length of the longest common subsequence, one machine-word step per word of ``text``."""
    places: dict[bytes, int] = defaultdict(int)
    for i, word in enumerate(pattern):
        places[word] |= 1 << i
    full = (1 << len(pattern)) - 1
    row = full
    for word in text:
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(pattern) - row.bit_count()


@dataclass
class Benchmark:
    """Items, the vocabulary of all of them, and their passages in latent coordinates."""

    items: list[tuple[int, list[bytes]]]
    terms: dict[bytes, int] = field(default_factory=dict)
    latent: np.ndarray | None = None  # a row per term
    passages: np.ndarray | None = None
    origin: list[tuple[int, int]] = field(default_factory=list)  # item number, first word

    def __post_init__(self) -> None:
        for _, words in self.items:
            for word in words:
                self.terms.setdefault(word, len(self.terms))

    def keep_rare(self, weights: np.ndarray, least: float, per_item: int = 5) -> np.ndarray:
        """Forget terms with a weight under ``least``; returns the weights of those left.

        Common terms tell no passages apart. Every item keeps its ``per_item`` rarest terms all
        the same, with the weight ``least``, so items of common words, or with many copies, are
        found among rarer ones.
        """
        kept = {t for t, i in self.terms.items() if weights[i] >= least}
        for _, words in self.items:
            kept.update(sorted(set(words), key=lambda w: (-weights[self.terms[w]], w))[:per_item])
        old = [self.terms[t] for t in self.terms if t in kept]
        self.terms = {t: i for i, t in enumerate(t for t in self.terms if t in kept)}
        return np.maximum(weights[old], least)

    def found_in(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Places of known terms in a text, and their numbers."""
        numbers = np.array(list(map(self.terms.get, words, repeat(-1))), dtype=np.int64)
        places = np.flatnonzero(numbers >= 0)
        return places, numbers[places]

    def place(self, latent: np.ndarray) -> None:
        """Set the latent rows of the terms and place every item's own passages among them."""
        self.latent, placed = latent.astype(np.float32), []
        for number, (_, words) in enumerate(self.items):
            starts = list(range(0, max(1, len(words) - PASSAGE // 2), PASSAGE))
            for start in starts:
                part = words[start:] if start == starts[-1] else words[start:start + PASSAGE]
                placed.append(self.latent[self.found_in(part)[1]].sum(axis=0))
                self.origin.append((number, start))
        self.passages = unit(np.array(placed).reshape(-1, latent.shape[1]))


def sums_by(places: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of the sorted ``places`` and the sum of the rows of each."""
    found, first = np.unique(places, return_index=True)
    return found, np.add.reduceat(rows, first) if len(first) else rows


def unit(rows: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, size, out=np.zeros_like(rows), where=size > 0)


def inverse_frequencies(docs: DataFrame, benchmark: Benchmark) -> np.ndarray:
    """Log of documents per document with the term, over all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(benchmark)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = shared.value.terms
        seen = np.zeros(len(terms) + 1, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen[[terms[w] for w in terms.keys() & set(fold(text))]] += 1
                seen[-1] += 1
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"term": at, "n": seen[at]})

    seen = np.zeros(len(benchmark.terms) + 1)
    for term, n in (docs.select("text").mapInPandas(count, "term int, n long")
                    .groupBy("term").agg(F.sum("n")).collect()):
        seen[term] = n
    return np.log((1 + seen[-1]) / (1 + seen[:-1]))


def latent_terms(docs: DataFrame, benchmark: Benchmark, weights: np.ndarray,
                 rank: int = 96) -> np.ndarray:
    """Whitened term coordinates from a randomised SVD of all passages' TF-IDF rows X.

    Tasks multiply their passages with a random matrix R and back, and Spark sums the parts of
    X'XR by term; the leading singular vectors follow from that sum (Nystrom's method), so
    the passages are read once and never gathered. Coordinates are scaled by the singular values, but
    none more than the median: an item that very many documents hold would vanish beside the rest.
    """
    size = len(weights)
    rank = min(rank, size)
    random = np.random.default_rng(7).standard_normal((size, rank))
    shared = docs.sparkSession.sparkContext.broadcast((benchmark, weights[:, None] * random))

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, rows = shared.value
        rows = rows.astype(np.float32)
        total = np.zeros((size, rank))
        for batch in batches:
            for part in chunks(batch["text"], known, PASSAGE):
                passage, terms = part.units, part.terms
                at, sums = sums_by(passage, rows[terms])
                order = np.argsort(terms, kind="stable")
                found, back = sums_by(terms[order], sums[np.searchsorted(at, passage[order])])
                total[found] += back
        at = np.flatnonzero(total.any(axis=1))
        if len(at):
            yield pd.DataFrame({"term": at, "row": list(total[at])})

    parts = docs.select("text").mapInPandas(multiply, "term int, row array<double>")
    sums = parts.groupBy("term").agg(F.array(*[F.sum(F.col("row")[i]) for i in range(rank)]))
    product = np.zeros((size, rank))
    for term, row in sums.collect():
        product[term] = weights[term] * np.array(row)
    small = random.T @ product
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    sound = values > values.max(initial=0) * 1e-9
    root = product @ (vectors[:, sound] / np.sqrt(values[sound]))
    left, singular, _ = np.linalg.svd(root, full_matrices=False)
    usable = singular > singular.max(initial=0) * 1e-6
    if not usable.any():
        return np.zeros((size, 0))
    scale = np.minimum(singular[usable], np.median(singular[usable]))
    return weights[:, None] * left[:, usable] / scale


@dataclass
class Part:
    """Some texts together, in units of a fixed number of words that no two texts share."""

    texts: list[tuple[int, list[bytes]]]  # position in the batch, words
    begins: np.ndarray  # first unit of each text
    units: np.ndarray  # unit and term number of every known term
    terms: np.ndarray


def chunks(texts: pd.Series, known: Benchmark, size: int, words: int = 200_000) -> Iterator[Part]:
    """Parts of about ``words`` words; each text is followed by spare units for its last passage."""
    held, begins, units, terms, first = [], [], [], [], 0
    for at, text in enumerate(texts):
        folded = fold(text)
        places, numbers = known.found_in(folded)
        if len(places):
            held.append((at, folded))
            begins.append(first)
            units.append(first + places // size)
            terms.append(numbers)
            first += -(-len(folded) // size) + CELLS
        if held and (first * size > words or at == len(texts) - 1):
            yield Part(held, np.array(begins), np.concatenate(units), np.concatenate(terms))
            held, begins, units, terms, first = [], [], [], [], 0
    if held:
        yield Part(held, np.array(begins), np.concatenate(units), np.concatenate(terms))


def search(docs: DataFrame, benchmark: Benchmark, cosine: float, verbatim: float,
           reworded: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(benchmark)

    def check(known: Benchmark, words: list[bytes], start: int, passage: int) -> tuple:
        number, first = known.origin[passage]
        item = known.items[number][1]
        begin = max(0, start - first - CELL)
        near = words[begin:start - first + len(item) + PASSAGE]
        answer = item[-max(3, len(item) // 5):]
        common = common_words(item, near)
        share = common / len(item)
        if share < verbatim and common >= verbatim * PASSAGE:  # else no passage can have enough
            begin = max(0, start - PASSAGE)
            near = words[begin:start + 2 * PASSAGE + CELL]
            low = max(0, first - PASSAGE + CELL)
            high = min(first + PASSAGE, len(item) - PASSAGE + 1)
            share = max([share, *(common_words(item[at:at + PASSAGE], near) / PASSAGE
                                  for at in [*range(low, high, CELL), high - 1])])
        return share, common_words(answer, near) >= 0.8 * len(answer)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            ids, rows = batch["doc_id"].array, []
            for part in chunks(batch["text"], known, CELL):
                filled, sums = sums_by(part.units, known.latent[part.terms])
                cells = np.zeros((filled[-1] + CELLS, sums.shape[1]), dtype=np.float32)
                for earlier in range(CELLS):  # a cell counts in the passages that begin up to it
                    inside = filled >= earlier
                    cells[filled[inside] - earlier] += sums[inside]
                some = np.flatnonzero(cells.any(axis=1))
                near = unit(cells[some]) @ known.passages.T
                best: dict[tuple[int, int], tuple] = {}
                for row, passage in zip(*(x.tolist() for x in np.nonzero(near >= cosine))):
                    doc = max(0, int(np.searchsorted(part.begins, some[row], side="right")) - 1)
                    start = int(some[row] - part.begins[doc]) * CELL
                    at, words = part.texts[doc]
                    if start >= len(words):
                        continue  # begins in the spare cells, before the next text
                    common, answered = check(known, words, start, passage)
                    if common >= verbatim or common >= reworded and answered:
                        pair = at, known.origin[passage][0]
                        best[pair] = max(best.get(pair, (0.0,)),
                                         (common, answered, float(near[row, passage])))
                rows += [(ids[at], known.items[number][0], close, common, answered)
                         for (at, number), (common, answered, close) in best.items()]
            out = pd.DataFrame(rows, columns=["doc_id", "item_id", "cosine", "common", "answered"])
            yield out.astype({"doc_id": "Int64", "item_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(find, FOUND)


def find_leaks(docs: DataFrame, items: DataFrame, cosine: float = 0.5, verbatim: float = 0.8,
               reworded: float = 0.6, common_share: float = 0.02,
               block_items: int = 5000) -> DataFrame:
    """(doc_id, item_id, cosine, common, answered): documents that contain benchmark items.

    Terms in more than a share ``common_share`` of all documents carry no topic and are left out.
    Passages of documents near a passage of an item in latent semantic space are candidates. The
    item has leaked if the text there has at least a share ``verbatim`` of its words in order, or
    a share ``reworded`` and also its answer, the last fifth of the item. A passage of 30 words
    that has the share ``verbatim`` is a leak by itself, however long its item; ``common`` is the
    largest of these shares. Items are searched for
    in blocks of about ``block_items``, which bounds what is broadcast; all documents are read
    whole. Null and empty texts match nothing; repeated rows are reported each; other columns are
    ignored.
    """
    items = items.where("text is not null").select("item_id", "text")
    blocks = max(1, -(-items.count() // block_items))
    found = docs.sparkSession.createDataFrame([], FOUND)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        known = Benchmark([(r["item_id"], w) for r in rows if (w := fold(r["text"]))])
        if known.items:
            weights = inverse_frequencies(docs, known)
            weights = known.keep_rare(weights, -np.log(common_share))
            latent = latent_terms(docs, known, weights)
            if latent.shape[1]:  # else no document has any of the terms
                known.place(latent)
                found = found.union(search(docs, known, cosine, verbatim, reworded))
    return found
