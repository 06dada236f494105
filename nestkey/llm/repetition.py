"""Periodic runs: stretches of words that repeat with a fixed period, as broken generators write."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestkey.session import scratch_dir
from nestkey.sources.snapshot import overwrite_table

PRIME = (1 << 31) - 1
SPACES = r"[\x20\x09-\x0D]+"
SUMMARY = ("n_runs long, start long, length long, period long, exponent_milli long, "
           "runs_sha256 string, collapsed_sha256 string")
SUMMARY_NAMES = [column.split()[0] for column in SUMMARY.split(", ")]


class Fingerprints:
    """Compares stretches of a sequence in constant time, by polynomial hashes of its prefixes."""

    def __init__(self, words: np.ndarray, seed: int):
        random = np.random.default_rng(seed)
        base, values = int(random.integers(1 << 20, PRIME)), random.integers(1, PRIME, 1 << 16)
        mixed = values[words & 0xFFFF] * (words + 1) % PRIME
        powers = np.ones(1, dtype=np.int64)
        while len(powers) <= len(words):
            powers = np.concatenate([powers, powers * pow(base, len(powers), PRIME) % PRIME])
        powers = powers[:len(words) + 1]
        self.sums = np.concatenate([[0], np.cumsum(mixed * powers[:-1] % PRIME)])
        self.aligned = powers[::-1].copy()  # brings a stretch to the same power wherever it starts

    def everywhere(self, length: int) -> np.ndarray:
        """Fingerprints of all stretches of ``length`` words, by where they start."""
        part = (self.sums[length:] - self.sums[:-length]) % PRIME
        return part * self.aligned[:len(part)] % PRIME

    def of(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Fingerprints of some stretches, equal for equal stretches."""
        return (self.sums[start + length] - self.sums[start]) % PRIME * self.aligned[start] % PRIME


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two stretches of one length have in common from their beginning."""
    same = a == b
    return len(same) if same.all() else int(same.argmin())


def periodic_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a sequence of word numbers.

    ``longest`` bounds the length of runs. Periods are tried by octave, from p up to 2p. A run is so
    long that a multiple of p lies near its beginning with three periods after it, so match lengths
    at these boundaries suffice. The p words after a boundary recur one period later;
    fingerprints find such periods in linear time for an octave. Each run is then extended to both
    sides from its outermost boundaries and compared word by word. A stretch covered by a run of
    a smaller period has that smaller period.
    """
    n, runs, octave = len(words), [], 1
    prints = [Fingerprints(words, seed) for seed in (1, 2)]
    covered = np.zeros(n, dtype=np.int64)  # furthest end of the runs that begin up to a word
    while 4 * octave <= min(n, longest):
        blocks, rows = prints[0].everywhere(octave), n // octave - 2
        later = blocks[octave:(rows + 1) * octave].reshape(rows, octave)
        at, shift = np.nonzero(later == blocks[:rows * octave:octave, None])
        at, period = at * octave, shift + octave
        whole = at + 3 * period <= n
        at, period = at[whole], period[whole]
        new = covered[at] < at + 3 * period
        at, period = at[new], period[new]
        for p in prints:
            same = p.of(at, 2 * period) == p.of(at + period, 2 * period)
            at, period = at[same], period[same]
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        begins = np.append(True, (np.diff(period) != 0) | (np.diff(at) > 2 * period[1:]))[:len(at)]
        ends = np.append(begins[1:], True)[:len(at)]
        found = []
        for low, high, q in zip(at[begins].tolist(), at[ends].tolist(), period[begins].tolist()):
            end = high + 3 * q
            room = min(octave, n - end)
            end += agreeing(words[end:end + room], words[end - q:end - q + room])
            back = min(octave, low)
            low -= agreeing(words[low - back:low][::-1], words[low - back + q:low + q][::-1])
            if end - low >= max(6, 4 * q) and np.array_equal(words[low:end - q], words[low + q:end]):
                found.append((low, end - low, q))
        if found:
            starts, lengths, _ = np.array(found).T
            np.maximum.at(covered, starts, starts + lengths)
            covered = np.maximum.accumulate(covered)
            runs += found
        octave *= 2
    return runs


def numbered(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The words of texts, their numbers in one sequence, and where each text begins there.

    After each text stands a number of its own, which no run can hold.
    """
    split = [t.split() for t in texts]
    numbers: dict[bytes, int] = defaultdict(count(len(texts)).__next__)
    flat = []
    for i, words in enumerate(split):
        flat.extend(map(numbers.__getitem__, words))
        flat.append(i)
    return split, np.array(flat, dtype=np.int64), np.cumsum([0] + [len(w) + 1 for w in split])[:-1]


def runs_of(texts: list[bytes], together: int = 500_000) -> Iterator[tuple[int, list[bytes], list]]:
    """(position, words, runs) of every text, taken by length in parts of some bytes."""
    order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    part, size = [], 0
    for i in order + [None]:
        if part and (i is None or size + len(texts[i]) > together):
            split, sequence, begins = numbered([texts[p] for p in part])
            runs: dict[int, list] = defaultdict(list)
            for start, length, period in periodic_runs(sequence, max(map(len, split))):
                text = int(np.searchsorted(begins, start, side="right")) - 1
                runs[text].append((start - int(begins[text]), length, period))
            yield from ((p, split[k], runs[k]) for k, p in enumerate(part))
            part, size = [], 0
        if i is not None:
            part.append(i)
            size += len(texts[i])


def summary(words: list[bytes], runs: list[tuple[int, int, int]]) -> tuple:
    """The longest run of a text, and digests of all runs and of its words without repeats."""
    runs = sorted(runs, key=lambda r: (r[0], r[2]))
    listed = "".join(f"{s},{length},{q}\n" for s, length, q in runs)
    best = (None,) * 4
    if runs:
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]))
        best = start, length, period, 1000 * length // period
        kept = np.ones(len(words), dtype=bool)
        for s, n, q in runs:
            kept[s + q:s + n] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return (len(runs), *best, hashlib.sha256(listed.encode()).hexdigest(),
            hashlib.sha256(b" ".join(words)).hexdigest())


def tiles(texts: DataFrame, size: int, scales: int = 5) -> DataFrame:
    """Overlapping tiles of texts: (document, low, high, begin, text).

    The first scale has tiles of ``size`` words for periods below a sixteenth of that; each further
    scale has tiles and periods sixteen times as long. Tiles overlap by four of their longest
    periods, so both tiles see enough of a run that crosses from one to the other.
    """
    words = F.filter(F.split("text", SPACES), lambda w: w != "")

    def cut(low: int, high: int) -> Column:
        begins = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - 4 * high - 1),
                            F.lit(12 * high))
        tile = F.transform(begins, lambda b: F.struct(
            F.lit(low).alias("low"), F.lit(high).alias("high"), b.alias("begin"),
            F.array_join(F.slice("words", b + 1, F.lit(16 * high)), " ").alias("text")))
        return F.when(F.size("words") >= 4 * low, tile).otherwise(F.slice(tile, 1, 0))

    highs = [size // 16 * 16 ** scale for scale in range(scales)]
    cuts = [cut(low, high) for low, high in zip([1, *highs], highs)]
    return texts.select("document", words.alias("words")).select("document", F.inline(F.concat(*cuts)))


def stitched_runs(fragments: DataFrame) -> DataFrame:
    """(document, runs): what tiles saw of runs, put together.

    Fragments of one document and period that share at least a period belong to one run.
    """
    ordered = Window.partitionBy("document", "period").orderBy("start", "end")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True))
    runs = (fragments.withColumn("apart", apart.cast("int"))
            .withColumn("run", F.sum("apart").over(ordered))
            .groupBy("document", "period", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end")))
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    return runs.groupBy("document").agg(F.collect_list(run).alias("runs"))


def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Summaries of texts that are searched whole, or whose ``runs`` are given."""
    for batch in batches:
        texts = [(t or "").encode() for t in batch["text"]]
        if "runs" in batch:
            found = ((i, t.split(), [] if r is None else [
                (x["start"], x["length"], x["period"]) for x in r])
                for i, (t, r) in enumerate(zip(texts, batch["runs"])))
        else:
            found = runs_of(texts)
        rows = {i: summary(words, runs) for i, words, runs in found}
        out = pd.DataFrame([rows[i] for i in range(len(texts))], columns=SUMMARY_NAMES)
        out.insert(0, batch.columns[0], batch.iloc[:, 0].array)
        yield out.astype(dict.fromkeys(SUMMARY_NAMES[1:5], "Int64"))


def run_summaries(docs: DataFrame, long_text: int = 1 << 16, tile_words: int = 1 << 14) -> DataFrame:
    """Periodic runs of the words of every text: a row per document.

    A run is a stretch of words with smallest period q that repeats at least four times, six words
    at least, and cannot be extended. Returns doc_id, n_runs, then start, length, period and
    exponent_milli of the longest run (ties: smallest start, then period; null without runs), and
    digests of all runs and of the words left once every run is cut to its first period.

    Texts of up to ``long_text`` bytes are solved where they lie. Longer ones are cut into tiles,
    which are dealt to all tasks; of these only fragments of runs are shuffled, by document and
    period, and stitched. Long copies are solved once. Null and empty texts have no words;
    repeated rows are reported each; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.octet_length("text") > long_text, F.lit(False))
    short = docs.where(~is_long).mapInPandas(summarise, f"doc_id long, {SUMMARY}")
    long = docs.where(is_long).withColumn("document", F.sha2("text", 256))
    texts = overwrite_table(long.groupBy("document").agg(F.first("text").alias("text")),
                            f"{scratch_dir(docs.sparkSession, 'repetition')}/texts")

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tile = list(batch[["document", "low", "high", "begin"]].itertuples(index=False))
            yield pd.DataFrame(
                [(tile[i].document, q, tile[i].begin + start, tile[i].begin + start + length)
                 for i, _, runs in runs_of([t.encode() for t in batch["text"]])
                 for start, length, q in runs if tile[i].low <= q < tile[i].high],
                columns=["document", "period", "start", "end"])

    dealt = tiles(texts, tile_words).repartition("document", "low", "begin")
    runs = stitched_runs(dealt.mapInPandas(
        solve, "document string, period long, start long, end long"))
    solved = (texts.join(runs, "document", "left").select("document", "text", "runs")
              .mapInPandas(summarise, f"document string, {SUMMARY}"))
    return short.union(long.select("doc_id", "document").join(solved, "document").drop("document"))
