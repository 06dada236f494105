"""Removing passages that an earlier document, or the same one, already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from nestkey.llm.words import WordMemo
from nestkey.session import scratch_dir

BASE = 0x9E3779B97F4A7C15  # odd, so it can be undone modulo 2**64


class Anchors:
    """Cuts a text's windows into runs that share an anchor.

    A window's anchor is the smallest hash among its ``gram``-word sequences. Equal windows have
    equal anchors wherever they lie, so a window can only recur where its anchor does.
    """

    def __init__(self, window: int, gram: int = 8):
        from xxhash import xxh64_intdigest

        self.window, self.gram = window, min(gram, window)
        self.memo = WordMemo(xxh64_intdigest)
        self.powers = np.zeros((2, 0), dtype=np.uint64)  # of BASE and of its inverse

    def runs(self, words: list[bytes]) -> tuple[np.ndarray, ...]:
        """Anchor, first and last window of each run, whether its anchor recurs, and its hash."""
        count = len(words) - self.window + 1
        if count < 1:
            return (np.zeros(0, np.int64),) * 5
        self.memo.trim()
        hashes = np.fromiter(map(self.memo.__getitem__, words), np.uint64, len(words))
        grams = np.zeros(len(words) - self.gram + 1, dtype=np.uint64)
        for i in range(self.gram):
            grams = grams * np.uint64(BASE) + hashes[i:i + len(grams)]
        grams ^= grams >> np.uint64(29)
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        grams ^= grams >> np.uint64(32)
        least, span, width = grams, 1, self.window - self.gram + 1
        while span < width:
            step = min(span, width - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        last = np.r_[first[1:], count] - 1
        recurring = np.zeros(len(grams) + 1, dtype=np.int64)
        for gap in range(1, min(width, len(grams) - 1) + 1):
            recurring[1:-gap] += grams[:-gap] == grams[gap:]
        recurring = np.cumsum(recurring)
        within = recurring[last + width] > recurring[first]
        # Sums of hashes times falling powers of BASE; a rising power makes them free of place.
        if len(self.powers) < len(words):
            self.powers = np.full((2, 2 * len(words)), [[BASE], [pow(BASE, -1, 2**64)]], np.uint64)
            self.powers[:, 0] = 1
            self.powers = np.multiply.accumulate(self.powers, axis=1)
        sums = np.r_[np.uint64(0), np.cumsum(hashes * self.powers[1, :len(words)])]
        content = (sums[last + self.window] - sums[first]) * self.powers[0, first]
        return least[first].view(np.int64), first, last, within, content.view(np.int64)


def earlier_matches(words: list) -> list[int]:
    """For each place, how many of the last words up to it occur together earlier in the list.

    Builds the suffix automaton of the list word by word. The state of a prefix links to its
    longest suffix that was there before, whose length is the answer.
    """
    follow: list[dict] = [{}]
    link, length, last, out = [-1], [0], 0, []
    for size, word in enumerate(words, 1):
        new, at = len(follow), last
        follow.append({})
        length.append(size)
        while at >= 0 and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        old = 0
        if at >= 0:
            old = follow[at][word]
            if length[old] != length[at] + 1:
                copy = len(follow)
                follow.append(follow[old].copy())
                length.append(length[at] + 1)
                link += [copy, link[old]]
                link[old] = copy
                while at >= 0 and follow[at].get(word) == old:
                    follow[at][word] = copy
                    at = link[at]
                out.append(length[copy])
                last = new
                continue
        link.append(old)
        out.append(length[old])
        last = new
    return out


def seen_earlier(texts: list[list[bytes]], window: int) -> list[list[int]]:
    """For each text, the windows (by their first word) that begin earlier in this or another."""
    if len(texts) == 1 and len(set(texts[0])) > len(texts[0]) - window:
        return [[]]  # too many different words for a window to recur
    joined: list = []
    for number, words in enumerate(texts):
        joined += words
        joined.append(number)  # a separator: numbers are no words
    matched, out, first = earlier_matches(joined), [], 0
    for words in texts:
        sizes = matched[first:first + len(words)]
        out.append([at - window + 1 for at, size in enumerate(sizes) if size >= window])
        first += len(words) + 1
    return out


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, text) of every document without repeated passages.

    Words are what ASCII white space separates. A word goes if a window of ``window`` words that
    covers it also begins earlier: in a document with a smaller doc_id, or before it in the same
    one. Windows are judged on the texts as they came. Kept words are joined by single spaces; a
    null text has no words. Equal rows are one document; rows without doc_id come last.

    Runs of windows are dealt by anchor, so each shard knows all occurrences of its passages. Runs
    that repeat a whole earlier run go by their hashes. Where runs of one anchor differ, a suffix
    automaton of the first occurrences finds the longest earlier match at every word.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "passages")
    version = F.xxhash64("text").bitwiseAND(0xFFFFFF)  # tells rows of one doc_id apart
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"),
                        version.alias("version"), F.col("text").cast("binary").alias("text"))

    def anchor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter = Anchors(window)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at:at + 200]
                runs = [cutter.runs((t or b"").split()) for t in part["text"]]
                sizes = [len(r[0]) for r in runs]
                yield pd.DataFrame({
                    "doc": np.repeat(part["doc"].to_numpy(), sizes),
                    "version": np.repeat(part["version"].to_numpy(), sizes),
                    **{name: np.concatenate([r[i] for r in runs])
                       for i, name in enumerate(("anchor", "first", "last", "within", "content"))}})

    place = F.struct("doc", "version", "first")
    same, all_of = W.partitionBy("anchor", "content"), W.partitionBy("anchor")
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (texts.select("doc", "version", "text").mapInPandas(
        anchor, "doc long, version long, anchor long, first int, last int, within boolean, content long")
     .repartition(width, "anchor")  # the one shuffle of all runs; both groupings follow it
     .withColumn("copy", place != F.min(place).over(same))
     .withColumn("vary", (F.min("content").over(all_of) != F.max("content").over(all_of))
                 | F.max("within").over(all_of))
     .where("copy or vary").select("doc", "version", "anchor", "first", "last", "copy")
     .write.parquet(f"{folder}/runs"))
    runs = spark.read.parquet(f"{folder}/runs")
    wanted = runs.where("not copy").groupBy("doc", "version").agg(
        F.collect_set(F.struct("anchor", "first", "last")).alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, version, text, wanted_runs in batch.itertuples(index=False):
                words, rows = text.split(), []
                for run in wanted_runs:
                    passage = b" ".join(words[run["first"]:run["last"] + window])
                    rows.append((run["anchor"], doc, version, run["first"], passage))
                yield pd.DataFrame(rows, columns=["anchor", "doc", "version", "first", "passage"])

    distinct = texts.join(wanted, ["doc", "version"]).select(
        "doc", "version", "text", "runs").mapInPandas(
        cut, "anchor long, doc long, version long, first int, passage binary")

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def removed(group: list[tuple]) -> Iterator[tuple]:
            found = seen_earlier([p.split() for *_, p in group], window)
            for (_, doc, version, first, _), windows in zip(group, found):
                for at in windows:
                    yield doc, version, first + at, first + at + window

        group: list[tuple] = []
        for batch in batches:
            rows: list[tuple] = []
            for row in batch.itertuples(index=False, name=None):
                if group and group[0][0] != row[0]:
                    rows += removed(group)
                    group = []
                group.append(row)
            yield pd.DataFrame(rows, columns=["doc", "version", "begin", "end"])
        yield pd.DataFrame(removed(group) if group else [], columns=["doc", "version", "begin", "end"])

    spans = (distinct.repartition(width, "anchor")
             .sortWithinPartitions("anchor", "doc", "version", "first")
             .mapInPandas(match, "doc long, version long, begin int, end int"))
    copies = runs.where("copy").select("doc", "version", F.col("first").alias("begin"),
                                       (F.col("last") + window).alias("end"))
    removed = spans.union(copies).groupBy("doc", "version").agg(
        F.collect_set(F.struct("begin", "end")).alias("spans"))

    @F.pandas_udf("n_words long, n_removed long, text string")
    def rest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, spans):
            words = (text or b"").split()
            kept = np.ones(len(words), dtype=bool)
            for span in gone if gone is not None else ():
                kept[span["begin"]:span["end"]] = False
            left = [w for w, k in zip(words, kept.tolist()) if k]
            rows.append((len(words), len(words) - len(left), b" ".join(left).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    return (texts.join(removed, ["doc", "version"], "left")
            .select("doc_id", rest("text", "spans").alias("rest")).select("doc_id", "rest.*"))


def passage_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) of every document without repeated passages."""
    return drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed",
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
