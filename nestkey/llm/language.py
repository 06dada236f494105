"""Language identification by prediction by partial matching."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"


class ContextTree:
    """Byte contexts of one language up to a fixed order, with the counts that follow each.

    A byte is coded in the longest known context. If it never followed that context, an escape
    is coded, with the probability that a new byte had while counting, and the next shorter
    context takes over; below the empty context every byte costs eight bits. The counts are
    frozen, so a byte's code length depends on its context alone.
    """

    def __init__(self, counts: dict[bytes, int]):
        self.order = max(map(len, counts), default=1) - 1
        total: Counter[bytes] = Counter()
        kinds: Counter[bytes] = Counter()
        for gram, n in counts.items():
            total[gram[:-1]] += n
            kinds[gram[:-1]] += 1
        self.bits = {g: -math.log2(n / (total[g[:-1]] + kinds[g[:-1]])) for g, n in counts.items()}
        self.escape = {c: -math.log2(kinds[c] / (total[c] + kinds[c])) for c in total}

    def code_length(self, gram: bytes) -> float:
        """Bits for the last byte of ``gram``, given the bytes before it."""
        length = 0.0
        for start in range(max(0, len(gram) - 1 - self.order), len(gram)):
            bits = self.bits.get(gram[start:])
            if bits is not None:
                return length + bits
            length += self.escape.get(gram[start:-1], 0.0)
        return length + 8.0


class CodeLengths:
    """Bits that several context trees need for each byte of a text.

    A word is coded with the space after it, in contexts that reach back to the space before it.
    Tables hold the code lengths of every byte in every context that some tree knows, and
    the escapes of those contexts. A sequence of up to seven bytes is an integer there, its last
    byte lowest, so whole texts are looked up at once.
    """

    def __init__(self, trees: dict[str, ContextTree]):
        self.languages = list(trees)
        self.reach = max((t.order for t in trees.values()), default=0)
        self.grams, self.bits = self._table(
            {g for t in trees.values() for g in t.bits},
            lambda gram: [t.code_length(gram) for t in trees.values()])
        self.contexts, self.escapes = self._table(
            {c for t in trees.values() for c in t.escape},
            lambda context: [t.escape.get(context, 0.0) for t in trees.values()])

    @staticmethod
    def _table(keys: set[bytes], values: Callable[[bytes], list[float]]) -> tuple:
        rows = sorted((int.from_bytes(k, "big"), values(k)) for k in keys)
        return (pd.Index([k for k, _ in rows], dtype="int64"),
                np.array([v for _, v in rows], dtype=np.float32))

    def per_byte(self, text: np.ndarray) -> np.ndarray:
        """One row per byte, one column per language."""
        keys, within = text.astype(np.int64), np.ones(len(text), dtype=bool)
        for back in range(1, min(self.reach, len(text) - 1) + 1):
            before = text[:-back]
            keys[back:] += (before * within[back:]).astype(np.int64) << (8 * back)
            within[back:] &= before != ord(" ")
        rows = self.grams.get_indexer(keys)  # -1 where no tree has seen the sequence
        out = self.bits[rows]
        rest = np.flatnonzero(rows < 0)
        out[rest] = 0
        for size in range(self.reach + 1, 0, -1):
            key = keys[rest] & ((1 << 8 * size) - 1)
            reaches = key >> (8 * size - 8) > 0  # else the word began less than ``size`` bytes ago
            rows = self.grams.get_indexer(key)
            known = reaches & (rows >= 0)
            out[rest[known]] += self.bits[rows[known]]
            contexts = self.contexts.get_indexer(key >> 8)
            escaped = reaches & ~known & (contexts >= 0)
            out[rest[escaped]] += self.escapes[contexts[escaped]]
            rest = rest[~known]
        out[rest] += 8
        return out

    def of(self, texts: list[bytes], chunk: int = 1 << 18) -> np.ndarray:
        """Bits of whole texts without outer spaces, a row each; long ones are coded in chunks."""
        stream = np.frombuffer(b"".join(b" " + t + b" " for t in texts), dtype=np.uint8)
        starts = np.cumsum([0] + [len(t) + 2 for t in texts])[:-1]
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(stream), chunk):
            low = max(0, at - self.reach)
            bits = self.per_byte(stream[low:at + chunk])[at - low:]
            first, last = np.searchsorted(starts, [at, at + len(bits)])
            bits[starts[first:last] - at] = 0  # the space before a text is given
            begun = first if first < len(starts) and starts[first] == at else first - 1
            cuts = np.maximum(starts[begun:last] - at, 0)
            total[begun:last] += np.add.reduceat(bits, cuts, dtype=np.float64)
        return total


def fold(text: str) -> list[bytes]:
    """Lower-case words; NUL separates too, as it stands for no byte in a context."""
    return text.lower().replace("\0", " ").encode().split()


def labelled_sample(docs: DataFrame, docs_per_language: int) -> DataFrame:
    """(lang, text): at most about ``docs_per_language`` texts for each value of ``lang``.

    Rows without text or lang are left out. The sample is drawn by a hash of the text, so it is
    the same in every run. The driver holds one number per language, as it will hold one tree.
    """
    labelled = docs.where("text is not null and lang is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return labelled.limit(0)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, docs_per_language / n))])
    return labelled.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) / 1e6
                          < F.element_at(share, F.col("lang")))


def learn_languages(docs: DataFrame, order: int = 4,
                    docs_per_language: int = 300) -> dict[str, ContextTree]:
    """A context tree for each value of ``lang``, from a sample of labelled texts.

    Contexts are counted where the rows lie and summed by a shuffle; the bounded sample bounds
    what reaches the driver.
    """
    drawn = labelled_sample(docs, docs_per_language)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter[bytes]] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words[lang].update(fold(text))
        for lang, seen in words.items():
            grams: Counter[bytes] = Counter()
            for word, n in seen.items():
                text = b" " + word + b" "
                for end in range(2, len(text) + 1):
                    for start in range(max(0, end - 1 - order), end):
                        grams[text[start:end]] += n
            yield pd.DataFrame({"lang": lang, "gram": list(grams), "n": list(grams.values())})

    counts: dict[str, dict[bytes, int]] = defaultdict(dict)
    for row in (drawn.mapInPandas(count, "lang string, gram binary, n long")
                .groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect()):
        counts[row["lang"]][bytes(row["gram"])] = row["n"]
    return {lang: ContextTree(counts[lang]) for lang in sorted(counts)}


def language_of(docs: DataFrame, trees: dict[str, ContextTree], text: str = "text") -> Column:
    """Struct (lang, score, bits_per_byte) of a text column of ``docs``.

    The language is the one whose tree codes the whole text in the fewest bits (ties: the first
    by name); ``score`` is its probability if all were equally likely before. Null texts and
    texts without a letter are 'und' with score 0, as is every text if no language was learnt.
    """
    shared = docs.sparkSession.sparkContext.broadcast(CodeLengths(trees) if trees else None)

    @F.pandas_udf("lang string, score double, bits_per_byte double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lengths = shared.value
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 100):
                part = texts.iloc[at:at + 100]
                folded = [b" ".join(fold(t or "")) for t in part]
                coded = lengths.of(folded) if lengths else folded
                for text, words, bits in zip(part, folded, coded):
                    if not lengths or not any(map(str.isalpha, text or "")):
                        rows.append((UNDETERMINED, 0.0, None))
                        continue
                    best = int(np.argmin(bits))
                    score = 1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()
                    rows.append((lengths.languages[best], float(score),
                                 float(bits[best] / (len(words) + 1))))
            yield pd.DataFrame(rows, columns=["lang", "score", "bits_per_byte"])

    # Else a filter on the result would be evaluated apart, and each text coded twice.
    return predict.asNondeterministic()(text)


def predict_languages(docs: DataFrame, held_out_folds: int = 5) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document.

    Every ``held_out_folds``-th document by a checksum of its id is held out: its label is never
    learnt from, so comparing ``lang_pred`` with it gives an honest accuracy.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % held_out_folds == 0,
                          F.lit(False))
    trees = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language_of(docs, trees).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))


def usual_code_lengths(docs: DataFrame, trees: dict[str, ContextTree]) -> dict[str, float]:
    """Bits per byte that 99 of 100 texts of each language stay below, from all labelled texts."""
    labelled = docs.where("text is not null and lang is not null")
    found = labelled.select("lang", language_of(labelled, trees).alias("found"))
    # Rounded, so that the percentile counts some thousand values, however many texts there are.
    bits = F.round("found.bits_per_byte", 3)
    usual = (found.where(F.col("lang") == F.col("found.lang")).groupBy("lang")
             .agg(F.percentile(bits, F.lit(0.99)).alias("bits")))
    return {r["lang"]: r["bits"] for r in usual.collect()}


def keep_known_languages(docs: DataFrame, tolerance: float = 1.4,
                         short_text: float = 30.0) -> DataFrame:
    """Documents in a learnt language, with ``lang`` set to what was found.

    A fifth of the labelled texts is kept out of training and shows how many bits a byte each
    language takes. Rejected are texts without letters and those that need more than ``tolerance``
    times that, as texts of other languages do. Code lengths of short texts scatter, so
    ``short_text`` / sqrt(bytes) is allowed on top. A language without texts to measure may take as
    much as the others, or eight bits, the cost of a byte without any model.
    """
    kept_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    trees = learn_languages(docs.where(~kept_out))
    usual = usual_code_lengths(docs.where(kept_out), trees)
    most = max(usual.values(), default=8 / tolerance)
    limits = F.create_map(*[F.lit(x) for lang in [*trees, UNDETERMINED]
                            for x in (lang, tolerance * usual.get(lang, most))])
    found = docs.withColumn("__found", language_of(docs, trees))
    limit = limits[F.col("__found.lang")] + short_text / F.sqrt(F.octet_length("text") + 1)
    return (found.where((F.col("__found.lang") != UNDETERMINED)
                        & (F.col("__found.bits_per_byte") < limit))
            .withColumn("lang", F.col("__found.lang")).select(*docs.columns))
