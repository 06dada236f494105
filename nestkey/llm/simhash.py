"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestkey.llm.components import connected_components
from nestkey.session import scratch_dir


def fingerprint(text: bytes, shingle: int, seed: int = 42, chunk: int = 100_000) -> int:
    """Bit i is set if it is set in over half the hashes of the text's word shingles."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes).tolist()
    ends = ends.tolist()[shingle - 1:] or ends[-1:].tolist()
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), chunk):
        hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in
                           zip(starts[at:at + chunk], ends[at:at + chunk])], dtype=">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long)."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = [fingerprint(t or b"", shingle) for t in texts]
            yield pd.Series(np.array(values, dtype=np.uint64).astype(np.int64))

    return docs.select("doc_id", of(F.col("text").cast("binary")).alias("fingerprint"))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked rows one label, the smallest row number among them."""
    while True:
        left, right = labels[a], labels[b]
        if (left == right).all():
            return labels
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def trie_self_join(prints: np.ndarray, group: np.ndarray, max_bits: int,
                   chunk: int = 1_000_000) -> np.ndarray:
    """For each row the first row of its group that a chain of links reaches.

    Rows are sorted by group and fingerprint (unsigned, distinct within a group), so a node of a
    group's binary trie is a range of rows. Pairs of nodes descend together, one bit a level;
    a pair goes once it differs in more than ``max_bits`` bits, or once its rows are known to be
    of one component. Pairs are taken in chunks, depth first, so memory stays bounded.
    """
    n = len(prints)
    labels = np.arange(n)
    if n == 0:
        return labels
    edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
    lo, hi = edges[:-1], edges[1:]
    many = hi - lo > 1
    lo, hi = lo[many], hi[many]
    ones = [np.r_[0, np.cumsum((prints >> np.uint64(b)) & np.uint64(1), dtype=np.int64)]
            for b in range(64)]
    stack = [(63, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while stack:
        bit, pairs = stack.pop()
        changes = np.r_[0, np.cumsum(labels[1:] != labels[:-1])]
        known = ((changes[pairs[0]] == changes[pairs[1] - 1]) & (labels[pairs[0]] == labels[pairs[2]])
                 & (changes[pairs[2]] == changes[pairs[3] - 1]))
        pairs = pairs[:, ~known]
        while bit >= 0 and pairs.shape[1]:
            if pairs.shape[1] > chunk:
                half = pairs.shape[1] // 2
                stack += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
                break
            a0, a3, b0, b3, off = pairs
            a1 = a3 - (ones[bit][a3] - ones[bit][a0])
            b1 = b3 - (ones[bit][b3] - ones[bit][b0])
            same = a0 == b0
            pairs = np.concatenate([
                np.stack([a0, a1, b0, b1, off]), np.stack([a1, a3, b1, b3, off]),
                np.stack([a0, a1, b1, b3, off + 1]),
                np.stack([a1, a3, b0, b1, off + 1])[:, ~same]], axis=1)
            alone = (pairs[0] == pairs[2]) & (pairs[1] - pairs[0] < 2)
            keep = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= max_bits) & ~alone
            pairs, bit = pairs[:, keep], bit - 1
        else:
            labels = merge_labels(labels, pairs[0], pairs[2])
    return labels


def _blocks(value: str, low: int, width: int, parts: int) -> str:
    """SQL array of a fingerprint's ``parts`` consecutive bit blocks from bit ``low`` on."""
    size = -(-width // parts)
    cut = [f"shiftrightunsigned({value}, {low + i * size}) & {(1 << min(size, width - i * size)) - 1}L"
           for i in range(parts)]
    return f"array({', '.join(cut)})"


def linked_fingerprints(prints: DataFrame, max_bits: int, group_rows: int = 50_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits, and no other.

    Two such fingerprints agree in at least one of ``max_bits + 1`` blocks, so each is sent to one
    group per block, and groups are joined apart. A group of more than ``group_rows`` is divided
    again, by the blocks of a second cut that is offset against the first.
    """
    parts = max_bits + 1
    grouped = prints.select("fingerprint", F.posexplode(F.expr(
        _blocks("fingerprint", 0, 64, parts))).alias("part", "block"))
    large = grouped.groupBy("part", "block").count().where(F.col("count") > group_rows) \
        .select("part", "block", F.lit(True).alias("large"))
    finer = F.expr(_blocks("shiftleft(fingerprint, 7) | shiftrightunsigned(fingerprint, 57)",
                           0, 64, parts))
    grouped = (grouped.join(large, ["part", "block"], "left")
               .select("fingerprint", "part", "block", F.posexplode(
                   F.when(F.col("large"), finer).otherwise(F.array(F.lit(0).cast("long"))))
                   .alias("finer_part", "finer_block"))
               .select("fingerprint", F.xxhash64("part", "block", "finer_part", "finer_block")
                       .alias("group")))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        value, group = rows["fingerprint"].to_numpy().view(np.uint64), rows["group"].to_numpy()
        order = np.lexsort((value, group))
        value, group = value[order], group[order]
        labels = trie_self_join(value, group, max_bits)
        moved = labels != np.arange(len(labels))
        yield pd.DataFrame({"a": value[moved].view(np.int64),
                            "b": value[labels[moved]].view(np.int64)})

    tasks = max(1, -(-prints.count() * parts // 500_000))
    width = max(tasks, int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return grouped.repartition(width, "group").mapInPandas(join, "a long, b long")


def simhash_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Words are what ASCII white space separates, with A-Z lower-cased; fewer than ``shingle`` are
    one shingle, and a text without words (or a null) has fingerprint zero, which links like any
    other. Documents link at ``max_bits`` or fewer differing bits; ``component_id`` is the
    smallest doc_id that links reach. Repeated rows share a component; null doc_ids never name
    one. Equal fingerprints meet once, however many documents have them.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "simhash")
    fingerprints(docs, shingle).write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")
    documents.groupBy("fingerprint").agg(F.min("doc_id").alias("first")) \
        .write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    linked = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    classes = (distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "component").select("fingerprint", "component_id")
    return documents.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")
