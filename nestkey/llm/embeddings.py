"""Near-duplicate embeddings by binary codes with learnt rotations."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestkey.llm.components import connected_components
from nestkey.session import scratch_dir


def learn_rotation(vectors: np.ndarray, seed: int, steps: int = 30) -> np.ndarray:
    """Iterative quantisation: the rotation whose sign codes lie closest to the vectors.

    Starts from a random rotation; each step takes the codes of the rotated vectors and then the
    rotation that best carries the vectors onto them.
    """
    random = np.random.default_rng(seed).standard_normal((vectors.shape[1],) * 2)
    rotation = np.linalg.qr(random)[0]
    for _ in range(steps):
        codes = np.sign(vectors @ rotation)
        left, _, right = np.linalg.svd(vectors.T @ codes)
        rotation = left @ right
    return rotation


def threshold_pairs(sample: np.ndarray, threshold: float, size: int = 2000) -> tuple:
    """Two arrays of unit vectors whose rows have a cosine of ``threshold``.

    Half the partners lie towards other vectors of the sample, half in any direction.
    """
    made = np.random.default_rng(11)
    ends = sample[made.integers(0, len(sample), 2 * size)]
    towards = made.standard_normal(ends.shape)
    towards[:size] = sample[made.integers(0, len(sample), size)]
    towards -= (towards * ends).sum(axis=1, keepdims=True) * ends
    towards /= np.maximum(np.linalg.norm(towards, axis=1, keepdims=True), 1e-12)
    others = threshold * ends + math.sqrt(max(0.0, 1 - threshold ** 2)) * towards
    return ends, others / np.linalg.norm(others, axis=1, keepdims=True)


class Codes:
    """Keys of vectors in several Hamming tables, each on its own bits of learnt codes.

    Codes are taken after the mean is subtracted, which widens the angles between vectors that
    share a direction. So the chance to meet is measured on the codes of pairs at the threshold.
    Of all bits per table, with the tables that ``recall`` then needs, the cheapest are taken;
    no bits at all is one table that compares everything.
    """

    ROW = 1000  # writing a vector to a table takes about as long as this many comparisons

    def __init__(self, sample: np.ndarray, count: int, threshold: float, recall: float):
        self.mean, dims = sample.mean(axis=0), sample.shape[1]
        self.rotations: list[np.ndarray] = []
        self.bits, self.tables = 0, 1
        pairs, agree = threshold_pairs(sample, threshold), []
        least = self.ROW + count

        def rotate() -> None:
            self.rotations.append(learn_rotation(sample - self.mean, len(agree)))
            a, b = ((side - self.mean) @ self.rotations[-1] > 0 for side in pairs)
            agree.append(a == b)

        rotate()
        for bits in range(1, min(40, dims, count.bit_length()) + 1):
            each, met = dims // bits, np.zeros(len(pairs[0]), dtype=bool)
            cost = self.ROW + count * self._crowding(sample, bits)
            most = math.ceil(least / cost) - 1  # tables that are cheaper than the best so far
            if 1 - (1 - agree[0].mean() ** bits) ** most < recall - 0.05:
                continue  # far too few
            for table in range(most):
                if table // each == len(agree):
                    rotate()
                at = table % each * bits
                met |= agree[table // each][:, at:at + bits].all(axis=1)
                if met.reshape(2, -1).mean(axis=1).min() >= recall:
                    self.bits, self.tables, least = bits, table + 1, (table + 1) * cost
                    break
        each = dims // self.bits if self.bits else 1
        self.rotations = [r[:, :each * self.bits] for r in self.rotations[:-(-self.tables // each)]]

    def _crowding(self, sample: np.ndarray, bits: int) -> float:
        """Share of all vectors that a vector meets in a table."""
        codes = (sample - self.mean) @ self.rotations[0][:, :bits] > 0
        sizes = np.unique(codes @ (1 << np.arange(bits, dtype=np.int64)), return_counts=True)[1]
        return max(0.5 ** bits, float((sizes * (sizes - 1.0)).sum()) / len(sample) ** 2)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        if not self.bits:
            return np.zeros((len(vectors), 1), dtype=np.int64)
        codes = np.concatenate([(vectors - self.mean) @ r > 0 for r in self.rotations], axis=1)
        codes = codes[:, :self.tables * self.bits].reshape(len(vectors), self.tables, self.bits)
        return codes @ (1 << np.arange(self.bits, dtype=np.int64))


def bucket_links(vectors: np.ndarray, keys: np.ndarray, table: int, side: np.ndarray,
                 cross: bool, threshold: float, chunk: int = 500) -> Iterator[np.ndarray]:
    """Row pairs of one bucket with enough cosine that meet in no earlier table.

    With ``cross`` only pairs of different ``side`` count.
    """
    for at in range(0, len(vectors), chunk):
        a, b = np.nonzero(vectors[at:at + chunk] @ vectors.T >= threshold)
        a += at
        keep = a < b
        if cross:
            keep &= side[a] != side[b]
        a, b = a[keep], b[keep]
        first = (keys[a, :table] == keys[b, :table]).any(axis=1) if table else np.zeros(len(a), bool)
        yield np.stack([a[~first], b[~first]])


def similar_vectors(embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.95,
                    sample_size: int = 20_000, cell_rows: int = 2000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    Vectors link if their cosine, in double precision, is at least ``threshold``. ``component_id``
    is the smallest vec_id that links reach, and ``kept`` marks the vector that has it. Null and
    zero vectors, and those with null or non-finite components, have no links. Rows that repeat a
    vec_id count as one vector if they agree. Other columns are ignored.

    Only vectors of equal length are compared. Rotations are learnt for each length on at most about
    ``sample_size`` vectors; all vectors are indexed.
    Candidates agree on all bits of some table and are then compared by their own components.
    Pairs at the threshold are found with about probability ``recall``, closer ones more surely.
    Equal vectors are compared once, and buckets beyond ``cell_rows`` are cut into pairs of cells.
    """
    spark = embeddings.sparkSession
    folder = scratch_dir(spark, "embeddings")
    usable = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    digest = F.struct(F.xxhash64("embedding").alias("h"), F.xxhash64(F.lit(1), "embedding").alias("g"))
    rows = embeddings.select("vec_id", F.when(usable, digest).alias("digest"), "embedding")
    (rows.where("digest is not null and vec_id is not null").groupBy("digest")
     .agg(F.min("vec_id").alias("first"), F.count_distinct("vec_id").alias("copies"),
          F.any_value("embedding").alias("embedding"))
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    count = distinct.count()
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if count:
        codes = learn_codes(distinct, threshold, recall, sample_size, cell_rows)
        index_table(distinct, codes).write.parquet(f"{folder}/index")
        index = spark.read.parquet(f"{folder}/index")
        found = bucket_pairs(index, threshold, cell_rows, width)
        found.write.parquet(f"{folder}/found")
        found = spark.read.parquet(f"{folder}/found")
    else:
        found = spark.createDataFrame([], "vec long, links long, linked long")
    links = found.groupBy(F.col("vec").alias("first")).agg(F.sum("links").alias("links"))
    reached = connected_components(found.where("linked is not null")
                                   .select(F.col("vec").alias("a"), F.col("linked").alias("b")))
    classes = (distinct.drop("embedding").join(links, "first", "left")
               .join(reached.withColumnRenamed("node", "first"), "first", "left")
               .select("digest", F.coalesce("component", "first").alias("component"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return rows.join(classes, "digest", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"))


def learn_codes(distinct: DataFrame, threshold: float, recall: float, sample_size: int,
                cell_rows: int) -> dict[int, Codes]:
    """Codes for each length that more than ``cell_rows`` vectors have; fewer need none."""
    learnt = {}
    lengths = distinct.groupBy(F.size("embedding").alias("dims")).count()
    for dims, count in lengths.where(F.col("count") > cell_rows).collect():
        share = int(1e6 * min(1.0, sample_size / count)) + 1
        drawn = distinct.where((F.size("embedding") == dims)
                               & (F.pmod(F.xxhash64("first"), F.lit(1_000_000)) < share))
        sample = np.array([r[0] for r in drawn.select("embedding").collect()], dtype=np.float64)
        sample /= np.linalg.norm(sample, axis=1)[:, None]
        learnt[dims] = Codes(sample, count, threshold, recall)
    return learnt


def index_table(distinct: DataFrame, codes: dict[int, Codes]) -> DataFrame:
    """One row per vector and table: vec, copies, keys in all tables, unit vector, dims, table, key.

    Vectors of a length without codes all have the same key in one table.
    """
    shared = distinct.sparkSession.sparkContext.broadcast(codes)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, part in batch.groupby(batch["embedding"].map(len)):
                vectors = np.array(part["embedding"].tolist(), dtype=np.float64)
                vectors /= np.linalg.norm(vectors, axis=1)[:, None]
                own = shared.value.get(dims)
                keys = own.keys(vectors) if own else np.zeros((len(part), 1), dtype=np.int64)
                yield pd.DataFrame({"vec": part["first"].array, "copies": part["copies"].array,
                                    "keys": list(keys), "vector": list(map(bytes, vectors)),
                                    "dims": dims})

    vectors = distinct.select("first", "copies", "embedding").mapInPandas(
        index, "vec long, copies long, keys array<long>, vector binary, dims int")
    return vectors.select("*", F.posexplode("keys").alias("table", "key"))


def bucket_pairs(index: DataFrame, threshold: float, cell_rows: int, width: int) -> DataFrame:
    """(vec, links, linked) per bucket: copies linked, and one linked vector of the same chain."""
    from nestkey.llm.simhash import merge_labels

    sizes = index.groupBy("dims", "table", "key").agg(
        F.ceil(F.count("*") / cell_rows).cast("int").alias("cells"), F.count("*").alias("size"))
    rows = sizes.where("size > 1").agg(F.sum(F.col("size") * F.col("cells"))).first()[0] or 0
    width = max(width, -(-rows // 200_000))
    own = F.pmod(F.xxhash64("vec"), F.col("cells")).cast("int")
    dealt = (index.join(sizes.where("size > 1"), ["dims", "table", "key"]).withColumn("side", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
             .select("table", "vec", "copies", "keys", "vector", "side",
                     (F.col("side") != F.col("other")).alias("cross"),
                     F.xxhash64("dims", "table", "key", F.least("side", "other"),
                                F.greatest("side", "other")).alias("cell")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True).sort_values("cell", kind="stable")
        edges = np.flatnonzero(np.diff(rows["cell"].to_numpy(), prepend=0, append=0))
        edges = np.unique(np.r_[0, edges, len(rows)])
        vec, copies = rows["vec"].to_numpy(), rows["copies"].to_numpy()
        table, side = rows["table"].to_numpy(), rows["side"].to_numpy()
        cell_of = rows["cell"].to_numpy()
        cross = rows["cross"].to_numpy()
        for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if hi - lo < 2 or cell_of[lo] != cell_of[hi - 1]:
                continue
            vectors = np.frombuffer(b"".join(rows["vector"].iloc[lo:hi]),
                                    dtype=np.float64).reshape(hi - lo, -1)
            keys = np.stack(rows["keys"].iloc[lo:hi].to_numpy())
            links, labels = np.zeros(hi - lo, dtype=np.int64), np.arange(hi - lo)
            for a, b in bucket_links(vectors, keys, int(table[lo]), side[lo:hi], bool(cross[lo]),
                                     threshold):
                np.add.at(links, a, copies[lo:hi][b])
                np.add.at(links, b, copies[lo:hi][a])
                labels = merge_labels(labels, a, b)
            some = links > 0
            if some.any():
                linked = pd.array(vec[lo:hi][labels][some], dtype="Int64")
                yield pd.DataFrame({"vec": vec[lo:hi][some], "links": links[some], "linked": linked})

    return dealt.repartition(width, "cell").mapInPandas(compare, "vec long, links long, linked long")
