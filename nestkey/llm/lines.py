"""Removing lines that many documents repeat, with a store of line digests that grows by batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestkey.session import scratch_dir

BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without outer ASCII white space, with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")


class LineRuns:
    """Sorted runs of line digests (h, g), with the documents of each and the last of them.

    Batches come in descending order of document. Each is merged against the runs: a digest that
    no run holds enters with the batch's last document, one that is known only adds its count.
    When a level holds ``fan`` runs they are compacted into one run of the next level, so there
    are few runs however many batches came, and a digest is rewritten once per level.
    """

    def __init__(self, spark: SparkSession, folder: str, fan: int = 4):
        self.spark, self.folder, self.fan = spark, folder, fan
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        rows.sortWithinPartitions("h", "g").write.parquet(path)
        if len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fan:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._sum(merged), level + 1)

    def _sum(self, paths: list[str]) -> DataFrame:
        return (self.spark.read.parquet(*paths).groupBy("h", "g")
                .agg(F.sum("docs").alias("docs"), F.max("last").alias("last")))

    def totals(self) -> DataFrame:
        """(h, g, docs, last) over all runs."""
        return self._sum([p for level in self.levels for p in level])

    def add(self, keys: DataFrame) -> None:
        """``keys``: doc_id and the digests of its lines; repeats count once."""
        batch = (keys.select("doc_id", "h", "g").distinct().groupBy("h", "g")
                 .agg(F.count("*").alias("docs"), F.max("doc_id").alias("last")))
        if any(self.levels):
            known = self.totals().select("h", "g", F.lit(True).alias("known"))
            batch = batch.join(known, ["h", "g"], "left").select(
                "h", "g", "docs", F.when(F.col("known").isNull(), F.col("last")).alias("last"))
        self._write(batch, 0)


def drop_repeated_lines(docs: DataFrame, min_length: int = 40, min_docs: int = 5,
                        batches: int = 4) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_length`` characters and occurs in at least ``min_docs``
    documents stays only in the document with the largest doc_id that has it. A null text is one
    empty line and stays null. Rows with one doc_id count as one document; lines of rows without
    doc_id go wherever a document with one has them. Other columns pass unchanged.

    Digests are taken once and stored; the store of runs then learns them in ``batches`` ranges
    of doc_id. Only the numbers of dropped lines travel back to the documents.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "lines")
    version = F.xxhash64("text").alias("version")  # rows may repeat a doc_id with another text
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    bounds = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    batch = reduce(lambda n, low: n + (F.coalesce("doc_id", F.lit(-2**63)) < low).cast("int"),
                   bounds, F.lit(0))
    (docs.select("doc_id", version, batch.alias("batch"), F.posexplode(lines).alias("at", "line"))
     .where(F.length("line") >= min_length)
     .withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_length)
     .select("doc_id", "version", "batch", "at", F.xxhash64("key").alias("h"),
             F.xxhash64(F.lit(1), "key").alias("g"))
     .write.parquet(f"{folder}/lines"))
    stored = spark.read.parquet(f"{folder}/lines")
    runs = LineRuns(spark, folder)
    for number in range(len(bounds) + 1):
        runs.add(stored.where(F.col("batch") == number))
    frequent = runs.totals().where(F.col("docs") >= min_docs)
    dropped = (stored.join(frequent, ["h", "g"]).where(~F.col("doc_id").eqNullSafe(F.col("last")))
               .groupBy(F.col("doc_id").alias("__doc"), F.col("version").alias("__version"))
               .agg(F.collect_set("at").alias("__dropped")))
    joined = docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("__doc"))
                       & (F.xxhash64("text") == F.col("__version")), "left")
    kept = F.filter(lines, lambda line, at: ~F.array_contains("__dropped", at))
    text = F.when(F.col("__dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns],
                         F.size(lines).cast("long").alias("n_lines"),
                         F.coalesce(F.size("__dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def line_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_sha256) of every document after dropping lines."""
    return drop_repeated_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
