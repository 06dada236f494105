"""Global ordering of documents without funnelling them through one task.

A window ``orderBy`` without ``partitionBy`` moves every row to a single partition. Here the
rows are range-partitioned on the sort key instead: each partition holds a contiguous key range,
ranks and suffix minima are computed inside partitions, and a per-partition summary (one row
per partition, so bounded by the partition count) supplies the offsets between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestkey.functions.values import name_stamp
from nestkey.session import scratch_dir

_PID = "__pid"


def _range_partitioned(df: DataFrame, key: str, partitions: int | None) -> DataFrame:
    """``df`` in ranges of ``key``, stored once.

    Every computation of a range partitioning samples its own boundaries, so ranks and offsets
    only belong together if both are read from one stored copy.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{scratch_dir(spark, 'ordering')}/ranges"
    (df.repartitionByRange(max(1, n), F.col(key)).withColumn(_PID, F.spark_partition_id())
     .write.parquet(path))
    return spark.read.parquet(path)


def ordered_scan(df: DataFrame, sort_key: str, tie_breaker: str, rank_col: str,
                 value_col: str | None = None, later_min_col: str | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Add a 1-based global rank by (``sort_key``, ``tie_breaker``), unique per row.

    With ``value_col``, also add ``later_min_col``: the minimum of ``value_col`` over rows
    with a strictly greater ``sort_key``. Equal sort keys share a partition, so "strictly
    later" never crosses a partition boundary wrongly.
    """
    parts = _range_partitioned(df, sort_key, partitions)
    within = Window.partitionBy(_PID).orderBy(F.col(sort_key), F.col(tie_breaker))
    out = parts.withColumn("__local", F.row_number().over(within))
    summary = parts.groupBy(_PID).agg(
        F.count(F.lit(1)).alias("__n"),
        *([F.min(value_col).alias("__pmin")] if value_col else []))
    # One row per partition: prefix counts and suffix minima across partitions are cheap.
    across = Window.orderBy(_PID)
    summary = summary.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    if value_col:
        summary = summary.withColumn(
            "__after", F.min("__pmin").over(across.rowsBetween(1, Window.unboundedFollowing)))
    out = out.join(F.broadcast(summary), _PID)
    out = out.withColumn(rank_col, (F.col("__local") + F.col("__offset")).cast("bigint"))
    if value_col:
        micros = F.unix_micros(F.col(sort_key))
        # From the latest row down, so the minimum only ever grows by the next rows.
        later = (Window.partitionBy(_PID).orderBy(micros.desc())
                 .rangeBetween(Window.unboundedPreceding, -1))
        out = out.withColumn(later_min_col,
                             F.least(F.min(value_col).over(later), F.col("__after")))
    return out.drop(_PID, "__local", "__n", "__offset", "__pmin", "__after")


def documents(feed: DataFrame, doc: str = "file_name",
              modified: str = "file_modified") -> DataFrame:
    """One row per document with the earliest time any of its rows landed."""
    return feed.groupBy(doc).agg(F.min(modified).alias("landed"))


def processing_order(docs: DataFrame, doc: str = "file_name",
                     partitions: int | None = None) -> DataFrame:
    """Order in which documents apply to the targets.

    ``name_stamp`` is the UTC time in the name, ``sort_time`` that stamp or else the landing
    time, ``load_order`` the rank by sort time then name, and ``late`` marks documents that
    landed after some document that sorts later.
    """
    timed = docs.select(
        F.col(doc), name_stamp(F.col(doc)).alias("name_stamp"), F.col("landed"),
    ).withColumn("sort_time", F.coalesce("name_stamp", "landed"))
    ranked = ordered_scan(timed, "sort_time", doc, "load_order",
                          value_col="landed", later_min_col="__later_landed",
                          partitions=partitions)
    late = F.coalesce(F.col("__later_landed") < F.col("landed"), F.lit(False))
    return ranked.select(doc, "name_stamp", "landed", "sort_time", "load_order",
                         late.alias("late"))


def application_order(feed: DataFrame, doc: str = "file_name") -> DataFrame:
    """Each document with the value that orders it, (sort time, name), as ``load_order``.

    Enough to pick the latest of several documents, without ranking them all.
    """
    sort_time = F.coalesce(name_stamp(F.col(doc)), F.col("landed"))
    return documents(feed).select(
        doc, F.struct(sort_time.alias("sort_time"), F.col(doc).alias("name")).alias("load_order"))


def file_processing_order(feed: DataFrame, partitions: int | None = None) -> DataFrame:
    """Processing order of the documents of a feed."""
    return processing_order(documents(feed), partitions=partitions)


def rank_column(order: Sequence[str]) -> Column:
    """Sort key columns as one comparable struct, for ``max_by`` style winner selection."""
    return F.struct(*[F.col(c) for c in order])


def in_sequence(df: DataFrame, keys: Sequence[str], order: str, carry: Column,
                partitions: int | None = None) -> DataFrame:
    """Rows of each key in ``order``: their ``place`` from 1, how many there are (``total``), and
    ``carry`` of the rows ``before`` and ``after`` them, NULL at either end.

    ``order`` is unique within a key; NULL keys are equal. Rows are dealt to partitions by ranges of
    key and order, so a key that very many rows share is split over several tasks. Only keys at the
    edge of a partition can go on in another one, so what partitions tell each other is at most
    two rows each.
    """
    spark = df.sparkSession
    df = df.withColumns({"__key": F.struct(*keys), "__carry": carry})
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{scratch_dir(spark, 'sequence')}/ranges"
    (df.repartitionByRange(max(1, n), "__key", order).withColumn(_PID, F.spark_partition_id())
     .write.parquet(path))
    parts = spark.read.parquet(path)

    edges = parts.groupBy(_PID).agg(F.min("__key").alias("__low"), F.max("__key").alias("__high"))
    at_edge = (F.col("__key") == F.col("__low")) | (F.col("__key") == F.col("__high"))
    across = Window.partitionBy("__key").orderBy(_PID)
    everywhere = Window.partitionBy("__key")
    shared = (parts.join(F.broadcast(edges), _PID).where(at_edge)  # a row per partition
              .groupBy(_PID, "__key")
              .agg(F.count(F.lit(1)).alias("__n"), F.min_by("__carry", order).alias("__first"),
                   F.max_by("__carry", order).alias("__last"))
              .select(_PID, F.col("__key").alias("__shared"),
                      F.sum("__n").over(everywhere).alias("__all"),
                      F.sum("__n").over(across.rowsBetween(Window.unboundedPreceding, -1))
                      .alias("__earlier"),
                      F.lag("__last").over(across).alias("__previous"),
                      F.lead("__first").over(across).alias("__next"))
              .withColumnRenamed(_PID, "__part"))
    within = Window.partitionBy(_PID, "__key").orderBy(order)
    local = parts.withColumns({
        "__local": F.row_number().over(within), "before": F.lag("__carry").over(within),
        "after": F.lead("__carry").over(within),
        "__size": F.count(F.lit(1)).over(Window.partitionBy(_PID, "__key"))})
    joined = local.join(F.broadcast(shared),  # two rows per partition at most
                        (F.col(_PID) == F.col("__part")) & (F.col("__key") == F.col("__shared")), "left")
    last = F.col("__local") == F.col("__size")
    return joined.select(
        *[c for c in df.columns if not c.startswith("__")],
        (F.col("__local") + F.coalesce("__earlier", F.lit(0))).alias("place"),
        F.coalesce("__all", "__size").alias("total"),
        F.when(F.col("__local") == 1, F.col("__previous")).otherwise(F.col("before")).alias("before"),
        F.when(last, F.col("__next")).otherwise(F.col("after")).alias("after"))
