"""Backfilling the targets from history: one run per landing month, each going on from the last.

What the documents bring is worked out once for all months and stored with its order, sorted by month,
so a run reads its own rows only. The winning rows of a run are stored as well, since both the count of
changed keys and the merge need them. Each run publishes the three targets and the progress so far in
one step; a backfill that stops anywhere goes on after the last published month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestkey.operators.ordering import application_order
from nestkey.operators.relational import join_on_key
from nestkey.operators.rules import DEFAULT_RULES, Rules
from nestkey.plans.load import TARGET_TABLES
from nestkey.plans.publish import latest_run, publish_tables, read_published
from nestkey.plans.targets import (
    TARGET_KEYS, TARGETS, WRITTEN_BY, incoming_rows, latest_rows, merge_target)
from nestkey.session import scratch_dir
from nestkey.sources.snapshot import overwrite_table

DOCUMENTS, PROGRESS = "documents", "months"
PROGRESS_SCHEMA = "month date, documents long, rejected long, " + ", ".join(
    f"{t}_{change} long" for t in TARGETS for change in ("inserted", "updated"))


def prepare_backfill(feed: DataFrame, root: str, rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """Accepted rows of each target and the list of documents, all with their month; stored under
    ``root`` and read from there if they are complete already."""
    spark, names = feed.sparkSession, [*TARGETS, DOCUMENTS]
    if latest_run(spark, root) is None:
        incoming = incoming_rows(feed, None, rules, folder=scratch_dir(spark, "backfill"))
        landed = feed.groupBy("file_name").agg(F.min("file_modified").alias("landed"))
        docs = (application_order(feed).join(landed, "file_name")
                .join(incoming.rejected, "file_name", "left")
                .select("file_name", "load_order", F.col("reason").isNotNull().alias("rejected"),
                        F.trunc("landed", "month").alias("month")))
        months = docs.select("file_name", "month", F.col("load_order").alias("__order"))
        rows = {t: incoming.accepted(t).join(months, "file_name").sortWithinPartitions("month")
                for t in TARGETS}
        publish_tables({**rows, DOCUMENTS: docs}, root)
    return read_published(spark, root, names)


def changed_keys(before: DataFrame, winning: DataFrame, target: str) -> tuple[int, int]:
    """How many keys of ``winning`` are new, and how many held rows that give way to it."""
    keys = TARGET_KEYS[target]
    written = F.col(WRITTEN_BY) if WRITTEN_BY in before.columns else F.lit(None)
    held = before.select(*keys, written.alias("__by"), F.lit(True).alias("__held")).distinct()
    joined = join_on_key(winning.select(*keys, "__order"), held, keys, "left")
    gives_way = F.col("__by").isNull()
    if WRITTEN_BY in before.columns:
        gives_way = gives_way | (F.col("__order") >= F.col("__by"))
    return tuple(joined.agg(F.count_if(F.col("__held").isNull()),
                            F.count_if(F.col("__held") & gives_way)).first())


def monthly_backfill(feed: DataFrame, stored: dict[str, DataFrame], root: str,
                     until: dt.date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Load ``feed`` month by month onto ``stored``; per month, its documents and changed keys.

    The load date of a run is the last day of its month. A document overrides stored rows, but never
    the row of one that sorts later. State is kept under ``root``: the newest published run there
    holds the targets. With ``until`` later months are left for another call.
    """
    spark = feed.sparkSession
    prepared = prepare_backfill(feed, f"{root}/prepared-rows", rules)
    months = (prepared[DOCUMENTS].groupBy("month")
              .agg(F.count(F.lit(1)), F.count_if("rejected")).orderBy("month").collect())
    names = {t: TARGET_TABLES[t] for t in TARGETS}
    winning_rows = scratch_dir(spark, "backfill-winners")
    for month, documents, rejected in months:
        if until is not None and month > until:
            break
        done, before = [], stored
        if latest_run(spark, f"{root}/targets") is not None:
            run = read_published(spark, f"{root}/targets", [*names.values(), PROGRESS])
            done = [tuple(r) for r in run[PROGRESS].collect()]  # one row per month
            before = {t: run[name] for t, name in names.items()}
        if any(row[0] == month for row in done):
            continue
        load_date = (month + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
        merged, counts = {}, []
        for t in TARGETS:
            winning = overwrite_table(
                latest_rows(prepared[t].where(F.col("month") == month), t), f"{winning_rows}/{month}/{t}")
            counts += changed_keys(before[t], winning, t)
            merged[names[t]] = merge_target(before[t], winning, t, load_date, keep_order=True)
        progress = spark.createDataFrame([*done, (month, documents, rejected, *counts)], PROGRESS_SCHEMA)
        publish_tables({**merged, PROGRESS: progress}, f"{root}/targets")
    return read_published(spark, f"{root}/targets", [PROGRESS])[PROGRESS]
