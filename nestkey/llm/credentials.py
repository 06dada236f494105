"""Secrets in texts, found alone or by the parts of a credential that stand together."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestkey.session import scratch_dir
from nestkey.sources.snapshot import overwrite_table

IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"


@dataclass(frozen=True)
class Kind:
    """A pattern of one part of a credential; texts with none of ``signs`` are passed over.

    A match counts if its ``group`` has at least ``shortest`` characters and, with ``mixed``, holds
    a digit and letters of both cases. ``weak`` kinds only count beside complementary parts.
    """
    name: str
    part: str
    pattern: re.Pattern[str]
    shortest: int = 0
    group: int = 0
    weak: bool = False
    mixed: bool = False
    signs: tuple[str, ...] = ("",)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        if not any(sign in text for sign in self.signs):
            return
        for match in self.pattern.finditer(text):
            value = match.group(self.group)
            if len(value) >= self.shortest and (not self.mixed or (
                    value.lower() != value != value.upper() and any(map(str.isdigit, value)))):
                yield match.span()


def _setting(names: str, value: str) -> re.Pattern[str]:
    return re.compile(rf"""({names})["']?\x20*[:=]\x20*["']?({value})""", re.A | re.I)


KINDS = (
    Kind("assign", SECRET, _setting("password|passwd|secret|token|api_?key", "[a-z0-9+/_.=-]+"),
         shortest=6, group=2, signs=(":", "=")),
    Kind("access", IDENTIFIER, re.compile("AKIA[A-Z0-9]+"), shortest=20),
    Kind("hex", SECRET, re.compile("[0-9a-f]{24,}")),
    Kind("user", IDENTIFIER, _setting("user(?:_?name|_?id)?|login|client_?id|account(?:_?id)?",
                                      "[a-z0-9@._-]+"), shortest=3, group=2, weak=True, signs=(":", "=")),
    Kind("key", SECRET, re.compile("[A-Za-z0-9+/_-]{20,}={0,2}"), weak=True, mixed=True),
    Kind("endpoint", ENDPOINT, re.compile(r"""\b[a-z][a-z0-9+.-]{1,19}://[^\s"'<>]+"""), weak=True,
         signs=("://",)),
    Kind("host", ENDPOINT, _setting("host(?:_?name)?|endpoint|server|bucket", "[a-z0-9.:/_-]+"),
         shortest=3, group=2, weak=True, signs=(":", "=")),
)
FOUND = "array<struct<start: long, rank: int, end: long>>"


def parts_of(text: str | None) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all parts; weak ones never overlap a strong one."""
    strong, weak = [], []
    for rank, kind in enumerate(KINDS):
        (weak if kind.weak else strong).extend((s, rank, e) for s, e in kind.spans(text or ""))
    if weak and strong:
        strong.sort()
        reached = list(accumulate((e for _, _, e in strong), max))
        weak = [(s, r, e) for s, r, e in weak
                if not (before := bisect_left(strong, (e,))) or reached[before - 1] <= s]
    return sorted(strong + weak)


def parts_of_all(texts: pd.Series) -> pd.Series:
    names = ("start", "rank", "end")
    return pd.Series([[dict(zip(names, part)) for part in parts_of(t)] for t in texts], dtype=object)


def linked_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Weak parts whose scope holds what they lack: (row, start, rank, end).

    The scope of a part are the ``reach`` characters before and after its start. An identifier
    needs a secret there, a secret an identifier, an endpoint both. Parts are joined by stretches
    of ``reach`` characters: of each stretch and role only the first and last start count, so a
    text full of parts costs no more than their number.
    """
    roles = F.array(*[F.lit(k.part) for k in KINDS])
    weak = F.array(*[F.lit(k.weak) for k in KINDS])
    parts = parts.select("row", "start", "rank", "end", roles[F.col("rank")].alias("role"),
                         weak[F.col("rank")].alias("weak"),
                         F.floor(F.col("start") / reach).alias("stretch"))
    ends = (parts.where(F.col("role") != ENDPOINT).groupBy("row", "stretch", "role")
            .agg(F.min("start").alias("first"), F.max("start").alias("last"))
            .withColumnRenamed("role", "other")
            .withColumn("stretch", F.explode(F.array(*[F.col("stretch") + d for d in (-1, 0, 1)]))))
    near = (F.col("first").between(F.col("start") - reach, F.col("start") + reach)
            | F.col("last").between(F.col("start") - reach, F.col("start") + reach))
    beside = (parts.where("weak").join(ends, ["row", "stretch"]).where(near)
              .groupBy("row", "start", "rank", "end", "role")
              .agg(F.bool_or(F.col("other") == IDENTIFIER).alias("identified"),
                   F.bool_or(F.col("other") == SECRET).alias("secured")))
    complete = ((F.col("identified") | (F.col("role") == IDENTIFIER))
                & (F.col("secured") | (F.col("role") == SECRET)))
    return beside.where(complete).select("row", "start", "rank", "end")


def find_credentials(docs: DataFrame, reach: int = 200) -> DataFrame:
    """(doc_id, parts, linked): what each text of ``docs`` gives away.

    ``parts`` are the spans that count alone: values assigned to a password or the like, access
    key ids and long hexadecimal numbers. ``linked`` are weak candidates (user names, random-looking
    keys, addresses), which count only if the complementary parts stand within ``reach``
    characters. Both hold (start, rank, end) in order, in code points, ``rank`` being the place in
    ``KINDS``. Null and empty texts have no parts; repeated rows are reported each; other columns
    are ignored.
    """
    folder = scratch_dir(docs.sparkSession, "credentials")
    found = overwrite_table(
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                    F.pandas_udf(parts_of_all, FOUND)("text").alias("found")), f"{folder}/found")
    strong = F.filter("found", lambda p: p["rank"].isin([i for i, k in enumerate(KINDS) if not k.weak]))
    some = found.where(F.size("found") > F.size(strong)).select("row", F.inline("found"))
    linked = (linked_parts(some, reach).groupBy("row")
              .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end"))).alias("linked")))
    return found.join(linked, "row", "left").select(
        "doc_id", strong.alias("parts"),
        F.coalesce("linked", F.array().cast(FOUND)).alias("linked"))


def credential_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of parts of each strong kind, a digest of their spans
    ``kind:start:end``, and all spans with the linked ones among them."""
    found = find_credentials(docs)
    names = F.array(*[F.lit(k.name) for k in KINDS])

    def listed(parts):
        return F.array_join(F.transform(parts, lambda p: F.concat_ws(
            ":", names[p["rank"]], p["start"].cast("string"), p["end"].cast("string"))), ",")

    def number(rank: int):
        return F.size(F.filter("parts", lambda p: p["rank"] == rank)).cast("long")

    counts = [number(i).alias(f"n_{k.name}") for i, k in enumerate(KINDS) if not k.weak]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("parts")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("parts", "linked"))).alias("spans"))
