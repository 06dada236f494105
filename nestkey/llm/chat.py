"""Conversations as training text: turn marks, token budgets and a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

END = "<|end|>\n"
# What chat templates and tokenizers read as control: <| ... |>, <s>, </s>, [INST], <<SYS>> and
# their closing forms. Inside a text a backslash after the first character takes that meaning away.
OPENING, CONTROL = r"([<\[])", r"(\\*)(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """The text with one backslash more in everything that is or looks like an escaped control."""
    return F.regexp_replace(text, OPENING + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, OPENING + r"\\" + CONTROL, r"$1$2$3")


def estimated_tokens(text: Column) -> Column:
    """About four bytes a token, plus the marks of a turn."""
    return F.ceil(F.octet_length(text) / 4) + 4


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Training windows: conv_id, window, text, repeated and loss.

    ``turns`` needs conv_id, turn, role and text; nulls in role or text are empty, and rows with
    equal turn follow in order of role and text. A window takes whole consecutive turns: prefix
    sums of their tokens are cut into equal cells, as wide as the room left by the system turn,
    the history and the longest turn, so that no window exceeds ``budget`` unless one turn alone
    does. Every window but the first begins with what it repeats: the system turn, if the
    conversation opens with one, and earlier turns of at most ``history`` tokens. ``repeated``
    counts these. ``loss`` holds start (from 1) and length of each assistant text in ``text``;
    repeated turns are left out, so each is trained on once.
    """
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = W.partitionBy("conv_id")
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("head", F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>\n")))
            .withColumn("body", escape(F.col("text")))
            .withColumn("shown", F.concat("head", "body", F.lit(END)))
            .withColumn("tokens", estimated_tokens(F.col("shown")))
            .withColumn("at", F.row_number().over(order))
            .withColumn("system", (F.col("at") == 1) & (F.col("role") == "system"))
            .withColumn("ends", F.sum("tokens").over(order.rowsBetween(W.unboundedPreceding, 0)))
            .withColumn("chars", F.sum(F.length("shown")).over(
                order.rowsBetween(W.unboundedPreceding, 0)) - F.length("shown")))
    opening = F.max(F.when(F.col("system"), F.struct("tokens", "shown"))).over(whole)
    recent = F.collect_list(F.when(~F.col("system"), F.col("shown"))).over(
        W.partitionBy("conv_id").orderBy("starts").rangeBetween(-history, -1))
    room = F.lit(budget - history) - F.coalesce("opening.tokens", F.lit(0)) - F.col("longest")
    rows = (rows.withColumn("starts", F.col("ends") - F.col("tokens"))
            .withColumn("opening", opening).withColumn("longest", F.max("tokens").over(whole))
            .withColumn("recent", recent)
            .withColumn("window", F.floor((F.col("ends") - 1) / F.greatest(room, F.lit(1)))))
    windows = rows.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct(
            "at", "shown", "chars", "role", F.length("head").alias("head"),
            F.length("body").alias("body")))).alias("new"),
        F.min_by(F.struct("recent", F.col("opening.shown").alias("opening")), "at").alias("old"))
    repeated = F.when(F.col("new")[0]["at"] == 1, F.array().cast("array<string>")).otherwise(
        F.concat(F.when(F.col("old.opening").isNull(), F.array().cast("array<string>"))
                 .otherwise(F.array("old.opening")), F.col("old.recent")))
    before = F.length(F.array_join("context", "")) - F.col("new")[0]["chars"]
    spans = F.transform(
        F.filter("new", lambda t: t["role"] == "assistant"),
        lambda t: F.struct((F.col("before") + t["chars"] + t["head"] + 1).cast("int").alias("start"),
                           t["body"].alias("length")))
    return (windows.withColumn("context", repeated).withColumn("before", before)
            .select("conv_id", "window",
                    F.concat(F.array_join("context", ""), F.array_join("new.shown", "")).alias("text"),
                    F.size("context").alias("repeated"), spans.alias("loss")))


def read_windows(windows: DataFrame) -> DataFrame:
    """What the windows say: conv_id, turns (role, text), loss (texts) and formatted_chars.

    Turns and loss are put together over all windows of a conversation, in order.
    """
    shown = F.slice(F.split("text", r"<\|end\|>\n", -1), F.col("repeated") + 1,
                    F.greatest(F.size(F.split("text", r"<\|end\|>\n", -1)) - 1 - F.col("repeated"),
                               F.lit(0)))
    turns = F.transform(shown, lambda t: F.struct(
        unescape(F.regexp_extract(t, r"(?s)^<\|(.*?)\|>\n", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"(?s)^<\|.*?\|>\n", "")).alias("text")))
    loss = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"], s["length"])))
    parts = windows.select("conv_id", "window", turns.alias("turns"), loss.alias("loss"),
                           F.length("text").alias("chars"))
    return parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("window", "turns", "loss"))).alias("parts"),
        F.sum("chars").alias("formatted_chars")
    ).select("conv_id", F.flatten("parts.turns").alias("turns"),
             F.flatten("parts.loss").alias("loss"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of each conversation, read back from its windows."""
    told = F.concat_ws("", F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    learnt = F.array_join("loss", "")
    return read_windows(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt.cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"))
