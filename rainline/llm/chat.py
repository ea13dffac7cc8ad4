"""Formatting conversations as training windows of bounded length.

Prefix sums of the turns' token costs cut a conversation into spans of whole turns. Each
window repeats the system turn and a little history, then holds its own turns; only
assistant text that no earlier window held is a target for the loss.

A turn is written ``[INST]role[/INST]text</s>``. Control strings inside roles and texts get
a backslash after their first character, and so do those that have backslashes there
already, so reading takes one away and nothing is ambiguous.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_BEGIN, _TEXT, _END = "[INST]", "[/INST]", "</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)(/s>|/?INST\])", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)(/s>|/?INST\])", "$1$2$3")


def token_cost(text: Column) -> Column:
    """An estimate: a token for four bytes, and four for the marks of a turn."""
    return F.ceil(F.octet_length(text) / 4) + 4


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 256, history_turns: int = 2, cost=token_cost) -> DataFrame:
    """Windows of conversations (``conv_id``, ``turn``, ``role``, ``text``).

    One row per window: ``conv_id``, ``window`` (from 0), ``text``, ``n_repeated`` (its
    leading turns that earlier windows hold) and ``targets`` (``start`` and ``length`` in
    characters of ``text``, still escaped). A window costs at most ``budget`` unless a
    single turn or the system turn is longer than half of it. ``history`` bounds the cost
    of the up to ``history_turns`` turns repeated. NULL roles and texts are empty; rows of
    a repeated turn number are separate turns, ordered by role and text; conversations
    with a NULL id are one conversation.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("body"))
    rows = rows.withColumn("n", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "body")))
    rows = rows.withColumns({"head": F.concat(F.lit(_BEGIN), escape(F.col("role")), F.lit(_TEXT)), "cost": cost(F.col("body")).cast("long"),
                             "body": escape(F.col("body"))})
    rows = rows.withColumn("piece", F.concat("head", "body", F.lit(_END)))
    order = Window.partitionBy("conv_id").orderBy("n")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("system", (F.col("n") == 1) & (F.col("role") == "system"))
    rows = rows.withColumns({
        "system_cost": F.first(F.when(F.col("system"), F.col("cost")).otherwise(0)).over(so_far),
        "system_piece": F.first(F.when(F.col("system"), F.col("piece"))).over(so_far),
        "own_cost": F.when(F.col("system"), 0).otherwise(F.col("cost"))})
    room = F.greatest(F.lit(budget - history) - F.col("system_cost"), F.lit(budget // 4))
    rows = rows.withColumns({"long": F.col("own_cost") * 2 > room, "upto": F.greatest(F.sum("own_cost").over(so_far), F.lit(1))})
    # Spans end where the prefix sum passes a multiple of the stride; the longest ordinary
    # turn may lie across it, so the stride leaves room for that turn.
    longest = F.coalesce(F.max(F.when(~F.col("long"), F.col("own_cost"))).over(every), F.lit(0))
    rows = rows.withColumn("span", F.floor((F.col("upto") - 1) / (room - longest)))
    before = {c: F.lag(c).over(order) for c in ("span", "long", "system")}
    rows = rows.withColumn("fresh", (F.col("n") == 1) | ~before["system"] & (
        (F.col("span") != before["span"]) | F.col("long") | before["long"]))
    rows = rows.withColumn("window", F.sum(F.col("fresh").cast("int")).over(so_far) - 1)
    past, n_past, spent = F.lit(""), F.lit(0), F.lit(0)
    going = F.col("fresh") & (F.col("n") > 1)
    for k in range(1, history_turns + 1):
        spent = spent + F.lag("cost", k).over(order)
        going = going & F.coalesce(~F.lag("system", k).over(order) & (spent <= history), F.lit(False))
        past = F.concat(F.when(going, F.lag("piece", k).over(order)).otherwise(""), past)
        n_past = n_past + going.cast("int")
    again = F.col("fresh") & (F.col("n") > 1) & F.col("system_piece").isNotNull()
    rows = rows.withColumns({"past": F.concat(F.when(again, F.col("system_piece")).otherwise(""), past), "n_past": n_past + again.cast("int")})
    inside = Window.partitionBy("conv_id", "window").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("end", F.sum(F.length("past") + F.length("piece")).over(inside))
    target = F.when(F.col("role") == "assistant", F.struct(
        (F.col("end") - len(_END) - F.length("body")).alias("start"), F.length("body").cast("long").alias("length")))
    grouped = rows.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("n", F.concat("past", "piece").alias("piece")))).alias("pieces"),
        F.sum("n_past").cast("int").alias("n_repeated"), F.sort_array(F.collect_list(target)).alias("targets"))
    return grouped.select("conv_id", "window", F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("text"), "n_repeated", "targets")


def read_windows(windows: DataFrame) -> DataFrame:
    """Read windows back: per window its new turns as ``turns`` (``role``, ``text``) and the
    text under the loss mask as ``loss``."""
    def turn(piece: Column) -> Column:
        body = F.locate(_TEXT, piece)
        return F.struct(unescape(piece.substr(F.lit(len(_BEGIN) + 1), body - len(_BEGIN) - 1)).alias("role"),
                        unescape(piece.substr(body + len(_TEXT), F.length(piece))).alias("text"))

    pieces = F.split("text", _END)
    return windows.withColumn("pieces", pieces).select(
        "conv_id", "window", F.length("text").cast("long").alias("n_chars"),
        F.transform(F.slice("pieces", F.col("n_repeated") + 1, F.size("pieces") - 1 - F.col("n_repeated")), turn).alias("turns"),
        F.array_join(F.transform("targets", lambda t: unescape(F.col("text").substr(
            (t["start"] + 1).cast("int"), t["length"].cast("int")))), "").alias("loss"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, from its windows alone: ``n_turns``, ``turns_sha256`` (of role,
    line feed, text, line feed for each turn), ``loss_chars``, ``loss_sha256`` and
    ``formatted_chars``."""
    each = read_windows(windows).select("conv_id", F.struct(
        "window", F.size("turns").alias("n"), F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        "loss", "n_chars").alias("part"))
    whole = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    joined = {c: F.array_join(F.col(f"parts.{c}"), "") for c in ("turns", "loss")}
    total = {c: F.aggregate(F.col(f"parts.{c}"), F.lit(0).cast("long"), lambda a, n: a + n) for c in ("n", "n_chars")}
    return whole.select("conv_id", total["n"].alias("n_turns"), F.sha2(joined["turns"], 256).alias("turns_sha256"),
                        F.length(joined["loss"]).cast("long").alias("loss_chars"), F.sha2(joined["loss"], 256).alias("loss_sha256"),
                        total["n_chars"].alias("formatted_chars"))
