"""Conversations as training texts that keep to a budget of tokens.

Running sums of the turns' tokens choose where a long conversation is cut, always between turns. Every window starts with
the system turn and a few turns of the window before, which give context only: the loss mask covers each answer once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>"
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"
MARK_TOKENS = 3
SPANS = "struct<at:int,spans:array<struct<start:int,end:int>>>"


def escape(text: Column) -> Column:
    """Put one more backslash into whatever looks like a turn mark, with or without backslashes."""
    return F.regexp_replace(text, r"<(\\*)(/?turn>)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn>)", "<$1$2")


def count_tokens(text: Column) -> Column:
    """Words and signs, as a measure that needs no tokenizer."""
    return F.regexp_count(text, F.lit(TOKEN))


def placed(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Each turn in every window that holds it: ``key, window, place, repeated, role, text, tokens``."""
    order = Window.partitionBy("key").orderBy(F.asc_nulls_last("turn"), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.select("*", F.row_number().over(order).alias("place"), F.sum("tokens").over(so_far).alias("end"),
                        F.first(F.when(F.col("role") == "system", F.col("tokens")).otherwise(0)).over(so_far)
                        .alias("system"), F.sum("tokens").over(Window.partitionBy("key")).alias("total"))
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    # Turns that start in the same half of a window's room fit into it together, unless one is longer than a half.
    half = F.greatest((F.lit(budget - history) - F.col("system")) / 2, F.lit(1))
    fits = F.col("total") <= budget
    start = F.col("end") - F.col("tokens") - F.col("system")
    cell = F.struct(F.when(fits, 0).otherwise(F.floor(start / half)).alias("half"),
                    (~fits & (F.col("tokens") > half)).alias("long"))
    rows = rows.withColumn("cell", F.when(~is_system, cell))
    before = F.lag("cell").over(order)
    opens = before.isNotNull() & ((before["half"] != F.col("cell.half")) | before["long"] | F.col("cell.long"))
    rows = rows.withColumn("opens", F.coalesce(opens, F.lit(False)).cast("int"))
    rows = rows.withColumn("window", F.sum("opens").over(so_far).cast("int"))
    rows = rows.select("*", F.max("window").over(Window.partitionBy("key")).alias("last"),
                       F.max("end").over(Window.partitionBy("key", "window")).alias("stop"))

    def at(window: Column, repeated: Column) -> Column:
        return F.struct(window.cast("int").alias("window"), repeated.alias("repeated"))

    own = F.array(at(F.col("window"), F.lit(False)))
    again = (F.col("window") < F.col("last")) & (F.col("stop") - F.col("end") + F.col("tokens") <= history)
    windows = (F.when(is_system, F.transform(F.sequence(F.lit(0), F.col("last")), lambda w: at(w, w > 0)))
               .when(again, F.concat(own, F.array(at(F.col("window") + 1, F.lit(True))))).otherwise(own))
    return rows.select("key", "place", "role", "text", "tokens", F.explode(windows).alias("in")).select(
        "key", "in.window", "place", "in.repeated", "role", "text", "tokens")


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256, target: str = "assistant",
                 key: str = "conv_id") -> DataFrame:
    """``key, window, text, n_tokens, n_turns, n_repeated, loss`` for ``key, turn, role, text`` rows.

    A window holds ``budget`` tokens at most, unless its system turn or a single other turn is longer than there is room
    for. Its first ``n_repeated`` turns stand in earlier windows too: the conversation's system turn, if it begins with
    one, and up to ``history`` tokens of the window before. ``loss`` lists the code points (end exclusive) of the texts
    by ``target`` that are not repeated.

    Turns are ordered by ``turn``, null last, then role and text; repeated rows stay. Null texts and roles are empty, and
    rows without a key are one conversation. A conversation is sorted within one task, which spills to disk if it must;
    only single windows are held in memory.
    """
    rows = turns.select(F.col(key).alias("key"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = placed(rows.withColumn("tokens", count_tokens(F.col("text")) + MARK_TOKENS), budget, history)
    turn = F.struct("place", "repeated", (~F.col("repeated") & (F.col("role") == target)).alias("learned"),
                    F.concat(F.lit(OPEN), F.url_encode("role"), F.lit("\n")).alias("head"),
                    escape(F.col("text")).alias("body"))
    rows = rows.groupBy("key", "window").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.sum("tokens").alias("n_tokens"),
        F.count("*").alias("n_turns"), F.count_if("repeated").alias("n_repeated"))
    tail = f"{CLOSE}\n"

    def step(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(t["head"])
        end = start + F.length(t["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(tail)).alias("at"), F.when(t["learned"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(SPANS)
    return rows.select(
        F.col("key").alias(key), "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(tail))), "").alias("text"),
        "n_tokens", "n_turns", "n_repeated", F.aggregate("turns", nothing, step, lambda s: s["spans"]).alias("loss"))


def turns_of(text: Column) -> Column:
    """The turns of a window, read from its text: ``array<struct<role,text>>``."""
    def turn(part: Column) -> Column:
        two = F.split(part, "\n", 2)
        return F.struct(F.url_decode(F.substr(two[0], F.lit(len(OPEN) + 1))).alias("role"), unescape(two[1]).alias("text"))

    parts = F.split(text, f"{CLOSE}\n")
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def learned_text(text: Column, loss: Column) -> Column:
    """All that the loss mask covers, without escapes."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(text, s["start"] + 1, s["end"] - s["start"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the windows of each conversation hold: its turns, and the text under the loss mask, each as a SHA-256 digest."""
    new = F.slice(turns_of(F.col("text")), F.col("n_repeated").cast("int") + 1, F.col("n_turns").cast("int"))
    said = F.array_join(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    windows = chat_windows(turns).select(
        "conv_id", (F.col("n_turns") - F.col("n_repeated")).alias("new"), F.length("text").alias("chars"),
        F.struct("window", said.alias("said"), learned_text(F.col("text"), F.col("loss")).alias("learned")).alias("w"))
    whole = windows.groupBy("conv_id").agg(F.sum("new").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                           F.array_sort(F.collect_list("w")).alias("w"), F.count("*").alias("n_windows"))
    learned = F.array_join(F.col("w.learned"), "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join(F.col("w.said"), ""), 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                        "formatted_chars", "n_windows")
