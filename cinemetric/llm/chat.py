"""Format conversations as training sequences, with Spark expressions only.

A long conversation becomes several sequences. Each is filled with turns, by prefix sums of
their token counts, until the next turn would exceed the budget; there these turns are new.
The turns just before a sequence's first new turn are repeated as context, up to ``history``
tokens, and so is a system turn that opens the conversation. Only new assistant turns are
targets: repeated ones are masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"
BUDGET, HISTORY = 4096, 512  # tokens of a sequence, and of the turns repeated in it
ESCAPED = r"<(\\*)\|"  # what gets one more backslash in a text


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that no text holds a control string."""
    return F.regexp_replace(text, ESCAPED, r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def sequence_starts(ends: Column, first_room: int, room: Column) -> Column:
    """Tokens before each sequence of a conversation, from the sorted ``ends`` of its turns in tokens.

    A sequence takes turns while they fit in ``first_room`` tokens, or in ``room`` after the first
    sequence. A turn that is longer than that stands alone.
    """

    def add(state: Column, end: Column) -> Column:
        limit = F.when(F.size(state["starts"]) == 1, F.lit(first_room)).otherwise(room)
        start = F.element_at(state["starts"], -1)
        full = (state["until"] > start) & (end - start > limit)
        return F.struct(F.when(full, F.array_append(state["starts"], state["until"])).otherwise(state["starts"]).alias("starts"), end.alias("until"))

    nothing = F.struct(F.array(F.lit(0).cast("long")).alias("starts"), F.lit(0).cast("long").alias("until"))
    return F.aggregate(ends, nothing, add, lambda state: state["starts"])


def sequences(conversations: DataFrame, budget: int, history: int) -> DataFrame:
    """As :func:`format_conversations`, with ``key``, a struct of ``conv_id``, by which the rows stay partitioned."""
    # Grouped by a struct, so that conversations without an id join as well, and the join finds its rows in place.
    order = Window.partitionBy("key").orderBy("turn", "role", "text")
    turns = (
        conversations.select(
            F.struct("conv_id").alias("key"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        )
        .withColumn("tokens", F.ceil((F.length("role") + F.length("text") + F.regexp_count("text", F.lit(ESCAPED)) + len(START + "\n" + END)) / 4))
        .withColumn("place", F.row_number().over(order))
        .withColumn("before", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
        .withColumn("opens", (F.col("place") == 1) & (F.col("role") == "system") & (F.col("tokens") <= budget // 2))
    )
    starts = (
        turns.groupBy("key")
        .agg(F.array_sort(F.collect_list(F.col("before") + F.col("tokens"))).alias("ends"), F.sum(F.when(F.col("opens"), F.col("tokens")).otherwise(0)).alias("fixed"))
        .select("key", sequence_starts(F.col("ends"), budget, F.lit(budget - history) - F.col("fixed")).alias("starts"))
    )
    by_tokens = Window.partitionBy("key").orderBy("before")
    turns = (
        turns.join(starts, "key")
        .withColumn("first", F.array_contains("starts", F.col("before")).cast("int"))
        .withColumn("last", F.size("starts") - 1)
        .drop("starts")
        .withColumn("own", F.sum("first").over(by_tokens.rangeBetween(Window.unboundedPreceding, 0)) - 1)
        .withColumn("until", F.sum("first").over(by_tokens.rangeBetween(Window.unboundedPreceding, history)) - 1)
        .withColumn("until", F.when(F.col("opens"), F.col("last")).otherwise(F.col("until")))
    )
    body = escape(F.col("text"))
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    so_far = Window.partitionBy("key", "span").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        turns.select("key", "place", "own", F.col("role") == "assistant", head.alias("head"), body.alias("body"), F.explode(F.sequence("own", "until")).alias("span"))
        .toDF("key", "place", "own", "answers", "head", "body", "span")
        .withColumn("new", F.col("span") == F.col("own"))
        .withColumn("rendered", F.concat("head", "body", F.lit(END)))
        .withColumn("start", F.sum(F.length("rendered")).over(so_far) - F.length("body") - len(END))
    )
    target = F.when(F.col("new") & F.col("answers"), F.struct("start", F.length("body").alias("length")))
    return (
        placed.groupBy("key", "span")
        .agg(
            F.array_sort(F.collect_list(F.struct("place", "rendered"))).alias("turns"),
            F.array_sort(F.collect_list(target)).alias("targets"),
            F.count_if(~F.col("new")).alias("n_context"),
            F.count_if("new").alias("n_new"),
        )
        .select("key", "span", F.array_join("turns.rendered", "").alias("formatted"), "n_context", "n_new", "targets")
    )


def format_conversations(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per training sequence of ``conversations(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``span`` (order of the sequence in its conversation), ``formatted``,
    ``n_context`` (repeated turns, which come first), ``n_new`` and ``targets``: start and
    length, in code points, of each text to learn from. A sequence holds about ``budget``
    tokens at most, one for four characters, a turn's marks included; a turn is never cut,
    so one above the budget stands in a longer sequence. An opening system turn above half
    the budget is not repeated. Null roles and texts count as empty, rows without ``conv_id`` are
    one conversation, turns with equal numbers are ordered by role and text, repeated rows are
    turns of their own, and further columns are ignored.
    """
    return sequences(conversations, budget, history).select("key.conv_id", "span", "formatted", "n_context", "n_new", "targets")


def read_back(formatted: DataFrame, by: str = "conv_id") -> DataFrame:
    """Per conversation, named by the column ``by``: the turns and the target text that its sequences hold, unescaped, each once and in order."""
    pieces = F.split("formatted", r"<\|im_end\|>\n")
    new = F.slice(pieces, F.col("n_context").cast("int") + 1, F.col("n_new").cast("int"))

    def turn(piece: Column) -> Column:
        rest = F.substr(piece, F.lit(len(START) + 1))
        role = F.substring_index(rest, "\n", 1)
        text = F.substr(rest, F.length(role) + 2)
        return F.concat(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))), F.lit("\n"), unescape(text), F.lit("\n"))

    def target(span: Column) -> Column:
        return unescape(F.substr("formatted", span["start"] + 1, span["length"]))

    parts = formatted.select(
        by,
        F.struct(
            "span",
            F.array_join(F.transform(new, turn), "").alias("turns"),
            F.array_join(F.transform("targets", target), "").alias("targets"),
        ).alias("part"),
        "n_new",
        F.length("formatted").alias("chars"),
    )
    return (
        parts.groupBy(by)
        .agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("n_new").alias("n_turns"), F.sum("chars").alias("formatted_chars"))
        .select(
            by,
            "n_turns",
            F.array_join("parts.turns", "").alias("turns"),
            F.array_join("parts.targets", "").alias("targets"),
            "formatted_chars",
        )
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what the formatted sequences of each conversation say, to check that nothing is lost."""
    return read_back(sequences(conversations, BUDGET, HISTORY), "key").select(
        "key.conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("targets").cast("long").alias("loss_chars"),
        F.sha2("targets", 256).alias("loss_sha256"),
        "formatted_chars",
    )
