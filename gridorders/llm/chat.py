"""Convert conversations into training examples, one per assistant reply.

A turn is rendered as `<turn>role<text>content</turn>` followed by a newline. If a role or text
contains one of these three markers, it is escaped with a backslash after the `<`. A marker that
already has backslashes there gets one more, so escaping is reversible and other text is unchanged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    inline,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from gridorders.operators.joins import lookup
from gridorders.operators.rows import union_by_name
from gridorders.storage import save_pass

_OPEN = "<turn>"
_TEXT = "<text>"
_CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"


def escape(text: Column) -> Column:
    """Reversibly escape the turn markers in `text`."""
    return regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")


def _replicate_to_parts(turns: DataFrame, tasks: int) -> DataFrame:
    """Replicate each turn once per `part`, repartitioning first to parallelize the explode."""
    return turns.repartition(tasks).selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS part"
    )


def _collect_turns(
    conversations: DataFrame, assistant_role: str, part_bytes: int
) -> DataFrame:
    """Collect each conversation's `turns` into an array, with one row per `part` of its output."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    n_bytes = F.sum(
        octet_length(role) + octet_length(text) + len(_OPEN + _TEXT + _CLOSE)
    )
    n_replies = count_if(role == assistant_role)
    # An example contains half of its conversation on average.
    n_parts = (
        least(n_replies, ceil(n_bytes / 2 * n_replies / part_bytes))
        .cast("int")
        .alias("parts")
    )
    # Materialize this so Spark knows its size and shuffles the turns to join only if it is large.
    long_conversations = save_pass(
        conversations.groupBy("conv_id").agg(n_parts).filter("parts > 1")
    )
    turns = conversations.select("conv_id", turn.alias("turn"))
    join_long = partial(
        lookup, turns, long_conversations, ["conv_id"], match_nulls=True
    )

    # Replication greatly expands the data, so AQE must not coalesce these partitions.
    n_partitions = int(
        conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    replicated = _replicate_to_parts(join_long("inner"), n_partitions).repartition(
        n_partitions, "conv_id", "part"
    )
    single_part = join_long("left_anti").selectExpr("*", "1 AS parts", "0 AS part")
    groups = (
        df.groupBy("conv_id", "parts", "part") for df in (single_part, replicated)
    )
    return union_by_name(
        [grouped.agg(collect_list("turn").alias("turns")) for grouped in groups]
    )


def _render_turns(collected_turns: DataFrame, assistant_role: str) -> DataFrame:
    """Sort and render `turns`, and add reply lengths as `reply_chars` (null for other turns)."""

    def render(turn: Column) -> Column:
        parts = _OPEN, escape(turn["role"]), _TEXT, escape(turn["text"]), _CLOSE
        return concat(*map(lit, parts))

    def count_reply_chars(turn: Column) -> Column:
        return when(turn["role"] == assistant_role, length(escape(turn["text"])))

    return collected_turns.withColumn("turns", array_sort("turns")).withColumns(
        {
            "turns": transform("turns", render),
            "reply_chars": transform("turns", count_reply_chars),
        }
    )


def expand_replies(
    conversations: DataFrame,
    assistant_role: str = "assistant",
    keep_unanswered: bool = False,
    part_bytes: int = 64 << 20,
) -> DataFrame:
    """Build one example per assistant reply, with earlier turns as context and loss on that reply.

    Reads `conv_id`, `turn`, `role` and `text`, and ignores other columns. Returns `conv_id`,
    `example` (0-based), `n_turns`, `formatted`, `loss_start`, `loss_length` and the conversation's
    `n_examples`. The loss mask spans `loss_length` code points from `loss_start` (0-based) and
    covers only the escaped text of the final reply.

    With `keep_unanswered`, a conversation that does not end in a reply gets a final example with
    all its turns and an empty mask, so no turn is dropped. A null role or text is treated as empty.
    Turns are sorted by number, nulls last, then by role and text; duplicate rows are kept. Rows
    with a null `conv_id` form one conversation, and empty input returns no examples.

    Since an example includes all earlier turns, a conversation must fit in one row. Output size is
    quadratic in conversation length, so examples are distributed across tasks in parts of about
    `part_bytes`. The part size does not affect the result.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive")
    rendered = _render_turns(
        _collect_turns(conversations, assistant_role, part_bytes), assistant_role
    )
    turn_count = size("turns")

    def is_example_end(turn_number: Column) -> Column:
        is_reply = element_at("reply_chars", turn_number).isNotNull()
        return is_reply | (lit(keep_unanswered) & (turn_number == turn_count))

    with_ends = rendered.withColumn(
        "ends", F.filter(sequence(lit(1), turn_count), is_example_end)
    )
    indexed_ends = transform(
        "ends", lambda n, i: struct(i.alias("example"), n.alias("n_turns"))
    )
    part_ends = F.filter(
        indexed_ends, lambda end: end["example"] % col("parts") == col("part")
    )
    examples = with_ends.select("*", inline(part_ends)).select(
        "conv_id",
        "example",
        "n_turns",
        array_join(F.slice("turns", 1, col("n_turns")), "").alias("formatted"),
        coalesce(element_at("reply_chars", col("n_turns")), lit(0)).alias(
            "loss_length"
        ),
        size("ends").alias("n_examples"),
    )
    loss_start = (length("formatted") - len(_CLOSE) - col("loss_length")).alias(
        "loss_start"
    )
    return examples.select(
        "conv_id",
        "example",
        "n_turns",
        "formatted",
        loss_start,
        "loss_length",
        "n_examples",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into an array of unescaped (`role`, `text`) structs."""

    def parse(turn: Column) -> Column:
        role, rest = (substring_index(turn, _TEXT, side) for side in (1, -1))
        text = substring_index(rest, _CLOSE, 1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(F.filter(split(formatted, _OPEN), lambda turn: turn != ""), parse)


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(substring("formatted", col("loss_start") + 1, col("loss_length")))
