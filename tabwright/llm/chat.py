"""Build one training example per reply from conversations, using only DataFrame functions.

Each turn is formatted as ``<turn><role>user</role>Hello</turn>`` followed by a newline. If a role
or text contains one of those four tags, it is escaped by inserting a backslash after the ``<``.
Tags that already have backslashes there get one more, which makes escaping reversible. The text is
otherwise unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    first,
    isnotnull,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tabwright.functions.columns import column
from tabwright.llm.support.rows import text_or_empty

TURN_START = "<turn><role>"
TEXT_START = "</role>"
TURN_END = "</turn>\n"
TAG_SUFFIX_LOOKAHEAD = r"(?=\\*/?(?:turn|role)>)"


def escape(text: Column) -> Column:
    """Escape any chat template tags in the text."""
    return regexp_replace(text, f"<{TAG_SUFFIX_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Restore text that was escaped with ``escape``."""
    return regexp_replace(text, rf"<\\{TAG_SUFFIX_LOOKAHEAD}", "<")


def build_training_examples(
    turns: DataFrame,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per ``trained_role`` turn, with all preceding turns as context.

    Returns the id, ``n_turns``, the formatted ``text``, ``loss_start``, ``loss_end`` and
    ``is_whole``. The loss mask covers only the reply, at ``[loss_start, loss_end)`` in zero-based
    code points. ``is_whole`` is true if the example covers the entire conversation. With
    ``keep_unanswered``, a conversation that ends with another role also produces a full example,
    with an empty loss mask.

    Null roles and texts are treated as empty, and null ids form one conversation. Turns with a null
    number sort last, ties are broken by role and text, and duplicate rows count as separate turns.
    Other columns are ignored, and empty input produces no rows. Turns are shuffled once, before
    being exploded into examples. A task holds one full conversation in memory at a time, which its
    last example requires anyway.
    """
    role, text = col("role"), col("text")
    escaped = turns.select(
        column(id_column).alias("id"),
        column(order_column).alias("number"),
        text_or_empty(role_column).alias("role"),
        text_or_empty(text_column).alias("text"),
    ).withColumn("body", escape(text))
    formatted = concat(
        lit(TURN_START), escape(role), lit(TEXT_START), "body", lit(TURN_END)
    )

    turn_window = Window.partitionBy("id").orderBy(asc_nulls_last("number"), role, text)
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = escaped.select(
        "id",
        formatted.alias("written"),
        row_number().over(turn_window).alias("n_turns"),
        F.sum(length(formatted)).over(running_window).cast("int").alias("end"),
        when(role == trained_role, length("body")).alias("reply_chars"),
    )
    conversations = with_offsets.groupBy("id").agg(
        expr(
            "sort_array(collect_list(struct(n_turns, end, reply_chars, written))) AS turns"
        )
    )
    examples = (
        conversations.selectExpr(
            "id",
            "array_join(turns.written, '') AS transcript",
            "size(turns) AS all_turns",
            "transform(turns, turn -> struct(turn.n_turns, turn.end, turn.reply_chars)) AS ends",
        )
        .selectExpr(
            "id",
            "transcript",
            "all_turns",
            "inline(ends) AS (n_turns, end, reply_chars)",
        )
        .withColumn("is_whole", expr("n_turns = all_turns"))
        .filter(isnotnull("reply_chars") | (col("is_whole") & lit(keep_unanswered)))
    )
    loss_end = col("end") - len(TURN_END)
    return examples.select(
        col("id").alias(id_column),
        "n_turns",
        left("transcript", "end").alias("text"),
        (loss_end - coalesce("reply_chars", lit(0))).alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_whole",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into the original ``role`` and ``text`` of each turn."""
    roles = regexp_extract_all(formatted, lit(f"(?s){TURN_START}(.*?){TEXT_START}"))
    texts = regexp_extract_all(formatted, lit(f"(?s){TEXT_START}(.*?){TURN_END}"))
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_trainable_text(
    formatted: Column, loss_start: Column, loss_end: Column
) -> Column:
    """Extract the original text covered by an example's loss mask."""
    return unescape(substring(formatted, loss_start + 1, loss_end - loss_start))


def audit_examples(examples: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Compute per-conversation checksums from examples built with ``keep_unanswered``.

    ``n_turns`` and ``turns_sha256`` cover every turn, serialized as role, newline, text, newline.
    ``loss_chars`` and ``loss_sha256`` cover the trainable texts in order. Compare them with the
    source to verify that nothing was lost or trained on twice. ``formatted_chars`` is the total
    length of the conversation's examples.
    """
    text = col("text")
    reply = extract_trainable_text(text, col("loss_start"), col("loss_end"))
    parsed = examples.select(
        column(id_column).alias("id"),
        when(col("is_whole"), parse_turns(text)).alias("turns"),
        struct("n_turns", reply.alias("text")).alias("reply"),
        length(text).alias("chars"),
    )
    conversations = parsed.groupBy("id").agg(
        first("turns", ignorenulls=True).alias("turns"),
        expr("array_join(sort_array(collect_list(reply)).text, '') AS trained"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return conversations.select(
        col("id").alias(id_column),
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
