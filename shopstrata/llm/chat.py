"""Convert a conversation into one training example per participant.

In each example, one participant takes the assistant role and contributes to the loss, while the
others become named users. Examples are formatted as ChatML.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shopstrata.operators.ranking import with_running_totals
from shopstrata.operators.skew import lookup_join, transform_by_key

START, END = "<|im_start|>", "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"

_SPECIAL_TOKEN_PATTERN = r"<\|(im_start|im_end)\|>"


def render_perspectives(
    turns: DataFrame,
    *,
    speaker_column: str = "role",
    system_speaker: str = "system",
    turns_per_part: int = 256,
) -> DataFrame:
    """Render every conversation once for each of its participants.

    The system speaker is not a participant and keeps its role. Special tokens in a text or name
    are escaped with spaces to prevent turn injection, and whitespace in a name is replaced with
    underscores. A null speaker becomes ``unknown`` and a null text becomes empty. Rows are
    deduplicated. Turns are ordered by number, nulls last, with ties broken by speaker and text.
    Rows with a null conversation id form one conversation. Other columns are ignored. Empty input,
    or a conversation with only system messages, produces no rows.

    Args:
        turns: DataFrame with ``conv_id``, ``turn``, ``text`` and the speaker column.
        turns_per_part: Maximum turns per output row. Longer conversations are split into parts to
            bound row size. Concatenating the parts' texts in order gives the full conversation.

    Returns:
        One row per ``conv_id``, ``perspective`` and zero-based ``part``, with ``n_turns``, the
        ``text`` and its loss mask. ``loss_spans`` holds the zero-based ``start`` and ``end``
        character offsets of each assistant message, including its end token, and ``n_loss_chars``
        is their total length.
    """
    messages = turns.select(
        struct("conv_id").alias("conversation"),
        "turn",
        coalesce(col(speaker_column).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        coalesce("text", lit("")).alias("text"),
    )
    participants = (
        messages.filter(col("speaker") != system_speaker)
        .select("conversation", col("speaker").alias("perspective"))
        .distinct()
    )
    order = [asc_nulls_last("turn"), "speaker", "text"]

    def chunk_regular(df: DataFrame) -> DataFrame:
        position = row_number().over(Window.partitionBy("conversation").orderBy(*order))
        numbered = df.distinct().withColumn("turns_so_far", position.cast("long"))
        return _chunk_conversations(numbered, turns_per_part).join(
            participants, "conversation"
        )

    def chunk_skewed(df: DataFrame) -> DataFrame:
        numbered = with_running_totals(
            df.distinct(), ["conversation"], order, turns=lit(1)
        )
        parts = _chunk_conversations(numbered, turns_per_part)
        return lookup_join(
            parts,
            participants,
            ["conversation"],
            "inner",
            spread_by=["part"],
            profile=numbered,
        )

    rendered = transform(
        "messages", lambda message: _render_message(message, system_speaker)
    )
    turn_texts = transform(
        "rendered", lambda turn: concat(turn.header, turn.body, lit("\n"))
    )
    loss_chars = aggregate(
        "loss_spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return (
        transform_by_key(messages, ["conversation"], chunk_regular, chunk_skewed)
        .withColumn("rendered", rendered)
        .select(
            "conversation.conv_id",
            "perspective",
            "part",
            size("rendered").alias("n_turns"),
            array_join(turn_texts, "").alias("text"),
            _loss_spans(col("rendered")).alias("loss_spans"),
        )
        .withColumn("n_loss_chars", loss_chars)
    )


def _chunk_conversations(numbered: DataFrame, turns_per_part: int) -> DataFrame:
    part = floor((col("turns_so_far") - 1) / turns_per_part).alias("part")
    messages = sort_array(collect_list(struct("turns_so_far", "speaker", "text")))
    return numbered.groupBy("conversation", part).agg(messages.alias("messages"))


def _escape_special_tokens(text: Column) -> Column:
    return regexp_replace(text, _SPECIAL_TOKEN_PATTERN, "<| $1 |>")


def _render_message(message: Column, system_speaker: str) -> Column:
    is_assistant = message.speaker == col("perspective")
    name = regexp_replace(_escape_special_tokens(message.speaker), r"(?U)\s", "_")
    role = (
        when(is_assistant, "assistant")
        .when(message.speaker == system_speaker, "system")
        .otherwise(concat(lit("user name="), name))
    )
    return struct(
        concat(lit(START), role, lit("\n")).alias("header"),
        concat(_escape_special_tokens(message.text), lit(END)).alias("body"),
        is_assistant.alias("is_own"),
    )


def _loss_spans(rendered: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc.offset + length(turn.header)
        end = start + length(turn.body)
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(turn.is_own, array_append(acc.spans, span)).otherwise(acc.spans)
        return struct((end + 1).alias("offset"), spans.alias("spans"))

    no_spans = array().cast("array<struct<start: int, end: int>>").alias("spans")
    return aggregate(rendered, struct(lit(0).alias("offset"), no_spans), add_turn).spans
