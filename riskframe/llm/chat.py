"""Training examples from dialogues with any number of speakers, using built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    floor,
    format_string,
    length,
    lit,
    nullif,
    pmod,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from riskframe.functions.columns import nested_literal
from riskframe.operators.joins import join_lookup

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
_PART_KEYS = ["conv_id", "stretch", "crowded_turn", "piece"]


@dataclass(frozen=True)
class ChatTemplate:
    """What stands around a turn. ``%s`` in ``user`` is the speaker's name. The default is ChatML."""

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name=%s\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


def _clean_turns(conversations: DataFrame) -> DataFrame:
    name = regexp_replace(trim(col("role").cast("string")), r"[\s<|>]+", "_")
    return conversations.where(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(0)).alias("turn"),
        coalesce(nullif(name, lit("")), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def _with_part_keys(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add the keys of ``_PART``. A stretch that ties have overfilled is cut by turn, and ties by hash."""
    turns = turns.withColumns(
        {
            "stretch": floor(col("turn") / part_turns),
            "content": xxhash64("speaker", "text"),
        }
    )
    sizes = turns.groupBy("conv_id", "stretch").agg(
        count_distinct("turn", "content").alias("size")
    )
    crowded = sizes.where(col("size") > 2 * part_turns)
    n_pieces = ceil(col("size") / part_turns)
    return join_lookup(turns, crowded, ["conv_id", "stretch"], "content").withColumns(
        {
            "crowded_turn": when(n_pieces.isNotNull(), col("turn")).otherwise(0),
            "piece": coalesce(pmod("content", n_pieces), lit(0)),
        }
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    own = turn.speaker == col("perspective")
    opening = (
        when(own, template.assistant)
        .when(turn.speaker == SYSTEM, template.system)
        .otherwise(format_string(template.user, turn.speaker))
    )
    body = concat(turn.text, lit(template.end))
    return struct(own.alias("own"), opening.alias("opening"), body.alias("body"))


def _assistant_spans(rendered: Column, template: ChatTemplate) -> Column:
    def advance(seen: Column, turn: Column) -> Column:
        start = seen.offset + length(turn.opening)
        end = start + length(turn.body)
        with_span = array_append(
            seen.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.own, with_span).otherwise(seen.spans)
        return struct(
            (end + len(template.separator)).alias("offset"), spans.alias("spans")
        )

    nothing = nested_literal(
        {"offset": 0, "spans": []},
        "offset long, spans array<struct<start: long, end: long>>",
    )
    return aggregate(rendered, nothing, advance, lambda seen: seen.spans)


def rotate_perspectives(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 512,
) -> DataFrame:
    """Render each dialogue of (conv_id, turn, role, text) once for every participant.

    Every role but ``system`` names a participant. That ``perspective`` speaks as the assistant and the others
    as named users. ``loss_spans`` masks the text: the [start, end) code points of the assistant's words with
    their end marks. Returns conv_id, perspective, first_turn, piece, n_turns, text, loss_spans, n_loss_chars.

    No task holds a whole long dialogue: each ``part_turns`` turn numbers make a row of their own, and the
    rows' texts in the order of (first_turn, piece) make up the dialogue. Repeated rows are rendered once.
    Turns with the same number are ordered by speaker and text; if they more than double a part, they are
    spread over pieces first. A null turn is 0, a null text is empty, a null or blank role is ``unknown``,
    and white space or ``<|>`` in a name becomes ``_``. Texts are not escaped. Rows without a conv_id and
    dialogues without a participant give nothing.
    """
    turns = _with_part_keys(_clean_turns(conversations), part_turns)
    in_order = sort_array(collect_set(struct("turn", "speaker", "text")))
    parts = turns.groupBy(*_PART_KEYS).agg(in_order.alias("turns"))
    speakers = turns.where(col("speaker") != SYSTEM).select(
        "conv_id", col("speaker").alias("perspective")
    )
    # Only the keys of a dialogue's parts meet its speakers, so its texts stay spread out.
    views = turns.select(*_PART_KEYS).distinct().join(speakers.distinct(), "conv_id")

    rendered = parts.join(views, _PART_KEYS).withColumn(
        "rendered", transform("turns", lambda turn: _render_turn(turn, template))
    )
    lines = transform(
        "rendered",
        lambda turn: concat(turn.opening, turn.body, lit(template.separator)),
    )
    n_loss_chars = aggregate(
        "loss_spans", lit(0).cast("long"), lambda n, span: n + span.end - span.start
    )
    return rendered.select(
        "conv_id",
        "perspective",
        col("turns")[0].turn.alias("first_turn"),
        "piece",
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("text"),
        _assistant_spans(col("rendered"), template).alias("loss_spans"),
    ).withColumn("n_loss_chars", n_loss_chars)
