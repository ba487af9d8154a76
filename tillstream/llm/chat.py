"""Chat template formatting for training data, using only built-in Spark expressions.

    <|user|>
    first question<sep>an afterthought</s>
    <|assistant|>
    the answer</s>

Consecutive turns with the same role are merged into one message, separated by ``<sep>``. Control
strings in roles and texts are escaped, which prevents turn injection and lets every turn be
parsed back losslessly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import floor_div
from tillstream.llm.documents import sanitise_text
from tillstream.operators.ordered import previous_value, with_running_aggregates
from tillstream.storage import ScratchSpace, materialize_as_table

_BEFORE_ROLE = "<|"
_AFTER_ROLE = "|>\n"
_BETWEEN_TURNS = "<sep>"
_END = "</s>\n"

# Each string is encoded as the escape character plus its index in this tuple. The tuple covers the
# escape character itself, the template markers, and the special tokens of common tokenizers.
_ESCAPE = "\N{SYMBOL FOR ESCAPE}"
CONTROL_STRINGS = (_ESCAPE, "<|", "|>", "<sep>", "</s>", "<s>", "[INST]", "[/INST]")

TURNS_PER_PART = 1024

_MESSAGES_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_SPANS_SCHEMA = "array<struct<start: bigint, length: bigint>>"


def format_conversations(
    turns: DataFrame,
    trainable_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template, returning ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    ``turns`` has one row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``.
    ``loss_spans`` cover the texts of ``trainable_roles``, excluding markers, in zero-based code
    point offsets. Turn numbers are bucketed into parts of ``turns_per_part``, so a very long
    conversation is never collected into one row. A message may span several parts; concatenating
    the parts gives the same text regardless of part size.

    Null roles and texts are treated as empty, and texts are never truncated. Turns with the same
    number are all kept, ordered by role and text. Turns with a null number go last in part 0. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input gives
    empty output.
    """
    turn_number = F.col("turn").cast("long")
    sort_keys = (
        turn_number.isNull().alias("late"),
        turn_number.alias("number"),
        sanitise_text("role").alias("role"),
    )
    turn = F.struct(*sort_keys, sanitise_text("text").alias("text"))
    part = floor_div(F.coalesce(turn_number, F.lit(0)), turns_per_part).alias("part")
    boundaries = _find_part_boundaries(
        turns.select("conv_id", part, F.struct(*sort_keys).alias("turn"))
    )

    sorted_turns = F.sort_array(F.collect_list(turn)).alias("turns")
    segments = _build_segments(
        F.col("messages"), F.col("resumes"), F.col("breaks_off"), trainable_roles
    )
    return (
        turns.groupBy("conv_id", part)
        .agg(sorted_turns)
        .withColumns(
            {"place": F.struct("conv_id", "part"), "messages": _merged(F.col("turns"))}
        )
        .join(boundaries, "place", "left")
        .select("conv_id", "part", segments.alias("segments"))
        .select(
            "conv_id",
            "part",
            F.array_join("segments.text", "").alias("formatted"),
            _compute_loss_spans(F.col("segments")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_message(message: Column) -> Column:
        role = F.substr(message[0], F.lit(len(_BEFORE_ROLE) + 1))
        return F.transform(
            _split(message[1], _BETWEEN_TURNS),
            lambda text: F.struct(
                unescaped(role).alias("role"), unescaped(text).alias("text")
            ),
        )

    # The lookbehind avoids matching the opening marker's "|" when a role starts with ">".
    role_end_pattern = rf"(?<!^<)\Q{_AFTER_ROLE}\E"
    messages = F.array_remove(_split(formatted, _END), "")
    header_body_pairs = F.transform(
        messages, lambda message: F.split(message, role_end_pattern, 2)
    )
    return F.flatten(F.transform(header_body_pairs, parse_message))


def parse_part(formatted: Column) -> tuple[Column, Column]:
    """Parse a single part into the texts that continue an earlier message and the other turns.

    The part does not contain the role of the continuation texts. They take the role of the last
    turn before it.
    """
    is_continuation = formatted.startswith(_BETWEEN_TURNS)
    continuation = F.when(
        is_continuation, F.substring_index(formatted, _END, 1)
    ).otherwise("")
    texts = F.filter(_split(continuation, _BETWEEN_TURNS), lambda _, i: i > 0)
    return F.transform(texts, unescaped), parse_turns(
        F.substr(formatted, F.length(continuation) + 1)
    )


def extract_masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the text covered by ``loss_spans``."""
    texts = F.transform(
        loss_spans, lambda span: F.substr(formatted, span.start + 1, span.length)
    )
    return unescaped(F.array_join(texts, ""))


def escape_control_strings(text: Column) -> Column:
    for code, control in enumerate(CONTROL_STRINGS):
        text = F.replace(text, F.lit(control), F.lit(f"{_ESCAPE}{code}"))
    return text


def unescaped(text: Column) -> Column:
    for code, control in reversed(list(enumerate(CONTROL_STRINGS))):
        text = F.replace(text, F.lit(f"{_ESCAPE}{code}"), F.lit(control))
    return text


def _find_part_boundaries(turns: DataFrame) -> DataFrame:
    """Find the parts, keyed by ``place``, where a message crosses a part boundary.

    ``resumes`` flags a message continued from the previous part, and ``breaks_off`` one that
    continues in the next. ``turns`` has no text, and only conversations with turns outside part 0
    are checked.
    """

    def make_boundary(part_col: str, continues_previous: bool) -> Column:
        part_key = F.struct("conv_id", F.col(part_col).alias("part"))
        return F.struct(
            part_key.alias("place"), F.lit(continues_previous).alias("resumes")
        )

    with ScratchSpace(turns.sparkSession) as scratch:
        long_conv_ids = (
            turns.filter(F.col("part") != 0)
            .select(F.col("conv_id").alias("long_id"))
            .distinct()
        )
        boundary_roles = (
            turns.join(
                scratch.table(long_conv_ids),
                F.equal_null("conv_id", "long_id"),
                "left_semi",
            )
            .groupBy("conv_id", "part")
            .agg(
                F.min("turn").role.alias("first_role"),
                F.max("turn").role.alias("last_role"),
            )
        )
        previous_part = previous_value(F.struct("part", "last_role"))
        return materialize_as_table(
            with_running_aggregates(
                boundary_roles, ["conv_id"], "part", before=previous_part
            )
            .filter(F.col("before.last_role") == F.col("first_role"))
            .select(
                F.inline(
                    F.array(
                        make_boundary("before.part", False), make_boundary("part", True)
                    )
                )
            )
            .groupBy("place")
            .agg(
                F.max("resumes").alias("resumes"),
                F.max(~F.col("resumes")).alias("breaks_off"),
            )
        )


def _merged(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages with ``role`` and ``texts``."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        extended_message = last_message.withField(
            "texts", F.array_append(last_message.texts, turn.text)
        )
        new_message = F.struct(
            turn.role.alias("role"), F.array(turn.text).alias("texts")
        )
        return F.when(
            last_message.role == turn.role,
            F.array_append(
                F.slice(messages, 1, F.size(messages) - 1), extended_message
            ),
        ).otherwise(F.array_append(messages, new_message))

    return F.aggregate(turns, F.array().cast(_MESSAGES_SCHEMA), append_turn)


def _build_segments(
    messages: Column,
    continues_previous: Column,
    continues_in_next: Column,
    trainable_roles: Sequence[str],
) -> Column:
    """Format a part as ``text`` segments with a ``learned`` flag. Null flags count as false."""

    def make_segment(text: Column, is_trainable: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(is_trainable).alias("learned"))

    def format_message(message: Column, message_idx: Column) -> Column:
        def format_turn(text: Column, turn_idx: Column) -> Column:
            header = F.concat(
                F.lit(_BEFORE_ROLE),
                escape_control_strings(message.role),
                F.lit(_AFTER_ROLE),
            )
            follows_same_role = (turn_idx > 0) | continues_previous & (message_idx == 0)
            marker = F.when(follows_same_role, _BETWEEN_TURNS).otherwise(header)
            is_trainable = message.role.isin(*trainable_roles)
            return F.array(
                make_segment(marker),
                make_segment(escape_control_strings(text), is_trainable),
            )

        end_marker = F.when(
            continues_in_next & (message_idx == F.size(messages) - 1), ""
        ).otherwise(_END)
        return F.array_append(
            F.flatten(F.transform(message.texts, format_turn)), make_segment(end_marker)
        )

    return F.flatten(F.transform(messages, format_message))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        length = F.length(segment.text).cast("long")
        span = F.struct(acc.position.alias("start"), length.alias("length"))
        spans = F.when(segment.learned, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct((acc.position + length).alias("position"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).cast("long").alias("position"),
        F.array().cast(_SPANS_SCHEMA).alias("spans"),
    )
    return F.aggregate(segments, initial, accumulate_spans, lambda acc: acc.spans)


def _split(text: Column, marker: str) -> Column:
    return F.split(text, rf"\Q{marker}\E")
