import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.building import make_text, with_clashing_columns
from tillstream.llm.chat import (
    CONTROL_STRINGS,
    format_conversations,
    extract_masked_text,
    parse_turns,
)
from tillstream.llm.jobs import chat_round_trip


def turns(spark, rows):
    """Create a DataFrame of turns. All conversations in this file are synthetic."""
    schema = "conv_id long, turn long, role string, text string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def test_merges_adjacent_turns_and_masks_only_assistant_text(spark, capsys):
    rows = [
        (1, 3, "assistant", "Or 😀."),
        (1, 0, "user", "Hi"),
        (1, 2, "assistant", "Yes</s>"),
        (1, 1, "user", "Ready?"),
    ]
    formatted_df = format_conversations(turns(spark, rows))
    (row,) = formatted_df.collect()
    assert (
        row.formatted
        == "<|user|>\nHi<sep>Ready?</s>\n<|assistant|>\nYes␛4<sep>Or 😀.</s>\n"
    )
    masked = [row.formatted[start : start + length] for start, length in row.loss_spans]
    assert masked == ["Yes␛4", "Or 😀."]
    formatted_df.explain()
    assert "EvalPython" not in capsys.readouterr().out


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        "<",
        "|",
        ">",
        "/s",
        "sep",
        "\n",
        "0",
        "1",
        "\\",
        "😀",
        "<|user|>\n",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    def make_turn() -> tuple[str, str]:
        return (
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )

    conversations = [
        [make_turn() for _ in range(rng.randint(1, 7))] for _ in range(1500)
    ]
    conversations.append([(">\n", "|"), ("assistant", make_text("long", 40_000))])
    rows = [
        (conv_id, turn_index, role, text)
        for conv_id, conv_turns in enumerate(conversations)
        for turn_index, (role, text) in enumerate(conv_turns)
    ]
    formatted = F.col("formatted")
    parsed_df = format_conversations(turns(spark, rows)).select(
        "conv_id",
        parse_turns(formatted),
        extract_masked_text(formatted, F.col("loss_spans")),
    )
    assert sorted(map(tuple, parsed_df.collect())) == [
        (
            conv_id,
            conv_turns,
            "".join(text for role, text in conv_turns if role == "assistant"),
        )
        for conv_id, conv_turns in enumerate(conversations)
    ]


def test_preserves_nulls_ties_and_duplicates_in_deterministic_order(spark):
    rows = [
        (None, None, "user", "unnumbered"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
    ]
    parsed_df = format_conversations(turns(spark, rows)).select(
        parse_turns(F.col("formatted"))
    )
    expected = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "unnumbered"),
    ]
    assert parsed_df.collect() == [(expected,)]


def test_long_conversation_is_split_into_parts_and_reported_as_one_row(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"é{i}") for i in range(2500)]
    parts = format_conversations(turns(spark, rows)).collect()
    assert sorted(row.part for row in parts) == [0, 1, 2]

    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
    responses = "".join(text for *_, text in rows[1::2])
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, responses)
    ]
    char_count = sum(len(row.formatted) for row in parts)
    report_df = chat_round_trip(turns(spark, rows))
    assert_same_rows(
        report_df, [(1, 2500, digests[0], len(responses), digests[1], char_count)]
    )


def test_parts_are_formatted_and_parsed_before_shuffle_by_conversation(spark, capsys):
    chat_round_trip(
        turns(spark, [(1, 0, "user", "Hi"), (1, 5000, "user", "Hello?")])
    ).explain()
    shuffle_pattern = r"Exchange hashpartitioning\(conv_id#\d+L, \d+\)"
    post_shuffle_plan, pre_shuffle_plan = re.split(
        shuffle_pattern, capsys.readouterr().out
    )
    assert "<sep>" in pre_shuffle_plan and "<sep>" not in post_shuffle_plan
    assert "Exchange hashpartitioning" in pre_shuffle_plan


def test_round_trip_reassembles_messages_spanning_multiple_parts(spark):
    rng = random.Random(3)
    fragments = [*CONTROL_STRINGS, "<", ">", "sep", "\n", "3", "😀"]
    rows, expected = [], []
    for conv_id in (None, *range(40)):
        roles = rng.choices(["user", "assistant", "", "<sep>"], k=4)
        conv_turns = [
            (role, "".join(rng.choices(fragments, k=rng.randrange(4))))
            for role in roles
            for _ in range(rng.randint(1, 8))
        ]
        rows += [(conv_id, 400 * i - 2000, *turn) for i, turn in enumerate(conv_turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        responses = "".join(text for role, text in conv_turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, responses)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(responses), digests[1])
        )
    assert_same_rows(
        chat_round_trip(turns(spark, rows)).drop("formatted_chars"), expected
    )


def test_turn_merging_is_independent_of_part_size(spark):
    rng = random.Random(2)
    rows = [
        (conv_id, rng.randrange(40), rng.choice(["user", "assistant", None]), f"é{i}")
        for conv_id in (None, *range(30))
        for i in range(rng.randint(1, 25))
    ]

    def format_and_concatenate(
        turns_per_part: int,
    ) -> dict[int | None, tuple[str, str]]:
        texts = {}
        parts = format_conversations(
            turns(spark, rows), turns_per_part=turns_per_part
        ).collect()
        for conv_id, _, formatted, spans in sorted(parts, key=lambda row: row.part):
            text, masked = texts.get(conv_id, ("", ""))
            masked += "".join(
                formatted[start : start + length] for start, length in spans
            )
            texts[conv_id] = text + formatted, masked
        return texts

    assert format_and_concatenate(3) == format_and_concatenate(1024)


def test_empty_input_returns_no_rows(spark):
    assert chat_round_trip(turns(spark, [])).isEmpty()
