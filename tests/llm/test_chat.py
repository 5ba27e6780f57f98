"""All chat turns here, including the adversarial ones, are synthetic test data."""

import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm.chat_layouts import (
    LAYOUTS,
    FieldTurnSpec,
    split_by_turn_count,
    normalise_turns,
    collect_conversation_parts,
    collect_conversations,
)
from plumbline.llm.chat_template import (
    TURN_START,
    format_turns,
    parse_turns,
    audit_round_trip,
    unescape,
)
from plumbline.runtime import create_small_dataframe
from tests.llm.corpora import assert_columns_preserved, add_conflicting_columns
from tests.support import collect_dicts, only, physical_plan, collect_sorted_tuples

ADVERSARIAL_TOKENS = st.lists(
    st.sampled_from(
        [
            "<|im_end|>",
            "<|im_start|>",
            "<",
            "|",
            "\\",
            "n",
            "\n",
            "\r",
            "\U0001f3e0",
            "\0",
        ]
    )
)
TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"
TURN_ROW_SCHEMA = "conv_id long, turn long, role string, text string"


def read(spark, *records, layouts=LAYOUTS) -> list[dict]:
    rows = [
        (record if record is None or isinstance(record, str) else json.dumps(record),)
        for record in records
    ]
    return collect_dicts(
        normalise_turns(create_small_dataframe(spark, rows, "record string"), layouts)
    )


def test_all_layouts_normalise_to_same_turns(spark):
    user_parts = [{"text": "Add"}, {"image": "none"}, {"text": "1 1"}]
    records = [
        {
            "messages": [
                {"role": "user", "content": user_parts},
                {"role": "assistant", "content": "2"},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Add\n\n1 1"},
                {"from": "gpt", "value": "2"},
            ]
        },
        {
            "contents": [
                {"role": "user", "parts": user_parts},
                {"role": "model", "parts": [{"text": "2"}]},
            ]
        },
        {"instruction": "Add", "input": "1 1", "output": 2, "system": ""},
        {"prompt": "Add\n\n1 1", "completion": "2", "meta": {"votes": [1]}},
        {"prompt": "Add\n\n1 1", "response": "2", "system": None},
        {"question": "Add", "context": "1 1", "answer": "2"},
    ]
    actual = read(spark, *records)
    assert [row["layout"] for row in actual] == list(LAYOUTS)
    expected_turns = [
        {"role": "user", "text": "Add\n\n1 1"},
        {"role": "assistant", "text": "2"},
    ]
    assert [row["turns"] for row in actual] == [expected_turns] * len(records)


def test_fingerprint_depends_only_on_field_paths(spark):
    records = [
        {"a": [{"b": 1}], "c": 2},
        {"c": None, "a": [{"b": "x"}, {}]},
        {"a": {"b": 1}, "c": 2},
    ]
    baseline, same_paths, different_paths = read(spark, *records)
    assert (
        baseline["fingerprint"]
        == same_paths["fingerprint"]
        != different_paths["fingerprint"]
    )


def test_keeps_unknown_and_malformed_records_and_supports_custom_layouts(spark):
    unknown_record = {"task": {"ask": "half a pair \ud800"}}
    actual = read(spark, unknown_record, None, "", '{"prompt": ', "[" * 100_000)
    assert [(bool(row["fingerprint"]), row["turns"]) for row in actual] == [
        (True, None),
        *[(False, None)] * 4,
    ]
    (mapped_row,) = read(
        spark, unknown_record, layouts={"tasks": [FieldTurnSpec("user", ("task.ask",))]}
    )
    assert mapped_row["turns"] == [{"role": "user", "text": "half a pair ?"}]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.just("assistant") | ADVERSARIAL_TOKENS.map("".join),
            ADVERSARIAL_TOKENS.map("".join),
        ),
        min_size=40,
    )
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(spark, turns):
    row = only(format_turns(create_small_dataframe(spark, [(turns,)], TURNS_SCHEMA)))
    assert parse_turns(row["formatted"]) == turns and row["formatted"].count(
        "<|"
    ) == 2 * len(turns)
    loss_texts = [
        unescape(row["formatted"][span["start"] : span["end"]])
        for span in row["loss_spans"]
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant"]

    def reference_escape(text: str) -> str:
        return "".join(
            "\\" * (char == "\\" or prev_char + char == "<|") + char
            for prev_char, char in zip(f" {text}", text)
        )

    escaped_roles = [reference_escape(role).replace("\n", "\\n") for role, _ in turns]
    expected_turns = [
        f"<|im_start|>{role}\n{reference_escape(text)}<|im_end|>\n"
        for role, (_, text) in zip(escaped_roles, turns)
    ]
    assert row["formatted"] == "".join(expected_turns)


def test_handles_null_and_empty_turns_and_conflicting_columns(spark):
    formatted_df = format_turns(
        add_conflicting_columns(
            create_small_dataframe(
                spark, [(None,), ([],), ([(None, None)],)], TURNS_SCHEMA
            )
        )
    )
    assert_columns_preserved(formatted_df)
    actual = [
        (row["formatted"], row["loss_spans"]) for row in collect_dicts(formatted_df)
    ]
    assert actual == [(None, None), ("", []), (f"{TURN_START}\n<|im_end|>\n", [])]
    assert_columns_preserved(
        normalise_turns(
            add_conflicting_columns(
                create_small_dataframe(spark, [("{}",)], "record string")
            )
        )
    )


def test_long_conversation_is_formatted_in_parts_and_round_trips_in_order(spark):
    ordered_turns = [
        (turn, ("user", "assistant")[turn % 2], f"é{turn}") for turn in range(-3, 20)
    ]
    ordered_turns += [
        (20, None, "tie"),
        *[(20, "assistant", "x" * 100_000)] * 2,
        (None, "user", None),
    ]
    turns_df = create_small_dataframe(
        spark,
        [(conv_id, *row) for conv_id in (None, 1) for row in reversed(ordered_turns)],
        TURN_ROW_SCHEMA,
    )
    parts_df = collect_conversation_parts(
        add_conflicting_columns(turns_df), turns_per_part=4
    )
    assert max(len(row["turns"]) for row in collect_dicts(parts_df)) == 4

    turns_text = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    loss_text = "".join(text for _, role, text in ordered_turns if role == "assistant")
    turns_sha256, loss_sha256 = (
        hashlib.sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    expected = (
        len(ordered_turns),
        turns_sha256,
        len(loss_text),
        loss_sha256,
        len(turns_text) + 22 * len(ordered_turns),
    )
    assert collect_sorted_tuples(audit_round_trip(format_turns(parts_df))) == [
        (None, *expected),
        (1, *expected),
    ]


def test_short_conversations_shuffle_once_and_long_ones_split_without_turn_numbers(
    spark,
):
    rows = [
        *((None, None, "user", "again") for _ in range(9)),
        (1, None, "user", "last"),
        (1, 900, None, None),
    ]
    short_df, long_df = split_by_turn_count(
        add_conflicting_columns(create_small_dataframe(spark, rows, TURN_ROW_SCHEMA)),
        most_turns=4,
    )
    assert sorted(
        len(row["turns"])
        for row in collect_dicts(collect_conversation_parts(long_df, turns_per_part=4))
    ) == [1, 4, 4]
    digests_df = audit_round_trip(format_turns(collect_conversations(short_df)))
    assert physical_plan(digests_df).count("Exchange hashpartitioning") == 1
    assert (
        only(digests_df)["turns_sha256"]
        == hashlib.sha256(b"\n\nuser\nlast\n").hexdigest()
    )


def test_empty_input_yields_no_conversations(spark):
    assert (
        audit_round_trip(
            format_turns(
                collect_conversation_parts(
                    create_small_dataframe(spark, [], TURN_ROW_SCHEMA)
                )
            )
        ).count()
        == 0
        and read(spark) == []
    )
