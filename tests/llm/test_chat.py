"""Tests for chat formatting against a pairwise comparison of conversations. All turns are synthetic."""

import random
from collections import defaultdict

import pytest

from popatlas.llm.chat import ChatTemplate, format_chats
from popatlas.llm.queries import chat_texts
from popatlas.runtime import create_local_table
from tests.compare import rows, table
from tests.llm.samples import prose, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def assert_maximal_conversations_rendered(
    actual: list[dict], turns: list[tuple]
) -> None:
    conversations = defaultdict(list)
    normalised_turns = {
        (conv_id, turn, "unknown" if role is None else role, text or "")
        for conv_id, turn, role, text in turns
    }
    for conv_id, _, role, text in sorted(
        row for row in normalised_turns if None not in row
    ):
        conversations[conv_id].append((role, text))
    expected = {
        conv_id: (
            "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
            ),
            [f"{text}<|im_end|>\n" for role, text in messages if role == "assistant"],
            len(messages),
            list(conversations.values()).count(messages),
        )
        for conv_id, messages in conversations.items()
        if not any(
            other[: len(messages)] == messages
            and (other != messages or other_id < conv_id)
            for other_id, other in conversations.items()
        )
    }
    rendered = {}
    for row in sorted(actual, key=lambda row: row["part"]):
        text, responses, *_ = rendered.get(row["conv_id"], ("", []))
        responses += [
            row["text"][span["start"] : span["stop"]] for span in row["loss_spans"]
        ]
        rendered[row["conv_id"]] = (
            text + row["text"],
            responses,
            row["n_turns"],
            row["n_copies"],
        )
    assert rendered == expected


@pytest.mark.scenario
def test_chat_texts_match_reference(spark, given):
    turns = [tuple(row.values()) for row in table(given, "conversations")]
    assert_maximal_conversations_rendered(rows(chat_texts(spark, given)), turns)


@pytest.mark.scenario
@pytest.mark.parametrize("part_turns", [1024, 3])
def test_deduplicates_snapshots_regardless_of_turn_numbering_and_part_size(
    spark, part_turns
):
    rng, turns = random.Random(0), []
    for conv_id in range(150):
        turn_numbers = sorted(rng.sample(range(-5, 15), rng.randint(1, 7)))
        turns += [
            (conv_id, turn, ("user", "assistant")[n % 2], rng.choice("😀é"))
            for n, turn in enumerate(turn_numbers)
        ]
    actual = rows(
        format_chats(
            create_local_table(spark, turns, TURNS_SCHEMA), part_turns=part_turns
        )
    )
    assert_maximal_conversations_rendered(actual, turns)
    assert len({row["conv_id"] for row in actual}) < 75


@pytest.mark.scenario
def test_handles_edge_case_rows(spark):
    turns = [
        (1, 0, None, None),
        (1, 0, None, None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
    ]
    turns += [
        (None, 0, "user", "lost"),
        (2, None, "user", "lost"),
        (3, 0, "assistant", prose(1, 200_000)),
    ]
    turns += [(4, 0, "user", "ab"), (5, 0, "usera", "b"), (6, 0, "unknown", "")]
    df = with_conflicting_columns(
        create_local_table(spark, turns, TURNS_SCHEMA), "conv", "part", "messages"
    )
    assert_maximal_conversations_rendered(rows(format_chats(df)), turns)


@pytest.mark.scenario
def test_handles_custom_template_and_empty_table(spark):
    df = create_local_table(
        spark, [(1, 0, "user", "Hi"), (1, 1, "bot", "It's me")], TURNS_SCHEMA
    )
    (row,) = rows(
        format_chats(df, template=ChatTemplate("'", "': ", "\n"), trained_role="bot")
    )
    assert (row["text"], row["loss_spans"]) == (
        "'user': Hi\n'bot': It's me\n",
        [{"start": 18, "stop": 26}],
    )
    assert rows(format_chats(df.limit(0))) == []
