"""Chat formatting tests using expected outputs and round trips. All turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from foldwise.llm import chat
from foldwise.llm.chat import ChatTemplate, build_prefix_examples, extract_loss_text
from foldwise.llm.tables import TABLES
from foldwise.sources.tables import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cartesian_nodes,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    "</s>",
    "<s>",
    "<|",
    "|>",
    "[INST]",
    "[/INST]",
    "&#",
    "&#60;",
    "&#38;",
    *"<|>&#;\n🙂/s",
]


def create_turns_df(spark, rows):
    return create_literal_df(spark, rows, TABLES["conversations"])


def test_examples_include_prior_turns_and_limit_loss_to_reply(spark):
    messages = [
        ("system", "Be kind"),
        ("user", "Hi 🙂"),
        ("assistant", "Yes</s>"),
        ("user", "So?"),
    ]
    messages += [("assistant", "No"), ("user", "Bye")]
    turns = create_turns_df(
        spark, [(7, turn, *message) for turn, message in enumerate(messages)][::-1]
    )
    examples = build_prefix_examples(
        add_conflicting_columns(turns, "whole", "end", "n_turns")
    )
    first = "<|system|>\nBe kind</s><|user|>\nHi 🙂</s><|assistant|>\nYes&#60;/s></s>"
    second = f"{first}<|user|>\nSo?</s><|assistant|>\nNo</s>"
    rows = collect_sorted_rows(examples)
    assert [row[:4] for row in rows] == [(7, 3, False, first), (7, 5, False, second)]
    assert [text[start:end] for *_, text, start, end in rows] == ["Yes&#60;/s>", "No"]
    assert_no_python_or_cartesian_nodes(examples)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im|>", "]", "<|end|>", ())]
)
def test_random_conversations_round_trip(spark, monkeypatch, template):
    monkeypatch.setattr(chat, "EXAMPLES_PER_TASK", 3)
    rng = random.Random(0)

    def generate_text():
        return "".join(
            rng.choices(
                [*EDGE_CASE_FRAGMENTS, "<|im|>", "<|end|>"], k=rng.randint(0, 8)
            )
        )

    def generate_role():
        return rng.choice(["user", "assistant", "assistant", generate_text()])

    conversations = [
        [(generate_role(), generate_text()) for _ in range(rng.randint(1, 20))]
        for _ in range(40)
    ]
    conversations.append(
        [("assistant", text or "") for text in [*EDGE_CASE_TEXTS, "long " * 100_000]]
    )
    rows = [
        (i, turn, *message)
        for i, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    examples = build_prefix_examples(
        create_turns_df(spark, rows), template, keep_unanswered=True
    ).withColumns(
        {"turns": template.parse(col("text")), "trained": extract_loss_text(template)}
    )
    expected = [
        (
            i,
            n_turns,
            n_turns == len(messages),
            messages[:n_turns],
            text if role == "assistant" else "",
        )
        for i, messages in enumerate(conversations)
        for n_turns, (role, text) in enumerate(messages, 1)
        if role == "assistant" or n_turns == len(messages)
    ]
    assert (
        collect_sorted_rows(
            examples, "conv_id", "n_turns", "is_whole", "turns", "trained"
        )
        == expected
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "assistant", None),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 1, None, "c"), (None, 1, "user", "a"), (3, 0, "user", "unanswered")]
    [example] = build_prefix_examples(create_turns_df(spark, rows)).collect()
    turns = [
        "<||>\nc",
        "<|user|>\na",
        "<|user|>\na",
        "<|user|>\nb",
        "<|assistant|>\n",
        "",
    ]
    assert (example.conv_id, example.text) == (None, "</s>".join(turns))
    assert example.loss_start == example.loss_end
    assert build_prefix_examples(
        create_turns_df(spark, []), keep_unanswered=True
    ).isEmpty()


def test_rejects_delimiters_that_conflict_with_escape_sequences():
    with pytest.raises(ValueError, match="cannot be told from an escape"):
        ChatTemplate(turn_end="###")
