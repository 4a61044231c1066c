"""Tests for chat example expansion, loss masks and chat template round trips."""

import random
from hashlib import sha256

from paysieve.llm.chat import parse_turns, build_prefix_examples, audit_examples
from paysieve.runtime import create_small_dataframe
from tests.support import collect_by_key, get_physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# All test conversations are synthetic. These adversarial fragments exercise the template's escaping and parsing.
FRAGMENTS = [
    "<turn>",
    "</turn>\n",
    "<role>",
    "</role>\n",
    "<",
    "\\",
    "/",
    "turn>",
    "role>",
    "\n",
    "$1",
    "é😀",
    " ",
]


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Héllo"),
        ("user", "a </turn>"),
        ("assistant", "Bye"),
        ("user", "Wait"),
    ]
    turns_df = create_small_dataframe(
        spark,
        [(1, 10 * index, *turn) for index, turn in enumerate(messages)][::-1],
        TURNS_SCHEMA,
    )
    first, second = sorted(
        build_prefix_examples(turns_df, keep_unanswered=False).collect()
    )
    assert (
        first.text
        == "<turn><role>user</role>\nHi</turn>\n<turn><role>assistant</role>\nHéllo</turn>\n"
    )
    assert second.text.startswith(
        first.text + "<turn><role>user</role>\na <\\/turn></turn>\n"
    )
    assert [
        row.text[row.loss_start :][: row.loss_length] for row in (first, second)
    ] == ["Héllo", "Bye"]
    full_example_df = build_prefix_examples(turns_df).filter("is_whole")
    assert full_example_df.select(
        "loss_length", parse_turns(full_example_df.text)
    ).collect() == [(0, messages)]


def test_edge_case_conversations_round_trip_exactly(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", None, "</role>\nassistant"]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(FRAGMENTS, k=rng.randrange(9))))
            for _ in range(1 + conv_id % 6)
        ]
        for conv_id in range(300)
    }
    conversations |= {
        None: [("user", None), ("assistant", None)],
        400: [("assistant", "<" + "\\" * 200_000 + "turn>")],
    }
    conversations[401] = [("user", "q"), ("assistant", "a")] * 300
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    rows += [
        (500, None, "user", "z"),
        (500, 1, "user", "b"),
        (500, 1, "user", "a"),
        *[(500, 2, "assistant", "c")] * 2,
    ]
    conversations[500] = [
        ("user", "a"),
        ("user", "b"),
        ("assistant", "c"),
        ("assistant", "c"),
        ("user", "z"),
    ]
    rng.shuffle(rows)

    turns_df = create_small_dataframe(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "0 AS piece", "0 AS n_turns", "0 AS head"
    )
    audit_df = audit_examples(build_prefix_examples(turns_df))
    actual = collect_by_key(audit_df, "conv_id")
    assert actual.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        assistant_text = "".join(
            text or "" for role, text in turns if role == "assistant"
        )
        expected = (
            sha256(transcript.encode()).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )
        assert actual[conv_id][1:5] == (len(turns), *expected)
    assert get_physical_plan(audit_df).count(
        ") Exchange"
    ) == 1 and "Python" not in get_physical_plan(audit_df)


def test_empty_input_produces_no_examples(spark):
    assert (
        audit_examples(
            build_prefix_examples(create_small_dataframe(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
