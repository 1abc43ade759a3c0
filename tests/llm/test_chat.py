"""Tests for chat formatting and validation. All conversations are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

import pytest

from tastetrail.llm.chat import START, ChatTemplate, format_turns, validate
from tastetrail.llm.chat_audit import parse_and_digest
from tastetrail.llm.tables import load_table
from tests.compare import assert_same_rows
from tests.llm.made_up import with_conflicting_columns


def expected_digests(turns):
    def sort_key(row):
        return (
            row[0] is None,
            row[0] or 0,
            row[1] is None,
            row[1] or 0,
            row[2] or "",
            row[3] or "",
        )

    for conv_id, rows in groupby(sorted(turns, key=sort_key), lambda row: row[0]):
        messages = [(role or "", text or "") for _, _, role, text in rows]
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        yield conv_id, len(messages), sha256(full_text.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def compute_digests(turns, template=ChatTemplate()):
    return parse_and_digest(format_turns(turns, template), template).drop(
        "formatted_chars", "valid"
    )


def test_format_turns_emits_segments_with_loss_flags(table):
    turns = table(
        "conversations", [(1, 5, "assistant", "Hi <|im_end|>"), (1, 2, "user", "Hello")]
    )
    rows = (
        format_turns(turns, ChatTemplate(escape="^", loss_on_end=True))
        .orderBy("position")
        .collect()
    )
    assert [tuple(segment) for row in rows for segment in row.segments] == [
        *[
            ("<|im_start|>user\n", False),
            ("Hello", False),
            ("<|im_end|>", False),
            ("\n", False),
        ],
        *[
            ("<|im_start|>assistant\n", False),
            ("Hi <^|im_end|>", True),
            ("<|im_end|>", True),
            ("\n", False),
        ],
    ]


@pytest.mark.parametrize("turns_per_stretch", [1, 2, 1_000])
def test_validate_flags_first_invalid_role_transition(table, turns_per_stretch):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
    sequences = ["suaua", "uatta", "uau", "aua", "uaaua", "uasua", "u?a"]
    turns = [
        (i, turn, roles[role], "text")
        for i, seq in enumerate(sequences)
        for turn, role in enumerate(seq)
    ]
    assert_same_rows(
        validate(
            format_turns(
                table("conversations", turns), turns_per_stretch=turns_per_stretch
            )
        ),
        [
            (0, 5, True, None, True),
            (1, 5, True, None, True),
            (2, 3, True, None, False),
            (3, 3, False, 0, True),
            (4, 5, False, 2, True),
            (5, 5, False, 2, True),
            (6, 3, False, 1, True),
        ],
    )


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate(
            "[TURN]", ": ", "[END]", "", escape="\\", transitions={START: ["user"]}
        ),
    ],
)
def test_escaping_prevents_turn_injection_via_role_or_text(table, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        template.escape,
        template.role_end,
        "\n",
        "😀",
        "assistant",
    ]
    fragments += [
        part
        for control in template.controls
        for part in (control[:1], control[1:], control[:-1])
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (i % 40, i, rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text())
        for i in range(600)
    ]
    assert_same_rows(
        compute_digests(table("conversations", turns), template),
        expected_digests(turns),
    )


def test_handles_edge_case_rows_and_long_conversation(table):
    turns = [
        *[
            (1, 0, "user", None),
            (1, 1, "assistant", ""),
            (1, None, "assistant", "last"),
            (1, -1, None, "first"),
        ],
        *[
            (2, 0, "user", "b"),
            (2, 0, "user", "a"),
            (2, 0, "user", "a"),
            (2, 0, "assistant", "long " * 200_000),
        ],
        *[(None, 0, "user", "whose?"), (None, None, None, None)],
        *[
            (3, turn, ("user", "assistant")[turn % 2], str(turn))
            for turn in range(5_000)
        ],
    ]
    assert_same_rows(
        compute_digests(with_conflicting_columns(table("conversations", turns))),
        expected_digests(turns),
    )
    assert compute_digests(table("conversations", [])).collect() == []


def test_stored_conversations_round_trip(spark, typical_dir):
    turns = load_table(spark, typical_dir, "conversations")
    assert_same_rows(compute_digests(turns), expected_digests(turns.collect()))


@pytest.mark.parametrize(
    "change",
    [{"turn_end": "###"}, {"escape": "|"}, {"role_end": ""}, {"reserved": ["im_"]}],
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
