"""Tests for chat formatting and lossless round-trip decoding. All conversations are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodgrid.llm.chat import (
    ChatFormat,
    ChatTemplate,
    format_conversations,
    decode_conversations,
)
from moodgrid.llm.tables import CONVERSATIONS_SCHEMA
from tests.llm.texts import generate_text
from tests.rows import values

TEXT_FRAGMENTS = [
    *ChatTemplate().controls,
    "\\",
    "#",
    "<",
    "/turn>",
    " ",
    "\n",
    "ok",
    "\U0001f680",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)
TURNS = st.fixed_dictionaries(
    {"role": st.sampled_from(["user", "assistant", "system"]) | TEXTS, "text": TEXTS}
)


@pytest.fixture(scope="module")
def chat():
    return ChatFormat.load()


@settings(deadline=None)
@given(TEXTS)
def test_escape_is_reversible_and_leaves_no_control_strings(text):
    template = ChatTemplate()
    escaped = template.escape(text)
    assert not any(control in escaped for control in template.controls)
    assert template.unescape(escaped) == text


@settings(deadline=None)
@given(turns=st.lists(TURNS, min_size=1, max_size=5))
def test_turns_and_loss_text_round_trip(chat, turns):
    decoded = chat.read(**chat.assemble(turns))
    assert decoded["turns"] == turns
    assert decoded["loss_text"] == "".join(
        turn["text"] for turn in turns if turn["role"] == "assistant"
    )
    assert decoded["formatted"].count("</turn>") == len(turns)


@pytest.mark.parametrize("learns_to_stop", [False, True])
def test_inserts_reserved_token_ids_between_segments(chat, learns_to_stop):
    chat = ChatFormat(chat.ranks, ChatTemplate(train_on_end_of_turn=learns_to_stop))
    encoded = chat.assemble(
        [
            {"role": "user", "text": "Hello"},
            {"role": "assistant", "text": "Hello world"},
        ]
    )
    user, assistant, end = (
        chat.reserved_ids[control]
        for control in ("### User:", "### Assistant:", "</turn>")
    )
    hello = chat.ranks[b"Hello"]
    world = chat.ranks[b" world"]
    assert list(encoded["input_ids"]) == [
        user,
        hello,
        end,
        assistant,
        hello,
        world,
        end,
    ]
    assert list(encoded["loss_mask"]) == [False] * 4 + [True, True, learns_to_stop]


def test_encodes_long_character_runs_without_truncation(chat):
    turns = [{"role": "assistant", "text": " " * 1_200_000 + "a" * 300_000}]
    assert chat.read(**chat.assemble(turns))["turns"] == turns


def test_rejects_template_with_backslash_in_control_string():
    with pytest.raises(ValueError, match="backslash"):
        ChatTemplate(end_of_turn=r"\end")


def test_handles_nulls_ties_duplicates_and_extra_columns(make, chat):
    rows = [
        (None, None, "user", "z"),
        (None, 1, "user", "b"),
        (None, 1, "user", "b"),
        (None, 1, None, None),
    ]
    turns = make.table(CONVERSATIONS_SCHEMA, *rows).selectExpr(
        "*", "'x' AS part", "1 AS size", "2 AS entry", "3 AS input_ids"
    )
    decoded = decode_conversations(format_conversations(turns, chat), chat)
    formatted = (
        "<role></role></turn>### User:b</turn>### User:b</turn>### User:z</turn>"
    )
    assert values(decoded, "conv_id", "part", "is_whole", "formatted") == [
        (None, 0, True, formatted)
    ]


def test_splits_long_conversation_at_turn_boundaries(make, chat):
    texts = [generate_text(turn, 20) for turn in range(200)]
    turns = make.table(
        CONVERSATIONS_SCHEMA,
        (2, 0, "user", "short"),
        *((1, n, "assistant", t) for n, t in enumerate(texts)),
    )
    parts = sorted(
        decode_conversations(format_conversations(turns, chat, part_bytes=2_000), chat)
        .filter("conv_id = 1")
        .collect()
    )
    assert len(parts) > 10 and not any(
        part.is_whole or len(part.loss_text) > 2_200 for part in parts
    )
    assert [turn.text for part in parts for turn in part.turns] == texts


def test_handles_empty_input(make, chat):
    assert format_conversations(make.table(CONVERSATIONS_SCHEMA), chat).collect() == []
