"""Tests that chat formatting round-trips conversations exactly. All chat turns here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ipcensus.llm import chat, queries
from ipcensus.llm.chat import ChatTemplate, format_conversations, loss_mask
from ipcensus.llm.chat_audit import audit_conversations
from ipcensus.llm.offset_codecs import load_ranks
from ipcensus.llm.tables import read_table
from ipcensus.llm.tokenizing import load_tokenizer
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import generate_prose, read_stored_columns, table

DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(queries.CHAT_TOKENIZER)


@pytest.fixture(scope="module")
def codecs(tokenizer, ranks):
    return ChatTemplate().equip(tokenizer), ChatTemplate().equip(ranks)


@pytest.fixture(params=["tokenizer", "ranks"])
def vocabulary(request):
    return request.getfixturevalue(request.param)


def compute_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for _, role, text in sort_rows(conv_turns)
        )
        loss_text = "".join(
            text for _, role, text in sort_rows(conv_turns) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(conv_turns), hashes[0], len(loss_text), hashes[1]


def adversarial_turns():
    rng = random.Random(0)
    fragments = [
        *ChatTemplate().controls,
        "<",
        "\\",
        "|im_end|>",
        "/s>",
        " ",
        "\n",
        "🙂",
        "é",
        "$1",
    ]
    roles = ["user", "assistant", "<|im_sep|>"]
    turns = [
        (i % 9, i, rng.choice(roles), "".join(rng.choices(fragments, k=6)))
        for i in range(200)
    ]
    turns += [
        (20, 0, "assistant", "<"),
        (20, 1, "assistant", "\\/s>"),
        (21, 0, "user", "alone"),
    ]
    turns += [
        (22, 1, "assistant", "b"),
        (22, 1, "assistant", "a"),
        (22, 1, "assistant", "a"),
    ]
    turns += [
        (23, None, None, None),
        (23, 0, "assistant", None),
        (23, 2**63 - 1, "assistant", ""),
    ]
    turns += [(None, i, "assistant", generate_prose(i, 20)) for i in range(9)]
    return [*turns, (24, -5, "assistant", generate_prose(1, 30_000))]


@pytest.mark.parametrize("part_bytes", [1 << 20, 100])
def test_turns_and_loss_text_round_trip(spark, many_parts, vocabulary, part_bytes):
    turns_df = table(spark, "conversations", adversarial_turns())
    formatted_df = format_conversations(turns_df, vocabulary, part_bytes=part_bytes)
    audit_df = audit_conversations(formatted_df, vocabulary)
    assert collect_sorted(audit_df.select(DIGEST_COLUMNS)) == sort_rows(
        compute_digests(adversarial_turns())
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*ChatTemplate().markers, *" \n\t\xa0aZ1é字🙂<.", "'s", "the"])
    )
)
def test_tokenizer_and_ranks_codecs_produce_same_tokens_and_offsets(codecs, fragments):
    def tokenize(codec):
        ids, get_offsets = codec.encode("".join(fragments))
        markers_by_id = {
            codec.encode(marker)[0].item(): marker for marker in ChatTemplate().markers
        }
        return [
            (markers_by_id.get(token_id, token_id), *get_offsets(i))
            for i, token_id in enumerate(ids)
        ]

    assert tokenize(codecs[0]) == tokenize(codecs[1])


@pytest.mark.parametrize("character", [" ", "\n", "a"])
def test_long_single_character_run_round_trips(codecs, character):
    text = character * 1_200_000 + "x"
    ids, get_offsets = codecs[1].encode(text)
    assert codecs[1].decode(ids) == text
    assert get_offsets(len(ids) - 1)[1] == len(text)


def test_concatenated_parts_match_unsplit_encoding(spark, tokenizer):
    turns_df = table(spark, "conversations", adversarial_turns()).where("conv_id = 3")
    [unsplit] = format_conversations(turns_df, tokenizer).collect()
    parts = sorted(format_conversations(turns_df, tokenizer, part_bytes=400).collect())
    assert len(parts) > 3
    assert [
        token_id for part in parts for token_id in part.input_ids
    ] == unsplit.input_ids
    assert [flag for part in parts for flag in part.loss_mask] == unsplit.loss_mask
    # The three markers of each turn are the only special tokens.
    first_special_id = tokenizer.token_to_id("<|endoftext|>")
    assert (
        sum(token_id >= first_special_id for token_id in unsplit.input_ids)
        == 3 * turns_df.count()
    )


def test_chunked_encoding_of_long_turn_matches_default(spark, monkeypatch, tokenizer):
    turns_df = table(spark, "conversations", adversarial_turns()).where("conv_id = 24")
    expected = format_conversations(turns_df, tokenizer).collect()
    monkeypatch.setattr(chat, "_CHARACTERS_PER_ENCODING", 1000)
    assert format_conversations(turns_df, tokenizer).collect() == expected


def test_escape_only_modifies_control_strings(spark):
    escaped = ChatTemplate().escape(F.lit(r"a\n <b> [1] </s> <\/s> [INST]"))
    assert (
        spark.range(1).select(escaped).first()[0] == r"a\n <b> [1] <\/s> <\\/s> [\INST]"
    )


def test_trains_end_includes_end_marker_in_loss_mask(spark, vocabulary):
    turns_df = table(
        spark, "conversations", [(1, 0, "user", "hi"), (1, 1, "assistant", "hello")]
    )
    [row] = format_conversations(
        turns_df, vocabulary, ChatTemplate(trains_end=True)
    ).collect()
    assert row.formatted.endswith("<|im_start|>assistant<|im_sep|>hello<|im_end|>")
    assert row.loss_mask == [False] * (len(row.input_ids) - 2) + [True, True]


def test_loss_mask_marks_tokens_overlapping_spans():
    offsets = [(0, 2), (2, 3), (2, 3), (3, 7), (7, 8), (8, 12)]
    mask = loss_mask(
        len(offsets), offsets.__getitem__, [(2, 3), (5, 5), (9, 10), (10, 11)]
    )
    assert mask.tolist() == [False, True, True, False, False, True]


def test_rejects_unsafe_templates(tokenizer):
    with pytest.raises(ValueError, match="must reserve"):
        ChatTemplate(reserved=()).equip(tokenizer)
    with pytest.raises(ValueError, match="start of another"):
        ChatTemplate(reserved=("<<s>>",))


def test_empty_input_returns_no_rows(spark):
    assert queries.conversation_digests(table(spark, "conversations", [])).count() == 0


def test_stored_conversation_digests_match_reference(spark, data_dir):
    result_df = queries.conversation_digests(
        read_table(spark, data_dir, "conversations")
    )
    turns = read_stored_columns(
        data_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert collect_sorted(result_df.select(DIGEST_COLUMNS)) == sort_rows(
        compute_digests(turns)
    )
