"""Tests that sequence packing preserves every document token and needs little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ipcensus.llm import queries
from ipcensus.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from ipcensus.llm.plain_words import PlainWords
from ipcensus.llm.tokenizing import TextEncoder, load_tokenizer
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    make_documents,
    edge_case_texts,
    generate_prose,
    read_stored_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoder(request):
    encoder = TextEncoder(load_tokenizer(request.param))
    assert encoder.by_word == (request.param == queries.PACKING_TOKENIZER)
    return encoder


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


EDGE_CASE_FRAGMENTS = [*" \n\x1c\xa0\u0301ΣİaÉЖ1`!.,$", "'s", "<|endoftext|>"]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=4,
    )
)
def test_cached_word_encoding_matches_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    for text, text_ids in zip(texts, np.split(ids, offsets[1:])):
        assert [*text_ids, 2] == encode_with_eos(encoder.tokenizer, text)


def test_plain_word_bpe_merges_match_tokenizer(tokenizer):
    plain_encoder = PlainWords.of(tokenizer)
    rng = random.Random(0)
    assert (
        set("aZéÑßЖ") <= set(plain_encoder.letters) and "İ" not in plain_encoder.letters
    )
    subwords = sorted({token.removesuffix("</w>") for token in tokenizer.get_vocab()})
    subwords = [
        subword for subword in subwords if not subword.strip(plain_encoder.letters)
    ]
    words = [*subwords, *plain_encoder.letters, "a" * 1001, "ab" * 500]
    for fragments in (subwords, plain_encoder.letters, "aabé"):
        words += [
            "".join(rng.choices(fragments, k=rng.randint(2, 8))) for _ in range(10_000)
        ]
    ids, lengths = plain_encoder.encode(words)
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
    ]
    assert [
        word_ids.tolist() for word_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_fast_path_is_disabled_for_unsupported_tokenizers():
    assert PlainWords.of(load_tokenizer("byte_bpe_50k.json")) is None
    ignore_merges_tokenizer = load_tokenizer(queries.PACKING_TOKENIZER)
    ignore_merges_tokenizer.model.ignore_merges = True
    encoder = TextEncoder(ignore_merges_tokenizer)
    text = "Plain words, 12 more."
    assert encoder.by_word and encoder.plain is None
    assert [*encoder.encode(pa.array([text]))[0], 2] == encode_with_eos(
        ignore_merges_tokenizer, text
    )


def test_each_placement_minimizes_sum_of_squares():
    rng, packer, level_counts = random.Random(0), SumOfSquaresPacker(20), Counter()

    def simulate_placement(level, length):
        return level_counts - Counter([level]) + Counter([level + length])

    def sum_of_squares(counts):
        return sum(count**2 for level, count in counts.items() if level < 20)

    for row in range(500):
        length = rng.choice([3, 4, 7, 11, 13, 20])
        candidates = [level for level in {0, *level_counts} if level + length <= 20]
        best_level = min(
            candidates,
            key=lambda level: (
                sum_of_squares(simulate_placement(level, length)),
                -level,
            ),
        )
        assert packer.best_level(length) == best_level
        packer.add(row, length)
        level_counts = simulate_placement(best_level, length)


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, tokenizer):
    rows = edge_case_texts()
    pieces = pack_documents(
        make_documents(spark, rows), tokenizer, 2, capacity=256
    ).collect()
    assert max(get_sequence_lengths(pieces)) == 256
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    ) == Counter(
        (row[0], len(ids), *token)
        for row in rows
        for ids in [encode_with_eos(tokenizer, row[1])]
        for token in enumerate(ids)
    )


def test_packing_is_deterministic_regardless_of_row_order(spark, tokenizer):
    docs_df = make_documents(
        spark, [(i % 50, generate_prose(i, 5 + i % 40)) for i in range(200)]
    ).coalesce(1)
    sorted_dfs = (
        docs_df.sortWithinPartitions("text", ascending=ascending)
        for ascending in (True, False)
    )
    asc_pieces, desc_pieces = (
        collect_sorted(pack_documents(df, tokenizer, 2, capacity=256))
        for df in sorted_dfs
    )
    assert asc_pieces == desc_pieces


def test_min_fill_at_capacity_avoids_splitting_documents(spark, tokenizer):
    docs_df = make_documents(
        spark, [(i, generate_prose(i, 5 + i % 40)) for i in range(400)]
    )
    pieces = pack_documents(docs_df, tokenizer, 2, capacity=256, min_fill=256).collect()
    assert all(piece.length == piece.doc_tokens for piece in pieces)
    assert np.mean(get_sequence_lengths(pieces)) > 0.9 * 256


@pytest.mark.parametrize("text, padded", [("a b c", 4), ("a b", 16)])
def test_pads_sequences_unless_length_is_power_of_two(spark, tokenizer, text, padded):
    pieces_df = pack_documents(
        make_documents(spark, [(1, text)]), tokenizer, 2, capacity=16
    )
    [(_, n_tokens, token_bytes)] = collect_sorted(
        assemble_sequences(pieces_df, 7, capacity=16)
    )
    expected = encode_with_eos(tokenizer, text) + [7] * (padded - n_tokens)
    assert np.frombuffer(token_bytes, "<u4").tolist() == expected


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack_documents(make_documents(spark, []), tokenizer, 2).count() == 0


def test_query_packs_all_tokens_with_minimal_padding(spark, data_dir, tokenizer):
    texts = read_stored_columns(data_dir, "documents", "doc_id", "text")
    ids_by_doc = {
        doc_id: np.array(encode_with_eos(tokenizer, text), "<u4")
        for doc_id, text in texts
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    packed_counts = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : packed_counts[piece.doc_id]]
        )
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        0.99 * 4096
        < np.mean(get_sequence_lengths(pieces))
        <= max(get_sequence_lengths(pieces))
        == 4096
    )
