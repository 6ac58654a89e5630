"""Test the executor-side kernels against pure Python reference implementations."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyspark.llm.kernels import similarity
from tallyspark.llm.kernels.batches import iter_groups, iter_text_chunks
from tallyspark.llm.kernels.context_mixing import (
    MAX_BLOCK_IDS,
    decode_blocks,
    encode_blocks,
)
from tallyspark.llm.kernels.fm_index import FMIndex
from tallyspark.llm.kernels.qgram_search import PassageIndex
from tallyspark.llm.kernels.token_format import TokenWriter, read_documents
from tallyspark.llm.kernels.tokenization import Encoder
from tallyspark.llm.kernels.wavelet_tree import WaveletTree
from tallyspark.llm.kernels.words import Words
from tests.llm.made_up import generate_text, split_words

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)

edge_case_texts = st.lists(
    st.none() | st.text(" \t\n\v\r\x00\x1c\x85\xa0　ab'sé×Ж語😀.,!1", max_size=40)
)


def flatten_with_offsets(sequences):
    values = np.array(
        [value for sequence in sequences for value in sequence], dtype=np.int64
    )
    return values, np.cumsum([0, *map(len, sequences)])


@hypothesis_settings
@given(edge_case_texts)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = Words(pa.array(["sliced away", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.as_strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_chunking_and_grouping_preserve_all_rows():
    texts = ["ab", None, "x" * 9, "", "c", "de"]
    batch = pa.record_batch({"key": [1, 1, 2, 2, 2, 3], "text": texts})
    assert [len(chunk) for chunk in iter_text_chunks([batch], 4)] == [2, 1, 3]
    groups = iter_groups([batch[:1], batch[1:3], batch[3:4], batch[4:]], "key")
    assert [group["key"].to_pylist() for group in groups] == [[1, 1], [2, 2, 2], [3]]


def test_wavelet_tree_answers_rank_queries_in_near_entropy_space():
    skewed = np.random.default_rng(1).zipf(1.4, 20_000) % 5_000
    sequence = np.unique(skewed, return_inverse=True)[1]
    tree = WaveletTree(sequence)
    symbols = sequence[:300]
    positions = np.random.default_rng(2).integers(0, 20_001, (2, 300))
    expected = [
        [(sequence[:pos] == symbol).sum() for symbol, pos in zip(symbols, row)]
        for row in positions
    ]
    assert tree.rank(symbols, positions).tolist() == expected
    probs = np.bincount(sequence) / len(sequence)
    assert (
        tree.bits.words.nbytes * 8 / len(sequence) < -(probs * np.log2(probs)).sum() + 2
    )


sequences_with_owners = st.lists(
    st.tuples(st.text("abc", min_size=1), st.integers(0, 4)), min_size=1
)


@hypothesis_settings
@given(sequences_with_owners, sequences_with_owners)
def test_matching_statistics_count_only_earlier_owners(indexed, queries):
    def to_arrays(sequences):
        values, offsets = flatten_with_offsets(
            [["abc".index(char) for char in text] for text, _ in sequences]
        )
        return values, offsets, np.array([owner for _, owner in sequences])

    def longest_match_length(suffix, query_owner):
        earlier_texts = ["", *(text for text, owner in indexed if owner < query_owner)]
        return max(
            n
            for n in range(len(suffix) + 1)
            if any(suffix[:n] in text for text in earlier_texts)
        )

    indexed = [*indexed, ("abc", 2)]
    expected = [
        longest_match_length(text[i:], owner)
        for text, owner in queries
        for i in range(len(text))
    ]
    assert (
        FMIndex(*to_arrays(indexed)).matching_statistics(*to_arrays(queries)).tolist()
        == expected
    )


def fewest_edits(passage, text):
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != passage_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@hypothesis_settings
@given(
    st.lists(st.text("abé", min_size=3, max_size=16), min_size=1, max_size=4),
    st.lists(st.text("abé", max_size=60), min_size=1, max_size=4),
)
@example(["bbabab", "bbaa"], [""])
def test_qgram_search_matches_brute_force_alignment(passages, texts):
    texts = [
        *texts,
        passages[0][1:],
        texts[0] + passages[-1][:4] + "b" + passages[-1][4:],
    ]
    index = PassageIndex(passages, q=3, edit_rate=0.25)
    expected = [
        (text_idx, passage_idx, fewest_edits(passage, text))
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if fewest_edits(passage, text) <= min(len(passage) // 4, len(passage) // 3 - 1)
    ]
    assert list(zip(*(column.tolist() for column in index.search(texts)))) == expected


@hypothesis_settings
@given(
    st.lists(st.text("abé", min_size=3, max_size=26), min_size=1, max_size=3),
    st.lists(st.text("abé", max_size=30), min_size=1, max_size=2),
)
@example(["abébbaéaébabbééabaaébéébab"], ["bbaéaéaabbééabébééb"])
def test_sliding_window_search_matches_brute_force_excerpt_alignment(items, texts):
    texts = [*texts, items[0][3:], texts[0] + items[-1][:7] + "bb" + items[-1][8:]]
    expected = []
    for text_idx, text in enumerate(texts):
        for item_idx, item in enumerate(items):
            matches = [
                (n != min(len(item), 14), edits, start)
                for n in range(min(len(item), 10), len(item) + 1)
                for start in range(len(item) - n + 1)
                if (edits := fewest_edits(item[start : start + n], text))
                <= min(n // 5, n // 3 - 1)
            ]
            if matches:
                is_partial, edits, _ = min(matches)
                expected.append(
                    (
                        text_idx,
                        item_idx,
                        edits,
                        is_partial,
                        len({start for *_, start in matches}),
                    )
                )
    index = PassageIndex(items, q=3, edit_rate=0.2, excerpt_chars=10, passage_chars=14)
    assert (
        list(zip(*(column.tolist() for column in index.counted_search(texts))))
        == expected
    )


def test_finds_passage_across_chunk_boundaries_with_many_qgram_hits():
    passage = generate_text("passage", 30)[:100]
    index = PassageIndex([passage, "x" * 60 + passage[:40]], q=8, edit_rate=0.1)
    for prefix_len in range(130_820, 130_960, 35):
        text_idx, passage_idx, edits = index.search(
            ["x" * prefix_len + passage[:50] + "#" + passage[50:]]
        )
        assert (text_idx.tolist(), passage_idx.tolist(), edits.tolist()) == (
            [0, 0],
            [0, 1],
            [1, 0],
        )


def test_posterior_matches_beta_tail_probability():
    similarities = (np.arange(200_000) + 0.5) / 200_000
    for n_matches, n_compared in [(0, 1), (10, 16), (16, 16), (90, 128)]:
        density = similarities**n_matches * (1 - similarities) ** (
            n_compared - n_matches
        )
        tail = density[similarities >= 0.8].sum() / density.sum()
        assert similarity.probability_above_threshold(
            0.8, n_matches, n_compared
        ) == pytest.approx(tail, 1e-4)


@pytest.mark.parametrize("shared, survivors", [(160, 300), (50, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    unions = np.random.default_rng(3).integers(0, 2**63, (300, 200)).astype(np.uint64)
    set_size = (200 + shared) // 2
    sets = np.stack([unions[:, :set_size], unions[:, -set_size:]], axis=1)
    signatures = similarity.minhash_signatures(
        sets.ravel(), np.arange(601) * set_size, 128
    )
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        shared / 200, abs=0.01
    )
    schedule = similarity.pruning_schedule(0.8, 1e-7, 128, 16)
    left_indices, _ = similarity.prune_candidate_pairs(
        signatures, *np.arange(600).reshape(-1, 2).T, schedule
    )
    assert len(left_indices) == survivors


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 300_000), min_size=1), min_size=1
    )
)
def test_blocks_round_trip_independently(blocks):
    encoded = encode_blocks([np.array(block, dtype=np.uint32) for block in blocks])
    assert [ids.tolist() for ids in decode_blocks(encoded)] == blocks
    assert encode_blocks([np.array(blocks[-1], dtype=np.uint32)]) == encoded[-1:]
    assert decode_blocks(encoded[-1:])[0].tolist() == blocks[-1]


def test_each_context_order_contributes_to_compression():
    rng = np.random.default_rng(4)
    # Needs an order-2 context: each id has many successors, but each pair of ids has only one.
    strides = [i * step % 17 for step in range(1, 17) for i in range(17)]
    cases = [
        (np.zeros(MAX_BLOCK_IDS), 0.02),
        (rng.geometric(0.5, MAX_BLOCK_IDS), 2.1),
        (np.resize(rng.permutation(500), MAX_BLOCK_IDS), 0.5),
        (np.resize(strides, MAX_BLOCK_IDS), 0.5),
        (rng.integers(0, 50_000, MAX_BLOCK_IDS), 17.5),
    ]
    blocks = [ids.astype(np.uint32) for ids, _ in cases]
    encoded = encode_blocks(blocks)
    assert all(map(np.array_equal, decode_blocks(encoded), blocks))
    for block, (_, max_bits_per_id) in zip(encoded, cases):
        assert len(block) * 8 / MAX_BLOCK_IDS < max_bits_per_id


def test_corrupted_token_file_never_returns_wrong_ids():
    ids = np.random.default_rng(5).integers(0, 40, 90).astype(np.uint32)
    stream = pa.BufferOutputStream()
    writer = TokenWriter(stream, block_ids=16, lanes=2)
    writer.add(pa.array([7, None, 9]), ids, np.array([1, 70, 19]))
    writer.finish()
    data = stream.getvalue().to_pybytes()

    def read_checksums(content):
        batches = read_documents(pa.BufferReader(content), lanes=2)
        return [
            (row["doc_id"], zlib.crc32(row["ids"]))
            for b in batches
            for row in b.to_pylist()
        ]

    expected = list(zip([7, None, 9], map(zlib.crc32, np.split(ids, [1, 71]))))
    assert read_checksums(data) == expected
    # Inject corruption. Decoding may not need an encoded block's trailing bytes, so changing
    # them can be harmless.
    for i in range(0, len(data), 2):
        try:
            assert (
                read_checksums(data[:i] + bytes([data[i] ^ 0x41]) + data[i + 1 :])
                == expected
            )
        except ValueError:
            pass
    with pytest.raises(ValueError, match="cut off"):
        read_checksums(data[:-1])


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / request.param).read_text(
        "utf-8"
    )
    return Encoder(tokenizer_json, slots=64), Tokenizer.from_str(tokenizer_json)


@hypothesis_settings
@given(edge_case_texts)
def test_cached_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    texts = [*texts, "it's a <|endoftext|> b<|endoftext|>  c\n\n d "]
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, counts.cumsum()[:-1])] == expected
