"""Test the operators' NumPy kernels against their definitions."""

import itertools
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpora import edited, generate_text
from tillwise.llm import (
    arrays,
    byte_network,
    probminhash,
    rans,
    suffixes,
    tiling,
    tree_model,
)
from tillwise.llm.token_files import default_tokenizer
from tillwise.llm.tokenizing import TextEncoder
from tillwise.llm.words import hash_words

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)

small_vocab_word_lists = st.lists(st.sampled_from("abc"), max_size=30)


@hypothesis_settings
@given(st.lists(st.text("aAbéÉ1 ,\n ’。日", max_size=40), min_size=1, max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(["skipped", *texts])[1:])
    words = [re.findall(r"\w+", text.lower()) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, words))
    flat_words = list(itertools.chain(*words))
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


@hypothesis_settings
@given(small_vocab_word_lists, small_vocab_word_lists)
def test_probability_jaccard_matches_brute_force_and_respects_upper_bound(a, b):
    a, b = " ".join(a), " ".join(b)
    bags = probminhash.build_weighted_shingles(pa.array([a, b]), 2)
    expected = brute_force.probability_jaccard(
        *(brute_force.shingles(text, 2) for text in (a, b))
    )
    assert probminhash.compute_probability_jaccard(bags, 0, 1) == pytest.approx(
        expected
    )
    assert probminhash.compute_similarity_upper_bounds(bags)[0, 1] >= expected - 1e-12


@pytest.mark.parametrize(
    "other",
    [
        pytest.param(edited(generate_text(200, 1), 5, 2), id="edited"),
        pytest.param(
            generate_text(200, 1) + f" {generate_text(10, 1)}" * 30,
            id="same shingles, other weights",
        ),
        pytest.param(generate_text(6, 1), id="short"),
        pytest.param(generate_text(99, 3), id="unrelated"),
    ],
)
def test_signature_match_rate_approximates_similarity(other):
    bags = probminhash.build_weighted_shingles(
        pa.array([generate_text(200, 1), other]), 5
    )
    sig_a, sig_b = probminhash.compute_signatures(bags, 8192)
    assert (sig_a == sig_b).mean() == pytest.approx(
        probminhash.compute_probability_jaccard(bags, 0, 1), abs=0.02
    )


def test_signature_is_independent_of_batch():
    single_signature, batched_signature = (
        probminhash.compute_signatures(
            probminhash.build_weighted_shingles(pa.array(texts), 5), 64
        )[-1]
        for texts in (
            [generate_text(50, 1)],
            ["", generate_text(5, 2), generate_text(900, 3), generate_text(50, 1)],
        )
    )
    assert single_signature.tolist() == batched_signature.tolist()


def make_encoded_blocks(lengths, vocabulary=70_000):
    ids = np.random.default_rng(1).zipf(1.3, sum(lengths)) % vocabulary
    codec = rans.RansCodec(rans.scale_counts(np.bincount(ids)))
    return ids, codec, codec.encode(ids, arrays.lengths_to_offsets(lengths))


@pytest.mark.parametrize("vocabulary", [1, 2, 70_000])
def test_blocks_round_trip_in_batch_individually_and_with_reference_decoder(vocabulary):
    lengths = [1, rans.BLOCK_TOKENS, 3, 4, 5, 777] + [9] * 1500
    ids, codec, blocks = make_encoded_blocks(lengths, vocabulary)
    assert (
        codec.decode(*arrays.flat_bytes(pa.array(blocks)))[0].tolist() == ids.tolist()
    )
    second_block_ids = ids[1 : 1 + rans.BLOCK_TOKENS].tolist()
    assert (
        codec.decode(*arrays.flat_bytes(pa.array(blocks[1:2])))[0].tolist()
        == second_block_ids
    )
    assert (
        brute_force.decode_block(blocks[1], codec.frequencies[:-1].tolist())
        == second_block_ids
    )


def test_encoded_size_is_within_three_percent_of_entropy():
    ids, _, blocks = make_encoded_blocks([rans.BLOCK_TOKENS] * 50)
    counts = np.unique(ids, return_counts=True)[1]
    assert (
        8 * sum(map(len, blocks)) < 1.03 * -(counts * np.log2(counts / len(ids))).sum()
    )


@pytest.mark.parametrize("place", [0, 3, 5, 10, 100])
def test_decode_rejects_corrupted_block(place):
    _, codec, [block] = make_encoded_blocks([500])
    corrupted = bytearray(block)
    corrupted[place] ^= 0x10
    with pytest.raises(ValueError, match="token block"):
        codec.decode(*arrays.flat_bytes(pa.array([bytes(corrupted)])))


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (
        Path(default_tokenizer()).with_name(request.param).read_text("utf-8")
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


FRAGMENTS = [
    *" \n\t\r.,*|'éÉ1×÷😀 \u0085　\x1c\x00",
    "  ",
    "'s",
    "the",
    "A",
    "<|endoftext|>",
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


@settings(hypothesis_settings, max_examples=400)
@given(st.lists(edge_case_texts, min_size=2, max_size=4))
def test_piecewise_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        doc_token_ids.tolist()
        for ids, offsets in encoder.encode([pa.array(texts[:1]), pa.array(texts[1:])])
        for doc_token_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_small_piece_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr("tillwise.llm.tokenizing.KNOWN_PIECES", 20)
    encoder, tokenizer = encoders
    for text in (generate_text(80, seed % 2) for seed in range(4)):
        [(ids, _)] = encoder.encode([pa.array([text])])
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@hypothesis_settings
@given(
    st.lists(st.text("ab\0", max_size=60), min_size=1, max_size=4), st.integers(2, 21)
)
def test_equal_windows_share_bucket_and_anchor(texts, length):
    data, offsets = arrays.flat_bytes(pa.array(texts + texts[:1]))
    positions = [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - length + 1)
    ]
    contents = [data[pos : pos + length].tobytes() for pos in positions]
    windows, buckets = suffixes.bucket_windows(data, offsets, length)
    assert windows.tolist() == positions
    assert len(set(zip(contents, buckets))) == len(set(contents)) == len(set(buckets))

    segments = suffixes.split_by_anchor(data, offsets, length, length // 2)
    counts = segments.ends - segments.starts - length + 1
    assert arrays.concat_ranges(segments.starts, counts).tolist() == positions
    assert len(set(zip(contents, np.repeat(segments.anchors, counts)))) == len(
        set(contents)
    )
    occurrences = Counter(zip(np.repeat(range(len(counts)), counts), contents))
    assert all(
        segments.recurs[segment]
        for (segment, _), count in occurrences.items()
        if count > 1
    )


@hypothesis_settings
@given(small_vocab_word_lists, small_vocab_word_lists, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, doc, min_match):
    def to_unmarked_words(words):
        hashes = arrays.mix64(np.array(list(map(ord, words)), np.uint64))
        return tiling.UnmarkedWords(hashes, np.arange(len(words)))

    actual = tiling.find_greedy_tiles(
        to_unmarked_words(item), to_unmarked_words(doc), min_match
    )
    assert actual == brute_force.greedy_tiles(item, doc, min_match)


def test_sum_product_marginals_match_exhaustive_enumeration():
    parents = np.array([0, 0, 0, 1, 1, 3, 6, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    rng = np.random.default_rng(3)
    unary = rng.normal(size=(8, 2))
    pairwise = rng.normal(size=(8, 2, 2))
    nodes = np.arange(8)
    expected = np.zeros((8, 2, 2))
    for states in map(np.array, itertools.product((0, 1), repeat=8)):
        score = (
            unary[nodes, states].sum()
            + pairwise[nodes, states[parents], states][depths > 0].sum()
        )
        expected[nodes, states[parents], states] += np.exp(score)
    expected /= expected[0].sum()
    node_marginals, edge_marginals = tree_model.sum_product(
        tree_model.Forest(parents, depths), unary, pairwise
    )
    assert node_marginals == pytest.approx(expected.sum(axis=1))
    assert edge_marginals[depths > 0] == pytest.approx(expected[depths > 0])


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    network = byte_network.ByteNetwork(
        *map(np.float64, byte_network.init_network(3, 4, rng))
    )
    windows = rng.integers(256, size=(20, 6))
    labels = np.arange(6) % 3

    def loss(weights):
        return -np.log(weights.probabilities(windows)[range(6), labels]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + delta})
            for delta in (step, -step)
        )
        assert loss(plus) - loss(minus) == pytest.approx(
            2 * (gradient * step).sum(), rel=0.02
        ), name
