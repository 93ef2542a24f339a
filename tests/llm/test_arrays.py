"""The building blocks that run inside tasks, against their definitions."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tillstar.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    slice_by_size,
    stable_argsort,
    window_starts,
)
from tillstar.llm.compact_windows import find_compact_windows, sliding_jaccard
from tillstar.llm.fm_index import FMIndex, WaveletTree, build_index
from tillstar.llm.spans import merge
from tillstar.llm.suffixes import suffix_ranks
from tillstar.llm.words import split_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
SEQUENCES = st.lists(st.lists(st.integers(0, 3), max_size=30), min_size=1, max_size=4)


def flatten_sequences(
    sequences: list[list], dtype=np.int64
) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(sequences, []), dtype), lengths_to_bounds(
        [len(sequence) for sequence in sequences]
    )


@hypothesis_settings
@given(st.lists(st.none() | st.text("aZ9_ \0é😀İ-`{"), max_size=6))
def test_words_follow_their_pattern(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    for text, low, high in zip(texts, words.bounds, words.bounds[1:]):
        expected = [word.encode() for word in brute_force.words_of(text)]
        assert words.spellings[low:high].to_pylist() == expected
        assert [
            text.encode()[words.starts[at] : words.ends[at]].lower()
            for at in range(low, high)
        ] == expected


def test_words_have_equal_hashes_just_if_they_are_equal():
    distinct = [
        "a" * length + ending for length in range(40) for ending in ("b", "c", "é")
    ]
    hashes = (
        split_words(pa.array([" ".join(distinct), ",".join(reversed(distinct))]))
        .hashes()
        .tolist()
    )
    assert hashes == hashes[::-1] and len(set(hashes)) == len(distinct)


def test_slices_are_bounded_but_keep_a_long_text_whole():
    texts = pa.array(["ab", None, "cd", "long text", "e"])
    assert list(slice_by_size(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_keys_too_wide_to_pack_are_still_ordered():
    assert stable_argsort(np.array([2**62, 1, 2**62, 0])).tolist() == [3, 1, 0, 2]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 9))))
def test_merged_spans_cover_the_same_positions(spans):
    rows, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    expected = [
        brute_force.positions_to_spans(
            set(concat_ranges(starts[rows == row], lengths[rows == row]))
        )
        for row in range(3)
    ]
    assert merge(rows, starts, starts + lengths, 3).to_pylist() == expected


@hypothesis_settings
@given(SEQUENCES)
def test_a_suffix_ranks_by_the_number_of_smaller_ones(sequences):
    suffixes = [
        sequence[start:] for sequence in sequences for start in range(len(sequence))
    ]
    assert suffix_ranks(*flatten_sequences(sequences)).tolist() == list(
        map(sorted(suffixes).index, suffixes)
    )


def test_a_wavelet_tree_reads_and_counts():
    symbols = np.random.default_rng(0).integers(11, size=128)
    everywhere = np.arange(129)
    tree = WaveletTree.of(symbols, height=4)
    assert tree.at(everywhere[:-1]).tolist() == symbols.tolist()
    for symbol in range(16):
        assert (
            tree.rank(np.full(129, symbol), everywhere).tolist()
            == lengths_to_bounds(symbols == symbol).tolist()
        )


@hypothesis_settings
@given(SEQUENCES, st.lists(st.integers(0, 4), min_size=1, max_size=3))
def test_the_index_locates_every_occurrence(sequences, phrase):
    texts = pa.array([" ".join(map(str, sequence)) for sequence in sequences])
    index = FMIndex(pa.record_batch(build_index(split_words(texts))))
    spellings = split_words(pa.array([str(phrase)])).spellings
    found = index.locate(
        concat_ranges(*index.search(spellings, np.array([0]), np.array([len(phrase)])))
    )
    grams = [
        enumerate(brute_force.ngrams(sequence, len(phrase))) for sequence in sequences
    ]
    assert sorted(zip(*found)) == [
        (row, at)
        for row, own in enumerate(grams)
        for at, gram in own
        if [*gram] == phrase
    ]


@hypothesis_settings
@given(SEQUENCES, st.integers(1, 6))
def test_compact_windows_are_the_large_subtrees_of_the_cartesian_tree(
    sequences, length
):
    hashes, bounds = flatten_sequences(sequences, np.uint64)

    def subtrees(left: int, right: int) -> list[tuple]:
        if right - left + 1 < length:
            return []
        centre = left + hashes[left : right + 1].argmin()
        return [
            *subtrees(left, centre - 1),
            (left, centre, right),
            *subtrees(centre + 1, right),
        ]

    expected = [
        node
        for low, high in zip(bounds, bounds[1:])
        for node in subtrees(low, high - 1)
    ]
    assert list(zip(*find_compact_windows(hashes, bounds, length))) == expected


@hypothesis_settings
@given(SEQUENCES, st.integers(1, 6))
def test_sliding_similarity_is_that_of_the_sets(sequences, length):
    left, bounds = flatten_sequences(sequences, np.uint64)
    right = left[::-1] + np.uint64(1)
    pairs = [
        ({*left[at : at + length]}, {*right[at : at + length]})
        for at in window_starts(bounds, length)
    ]
    assert sliding_jaccard(left, right, bounds, length).tolist() == [
        len(a & b) / len(a | b) for a, b in pairs
    ]
