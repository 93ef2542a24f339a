import random
from itertools import combinations

import pyarrow as pa

from tests.compare import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.samples import documents, edge_case_rows, generate_text, read_sorted_rows
from tillstar.llm import crowds
from tillstar.llm.passages import (
    SimilarityConfig,
    _compute_signatures,
    remove_repeated_passages,
)
from tillstar.llm.queries import repeated_passages


def get_removed_positions(spark, texts: list[str]) -> list[set[int]]:
    result_df = remove_repeated_passages(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    return [
        brute_force.spans_to_positions(spans)
        for (spans,) in collect_rows(result_df.select("removed"))
    ]


def test_detects_edited_passages_without_false_positives(spark):
    rng, texts = random.Random(0), []
    for seed in range(40):
        passage = generate_text(seed, rng.randint(50, 150)).split()
        for copy_index in range(3):
            texts.append(
                " ".join(
                    [
                        generate_text(1000 + len(texts), 30),
                        *passage,
                        generate_text(2000 + len(texts), 30),
                    ]
                )
            )
            for _ in range(copy_index + 1):
                pos = rng.randrange(len(passage))
                passage[pos : pos + rng.randint(0, 1)] = ["edit"] * rng.randint(0, 1)
    actual = get_removed_positions(spark, texts)
    expected = brute_force.find_near_duplicate_positions(texts, 50, 0.8)
    assert all(removed <= allowed for removed, allowed in zip(actual, expected))
    assert sum(map(len, actual)) >= 0.97 * sum(map(len, expected))


def test_detects_all_exact_duplicates_despite_shared_boilerplate(spark, scattered):
    boilerplate = generate_text(1, 38)
    texts = [
        f"{generate_text(100 + seed % 30, 6)} {boilerplate} {generate_text(200 + seed % 30, 6)}"
        for seed in range(60)
    ]
    texts += ["ha " * 55 + "end", "ha " * 400, "x y z " * 30, "y z x " * 99]
    actual = get_removed_positions(spark, texts)
    expected = brute_force.find_exact_duplicate_positions(texts, 50)
    assert all(removed >= required for removed, required in zip(actual, expected))
    assert not any(actual[:30])


def test_query_removes_all_exact_duplicate_passages_from_sample(spark, small_tables):
    texts = [
        text
        for _, text in read_sorted_rows(small_tables, "documents", "doc_id", "text")
    ]
    rows = repeated_passages(spark, small_tables).orderBy("doc_id").collect()
    for row, text, required in zip(
        rows, texts, brute_force.find_exact_duplicate_positions(texts, 50), strict=True
    ):
        assert row["n_shared"] >= row["n_removed"] >= len(required)
        assert (
            len(brute_force.words_of(row["text"])) == row["n_words"] - row["n_removed"]
        )
        assert row["n_removed"] or row["text"] == text


def test_edge_cases(spark):
    result_df = remove_repeated_passages(documents(spark, edge_case_rows()))
    expected = [
        *[(doc_id, 0, 0, [], []) for doc_id in (1, 2, 3, None)],
        *[
            (None, 80, 1, [{"start": 0, "end": 80}], [4]),
            (4, 80, 1, [], []),
            *[(5, 90, 0, [], [])] * 3,
        ],
        *[
            (6, 70, 1, [], []),
            (6, 70, 0, [], []),
            (-7, 6, 0, [], []),
            (2**62, 1, 0, [], []),
            (8, 1, 0, [], []),
        ],
        *[(9, 300, 1, [], []), (10, 150, 1, [{"start": 0, "end": 120}], [9])],
        # The passage starting five words before the duplicate still shares 41 of 51 shingles with its source.
        (11, 200_070, 1, [{"start": 199_995, "end": 200_070}], [6]),
    ]
    assert_rows_equal(
        result_df.selectExpr(
            "doc_id", "n_words", "size(shared)", "removed", "source_ids"
        ),
        expected,
    )


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def make_near_duplicates(count: int) -> list[str]:
    """Return a synthetic passage and ``count`` copies with one word replaced, similar to it but not to each other."""
    rng = random.Random(0)
    passage = generate_text(7, 50).split()
    edit_positions = [rng.randrange(len(passage)) for _ in range(count)]
    copies = [
        [*passage[:pos], f"edit{copy_index}", *passage[pos + 1 :]]
        for copy_index, pos in enumerate(edit_positions)
    ]
    return [" ".join(words) for words in [passage, *copies]]


def test_hundreds_of_near_duplicates_all_match_original(spark):
    texts = make_near_duplicates(300)
    assert get_removed_positions(
        spark, texts
    ) == brute_force.find_near_duplicate_positions(texts, 50, 0.8)


def test_detects_near_duplicates_despite_shared_boilerplate(spark):
    boilerplate = generate_text(1, 38)
    texts = [
        f"{generate_text(100 + seed, 6)} {boilerplate} {generate_text(200 + seed, 6)}"
        for seed in range(60)
    ]
    texts += [
        f"edit{copy_index} {text.split(maxsplit=1)[1]}"
        for copy_index, text in enumerate(texts[:30])
    ]
    expected = brute_force.find_near_duplicate_positions(texts, 50, 0.8)
    assert all(expected[60:])
    assert get_removed_positions(spark, texts) == expected


def signatures_of(text: str) -> set[int]:
    bands = _compute_signatures(
        [pa.record_batch({"doc_id": [0], "text_key": [0], "text": [text]})],
        SimilarityConfig(),
    )
    return {signature for band in bands for signature in band["signature"].to_pylist()}


def test_block_splitting_finds_all_near_duplicates_sharing_a_signature(
    spark, scattered, monkeypatch
):
    monkeypatch.setattr(crowds, "BLOCK_RUNS", 16)
    original, *copies = make_near_duplicates(80)
    texts = [*copies[:40], original, *copies[40:], *copies[:5]]
    shingles = [
        set(brute_force.ngrams(brute_force.words_of(text), 5)) for text in texts
    ]
    signatures = list(map(signatures_of, texts))
    candidates = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if signatures[a] & signatures[b]
    ]
    similar_pairs = {
        (a, b)
        for a, b in candidates
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= 0.8
    }

    rows = remove_repeated_passages(documents(spark, enumerate(texts))).collect()
    assert {row["doc_id"] for row in rows if row["removed"]} == {
        duplicate_id for _, duplicate_id in similar_pairs
    }
    assert {row["doc_id"] for row in rows if row["shared"]} == {
        doc_id for pair in similar_pairs for doc_id in pair
    }
    assert {
        (source_id, row["doc_id"]) for row in rows for source_id in row["source_ids"]
    } <= similar_pairs
