import random

import pytest

from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import (
    assert_filtered_rows,
    documents,
    edge_case_rows,
    generate_text,
    read_sorted_rows,
)
from tillstar.llm.components import EDGE_SCHEMA, connected_components
from tillstar.llm.queries import simhash_components
from tillstar.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    simhash_groups,
)
from tillstar.sources.literals import create_literal_df


def test_sample_and_edge_case_rows_match_brute_force(spark, small_tables, tmp_path):
    near_duplicates = [
        (1000 + i, generate_text(9, 3000) + f" end{i}") for i in range(5)
    ]
    rows = [
        *read_sorted_rows(small_tables, "documents", "doc_id", "text"),
        *edge_case_rows(),
        *near_duplicates,
        (None, "all alone here"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in rows]
    expected = []
    for cluster in brute_force.cluster_fingerprints(
        fingerprint for _, fingerprint in fingerprints
    ):
        min_doc_id = min(
            (
                doc_id
                for doc_id, fingerprint in fingerprints
                if fingerprint in cluster and doc_id is not None
            ),
            default=None,
        )
        expected += [
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in fingerprints
            if fingerprint in cluster
        ]
    assert_rows_equal(simhash_components(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(("radius", "group_size"), [(3, 10_000), (3, 20), (1, 20)])
def test_tiling_and_grouping_preserve_connected_components(
    spark, scattered, radius, group_size
):
    rng = random.Random(radius)
    fingerprints = [0, -1, *[rng.getrandbits(64) - 2**63 for _ in range(60)]]
    for _ in range(340):
        flipped = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
        )
        fingerprints.append((flipped + 2**63) % 2**64 - 2**63)
    fingerprints_df = create_literal_df(
        spark, [(fingerprint,) for fingerprint in set(fingerprints)], "fingerprint long"
    )
    clusters = brute_force.cluster_fingerprints(fingerprints, radius)
    expected = [
        (member, min(cluster))
        for cluster in clusters
        for member in cluster
        if member != min(cluster)
    ]
    assert_rows_equal(
        connected_components(
            find_near_duplicate_edges(
                fingerprints_df, radius, tile_size=8, group_size=group_size
            )
        ),
        expected,
    )


def test_path_and_star_graphs_each_form_one_component(spark, scattered):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *[(max(pair), min(pair)) for pair in zip(path, path[1:])],
        *[(999, leaf) for leaf in range(500, 600)],
    ]
    expected = [
        *[(node, 0) for node in range(1, 100)],
        *[(node, 500) for node in (*range(501, 600), 999)],
    ]
    assert_rows_equal(
        connected_components(create_literal_df(spark, edges, EDGE_SCHEMA)), expected
    )


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    unique_rows = [
        (1, generate_text(1, 3000)),
        (1, generate_text(2, 50)),
        (3, None),
        (None, generate_text(3, 50)),
    ]
    duplicate_rows = [
        (2, generate_text(1, 3001).upper().replace("É", "é")),
        (None, generate_text(2, 50)),
        (4, " "),
        *unique_rows,
    ]
    assert_filtered_rows(
        drop_near_duplicates(documents(spark, duplicate_rows + unique_rows)),
        unique_rows,
    )


def test_empty_input_returns_empty_result(spark):
    assert simhash_groups(documents(spark, [])).isEmpty()
