"""Near-duplicate detection with SimHash, computing the exact Hamming distance of every candidate pair.

Distinct fingerprints are bucketed by popcount and split into tiles. Two tiles are compared (XOR and bit count)
only if their popcounts differ by at most the radius, since other tile pairs cannot contain a match.

That alone is still quadratic, so a large corpus is first partitioned into groups, once for each of ``radius + 1``
disjoint bit bands, and tiles are only compared within a group. Fingerprints within the radius agree on at least
one band, so no match is missed. The bands widen as the corpus grows to keep the group size stable.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillstar.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from tillstar.llm.documents import (
    DOC_KEY_COLUMNS,
    semi_join_documents,
    select_keyed_text,
    store,
    stored,
    join_entries,
    without,
)
from tillstar.operators.joins import lookup

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
HASH_SEED = 42
TILE_SIZE = 1024
GROUP_SIZE = 8192


def simhash_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``fingerprint``, ``component_id`` and ``is_first`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is the smallest id
    in the connected component, and is null only if all its ids are null. ``is_first`` flags that document, with
    ties broken by ``text_key``. Null texts and texts with no words have fingerprint zero and are matched as usual.
    """
    fingerprints = store(
        select_keyed_text(docs).select(
            *DOC_KEY_COLUMNS, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    with stored(fingerprints.select("fingerprint").distinct()) as distinct:
        roots = connected_components(
            find_near_duplicate_edges(distinct, radius)
        ).withColumnRenamed("node", "fingerprint")
    with_roots = join_entries(fingerprints, "doc_id", roots, "fingerprint")
    members = store(with_roots.withColumn("root", coalesce("root", "fingerprint")))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOC_KEY_COLUMNS)
    representatives = store(members.groupBy("root").agg(F.min(sort_key).alias("first")))
    return join_entries(members, "doc_id", representatives, "root").select(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all columns. Identical rows are deduplicated too."""
    key_counts = (
        simhash_groups(docs, shingle_words, radius)
        .groupBy(*DOC_KEY_COLUMNS, "is_first")
        .count()
    )
    duplicate_keys = store(key_counts.filter(~col("is_first") | (col("count") > 1)))
    deduplicated = semi_join_documents(
        docs, duplicate_keys.filter("is_first")
    ).dropDuplicates(["doc_id", "text"])
    return without(docs, duplicate_keys).union(deduplicated)


def fingerprint(text_column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of a non-null text as a long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(col(text_column).cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Return edges that yield the same connected components as all fingerprint pairs within ``radius``.

    ``fingerprints`` must be distinct and already materialized.
    """
    # "shelf" is the bucket id for a (group, popcount) pair. Consecutive popcounts get consecutive ids.
    grouped = fingerprints.withColumn(
        "group", explode(_assign_groups(fingerprints.count(), radius, group_size))
    )
    bucketed = grouped.select(
        "fingerprint", (col("group") * 256 + bit_count("fingerprint")).alias("shelf")
    )
    buckets = store(
        bucketed.groupBy("shelf").agg(ceil(count("*") / tile_size).alias("tiles"))
    )
    tile_id = pmod(xxhash64("fingerprint"), "tiles").alias("tile")
    tiles = (
        lookup(bucketed, "fingerprint", buckets, "shelf")
        .groupBy("shelf", tile_id)
        .agg(collect_list("fingerprint"))
    )
    pairs = (
        _candidate_tile_pairs(buckets, radius)
        .join(tiles.toDF("shelf", "tile", "left").hint("merge"), ["shelf", "tile"])
        .join(
            tiles.toDF("other_shelf", "other_tile", "right").hint("merge"),
            ["other_shelf", "other_tile"],
        )
    )
    return pairs.select("left", "right").mapInArrow(
        partial(_compare_tiles, radius=radius), EDGE_SCHEMA
    )


def _assign_groups(n_fingerprints: int, radius: int, group_size: int) -> Column:
    """Return a fingerprint's group ids, one per band. Use a single group when banding would not save any work."""
    n_bands = radius + 1
    band_width = min((n_fingerprints // group_size).bit_length(), 64 // n_bands)
    if 1 << band_width <= n_bands:
        return array(lit(0).cast("long"))
    shifted = [
        shiftrightunsigned("fingerprint", band * band_width) for band in range(n_bands)
    ]
    return array(
        *[
            value.bitwiseAND((1 << band_width) - 1) * n_bands + band
            for band, value in enumerate(shifted)
        ]
    )


def _candidate_tile_pairs(buckets: DataFrame, radius: int) -> DataFrame:
    """Return each unordered tile pair in a group whose popcounts differ by at most ``radius``, including self-pairs."""
    return (
        buckets.withColumn(
            "other_shelf", explode(sequence("shelf", col("shelf") + radius))
        )
        .join(buckets.toDF("other_shelf", "other_tiles"), "other_shelf")
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumn("other_tile", explode(sequence(lit(0), col("other_tiles") - 1)))
        .filter(
            (col("shelf") < col("other_shelf")) | (col("tile") <= col("other_tile"))
        )
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            distances = np.bitwise_count(
                left.view(np.uint64)[:, None] ^ right.view(np.uint64)
            )
            rows, columns = np.divmod(
                np.flatnonzero((distances <= radius) & (distances > 0)), len(right)
            )
            if len(rows):
                yield to_star_edges(left[rows], right[columns])
