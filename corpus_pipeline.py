"""From raw documents to training tokens: filter by quality, deduplicate, decontaminate and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE TARGET

``SOURCE`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage reads the full output
of the previous one. Every stage except the last only filters rows and preserves all columns, regardless of name.
Null text is treated as empty, null ids sort last among duplicates, and empty tables are supported.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.decontamination import drop_contaminated
from tillstar.llm.documents import use_small_arrow_batches
from tillstar.llm.exact import drop_exact_duplicates
from tillstar.llm.quality import drop_low_quality
from tillstar.llm.queries import with_token_counts, quality_model, read_table
from tillstar.llm.simhash import drop_near_duplicates
from tillstar.session import build_session
from tillstar.sources.scratch import (
    scoped_scratch_dir,
    create_scratch_dir,
    scratch_scope,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    use_small_arrow_batches(spark)
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring whitespace differences. Keep the longest text, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster of SimHash fingerprints."""
    use_small_arrow_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that contains an n-gram from a benchmark item."""
    use_small_arrow_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``."""
    use_small_arrow_batches(spark)
    return with_token_counts(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages. Each output is saved as Parquet in the shared directory and deleted once the next is written."""
    docs = read_table(spark, sf_dir)
    previous_stack = ExitStack()
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        with previous_stack, ExitStack() as current_stack:
            if stage_number < len(STAGES):
                output_dir = current_stack.enter_context(
                    scoped_scratch_dir(spark, name)
                )
            else:
                output_dir = create_scratch_dir(spark, name)
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(
                    f"{output_dir}/documents.parquet"
                )
            docs, previous_stack = (
                read_table(spark, output_dir),
                current_stack.pop_all(),
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source")
    parser.add_argument("target", help="a new folder for the tokens")
    options = parser.parse_args()
    run(build_session(), options.source).write.parquet(options.target)
