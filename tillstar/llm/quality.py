"""Document quality scoring, using a model trained on a bounded sample of labelled documents."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, xxhash64

from tillstar.llm.arrays import release_memory
from tillstar.llm.attention import AttentionModel
from tillstar.llm.documents import DOC_KEY_COLUMNS, doc_id, stored, text_or_empty
from tillstar.llm.learning import sample_documents

MAX_TRAINING_DOCUMENTS = 6000
MAX_TRAINING_BYTES = 16 << 20
QUALITY_THRESHOLD = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> AttentionModel:
    """Train a model to predict ``labels.quality`` (0 or 1, keyed by ``doc_id``).

    The training sample is capped at ``max_documents`` texts and ``max_bytes`` in total. Null labels and ids are
    ignored, and conflicting labels are averaged. With no labelled text, the model scores every document 0.5, so
    nothing is filtered out.
    """
    mean_labels = (
        labels.select(doc_id(), "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(
        docs.select(doc_id()).distinct(), "doc_id", "left_semi"
    )
    with (
        stored(
            matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
        ) as sampled_labels,
        stored(
            docs.select(doc_id(), "text").join(
                broadcast(sampled_labels), "doc_id", "left_semi"
            )
        ) as labelled_docs,
    ):
        sample = (
            sample_documents(labelled_docs, max_documents, max_bytes)
            .join(broadcast(sampled_labels), "doc_id")
            .toArrow()
        )
    sample = sample.sort_by([(name, "ascending") for name in DOC_KEY_COLUMNS])
    return AttentionModel.fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy()
    )


def quality_score(model: AttentionModel) -> Column:
    """Return the predicted probability that the full ``text`` has label 1. The score depends only on the text."""

    @arrow_udf("double")
    def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (pa.array(model.scores(texts)) for texts in batches)
        release_memory()

    return predict_quality(text_or_empty())


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row. Null and empty texts are scored as a single empty passage."""
    return docs.select(doc_id(), quality_score(model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: AttentionModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(quality_score(model) >= threshold)
