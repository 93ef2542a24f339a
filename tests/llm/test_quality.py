import numpy as np
import pyarrow as pa

from tests.compare import collect_rows
from tests.llm.samples import (
    assert_filtered_rows,
    documents,
    edge_case_rows,
    generate_text,
    read_sorted_rows,
)
from tillstar.llm.attention import AttentionModel, build_passage_bags
from tillstar.llm.learning import sample_documents
from tillstar.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tillstar.llm.queries import quality_scores, read_table
from tillstar.sources.literals import create_literal_df

LABELS_SCHEMA = "doc_id long, quality int"
# Synthetic low-quality text.
SPAM_TEXT = "WIN!!! $$$ " * 45


def test_predicts_held_out_labels_without_leakage(spark, medium_tables, tmp_path):
    labels = dict(read_sorted_rows(medium_tables, "labels", "doc_id", "quality"))
    scores = sorted(collect_rows(quality_scores(spark, medium_tables)))
    for quality in (0, 1):
        predictions = [
            prediction
            for doc_id, held_out, _, prediction in scores
            if held_out and labels.get(doc_id) == quality
        ]
        assert predictions.count(quality) >= 0.95 * len(predictions) > 0

    flipped_labels = [
        (doc_id, labels[doc_id] ^ held_out)
        for doc_id, held_out, *_ in scores
        if doc_id in labels
    ]
    create_literal_df(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    text_only_df = (
        read_table(spark, medium_tables).select("doc_id", "text").repartition(3)
    )
    text_only_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert np.allclose(
        sorted(collect_rows(quality_scores(spark, str(tmp_path)))), scores, atol=1e-5
    )


def test_attention_detects_single_spam_passage_in_long_text():
    texts = [
        generate_text(seed, seed * 3)
        + SPAM_TEXT * (seed % 2 == 0)
        + generate_text(-seed, 300)
        for seed in range(120)
    ]
    model = AttentionModel.fit(pa.array(texts), np.arange(120) % 2)
    clean_text = generate_text(999, 20_000)
    assert (
        model.scores(pa.array([clean_text, clean_text + SPAM_TEXT])) >= 0.5
    ).tolist() == [True, False]
    assert (
        model.forward(build_passage_bags(pa.array([clean_text + SPAM_TEXT])))
        .attention[-2:]
        .sum()
        > 0.5
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1.0, 0.0])
    bags = build_passage_bags(
        pa.array([generate_text(1, 300), SPAM_TEXT + generate_text(2, 100)])
    )
    initial_weights = AttentionModel.fit(pa.array([], pa.string()), labels[:0]).weights
    model = AttentionModel(
        {
            name: rng.normal(size=values.shape) / 2
            for name, values in initial_weights.items()
        }
    )

    def perturbed_loss(name: str, delta: np.ndarray) -> float:
        scores = (
            AttentionModel(model.weights | {name: model.weights[name] + delta})
            .forward(bags)
            .scores
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(bags, labels).items():
        delta = rng.normal(size=gradient.shape) * 1e-6
        assert np.isclose(
            perturbed_loss(name, delta) - perturbed_loss(name, -delta),
            2 * np.vdot(gradient, delta),
            rtol=1e-4,
            atol=0,
        )


def test_training_sample_respects_row_and_size_limits(spark):
    docs = documents(
        spark, [(doc_id, "x" * 10) for doc_id in range(30)] * 2 + [(99, "x" * 1000)]
    )
    assert [
        sample_documents(docs, *limits).count()
        for limits in ((5, 999), (50, 75), (50, 999))
    ] == [5, 7, 30]


def test_handles_edge_case_rows_and_labels(spark):
    clean_rows = edge_case_rows()
    spam_rows = [(20, SPAM_TEXT), (20, SPAM_TEXT), (None, SPAM_TEXT * 2)]
    labels = [
        *[(doc_id, 1) for doc_id, _ in clean_rows],
        (20, 0),
        (20, None),
        (5, 0),
        (404, 0),
    ]
    docs = documents(spark, clean_rows + spam_rows)
    model = fit_quality_model(docs, create_literal_df(spark, labels, LABELS_SCHEMA))
    scores = [score for _, score in collect_rows(score_quality(docs, model))]
    assert len(scores) == len(clean_rows + spam_rows) and all(
        0 <= score <= 1 for score in scores
    )
    assert_filtered_rows(drop_low_quality(docs, model), clean_rows)


def test_untrained_model_returns_neutral_score(spark):
    model = fit_quality_model(
        documents(spark, []), create_literal_df(spark, [(1, 0)], LABELS_SCHEMA)
    )
    assert score_quality(documents(spark, []), model).isEmpty()
    assert collect_rows(score_quality(documents(spark, [(1, SPAM_TEXT)]), model)) == [
        (1, 0.5)
    ]
