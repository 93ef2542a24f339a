"""All addresses, numbers and names in this module are synthetic."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.samples import documents, edge_case_rows, generate_text, read_sorted_rows
from tillstar.llm.lstm_crf import LstmCrf, crf_loss, viterbi
from tillstar.llm.pii import (
    FINDINGS_SCHEMA,
    find_personal_data,
    fit_tagger,
    label_by_patterns,
)
from tillstar.llm.pii_patterns import PII_KINDS, find_valid_pii, well_formed
from tillstar.llm.queries import personal_data
from tillstar.llm.tagger import STRIDE
from tillstar.sources.literals import create_literal_df

CARD_NUMBER = "4111 1111-1111 1111"


@settings(deadline=None, database=None, derandomize=True, max_examples=600)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.-+_ (a1٣é",
                "a@b.c",
                "1.2.",
                "255",
                "0256",
                "+1 (234) ",
                "5678",
                CARD_NUMBER,
            ]
        )
    )
)
def test_patterns_match_brute_force(fragments):
    assert find_valid_pii("".join(fragments)) == brute_force.find_pii(
        "".join(fragments)
    )


@pytest.mark.parametrize("unit", ["a", "1", "1.", "@a", "a@a.", "+1 ", "+1("])
def test_patterns_handle_long_repetitive_input(unit):
    assert ("ip", 0, 7) in find_valid_pii("1.2.3.4\n" + unit * 200_000)


def test_crf_matches_exhaustive_path_search():
    normal = np.random.default_rng(0).normal
    emissions = normal(size=(4, 3, 1))
    transitions = normal(size=(3, 3))
    steps = np.arange(4)
    paths = np.array(list(np.ndindex(3, 3, 3, 3)))
    scores = emissions[steps, paths, 0].sum(axis=1) + transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(axis=1)
    assert (
        viterbi(emissions, transitions)[:, 0].tolist()
        == paths[scores.argmax()].tolist()
    )
    assert np.isclose(
        crf_loss(emissions, transitions, paths[7][:, None])[0],
        np.logaddexp.reduce(scores) - scores[7],
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = LstmCrf.initial(rng.normal(size=(3, 5)), 4, 3, rng).weights
    weights = {
        name: values + rng.normal(size=values.shape) / 4
        for name, values in initial_weights.items()
    }
    batch = rng.integers(5, size=(9, 2)), rng.integers(3, size=(9, 2))

    def perturbed_loss(name: str, delta: np.ndarray) -> float:
        return LstmCrf(weights | {name: weights[name] + delta}).loss_and_gradients(
            *batch
        )[0]

    for name, gradient in LstmCrf(weights).loss_and_gradients(*batch)[1].items():
        delta = rng.normal(size=gradient.shape) * 1e-7
        assert np.isclose(
            perturbed_loss(name, delta) - perturbed_loss(name, -delta),
            2 * np.vdot(gradient, delta),
            rtol=1e-4,
            atol=0,
        )


def test_tagger_learns_new_entity_type_and_detects_it_across_window_boundaries(spark):
    def make_example(seed: int, start: int) -> tuple[str, list[tuple]]:
        name = " ".join(
            word.strip(".,").title()
            for word in generate_text(-seed, 2).replace("é", "e").split()
        )
        text = f"{generate_text(seed, 400)[: start - 4]} Dr {name} says {generate_text(seed + 1, 20).title()}"
        return text, [("name", start, start + len(name))]

    invalid_rows = [(None, None), ("short", [("name", 2, 99), (None, 0, 1), None])]
    training_rows = [
        *[
            make_example(seed, random.Random(seed).randint(4, 200))
            for seed in range(1, 400)
        ],
        *invalid_rows,
    ]
    tagger = fit_tagger(
        create_literal_df(
            spark, training_rows, f"text string, spans {FINDINGS_SCHEMA}"
        ),
        ["name"],
    )
    texts, spans = zip(
        *[
            make_example(1000 + start, start)
            for start in range(STRIDE - 60, STRIDE + 40)
        ]
    )
    assert (
        sum(
            predicted == expected
            for predicted, expected in zip(tagger.find(texts), spans)
        )
        >= 95
    )


def test_tagger_precision_and_recall_on_held_out_documents(spark, medium_tables):
    rows = read_sorted_rows(medium_tables, "documents", "doc_id", "text")
    tagger = fit_tagger(label_by_patterns(documents(spark, rows[::2])))
    texts = [text for _, text in rows[1::2]]
    predicted = {
        (index, span)
        for index, spans in enumerate(tagger.find(texts))
        for span in spans
    }
    expected = {
        (index, span) for index, text in enumerate(texts) for span in well_formed(text)
    }
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected)) > 0


def test_query_includes_every_pattern_span(spark, small_tables):
    texts = dict(read_sorted_rows(small_tables, "documents", "doc_id", "text"))
    for doc_id, *counts, digest, spans in collect_rows(
        personal_data(spark, small_tables)
    ):
        pattern_spans = [
            ":".join(map(str, span)) for span in brute_force.find_pii(texts.pop(doc_id))
        ]
        assert counts == [
            sum(span.startswith(kind) for span in pattern_spans) for kind in PII_KINDS
        ]
        assert digest == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in pattern_spans
        ] == pattern_spans
    assert not texts


def test_handles_edge_case_rows_and_empty_tables(spark):
    untrained_tagger = fit_tagger(label_by_patterns(documents(spark, [])))
    assert find_personal_data(documents(spark, []), untrained_tagger).isEmpty()
    rows = [*edge_case_rows(), (20, f"😀 to me@10.0.0.1, {CARD_NUMBER}!")]
    result_df = find_personal_data(documents(spark, rows), untrained_tagger)
    expected = [(doc_id, [], text or "") for doc_id, text in rows[:-1]]
    assert_rows_equal(
        result_df.select("doc_id", "spans.start", "masked"),
        [*expected, (20, [5, 8, 18], "😀 to [EMAIL], [CARD]!")],
    )
