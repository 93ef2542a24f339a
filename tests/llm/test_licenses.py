import random

import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.llm.brute_force import words_of
from tests.llm.samples import documents, edge_case_rows, generate_text, read_sorted_rows
from tillstar.llm.license_templates import BASE_PHRASES, TEMPLATES
from tillstar.llm.licenses import MIN_COVERAGE, LicenseIndex, scan_licenses
from tillstar.llm.queries import license_findings

(MIT,) = [
    template
    for template in TEMPLATES
    if template.wording.startswith("Permission is hereby")
]


def matches_in(text: str, seed: int = 0) -> list[tuple[str, float]]:
    """Return the ``(label, score)`` license matches in ``text``, using an index with random word frequencies."""
    index = LicenseIndex(TEMPLATES, BASE_PHRASES, MIN_COVERAGE)
    rng = random.Random(seed)
    index.post_rarest({word_id: rng.randrange(100) for word_id in range(1000)})
    (result_batch,) = index.scan([pa.record_batch({"doc_id": [1], "text": [text]})])
    return [
        (match["label"], match["score"]) for match in result_batch["matches"][0].as_py()
    ]


def test_detects_every_template_and_ignores_plain_text():
    assert (
        matches_in(generate_text(0, 500) + " the license of this software is free")
        == []
    )
    for seed, template in enumerate(TEMPLATES):
        assert (template.label, 1.0) in matches_in(
            f"{generate_text(1, seed % 3)}\n// {template.wording.upper()}", seed
        )


@pytest.mark.parametrize("seed", range(8))
def test_modified_notice_matches_once_regardless_of_word_frequencies(seed):
    # The license notice is deliberately corrupted.
    modified_notice = MIT.wording.replace("Permission is hereby", "").replace(
        "any person", "each and every user"
    )
    assert matches_in(modified_notice, seed) == [
        ("mit", 1 - 5 / len(words_of(MIT.wording)))
    ]


def test_match_requires_key_phrases_and_word_order():
    assert (
        matches_in(MIT.wording.replace("without restriction", "with restriction")) == []
    )
    assert matches_in(" ".join(reversed(MIT.wording.split(",")))) == []


def test_base_phrases_match_brute_force(spark, medium_tables, tmp_path):
    license_rows = [
        (-1, "CC-BY cc by MIT license; gnu general public licence"),
        (-2, "by cc"),
        (-3, "by apache\nLICENSE"),
    ]
    rows = [
        *read_sorted_rows(medium_tables, "documents", "doc_id", "text"),
        *edge_case_rows(),
        *license_rows,
    ]
    rows.append((-4, generate_text(7, 200_000) + " mit license"))
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        words = words_of(text)
        phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
        matches = {
            i: label
            for tokens, label in phrases
            for i in range(len(words))
            if words[i : i + len(tokens)] == tokens
        }
        labels = ",".join(sorted(set(matches.values())))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(matches, default=None),
                max(matches, default=None),
                labels,
            )
        )
    findings_df = license_findings(spark, str(tmp_path))
    assert_rows_equal(findings_df.drop("labels", "score"), expected)
    assert_rows_equal(
        findings_df.filter("doc_id IN (-1, -2)").select("labels", "score"),
        [("cc-by,mit", 1.0), ("", 0.0)],
    )


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
