"""Detect and mask personally identifiable information (PII) with validated patterns and a character-level tagger."""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstar.llm.arrays import slice_batches
from tillstar.llm.documents import doc_id, stored, text_or_empty
from tillstar.llm.learning import sample_by_hash
from tillstar.llm.pii_patterns import PII_KINDS, Finding, find_valid_pii, well_formed
from tillstar.llm.tagger import EXCERPT, Tagger, build_training_excerpts
from tillstar.operators.joins import union_by_name

MAX_TRAINING_EXCERPTS = 8000
TAGGING_BATCH_SIZE = 4 << 20

FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Weakly label an unannotated corpus, returning ``text`` and the ``spans`` that match a PII pattern.

    Checksum and range validation is skipped, so a tagger trained on these labels also detects mistyped numbers.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.append_column(
                "spans",
                pa.array(
                    map(well_formed, batch["text"].to_pylist()), _FINDINGS_ARROW_TYPE
                ),
            )

    return docs.select(text_or_empty()).mapInArrow(
        label_batches, f"text string, spans {FINDINGS_SCHEMA}"
    )


def fit_tagger(
    labelled_docs: DataFrame,
    kinds: Sequence[str] = PII_KINDS,
    max_excerpts: int = MAX_TRAINING_EXCERPTS,
) -> Tagger:
    """Train a tagger for ``kinds`` on the ``text`` and ``spans`` (:data:`FINDINGS_SCHEMA`) columns.

    Uses a stratified sample of at most ``max_excerpts`` short excerpts: up to half with spans, a quarter with other
    numbers and a quarter with plain text. Null spans and spans with invalid offsets are ignored.
    """

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = np.concatenate(
                [
                    build_training_excerpts(
                        row["text"], _parse_complete_spans(row["spans"]), kinds
                    )
                    for row in batch.to_pylist()
                ]
            )
            strata = np.where(
                rows[:, 1].any(axis=1), 2, (rows[:, 0] == ord("0")).any(axis=1)
            )
            yield pa.record_batch(
                {"stratum": strata, "excerpt": [row.tobytes() for row in rows]}
            )

    with stored(
        labelled_docs.select(text_or_empty(), "spans").mapInArrow(
            extract_excerpts, "stratum long, excerpt binary"
        )
    ) as excerpts:
        counts = Counter(dict(excerpts.groupBy("stratum").count().collect()))
        # Cap each stratum at the number of positive examples. More negatives are not needed, even if positives are rare.
        sample = union_by_name(
            sample_by_hash(
                excerpts.filter(col("stratum") == stratum),
                min(max_excerpts // divisor, counts[2]),
                counts[stratum],
            )
            for stratum, divisor in enumerate((4, 4, 2))
        )
        sample_bytes = b"".join(sorted(row["excerpt"] for row in sample.collect()))
    return Tagger.fit(
        kinds, np.frombuffer(sample_bytes, np.uint8).reshape(-1, 2, EXCERPT)
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Detect PII in each row, returning ``doc_id``, ``base`` (pattern findings), all ``spans`` and ``masked`` text.

    Tagger findings are added only if they do not overlap a pattern finding. Findings are sorted by kind, then by
    start offset. In ``masked``, each is replaced by its kind in brackets. Null or empty text has no findings.
    """

    def detect_pii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind_order = list(dict.fromkeys([*PII_KINDS, *tagger.kinds]))
        for batch in slice_batches(batches, limit=TAGGING_BATCH_SIZE):
            texts = batch["text"].to_pylist()
            base = [find_valid_pii(text) for text in texts]
            spans = [
                _merge_findings(validated, predicted, kind_order)
                for validated, predicted in zip(base, tagger.find(texts))
            ]
            columns = {
                "base": pa.array(base, _FINDINGS_ARROW_TYPE),
                "spans": pa.array(spans, _FINDINGS_ARROW_TYPE),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **columns,
                    "masked": list(map(mask, texts, spans)),
                }
            )

    schema = (
        f"doc_id long, base {FINDINGS_SCHEMA}, spans {FINDINGS_SCHEMA}, masked string"
    )
    return docs.select(doc_id(), text_or_empty()).mapInArrow(detect_pii, schema)


def mask(text: str, findings: Sequence[Finding]) -> str:
    """Replace each finding with a ``[KIND]`` placeholder. Overlapping findings share the placeholder of the first."""
    parts, pos = [], 0
    for kind, start, end in sorted(findings, key=lambda finding: finding.start):
        if start >= pos:
            parts += [text[pos:start], f"[{kind.upper()}]"]
        pos = max(pos, end)
    return "".join([*parts, text[pos:]])


def _parse_complete_spans(spans: list[dict | None] | None) -> list[Finding]:
    return [
        Finding(**span) for span in spans or () if span and None not in span.values()
    ]


def _merge_findings(
    base: list[Finding], predicted: list[Finding], kind_order: list[str]
) -> list[Finding]:
    is_covered = np.zeros(max((finding.end for finding in base), default=0), bool)
    for finding in base:
        is_covered[finding.start : finding.end] = True
    non_overlapping = [
        finding
        for finding in predicted
        if not is_covered[finding.start : finding.end].any()
    ]
    return sorted(
        base + non_overlapping,
        key=lambda finding: (kind_order.index(finding.kind), finding.start),
    )
