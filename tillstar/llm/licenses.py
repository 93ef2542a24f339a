"""Detect licence notices using a positional inverted index of their rarest words.

A first pass computes the document frequency of each template word. Only the words with the highest inverse document
frequency (IDF) in each template are indexed, enough that any valid match contains at least two of them. Each indexed
word in a text votes for a template start offset. Where two votes agree, the candidate is verified against the text.
Corpus statistics therefore affect only the number of lookups, never the results.
"""

from collections.abc import Iterator, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import (
    changes,
    element_row_indices,
    row_indices_at,
    concat_ranges,
    slice_batches,
)
from tillstar.llm.documents import doc_id, text_or_empty
from tillstar.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from tillstar.llm.words import split_words

MIN_COVERAGE = 0.8

MATCHES_SCHEMA = "array<struct<label: string, is_base: boolean, start: long, end: long, score: double>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            "is_base": pa.bool_(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": "float64",
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = BASE_PHRASES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` (:data:`MATCHES_SCHEMA`) for each row, with 0-based word offsets.

    Every occurrence of one of ``phrases`` is a base match. A template matches a passage that contains all its key
    phrases and at least ``min_coverage`` of its words, in order and with few insertions. ``score`` is the fraction
    of its words matched. Null text is treated as empty.
    """
    index = LicenseIndex(templates, phrases, min_coverage)
    texts = docs.select(doc_id(), text_or_empty())
    partial_counts = texts.select("text").mapInArrow(
        index.count_documents, "word long, documents long"
    )
    index.post_rarest(
        dict(partial_counts.groupBy("word").agg(F.sum("documents")).collect())
    )
    return texts.mapInArrow(
        index.scan, f"doc_id long, n_words long, matches {MATCHES_SCHEMA}"
    )


class LicenseIndex:
    """An inverted index of licence templates. Word ids index their shared vocabulary, and unknown words map to -1."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        phrases: Mapping[str, str],
        min_coverage: float,
    ):
        all_templates = [
            *[
                LicenseTemplate(label, phrase, (phrase,))
                for phrase, label in phrases.items()
            ],
            *templates,
        ]
        all_texts = [
            text
            for template in all_templates
            for text in (template.wording, *template.key_phrases)
        ]
        self._vocabulary = pc.unique(
            split_words(pa.array(all_texts, pa.string())).spellings
        )
        self._labels = [template.label for template in all_templates]
        self._base_count = len(phrases)
        self._wordings = [
            self._numbered(template.wording) for template in all_templates
        ]
        self._keys = [
            [self._numbered(phrase) for phrase in template.key_phrases]
            for template in all_templates
        ]
        # Per-template tolerance: how many words may be missing, and also how many may be inserted.
        self._slack = np.array(
            [
                (
                    0
                    if wording in key_phrases
                    else len(wording) - ceil(min_coverage * len(wording) - 1e-9)
                )
                for wording, key_phrases in zip(self._wordings, self._keys)
            ],
            np.int64,
        )
        self.post_rarest({})

    def post_rarest(self, doc_frequencies: Mapping[int, int]) -> None:
        """Build (word, template, position) postings for the words with the lowest document frequency in each template."""
        postings = []
        for template_id, wording in enumerate(self._wordings):
            by_rarity = sorted(
                enumerate(wording), key=lambda pair: doc_frequencies.get(pair[1], 0)
            )
            # Repeat the list so that a single-word template still gets the two votes it needs.
            postings += [
                (word, template_id, position)
                for position, word in (2 * by_rarity)[: self._slack[template_id] + 2]
            ]
        self._postings = np.array(sorted(postings), np.int64).reshape(-1, 3).T

    def count_documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        vocab_size = len(self._vocabulary)
        doc_frequencies = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches):
            words, bounds = self._number(batch["text"])
            doc_frequencies += np.bincount(
                np.unique(
                    (element_row_indices(bounds) * vocab_size + words)[words >= 0]
                )
                % vocab_size,
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"word": np.arange(vocab_size), "documents": doc_frequencies}
        )

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, bounds = self._number(batch["text"])
            matches = [[] for _ in range(len(batch))]
            for row, template_id, offset in self._candidates(words, bounds):
                match = self._verify(
                    words[bounds[row] : bounds[row + 1]], template_id, offset
                )
                _record_best_match(
                    matches[row],
                    template_id,
                    match,
                    is_exact=not self._slack[template_id],
                )
            labelled_matches = [
                [
                    (self._labels[i], i < self._base_count, *rest)
                    for i, *rest in row_matches
                ]
                for row_matches in matches
            ]
            result_columns = {
                "n_words": np.diff(bounds),
                "matches": pa.array(labelled_matches, _MATCHES_ARROW_TYPE),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **result_columns})

    def _candidates(self, words: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
        """Return sorted (row, template id, start offset) candidates where two votes agree within the template's tolerance."""
        indexed_words, template_ids, positions = self._postings
        hits = np.flatnonzero(np.isin(words, indexed_words, kind="table"))
        low, high = (
            np.searchsorted(indexed_words, words[hits], side)
            for side in ("left", "right")
        )
        posting_indices, hits = concat_ranges(low, high - low), np.repeat(
            hits, high - low
        )
        rows = row_indices_at(bounds, hits)
        votes = np.stack(
            [
                rows,
                template_ids[posting_indices],
                hits - bounds[rows] - positions[posting_indices],
            ]
        )
        rows, template_ids, offsets = votes = votes[:, np.lexsort(votes[::-1])]
        agrees_with_next = ~(changes(rows) | changes(template_ids))[1:] & (
            np.diff(offsets) <= self._slack[template_ids[1:]]
        )
        return np.unique(votes[:, :-1][:, agrees_with_next], axis=1).T.tolist()

    def _verify(
        self, words: np.ndarray, template_id: int, offset: int
    ) -> tuple[int, int, float] | None:
        wording = self._wordings[template_id]
        slack = int(self._slack[template_id])
        region = words[max(offset - slack, 0) : offset + len(wording) + slack].tolist()
        if not all(
            _contains_phrase(region, phrase) for phrase in self._keys[template_id]
        ):
            return None
        lcs_length = _longest_common_subsequence(wording, region)
        if lcs_length < len(wording) - slack:
            return None
        return (
            max(offset, 0),
            min(offset + len(wording), len(words)),
            lcs_length / len(wording),
        )

    def _number(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        return (
            pc.index_in(words.spellings, self._vocabulary).fill_null(-1).to_numpy(),
            words.bounds,
        )

    def _numbered(self, text: str) -> list[int]:
        return self._number(pa.array([text]))[0].tolist()


def _record_best_match(
    matches: list[tuple],
    template_id: int,
    match: tuple[int, int, float] | None,
    is_exact: bool,
) -> None:
    """Add a match to ``matches``. A modified notice can match at several nearby offsets, so keep only the best score."""
    if not match:
        return
    start, end, score = match
    last_template_id, last_start, _, last_score = (
        matches[-1] if matches else (None, 0, 0, 0)
    )
    if (
        last_template_id != template_id
        or 2 * (start - last_start) >= end - start
        or is_exact
    ):
        matches.append((template_id, *match))
    elif score > last_score:
        matches[-1] = (template_id, *match)


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(
        words[start : start + len(phrase)] == phrase for start in range(len(words))
    )


def _longest_common_subsequence(wording: list[int], region: list[int]) -> int:
    """Return the LCS length using the bit-parallel algorithm, with one bit per word of ``wording``."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(wording):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(wording)) - 1
    for word in region:
        matched = unmatched & position_masks.get(word, 0)
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(wording) - unmatched.bit_count()
