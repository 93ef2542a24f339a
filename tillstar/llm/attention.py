"""Attention-based multiple-instance learning over passages (Ilse, Tomczak and Welling, 2018).

Each text is a bag of passages, labelled only at the bag level. The model encodes each passage, pools the encodings
with gated attention and scores the result, so a few low-quality passages can determine the score of a long text.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tillstar.llm.arrays import (
    lengths_to_bounds,
    changes,
    flatten_to_bytes,
    element_row_indices,
    row_indices_at,
    concat_ranges,
    slice_by_size,
    stable_argsort,
)
from tillstar.llm.learning import Weights, train_adamw, init_weights
from tillstar.llm.words import split_words

PASSAGE_BYTES = 512
MAX_WORD_LENGTH = 15
WORD_BUCKETS = 64
NUM_FEATURES = 256 + MAX_WORD_LENGTH + 1 + WORD_BUCKETS + 5
ENCODING, ATTENTION = 32, 16


class Bags(NamedTuple):
    """A feature matrix with one row per passage, and the bounds that group the passages by text."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        sizes = np.diff(self.bounds)[indices]
        return Bags(
            self.features[concat_ranges(self.bounds[indices], sizes)].astype(
                np.float32
            ),
            lengths_to_bounds(sizes),
        )


def build_passage_bags(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of at most :data:`PASSAGE_BYTES`. An empty text yields one empty passage.

    Passage features are the relative frequencies of bytes, word lengths and hashed words, plus repetition rates and
    size. A square-root transform gives weight to rare features without fitting a scaler on a sample.
    """
    data, text_bounds = flatten_to_bytes(texts)
    sizes = np.diff(text_bounds)
    counts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    text_idx = element_row_indices(lengths_to_bounds(counts))
    passage_bounds = np.append(
        text_bounds[text_idx]
        + concat_ranges(np.zeros_like(counts), counts)
        * sizes[text_idx]
        // counts[text_idx],
        len(data),
    )

    words = split_words(texts)
    hashes = words.hashes()
    word_text_idx = element_row_indices(words.bounds)
    passage_idx = row_indices_at(
        passage_bounds, text_bounds[word_text_idx] + words.starts
    )
    trigram_hashes = (
        hashes + np.roll(hashes, 1) * np.uint64(3) + np.roll(hashes, 2) * np.uint64(7)
    )
    repeat_masks = [
        ~(changes(hashes) | changes(word_text_idx)),
        _duplicate_mask(hashes, passage_idx),
    ]
    repeat_masks.append(
        _duplicate_mask(
            np.where(_leading_words_mask(word_text_idx), hashes, trigram_hashes),
            word_text_idx,
        )
    )

    def compute_frequencies(
        rows: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        histogram = (
            np.bincount(rows * num_bins + values, minlength=len(text_idx) * num_bins)
            .reshape(-1, num_bins)
            .astype(np.float32)
        )
        return histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)

    columns = [
        compute_frequencies(
            element_row_indices(passage_bounds), np.frombuffer(data, np.uint8), 256
        ),
        compute_frequencies(
            passage_idx,
            np.minimum(words.ends - words.starts, MAX_WORD_LENGTH),
            MAX_WORD_LENGTH + 1,
        ),
        compute_frequencies(
            passage_idx, (hashes % WORD_BUCKETS).view(np.int64), WORD_BUCKETS
        ),
        *[compute_frequencies(passage_idx, mask, 2)[:, 1] for mask in repeat_masks],
        np.diff(passage_bounds) / PASSAGE_BYTES,
        1 / (1 + np.bincount(passage_idx, minlength=len(text_idx))),
    ]
    return Bags(
        np.sqrt(np.column_stack([column.astype(np.float32) for column in columns])),
        lengths_to_bounds(counts),
    )


def _leading_words_mask(text_idx: np.ndarray) -> np.ndarray:
    """Flag the first two words of each text, whose trigrams would cross a text boundary."""
    return changes(text_idx) | np.roll(changes(text_idx), 1)


def _duplicate_mask(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    keys = groups << 28 | (hashes >> 36).view(np.int64)
    order = stable_argsort(keys)
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = ~changes(keys[order])
    return is_duplicate


class _Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    weights: Weights

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        steps: int = 600,
        batch_size: int = 64,
        seed: int = 0,
    ) -> Self:
        """Train by minimising cross-entropy against labels in [0, 1]. With no training data, every text scores 0.5."""
        rng = np.random.default_rng(seed)
        model = cls(
            {
                "encoder": init_weights(
                    rng, NUM_FEATURES, ENCODING, fan_in=NUM_FEATURES
                ),
                "encoder_bias": np.zeros(ENCODING, np.float32),
                "content": init_weights(rng, ENCODING, ATTENTION, fan_in=ENCODING),
                "gate": init_weights(rng, ENCODING, ATTENTION, fan_in=ENCODING),
                "attention": init_weights(rng, ATTENTION, fan_in=ATTENTION),
                "output": np.zeros(ENCODING, np.float32),
                "output_bias": np.zeros(1, np.float32),
            }
        )
        if not len(texts):
            return model
        bags = _compact_bags(texts)

        def compute_batch_gradients() -> Weights:
            batch_idx = rng.integers(len(texts), size=batch_size)
            return model.gradients(
                bags.take(batch_idx), labels[batch_idx].astype(np.float32)
            )

        train_adamw(model.weights, compute_batch_gradients, steps, rate=0.01, decay=0.1)
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        slice_scores = [
            self.forward(build_passage_bags(texts[row_slice])).scores
            for row_slice in slice_by_size(texts)
        ]
        return np.concatenate([np.empty(0), *slice_scores])

    def forward(self, bags: Bags) -> _Activations:
        weights = self.weights
        bag_starts = bags.bounds[:-1]
        bag_idx = element_row_indices(bags.bounds)
        encoded = np.tanh(bags.features @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        attention_logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_starts)[bag_idx]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_idx]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _Activations(encoded, content, gate, attention, pooled, scores)

    def gradients(self, bags: Bags, labels: np.ndarray) -> Weights:
        weights = self.weights
        bag_idx = element_row_indices(bags.bounds)
        encoded, content, gate, attention, pooled, scores = self.forward(bags)
        d_logit = (scores - labels) / len(labels)
        d_pooled = np.outer(d_logit, weights["output"])[bag_idx]
        d_attention_logits = attention * ((encoded - pooled[bag_idx]) * d_pooled).sum(
            axis=1
        )
        d_product = np.outer(d_attention_logits, weights["attention"])
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_encoded *= 1 - encoded**2
        return {
            "encoder": bags.features.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": (content * gate).T @ d_attention_logits,
            "output": pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }


def _compact_bags(texts: pa.Array) -> Bags:
    features, sizes = [], []
    for row_slice in slice_by_size(texts):
        bags = build_passage_bags(texts[row_slice])
        features.append(bags.features.astype(np.float16))
        sizes.append(np.diff(bags.bounds))
    return Bags(np.concatenate(features), lengths_to_bounds(np.concatenate(sizes)))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
