"""Shared training utilities: size-limited sampling and the AdamW optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from tillstar.llm.documents import (
    DOC_KEY_COLUMNS,
    semi_join_documents,
    select_keyed_text,
    store,
)

Weights = dict[str, np.ndarray]


def sample_documents(docs: DataFrame, max_documents: int, max_bytes: int) -> DataFrame:
    """Sample distinct, untruncated documents with their keys, within both limits. Hash ordering makes it deterministic."""
    sizes = select_keyed_text(docs).select(
        *DOC_KEY_COLUMNS, octet_length("text").alias("size")
    )
    sizes = sizes.filter(col("size") <= max_bytes).distinct()
    sort_keys = [xxhash64(*DOC_KEY_COLUMNS), *DOC_KEY_COLUMNS]
    candidates = (
        sizes.orderBy(*sort_keys)
        .limit(max_documents)
        .withColumn("total", F.sum("size").over(Window.orderBy(*sort_keys)))
    )
    sampled_keys = store(
        candidates.filter(col("total") <= max_bytes).select(*DOC_KEY_COLUMNS)
    )
    return select_keyed_text(semi_join_documents(docs, sampled_keys)).distinct()


def sample_by_hash(df: DataFrame, sample_size: int, total_rows: int) -> DataFrame:
    """Return up to ``sample_size`` rows with the lowest hashes, prefiltering by hash to keep the sort small."""
    row_hash = xxhash64(*df.columns)
    return (
        df.filter(
            row_hash < 2.0**64 * ((2 * sample_size + 100) / max(total_rows, 1) - 0.5)
        )
        .orderBy(row_hash)
        .limit(sample_size)
    )


def train_adamw(
    weights: Weights,
    compute_gradients: Callable[[], Weights],
    steps: int,
    rate: float,
    decay: float = 0.0,
) -> None:
    """Update ``weights`` in place using AdamW, with gradient clipping and a learning rate that decays to zero."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        grads = compute_gradients()
        norm = max(
            1.0, sum(float(np.vdot(grad, grad)) for grad in grads.values()) ** 0.5
        )
        for name, grad in grads.items():
            first_moments[name] += 0.1 * (grad / norm - first_moments[name])
            second_moments[name] += 0.01 * ((grad / norm) ** 2 - second_moments[name])
            update = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8)
            )
            weights[name] -= (
                rate * min(1.0, 2 - 2 * step / steps) * (update + decay * weights[name])
            )


def init_weights(rng: np.random.Generator, *shape: int, fan_in: int) -> np.ndarray:
    return (rng.standard_normal(shape) / fan_in**0.5).astype(np.float32)
