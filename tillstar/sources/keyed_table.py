"""Merge-on-read upserts on plain Parquet for incremental batch jobs.

Each batch writes only its own rows as a new part, then commits a manifest listing the table's parts. A batch is
not visible until its manifest exists, so a failure at any point is safe, and a committed batch is never applied
twice. Reads deduplicate the parts by key. A table supports only one writer at a time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last, lit
from pyspark.sql.types import StructType

from tillstar.operators.dedup import first_per_key
from tillstar.operators.joins import (
    join_group_metrics,
    fits_broadcast,
    union_by_name,
    filter_by_keys,
)
from tillstar.operators.skew import estimated_bytes
from tillstar.sources.files import TempDirAllocator, list_names, read_json, write_record
from tillstar.sources.literals import create_literal_df

# Above this part count, the newest parts are compacted into one.
MAX_PARTS = 8
# A writer deletes a part it wrote only after it has been unreferenced for this many batches, so readers can finish.
READABLE_VERSIONS = 8

Batch = int | str
MetricsFn = Callable[[DataFrame, DataFrame, dict], dict]
DedupOrder = Mapping[str, Literal["lowest", "highest"]]


class KeyedTable:
    """A Parquet-backed table with one row per ``key``. Keys are compared null-safely.

    Rows with the same key are deduplicated by the ``prefer`` ordering (nulls last), with ties going to the most
    recently merged row. Since this happens on read, merging a batch does not require reading the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType,
        prefer: DedupOrder | None = None,
    ):
        self.spark, self.path = spark, path
        self.key = list(key)
        self.schema = schema.toNullable()
        self.prefer = dict(prefer or {})
        manifest_names = list_names(spark, f"{path}/batches")
        self._records = {
            name.partition("-")[2].removesuffix(".json"): f"{path}/batches/{name}"
            for name in manifest_names
        }
        latest_manifest = (
            read_json(spark, f"{path}/batches/{manifest_names[-1]}")
            if manifest_names
            else {}
        )
        self._parts = latest_manifest.get("parts", [])
        self._latest_counts = latest_manifest.get("counts", {})
        self._written = TempDirAllocator(spark, f"{path}/parts")
        self._recent = deque(maxlen=READABLE_VERSIONS)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table using the key, schema and ordering in its latest manifest."""
        manifest_names = list_names(spark, f"{path}/batches")
        if not manifest_names:
            raise FileNotFoundError(f"No batch has been merged into {path}")
        latest_manifest = read_json(spark, f"{path}/batches/{manifest_names[-1]}")
        return cls(
            spark,
            path,
            latest_manifest["key"],
            StructType.fromJson(latest_manifest["schema"]),
            latest_manifest["prefer"],
        )

    def read(self) -> DataFrame:
        return self._current_rows(self._parts)

    def rows_matching(
        self, rows: DataFrame, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows that match ``rows`` on the key, or on the subset of key columns in ``on``."""
        if not self._parts:
            return self.read()
        on = list(on or self.key)
        versions_df = filter_by_keys(self._versions(self._parts), rows, on)
        return (
            self._best(versions_df)
            if len(self._parts) > 1
            else versions_df.drop("_part")
        )

    @property
    def batch_count(self) -> int:
        return len(self._records)

    def has_batch(self, batch: Batch) -> bool:
        return str(batch) in self._records

    def counts(self, batch: Batch) -> dict:
        """Return the metrics recorded for a committed batch."""
        return read_json(self.spark, self._records[str(batch)])["counts"]

    def upsert(
        self, batch: Batch, rows: DataFrame, metrics_fn: MetricsFn | None = None
    ) -> None:
        """Merge a batch unless it is already committed. Without ``prefer``, ``rows`` must be unique by key.

        ``metrics_fn`` returns the metrics to record. It receives the deduplicated batch, the existing rows for
        its keys, and the previous batch's metrics.
        """
        if self.has_batch(batch):
            return
        new_part = self._write_part(
            self._best(rows.withColumn("_part", lit(0))) if self.prefer else rows
        )
        incoming_df = self._read_part(new_part)
        manifest = {
            "key": self.key,
            "prefer": self.prefer,
            "schema": self.schema.jsonValue(),
            "counts": (
                metrics_fn(
                    incoming_df, self.rows_matching(incoming_df), self._latest_counts
                )
                if metrics_fn
                else {}
            ),
            "parts": self._folded([*self._parts, new_part]),
        }
        manifest_path = f"{self.path}/batches/{len(self._records):09d}-{batch}.json"
        write_record(self.spark, manifest_path, manifest)
        self._records[str(batch)], self._parts, self._latest_counts = (
            manifest_path,
            manifest["parts"],
            manifest["counts"],
        )
        self._recent.append(self._parts)
        self._written.remove_all_but(
            {part for version in self._recent for part in version}
        )

    def unused_parts(self) -> list[str]:
        """Return the paths of unreferenced parts. Parts from earlier runs are left to external retention cleanup."""
        stored_parts = list_names(self.spark, f"{self.path}/parts")
        return [
            f"{self.path}/parts/{part}"
            for part in stored_parts
            if part not in self._parts
        ]

    def _current_rows(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return create_literal_df(self.spark, [], self.schema)
        base_df = self._read_part(parts[0])
        if len(parts) == 1:
            return base_df
        changed_keys_df = self._versions(parts[1:]).select(*self.key)
        if fits_broadcast(base_df) or not fits_broadcast(changed_keys_df):
            return self._best(self._versions(parts))
        # Large base part with few changes: shuffle only the rows of the changed keys.
        changed_df = join_group_metrics(
            self._versions(parts), changed_keys_df, self.key, "left_semi"
        )
        return union_by_name(
            [
                join_group_metrics(base_df, changed_keys_df, self.key, "left_anti"),
                self._best(changed_df),
            ]
        )

    def _folded(self, parts: list[str]) -> list[str]:
        """Compact the newest parts, including an older part only once their combined size reaches half of its size."""
        if len(parts) <= MAX_PARTS:
            return parts
        sizes = [estimated_bytes(self._read_part(part)) for part in parts]
        compact_from = len(parts) - 2
        while compact_from and sizes[compact_from - 1] <= 2 * sum(sizes[compact_from:]):
            compact_from -= 1
        return [
            *parts[:compact_from],
            self._write_part(self._current_rows(parts[compact_from:])),
        ]

    def _versions(self, parts: Sequence[str]) -> DataFrame:
        return union_by_name(
            self._read_part(part).withColumn("_part", lit(index))
            for index, part in enumerate(parts)
        )

    def _best(self, versions_df: DataFrame) -> DataFrame:
        sort_fns = {"lowest": asc_nulls_last, "highest": desc_nulls_last}
        order_by = [
            sort_fns[direction](column) for column, direction in self.prefer.items()
        ]
        return first_per_key(versions_df, self.key, [*order_by, desc("_part")]).drop(
            "_part"
        )

    def _read_part(self, part: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/parts/{part}")

    def _write_part(self, rows: DataFrame) -> str:
        part = self._written.new_name()
        rows.to(self.schema).write.parquet(f"{self.path}/parts/{part}")
        return part
