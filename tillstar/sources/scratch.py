"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared directory set in ``spark.checkpoint.dir``. If none is set, the session's
warehouse directory is used, provided that all executors can access it.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.files import create_temp_dir, passing_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SETTLED_ROWS = 10_000

_single_machine_root: str | None = None
_scope_root: ContextVar[str | None] = ContextVar("scope_root", default=None)


def set_local_scratch_root(folder: str) -> None:
    """Set the scratch root for local-mode sessions that have no checkpoint directory. Ignored on clusters."""
    global _single_machine_root
    _single_machine_root = folder


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that all executors can access. It lasts until the application exits."""
    return create_temp_dir(spark, _resolve_shared_root(spark), f"tillstar-{purpose}")


def scoped_scratch_dir(
    spark: SparkSession, purpose: str
) -> AbstractContextManager[str]:
    """Like :func:`create_scratch_dir`, but delete the directory when the ``with`` block exits."""
    return passing_folder(spark, _resolve_shared_root(spark), f"tillstar-{purpose}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch directories that this thread created inside the block."""
    with scoped_scratch_dir(spark, "scope") as folder:
        token = _scope_root.set(folder)
        try:
            yield
        finally:
            _scope_root.reset(token)


def _resolve_shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = (
        _scope_root.get()
        or spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or context.getCheckpointDir()
    )
    if root:
        return root
    warehouse_scratch_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
    if context.master.partition("[")[0] == "local":
        return _single_machine_root or warehouse_scratch_dir
    if warehouse_scratch_dir.startswith("file:"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return warehouse_scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it can be reused without recomputation."""
    return _write_and_read_back(rows, create_scratch_dir(rows.sparkSession, "table"))


@contextmanager
def materialized(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the data when the block exits. ``options`` are passed to the writer."""
    with scoped_scratch_dir(rows.sparkSession, "table") as folder:
        yield _write_and_read_back(rows, folder, **options)


def _write_and_read_back(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def settle(df: DataFrame) -> DataFrame:
    """Eagerly evaluate a small aggregate so that Spark has accurate size statistics when it plans a join.

    Results of up to :data:`SETTLED_ROWS` rows are collected and inlined in the plan. Larger ones are materialized.
    """
    head = df.limit(SETTLED_ROWS + 1).toArrow()
    if head.num_rows > SETTLED_ROWS:
        return materialize(df)
    return df.sparkSession.createDataFrame(head, df.schema)
