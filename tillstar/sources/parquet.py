"""Read and write Parquet tables: the raw exports and the job outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.sources.files import exists, read_json, require_replaceable, write_record
from tillstar.sources.schemas import SCHEMAS
from tillstar.star import Star

COMPRESSION = "zstd"

_SCHEMA_FILE = "_columns.json"


def read_with_declared_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or directory using the declared schema of the export or feed ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_export(spark: SparkSession, source: str, table: str) -> DataFrame:
    return read_with_declared_schema(spark, f"{source}/{table}.parquet", table)


def read_raw_star(spark: SparkSession, source: str) -> Star:
    """Read the five Parquet exports in ``source`` without cleaning them."""
    return Star(lambda table: read_export(spark, source, table))


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the stored table.

    The schema file is written last. It acts as a commit marker and provides the schema even if the table is empty.
    """
    require_replaceable(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", compression=COMPRESSION
    )
    writer.options(**options).partitionBy(*partition_by).parquet(path)
    write_record(rows.sparkSession, f"{path}/{_SCHEMA_FILE}", rows.schema.jsonValue())
    return _read_with_schema(rows.sparkSession, path, rows.schema)


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`replace_table`. Raise ``FileNotFoundError`` if the write did not complete."""
    if not exists(spark, f"{path}/{_SCHEMA_FILE}"):
        raise FileNotFoundError(
            f"{path} holds no finished table; run the job that loads it"
        )
    return _read_with_schema(
        spark, path, StructType.fromJson(read_json(spark, f"{path}/{_SCHEMA_FILE}"))
    )


def _read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)
