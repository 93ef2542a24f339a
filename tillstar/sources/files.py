"""File utilities built on the Hadoop FileSystem API."""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than a table written by Spark."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, spark_output_glob = _get_filesystem_and_path(
        spark, f"{path}/{{part-*,_*,.*,*=*}}"
    )
    if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > len(
        fs.globStatus(spark_output_glob) or ()
    ):
        raise FileExistsError(
            f"{path} holds something other than a table and is left as it is"
        )


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under ``parent``. Only that directory is deleted on application exit."""
    temp_dir = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def passing_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Like :func:`create_temp_dir`, but delete the directory as soon as the ``with`` block exits."""
    temp_dir = create_temp_dir(spark, parent, prefix)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def drafted_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and, if the block succeeds, rename it to ``path``, which must not already exist."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    yield staging_path
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another run")


class TempDirAllocator:
    """Allocates unique subdirectory names under a parent directory and only ever deletes the ones it allocated."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self._locations = {}

    def new_name(self) -> str:
        name = uuid4().hex
        self._locations[name] = _get_filesystem_and_path(
            self._spark, f"{self._parent}/{name}"
        )
        return name

    def remove_all_but(self, names_to_keep: Collection[str]) -> None:
        for name in self._locations.keys() - names_to_keep:
            fs, hadoop_path = self._locations.pop(name)
            fs.delete(hadoop_path, True)


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Atomically write a small JSON record to ``path``, which must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, staging_path = _get_filesystem_and_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    )
    stream = fs.create(staging_path)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")
