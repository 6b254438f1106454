"""Readers of stored tables.

A table is a Parquet file or folder.  The test-data layout keeps each table
in ``<folder>/<name>.parquet``; jobs take that folder as an argument.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.session import new_work_dir
from ledgerline.sources import fs


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def typed_empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame with the given columns and types."""
    return spark.createDataFrame([], schema)


_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Removes, at its end, the tables that :func:`stored` has written within it; nothing may read them later."""
    own: list[str] = []
    outer = _scratch.set(own)
    try:
        yield
    finally:
        _scratch.reset(outer)
        for path in own:
            fs.remove(spark, path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the shared checkpoint folder and read from there."""
    path = new_work_dir(df.sparkSession, name)
    if (own := _scratch.get()) is not None:
        own.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_rows(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    change: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] = (),
    before: Callable[[DataFrame], None] | None = None,
) -> None:
    """Store ``change(rows)`` in place of a table's rows, so that none of its old files is left.

    The new rows are first written beside the table.  If a run is stopped while
    it replaces the old ones, call this again before anything else is written to
    the table: it then takes the rows from there.  ``before`` gets the new rows
    just before the old ones go.
    """
    beside = f"{path}-new"
    stopped = fs.has_success_marker(spark, beside) and not fs.has_success_marker(spark, path)
    if not stopped:
        change(spark.read.schema(schema).parquet(path)).write.mode("overwrite").parquet(beside)
    new = spark.read.schema(schema).parquet(beside)
    if stopped:
        new = change(new)
    if before:
        before(new)
    new.write.partitionBy(*partition_by).option("partitionOverwriteMode", "static").mode("overwrite").parquet(path)
    typed_empty(spark, schema).write.mode("overwrite").parquet(beside)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Parquet table, a single file or a folder of files.

    A file stream needs a folder, so a single file is read from its parent
    folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)
