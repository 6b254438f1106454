"""Appending by column name, with a schema check before anything is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """Raised when a source's columns do not fit the target table."""


def _fits(source: T.DataType, target: T.DataType) -> bool:
    if source == target:
        return True
    widening = {
        T.ByteType: (T.ShortType, T.IntegerType, T.LongType),
        T.ShortType: (T.IntegerType, T.LongType),
        T.IntegerType: (T.LongType,),
        T.FloatType: (T.DoubleType,),
        T.DateType: (T.TimestampType,),
        T.NullType: (T.DataType,),
    }
    return isinstance(target, widening.get(type(source), ()))


def align_by_name(source: DataFrame, target_schema: T.StructType) -> DataFrame:
    """``source`` with its columns placed by name in the target's order.

    Fails when a column is missing on either side or a type does not fit
    (same type, or a safe widening such as int to bigint).
    """
    src = {f.name: f.dataType for f in source.schema.fields}
    tgt = {f.name: f.dataType for f in target_schema.fields}
    extra = sorted(set(src) - set(tgt))
    missing = sorted(set(tgt) - set(src))
    if extra or missing:
        raise SchemaMismatch(f"columns do not match the target: extra {extra}, missing {missing}")
    bad = [n for n in tgt if not _fits(src[n], tgt[n])]
    if bad:
        raise SchemaMismatch(f"column types do not fit the target: {bad}")
    return source.select(*[source[n].cast(tgt[n]).alias(n) for n in tgt])


def append_by_name(source: DataFrame, target_path: str, target_schema: T.StructType) -> None:
    """Append ``source`` to the Parquet table at ``target_path``, by column name."""
    align_by_name(source, target_schema).write.mode("append").parquet(target_path)
