"""A stored table that a stream updates in place, by buckets of its key.

Rows lie in cells: a bucket, which is a hash of the key, and a part of it, such
as a range of time.  Each cell has two slots.  An update writes the cells that
it touches into their other slot and then records, in one small file, which slot
of each cell counts.  A stop before that leaves the old rows in force; a
repeated update finds itself recorded and does nothing.  Storage stays within
two versions of the table.  A reader keeps seeing the rows it started with until
its cells have been updated twice.

A table whose cells have grown too large is written once more with more buckets,
before the next update.  All such tables together have had a third of its rows
at most; their files stay.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources import fs
from ledgerline.sources.tables import replace_rows, typed_empty

#: Buckets of a new table, and how many times more it gets when it has grown.
BUCKETS, GROWTH = 8, 4
#: Mean rows of a cell from which a table gets more buckets.
CELL_ROWS = 1_000_000

Cell = tuple[int, int]


@dataclass(frozen=True)
class Record:
    """What is in force: the last update, the number of buckets, the most rows there can be, and the slot of each cell."""

    number: int = -1
    batch: int = -1
    buckets: int = BUCKETS
    rows: int = 0
    cells: dict[Cell, int] = field(default_factory=dict)


class BucketedTable:
    """A table of ``schema`` in ``root``, in at least ``buckets`` buckets of column ``key``, each in parts by ``part``, a whole number."""

    def __init__(self, root: str, key: str, schema: T.StructType, buckets: int = BUCKETS, part: Column | None = None, cell_rows: int = CELL_ROWS):
        self.root = root.rstrip("/")
        self.key = key
        self.schema = schema
        self.buckets = buckets
        self.part = F.lit(0) if part is None else part
        self.cell_rows = cell_rows

    def record(self, spark: SparkSession) -> Record:
        found = [Record(buckets=self.buckets)]
        for turn in (0, 1):
            if text := fs.text(spark, f"{self.root}/update-{turn}.json"):
                own = json.loads(text)
                found.append(Record(**own | {"cells": {(bucket, part): slot for bucket, part, slot in own["cells"]}}))
        return max(found, key=lambda r: r.number)

    def _put(self, spark: SparkSession, record: Record) -> Record:
        cells = [(*cell, slot) for cell, slot in sorted(record.cells.items())]
        fs.put_text(spark, f"{self.root}/update-{record.number % 2}.json", json.dumps(vars(record) | {"cells": cells}))
        return record

    def _folder(self, buckets: int) -> str:
        return f"{self.root}/rows/buckets={buckets}"

    def _cell(self, buckets: int) -> list[Column]:
        return [F.pmod(F.hash(self.key), F.lit(buckets)).alias("bucket"), self.part.cast("int").alias("part")]

    def _read(self, spark: SparkSession, record: Record, wanted: Iterable[Cell]) -> DataFrame:
        paths = [f"{self._folder(record.buckets)}/bucket={b}/part={p}/slot={record.cells[b, p]}" for b, p in sorted(wanted) if (b, p) in record.cells]
        return spark.read.schema(self.schema).parquet(*paths) if paths else typed_empty(spark, self.schema)

    def _write(self, rows: DataFrame, buckets: int, cells: dict[Cell, int]) -> None:
        """Write whole cells into the given slots."""
        slots = rows.sparkSession.createDataFrame([(*cell, slot) for cell, slot in cells.items()], "bucket int, part int, slot int")
        # One short row per cell; without the hint, the rows would be dealt by cell for the join and once more to be written.
        placed = rows.select(*self.schema.names, *self._cell(buckets)).join(F.broadcast(slots), ["bucket", "part"])
        writer = placed.hint("rebalance", "bucket", "part").write.partitionBy("bucket", "part", "slot")
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(self._folder(buckets))

    def _grown(self, spark: SparkSession, record: Record) -> Record:
        """The record, after the table was written with more buckets if it needs them."""
        if not record.cells:
            return replace(record, buckets=max(record.buckets, self.buckets))
        rows, buckets = self._read(spark, record, record.cells), max(record.buckets, self.buckets)
        if record.rows > self.cell_rows * len(record.cells):
            record = replace(record, rows=rows.count())
            if record.rows > self.cell_rows * len(record.cells):
                buckets = max(buckets, GROWTH * record.buckets)
        if buckets == record.buckets:
            return record
        cells = {tuple(r): 0 for r in rows.select(*self._cell(buckets)).distinct().collect()}
        self._write(rows, buckets, cells)
        return self._put(spark, Record(record.number + 1, record.batch, buckets, record.rows, cells))

    def rows(self, spark: SparkSession) -> DataFrame:
        record = self.record(spark)
        return self._read(spark, record, record.cells)

    def update(self, new: DataFrame, batch_id: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> list[Cell]:
        """Store ``merge(stored and new rows, new rows)`` for the cells that ``new`` touches; returns these cells.

        ``merge`` must leave rows in their cells, and at least one in each.
        """
        spark = new.sparkSession
        record = self.record(spark)
        if record.batch >= batch_id:
            return []
        record = self._grown(spark, record)
        new = new.select(*self.schema.names).persist()
        counts = {(r["bucket"], r["part"]): r["count"] for r in new.groupBy(*self._cell(record.buckets)).count().collect()}
        slots = {cell: 1 - record.cells.get(cell, 1) for cell in counts}
        if counts:
            merged = merge(self._read(spark, record, counts).unionByName(new), new).select(*self.schema.names)
            self._write(merged, record.buckets, slots)
        new.unpersist()
        self._put(spark, Record(record.number + 1, batch_id, record.buckets, record.rows + sum(counts.values()), record.cells | slots))
        return sorted(counts)

    def remove(self, keys: DataFrame) -> None:
        """Remove all rows of the given keys, also from slots and files that no longer count."""
        spark = keys.sparkSession
        record = self.record(spark)
        for name in fs.list_names(spark, f"{self.root}/rows"):
            if name != f"buckets={record.buckets}":
                typed_empty(spark, self.schema).write.mode("overwrite").parquet(f"{self.root}/rows/{name}")
        if not record.cells:
            return
        place = ["bucket", "part", "slot"]
        in_force = spark.createDataFrame([(*cell, slot) for cell, slot in record.cells.items()], "bucket int, part int, slot int")

        def forget_emptied(rows: DataFrame) -> None:
            left = {(r["bucket"], r["part"]): r["slot"] for r in rows.select(*place).distinct().collect()}
            self._put(spark, replace(record, number=record.number + 1, cells=left))

        schema = T.StructType([*self.schema.fields, *in_force.schema.fields])
        replace_rows(
            spark,
            self._folder(record.buckets),
            schema,
            lambda rows: rows.join(in_force, place, "left_semi").join(keys, self.key, "left_anti").select(*schema.names).hint("rebalance", "bucket", "part"),
            place,
            forget_emptied,
        )
