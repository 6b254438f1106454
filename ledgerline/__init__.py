"""ledgerline: log ingestion and change data capture on Spark DataFrames.

The library turns a topic of binary messages into a raw table with a
replay-stable record id, keeps a replay archive, and turns the raw table's
change feed into a current-state table (SCD type 1), a history table
(SCD type 2), a quarantine and audit tables, with data-quality and latency
reports beside them.

Layout:

* ``functions``  column expressions: record ids, payload parsing, latency.
* ``sources``    table, change-log, archive and topic readers and writers.
* ``operators``  DataFrame -> DataFrame building blocks (CDC, quality, deletes).
* ``streaming``  Structured Streaming jobs built from the same operators.
* ``plans``      the profile jobs, composed end to end over a table folder.
"""

__version__ = "0.1.0"
