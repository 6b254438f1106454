"""Column expressions used by the operators; all are built-in Spark functions."""

from ledgerline.functions.hashing import record_id, row_hash
from ledgerline.functions.latency import latency_ms
from ledgerline.functions.names import archive_table_name, raw_table_name
from ledgerline.functions.payload import with_contract_violations, with_profile_fields

__all__ = [
    "archive_table_name",
    "latency_ms",
    "raw_table_name",
    "record_id",
    "row_hash",
    "with_contract_violations",
    "with_profile_fields",
]
