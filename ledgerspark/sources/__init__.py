"""Reading and writing ledger tables: Parquet ledgers, database tables, exports."""

from ledgerspark.sources.ledger_io import (
    compact_ledger,
    latest_version,
    ledger_locations,
    load_ledger,
    load_version,
    open_ledger,
    publish_ledger,
    read_table,
    shared_root,
    table_fingerprint,
    write_ledger,
)

__all__ = [
    "compact_ledger",
    "latest_version",
    "ledger_locations",
    "load_ledger",
    "load_version",
    "open_ledger",
    "publish_ledger",
    "read_table",
    "shared_root",
    "table_fingerprint",
    "write_ledger",
]
