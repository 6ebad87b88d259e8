"""Billing, inventory and receivables analytics on Spark.

The library keeps a shop's ledger (catalogue, customers, sales, sale lines and
account payments) as Parquet tables and answers the shop's questions with
plain DataFrame functions: revenue, stock alerts, customer debt, invoice aging.
Batches of catalogue edits, checkouts and payments are applied as set-based
Spark jobs that publish a new ledger version, and Structured Streaming keeps
daily sales, stock and invoice balances current.
"""

from ledgerspark.schema import Ledger

__all__ = ["Ledger"]
