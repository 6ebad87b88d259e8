"""Runnable jobs: each takes a session and a ledger directory and returns a DataFrame.

Reports run with their default parameters (as_of 2024-12-20 12:00:00 and the
31 dates ending on it); batch jobs publish a new ledger version under the
session's shared folder and return a per-request outcome.
"""
