"""DataFrame operators of the ledger: reports, validations and batch changes."""
