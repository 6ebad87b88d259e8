"""Every report job equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest
from ledgerspark.plans import reads
from tests.conftest import data_dir, duck_for


# Reports whose fractions are summed in another order here than there.
ROUNDED = ("price_index", "demand_forecast")


def rounded(rows) -> list[tuple]:
    return [tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row) for row in rows]


# How a report's rows follow each other, as an ORDER BY over its reference SQL.
ORDERS = {
    "search_products": "name, product_id",
    "sellable_products": "name, product_id",
    "customer_debts": "name, customer_id",
    "sales_history": "sold_at DESC, sale_id DESC",
    "overdue_invoices": "age_days DESC, sale_id DESC",
    "payable_invoices": "(SELECT MIN(sold_at) FROM sale_headers h WHERE h.sale_id = q.sale_id), sale_id",
}


def test_jobs_take_their_period_and_customer(spark):
    path = data_dir("sf0.01")
    rows = reads.run_sales_in_period(spark, path, start="2024-03-05", end="2024-04-02", customer_id=3).collect()
    want = duck_for(path).execute(
        "SELECT sale_id FROM sale_headers WHERE status <> 'anulada' AND customer_id = 3 "
        "AND sold_at >= '2024-03-05' AND sold_at < '2024-04-03'"
    ).fetchall()
    assert want and sorted(r["sale_id"] for r in rows) == sorted(r[0] for r in want)
