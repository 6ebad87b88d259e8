"""However well rows compress, no task joins or groups more than its share of them."""

from __future__ import annotations

import re

import pytest

from ledgerspark import schema as S
from ledgerspark.operators import baskets, common, history, integrity
from ledgerspark.schema import Ledger

SALES, LINES, SHARE = 400, 2000, 50


@pytest.fixture()
def ledger(spark, monkeypatch) -> Ledger:
    monkeypatch.setattr(common, "TASK_ROWS", SHARE)

    def table(schema, rows, **columns):
        given = [f"CAST({columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields]
        return spark.range(rows).selectExpr(*given)

    sold_at = "timestamp'2024-09-01 10:00:00' + make_interval(0, 0, 0, cast(id % 60 as int))"
    return Ledger(
        products=table(S.PRODUCTS, 20, product_id="id", name="'x'", price="1", stock="1", min_stock="1"),
        customers=table(S.CUSTOMERS, 5, customer_id="id", name="'x'"),
        sales=table(S.SALES, SALES, sale_id="id", sold_at=sold_at, subtotal="5", total="5", payment_method="'Efectivo'", status="'pagada'"),
        sale_items=table(
            S.SALE_ITEMS, LINES, item_id="id", sale_id=f"id % {SALES}", product_id=f"(id + id div {SALES}) % 20",
            product_name="'x'", quantity="1", unit_price="1", subtotal="1",
        ),
        payments=table(S.PAYMENTS, 0),
    )


def _tasks(df, key: str) -> int:
    """The fewest tasks that a shuffle by ``key`` deals to."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return min(int(n) for n in re.findall(rf"hashpartitioning\({key}#\d+L?, (?:part#\d+, )?(\d+)\)", plan))


def test_price_index_deals_lines_by_their_number(ledger):
    index = history.price_index(ledger)
    assert _tasks(index, "sale_id") >= LINES // SHARE
    assert [r["price_index"] for r in index.collect()] == [100.0, 100.0]


def test_forecast_deals_lines_by_their_number(ledger):
    forecast = history.demand_forecast(ledger, "2024-10-31")
    assert _tasks(forecast, "sale_id") >= LINES // SHARE
    assert sum(r["units_before"] for r in forecast.collect()) == sum(1 for i in range(LINES) if i % SALES % 60 >= 29)


def test_pairs_are_dealt_by_their_number_and_products_in_many_baskets_kept(ledger, monkeypatch):
    whole = sorted(baskets.bought_together(ledger).collect())
    made = sum(r["sales_together"] for r in whole)
    assert made == SALES * 10  # five products each
    assert _tasks(baskets.bought_together(ledger), "sale_id") >= made // SHARE
    some = ledger.sale_items.filter("product_id > 4 OR item_id < 200")  # the others are in fewer baskets
    ledger = Ledger(**{**vars(ledger), "sale_items": some})
    expected = sorted(baskets.bought_together(ledger).collect())
    monkeypatch.setattr(baskets, "TASK_ROWS", 200)
    assert expected and sorted(baskets.bought_together(ledger).collect()) == expected


def test_quarantine_deals_rows_by_their_number(ledger):
    violations, clean = integrity.quarantine_violations(ledger)
    assert violations.count() == 0
    assert _tasks(clean.sale_items, "item_id") >= LINES // SHARE
    assert clean.sale_items.count() == LINES
