"""Reports that describe the same money agree with each other on the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerspark import schema as S
from ledgerspark.operators import receivables as R
from ledgerspark.operators import sales as SA
from ledgerspark.sources.ledger_io import load_ledger
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_receivables_add_up(spark, folder):
    ledger = load_ledger(spark, data_dir(folder))
    debt = R.total_receivables(ledger.sales, ledger.payments).first()["debt"]
    by_customer = R.receivables_by_customer(ledger).agg(F.sum("balance")).first()[0]
    bands = R.aging_band_counts(ledger).agg(F.sum("balance"), F.sum("invoices")).first()
    open_count = R.invoice_balances(ledger.sales, ledger.payments).count()
    assert debt == by_customer == bands[0]
    assert bands[1] == open_count


@pytest.mark.parametrize("folder", FOLDERS)
def test_overdue_are_the_red_invoices(spark, folder):
    ledger = load_ledger(spark, data_dir(folder))
    overdue = {r["sale_id"] for r in R.overdue_invoices(ledger).collect()}
    red = {
        r["sale_id"]
        for r in R.receivables_aging(ledger).filter((F.col("band") == "roja") & F.col("sold_at").isNotNull()).collect()
    }
    assert overdue == red


@pytest.mark.parametrize("folder", FOLDERS)
def test_days_months_and_today_agree(spark, folder):
    sales = load_ledger(spark, data_dir(folder)).sales
    days = SA.sales_by_day(sales)
    rolled = {
        (r["m"], r["revenue"], r["n"])
        for r in days.groupBy(F.trunc("day", "month").alias("m"))
        .agg(F.sum("revenue").cast(S.MONEY_SUM).alias("revenue"), F.sum("sale_count").alias("n"))
        .collect()
    }
    months = {(r["month"], r["revenue"], r["sale_count"]) for r in SA.sales_by_month(sales).collect()}
    assert rolled == months
    today = SA.sales_today(sales).first()
    row = days.filter(F.col("day") == dt.date(2024, 12, 20)).first()
    assert (today["revenue"], today["sale_count"]) == ((row["revenue"], row["sale_count"]) if row else (0, 0))
    summary = SA.period_summary(sales).first()
    period = SA.sales_in_period(sales).agg(F.sum("total"), F.count("*")).first()
    assert (summary["revenue"], summary["sale_count"]) == (period[0] or 0, period[1])
