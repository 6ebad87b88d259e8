"""What the whole history tells: who comes back, who pays late, what got dearer and what will sell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark import schema as S
from ledgerspark.functions import age_days, counted
from ledgerspark.operators.common import deal_by_key, distinct_rows, money_sum, parse_as_of, parse_date, ts_lit
from ledgerspark.operators.receivables import distinct_payments
from ledgerspark.operators.running import running_total
from ledgerspark.schema import Ledger

LATE_DAYS = 30
FORECAST_DAYS = 31
# How many periods before the forecast tell a product's share of all sales.
SHARE_PERIODS = 12
DEFAULT_FORECAST_START = "2024-11-20"


def _month(time: str) -> Column:
    return F.trunc(F.to_date(time), "month")


def customer_retention(sales: DataFrame) -> DataFrame:
    """Customers and revenue of each cohort in the months after its first purchase.

    A cohort is the customers whose earliest counted sale lies in one calendar month.
    Sales are summed per customer and month first, so even the best customer is only
    as many rows as there are months.
    """
    bought = sales.filter(counted() & F.col("customer_id").isNotNull() & F.col("sold_at").isNotNull())
    monthly = bought.groupBy("customer_id", _month("sold_at").alias("month")).agg(money_sum("total").alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    per_month = (
        monthly.withColumn("cohort", cohort)
        .groupBy("cohort", later.cast("int").alias("months_later"))
        .agg(F.count("*").alias("customers"), money_sum("revenue").alias("revenue"))
    )
    size = F.max("customers").over(Window.partitionBy("cohort"))  # all of a cohort buy in its own month
    return per_month.select("cohort", "months_later", "customers", (F.col("customers") / size).alias("share"), "revenue")


def days_to_pay(ledger: Ledger, as_of: str | dt.datetime = S.DEFAULT_AS_OF) -> DataFrame:
    """How many invoices each customer has paid, after how many days, and how many took over 30.

    An invoice is paid once its payments reach its total; its stored status is not
    enough. Payments without a time count from the start, and where they alone reach
    the total nobody knows when, so the invoice is left out. Unpaid ones are as old as
    ``as_of`` makes them.
    """
    invoices = ledger.sales.filter(
        counted() & F.col("is_credit") & (F.col("total") > 0) & F.col("customer_id").isNotNull() & F.col("sold_at").isNotNull()
    ).select("sale_id", "customer_id", "sold_at", "total")
    paid = distinct_payments(ledger.payments).groupBy("sale_id", "paid_at").agg(F.sum("amount").alias("_amount"))
    so_far = running_total(
        paid.join(invoices.select("sale_id", "total"), "sale_id"), "sale_id", [F.col("paid_at").asc_nulls_first()], "_amount", "_so_far"
    )
    covered = (
        so_far.filter(F.col("_so_far") >= F.col("total"))
        .groupBy("sale_id")
        .agg(F.min("paid_at").alias("_paid_at"), F.bool_or(F.col("paid_at").isNull()).alias("_unknown"))
    )
    until = F.coalesce("_paid_at", ts_lit(parse_as_of(as_of)))
    is_paid = F.col("_paid_at").isNotNull()
    return (
        invoices.join(covered, "sale_id", "left")
        .filter(~F.coalesce("_unknown", F.lit(False)))
        .withColumn("_days", F.greatest(age_days("sold_at", until), F.lit(0)))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("invoices"),
            F.count_if(is_paid).alias("paid"),
            F.avg(F.when(is_paid, F.col("_days"))).alias("avg_days"),
            F.count_if(F.col("_days") > LATE_DAYS).alias("late"),
        )
    )


def _counted_lines(ledger: Ledger, *columns: str) -> DataFrame:
    """Sale lines of counted sales that have a time, repeats once."""
    sales = ledger.sales.filter(counted() & F.col("sold_at").isNotNull()).select("sale_id", "sold_at")
    lines, sales = deal_by_key(["sale_id"], ledger.sale_items.select("sale_id", "item_id", "product_id", *columns), sales)
    return distinct_rows(lines.join(sales, "sale_id"), ["sale_id", "item_id"])


def price_index(ledger: Ledger) -> DataFrame:
    """How prices moved from month to month (first month = 100), and revenue without that.

    Each month's prices are compared with those of the month before, over the products
    sold in both and weighted by the units sold then, and the steps are chained. Only
    the totals per month, as many rows as the shop has months, are put in one order.
    """
    monthly = _counted_lines(ledger, "quantity", "subtotal").groupBy(_month("sold_at").alias("month"), "product_id").agg(
        F.sum("quantity").alias("_units"), money_sum("subtotal").alias("_revenue")
    )
    by_product = Window.partitionBy("product_id").orderBy("month")
    then = F.lag(F.struct("month", "_units", "_revenue")).over(by_product)
    cents, cents_then = F.col("_revenue") * 100, F.col("_then._revenue") * 100
    sold = (F.col("_units") > 0) & (cents > 0) & (F.col("_then._units") > 0) & (cents_then > 0) & F.col("product_id").isNotNull()
    # Decimals add up to the same sum in any order.
    same_units_now = (cents.cast("double") * F.col("_then._units") / F.col("_units")).cast("decimal(38,6)")
    steps = (
        monthly.withColumn("_then", then)
        .groupBy("month", F.col("_then.month").alias("_from"))
        .agg(
            F.sum("_revenue").alias("_revenue"),
            F.sum(F.when(sold, same_units_now)).alias("_now"),
            F.sum(F.when(sold, cents_then)).alias("_before"),
        )
    )
    months = steps.groupBy("month").agg(
        F.sum("_revenue").cast(S.MONEY_SUM).alias("revenue"),
        # A product may have skipped months; only the step from the latest earlier month counts.
        F.collect_list(F.struct("_from", "_now", "_before")).alias("_steps"),
    )
    in_order = Window.orderBy("month")
    step = F.get(F.filter("_steps", lambda s: s["_from"] == F.col("_last")), F.lit(0))
    chained = (
        months.withColumn("_last", F.lag("month").over(in_order))
        .withColumn("_step", step)
        .withColumn("_ratio", F.coalesce(F.col("_step._now").cast("double") / F.col("_step._before").cast("double"), F.lit(1.0)))
    )
    index = F.aggregate(F.collect_list("_ratio").over(in_order), F.lit(100.0), lambda value, ratio: value * ratio)
    return chained.withColumn("price_index", index).select(
        "month", "revenue", "price_index", (F.col("revenue").cast("double") * 100 / F.col("price_index")).alias("real_revenue")
    )


def demand_forecast(ledger: Ledger, start: str | dt.date = DEFAULT_FORECAST_START) -> DataFrame:
    """Units of each product expected to sell in the 31 days from ``start`` on.

    One period of a single product is mostly chance, while the shop's total is steady.
    So a product is expected to keep its share of the last twelve periods, applied to
    the total of the latest one. Nothing sold from ``start`` on is read.
    """
    first = parse_date(start)

    def since(periods: int) -> Column:
        return F.col("sold_at") >= ts_lit(first - dt.timedelta(days=FORECAST_DAYS * periods))

    before = Ledger(**{**vars(ledger), "sales": ledger.sales.filter(since(SHARE_PERIODS) & (F.col("sold_at") < ts_lit(first)))})
    sold = (
        _counted_lines(before, "quantity")
        .groupBy("product_id")
        .agg(F.sum(F.when(since(1), F.col("quantity"))).alias("_latest"), F.sum("quantity").alias("_all"))
    )
    units = ledger.products.select("product_id").join(sold, "product_id", "left").select(
        "product_id", F.coalesce("_latest", F.lit(0)).alias("units_before"), F.coalesce("_all", F.lit(0)).alias("_all")
    )
    totals = units.agg(F.sum("units_before").alias("_total_before"), F.sum("_all").alias("_total"))
    share = F.col("_all") / F.col("_total")
    expected = F.when((F.col("_total") > 0) & (F.col("_all") > 0), share * F.col("_total_before")).otherwise(0.0)
    return units.join(F.broadcast(totals)).select("product_id", "units_before", expected.alias("units_expected"))  # one row of totals


# Reference SQL (DuckDB).

CUSTOMER_RETENTION_SQL = """
WITH kept AS (
  SELECT customer_id, CAST(date_trunc('month', sold_at) AS DATE) AS month, total FROM sale_headers
  WHERE status <> 'anulada' AND customer_id IS NOT NULL AND sold_at IS NOT NULL
), first AS (
  SELECT customer_id, MIN(month) AS cohort FROM kept GROUP BY customer_id
), sizes AS (
  SELECT cohort, COUNT(*) AS size FROM first GROUP BY cohort
)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
       COUNT(DISTINCT customer_id) AS customers, COUNT(DISTINCT customer_id) / ANY_VALUE(size) AS share,
       CAST(SUM(total) AS DECIMAL(22,2)) AS revenue
FROM kept JOIN first USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, month
"""

DAYS_TO_PAY_SQL = """
WITH invoices AS (
  SELECT sale_id, customer_id, sold_at, total FROM sale_headers
  WHERE is_credit AND status <> 'anulada' AND total > 0 AND customer_id IS NOT NULL AND sold_at IS NOT NULL
), so_far AS (
  SELECT sale_id, paid_at, SUM(amount) OVER (PARTITION BY sale_id ORDER BY paid_at NULLS FIRST) AS amount
  FROM (SELECT DISTINCT * FROM payments)
), timed AS (
  SELECT i.sale_id, i.customer_id, i.sold_at, MIN(p.paid_at) AS paid_at,
         COUNT(p.sale_id) > COUNT(p.paid_at) AS unknown
  FROM invoices i LEFT JOIN so_far p ON p.sale_id = i.sale_id AND p.amount >= i.total
  GROUP BY ALL
), days AS (
  SELECT customer_id, paid_at,
         GREATEST(FLOOR((epoch_us(COALESCE(paid_at, TIMESTAMP '2024-12-20 12:00:00')) - epoch_us(sold_at)) / 86400000000), 0) AS days
  FROM timed WHERE NOT unknown
)
SELECT customer_id, COUNT(*) AS invoices, COUNT(paid_at) AS paid,
       AVG(days) FILTER (paid_at IS NOT NULL) AS avg_days, COUNT(*) FILTER (days > 30) AS late
FROM days GROUP BY customer_id
"""

PRICE_INDEX_SQL = """
WITH RECURSIVE goods AS (
  SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, product_id, SUM(quantity) AS units, SUM(i.subtotal) AS revenue
  FROM (SELECT DISTINCT * FROM sale_items) i JOIN sale_headers s USING (sale_id)
  WHERE status <> 'anulada' AND sold_at IS NOT NULL
  GROUP BY ALL
), months AS (
  SELECT month, SUM(revenue) AS revenue, ROW_NUMBER() OVER (ORDER BY month) AS n FROM goods GROUP BY month
), ratios AS (
  SELECT m.n, SUM(g.revenue::DOUBLE / g.units * b.units) / SUM(b.revenue::DOUBLE) AS ratio
  FROM months m JOIN months l ON l.n = m.n - 1
  JOIN goods g ON g.month = m.month JOIN goods b ON b.month = l.month AND b.product_id = g.product_id
  WHERE g.units > 0 AND b.units > 0 AND g.revenue > 0 AND b.revenue > 0
  GROUP BY m.n
), chain AS (
  SELECT CAST(1 AS BIGINT) AS n, CAST(100 AS DOUBLE) AS value
  UNION ALL
  SELECT m.n, c.value * COALESCE(r.ratio, 1) FROM chain c JOIN months m ON m.n = c.n + 1 LEFT JOIN ratios r ON r.n = m.n
)
SELECT month, CAST(revenue AS DECIMAL(22,2)) AS revenue, value AS price_index, revenue::DOUBLE * 100 / value AS real_revenue
FROM months JOIN chain USING (n)
"""

DEMAND_FORECAST_SQL = """
WITH sold AS (
  SELECT i.product_id, SUM(quantity) AS year_units,
         SUM(quantity) FILTER (sold_at >= DATE '2024-11-20' - 31) AS last_units
  FROM (SELECT DISTINCT * FROM sale_items) i JOIN sale_headers s USING (sale_id)
  WHERE status <> 'anulada' AND sold_at < DATE '2024-11-20' AND sold_at >= DATE '2024-11-20' - 372
  GROUP BY i.product_id
), units AS (
  SELECT product_id, COALESCE(last_units, 0) AS last_units, COALESCE(year_units, 0) AS year_units
  FROM products LEFT JOIN sold USING (product_id)
)
SELECT product_id, CAST(last_units AS BIGINT) AS units_before,
       COALESCE(year_units / NULLIF(SUM(year_units) OVER (), 0) * SUM(last_units) OVER (), 0)::DOUBLE AS units_expected
FROM units
"""
