"""Sales reports: periods, daily and monthly revenue, history, product sales.

A sale is *counted* when its status is set and not void; unpaid credit sales
count and payments never add to revenue. Periods are whole dates, turned into
half-open timestamp ranges so that the filter reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark import schema as S
from ledgerspark.functions import counted
from ledgerspark.operators.common import (
    attach_customer_name,
    distinct_rows,
    money_sum,
    name_few,
    parse_as_of,
    parse_date,
    rounded_mean,
    ts_lit,
)
from ledgerspark.schema import Ledger

DEFAULT_PERIOD_DAYS = 30


def period_bounds(
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    as_of: str | dt.datetime = S.DEFAULT_AS_OF,
) -> tuple[dt.date, dt.date]:
    """Inclusive dates of a period; by default the 31 dates ending on as_of's date."""
    end_d = parse_date(end) if end is not None else parse_as_of(as_of).date()
    start_d = parse_date(start) if start is not None else end_d - dt.timedelta(days=DEFAULT_PERIOD_DAYS)
    return start_d, end_d


def sales_in_period(
    sales: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    customer_id: int | None = None,
    as_of: str | dt.datetime = S.DEFAULT_AS_OF,
) -> DataFrame:
    """Counted sales whose sale date lies between start and end, both inclusive."""
    start_d, end_d = period_bounds(start, end, as_of)
    cond = (
        counted()
        & (F.col("sold_at") >= ts_lit(start_d))
        & (F.col("sold_at") < ts_lit(end_d + dt.timedelta(days=1)))
    )
    if customer_id is not None:
        cond = cond & (F.col("customer_id") == F.lit(customer_id).cast("bigint"))
    return sales.filter(cond)


def sales_today(sales: DataFrame, as_of: str | dt.datetime = S.DEFAULT_AS_OF) -> DataFrame:
    """Revenue and count of counted sales on as_of's date (later that day too)."""
    day = parse_as_of(as_of).date()
    kept = sales_in_period(sales, day, day)
    return kept.agg(
        money_sum("total").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("sale_count"),
    )


def sales_month_to_date(sales: DataFrame, as_of: str | dt.datetime = S.DEFAULT_AS_OF) -> DataFrame:
    """Revenue of counted sales from the first of as_of's month on, with no upper bound."""
    first = parse_as_of(as_of).date().replace(day=1)
    kept = sales.filter(counted() & (F.col("sold_at") >= ts_lit(first)))
    return kept.agg(money_sum("total").alias("revenue"))


def period_summary(
    sales: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    customer_id: int | None = None,
    as_of: str | dt.datetime = S.DEFAULT_AS_OF,
) -> DataFrame:
    """Revenue, number of sales and average ticket (NULL for an empty period)."""
    kept = sales_in_period(sales, start, end, customer_id, as_of)
    agg = kept.agg(
        money_sum("total").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("sale_count"),
    )
    return agg.select(
        "revenue", "sale_count", rounded_mean(F.col("revenue"), F.col("sale_count")).alias("avg_ticket")
    )


def sales_by_day(sales: DataFrame) -> DataFrame:
    """Revenue and number of counted sales per calendar day with any sale."""
    kept = sales.filter(counted() & F.col("sold_at").isNotNull())
    return kept.groupBy(F.to_date("sold_at").alias("day")).agg(
        money_sum("total").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("sale_count"),
    )


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Revenue and number of counted sales per month, rolled up from the days."""
    days = sales_by_day(sales)
    return days.groupBy(F.trunc("day", "month").cast("date").alias("month")).agg(
        money_sum("revenue").alias("revenue"),
        F.sum("sale_count").cast("bigint").alias("sale_count"),
    )


def sales_with_customer(ledger: Ledger, fallback: str = S.WALK_IN) -> DataFrame:
    """Every sale with its customer's name; walk-in and unknown get ``fallback``."""
    named = attach_customer_name(ledger.sales, ledger.customers, fallback, spread_by="sale_id")
    return named.select(
        "sale_id", "customer_id", "customer", "sold_at", "subtotal", "discount", "total",
        "payment_method", "is_credit", "status",
    )


def recent_sales(ledger: Ledger, n: int = 8) -> DataFrame:
    """The newest n counted sales; a missing sale time sorts as the newest."""
    order = [F.col("sold_at").desc_nulls_first(), F.col("sale_id").desc()]
    newest = ledger.sales.filter(counted()).orderBy(*order).limit(n)
    named = name_few(newest, ledger.customers, S.WALK_IN, spread_by="sale_id")
    return named.select(
        "sale_id", "customer", "sold_at", "total", "payment_method", "status"
    ).orderBy(*order)


def sales_history(
    ledger: Ledger,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    customer_id: int | None = None,
    as_of: str | dt.datetime = S.DEFAULT_AS_OF,
) -> DataFrame:
    """All counted sales of a period with customer names, newest first."""
    kept = sales_in_period(ledger.sales, start, end, customer_id, as_of)
    named = attach_customer_name(kept, ledger.customers, S.WALK_IN, spread_by="sale_id")
    return named.select(
        "sale_id", "customer", "sold_at", "subtotal", "discount", "total", "payment_method", "status"
    ).orderBy(F.col("sold_at").desc(), F.col("sale_id").desc())


def product_sales(
    ledger: Ledger,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    customer_id: int | None = None,
    as_of: str | dt.datetime = S.DEFAULT_AS_OF,
) -> DataFrame:
    """Units and line revenue per stored product name over a period's counted sales.

    Names are grouped exactly as stored on the lines, and the sale's discount
    is ignored, so the revenue can exceed the period's revenue.
    """
    kept = sales_in_period(ledger.sales, start, end, customer_id, as_of).select("sale_id")
    lines = ledger.sale_items.select("item_id", "sale_id", "product_name", "quantity", "subtotal")
    kept_lines = distinct_rows(lines.join(kept, "sale_id", "left_semi"), ["sale_id", "item_id"])
    return kept_lines.groupBy("product_name").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("subtotal").alias("revenue"),
    ).orderBy(F.col("revenue").desc(), F.col("product_name").desc())


def sale_detail(ledger: Ledger, sale_ids: DataFrame) -> DataFrame:
    """Lines of the chosen sales with the name and price stored at sale time.

    ``sale_ids`` is a DataFrame with a sale_id column; repeated ids and ids
    without lines change nothing.
    """
    ids = sale_ids.select(F.col("sale_id").cast("bigint").alias("sale_id"))
    lines = ledger.sale_items.join(ids, "sale_id", "left_semi")
    return distinct_rows(lines, ["sale_id", "item_id"]).select(
        "item_id", "sale_id", "product_name", "quantity", "unit_price", "subtotal"
    )


# Reference SQL (DuckDB, tables registered as views under their stored names)
# for the jobs above with their default parameters: as_of 2024-12-20 12:00:00
# and the period 2024-11-20 to 2024-12-20. Tests compare the jobs with it.

SALES_IN_PERIOD_SQL = """
SELECT sale_id, customer_id, sold_at, subtotal, discount, total, payment_method,
       is_credit, status, notes
FROM sale_headers
WHERE status <> 'anulada'
  AND sold_at >= TIMESTAMP '2024-11-20 00:00:00'
  AND sold_at <  TIMESTAMP '2024-12-21 00:00:00'
"""

SALES_TODAY_SQL = """
SELECT CAST(COALESCE(SUM(total), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS sale_count
FROM sale_headers
WHERE status <> 'anulada'
  AND sold_at >= TIMESTAMP '2024-12-20 00:00:00'
  AND sold_at <  TIMESTAMP '2024-12-21 00:00:00'
"""

SALES_MONTH_TO_DATE_SQL = """
SELECT CAST(COALESCE(SUM(total), 0) AS DECIMAL(22,2)) AS revenue
FROM sale_headers
WHERE status <> 'anulada' AND sold_at >= TIMESTAMP '2024-12-01 00:00:00'
"""

PERIOD_SUMMARY_SQL = """
WITH kept AS (
  SELECT total FROM sale_headers
  WHERE status <> 'anulada'
    AND sold_at >= TIMESTAMP '2024-11-20 00:00:00'
    AND sold_at <  TIMESTAMP '2024-12-21 00:00:00'
), agg AS (
  SELECT COALESCE(SUM(total), 0) AS revenue, COUNT(*) AS n FROM kept
), cents AS (
  SELECT revenue, n, CAST(revenue * 100 AS HUGEINT) AS c FROM agg
)
SELECT CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(n AS BIGINT) AS sale_count,
       CASE WHEN n > 0 THEN
         CAST(CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(22,2))
       END AS avg_ticket
FROM cents
"""

SALES_BY_DAY_SQL = """
SELECT CAST(sold_at AS DATE) AS day,
       CAST(SUM(total) AS DECIMAL(22,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS sale_count
FROM sale_headers
WHERE status <> 'anulada' AND sold_at IS NOT NULL
GROUP BY 1
"""

SALES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month,
       CAST(SUM(total) AS DECIMAL(22,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS sale_count
FROM sale_headers
WHERE status <> 'anulada' AND sold_at IS NOT NULL
GROUP BY 1
"""

SALES_WITH_CUSTOMER_SQL = """
SELECT s.sale_id, s.customer_id, COALESCE(c.name, 'Consumidor Final') AS customer,
       s.sold_at, s.subtotal, s.discount, s.total, s.payment_method, s.is_credit, s.status
FROM sale_headers s LEFT JOIN customers c ON c.customer_id = s.customer_id
"""

RECENT_SALES_SQL = """
WITH newest AS (
  SELECT * FROM sale_headers WHERE status <> 'anulada'
  ORDER BY sold_at DESC NULLS FIRST, sale_id DESC LIMIT 8
)
SELECT s.sale_id, COALESCE(c.name, 'Consumidor Final') AS customer, s.sold_at, s.total,
       s.payment_method, s.status
FROM newest s LEFT JOIN customers c ON c.customer_id = s.customer_id
"""

SALES_HISTORY_SQL = """
SELECT s.sale_id, COALESCE(c.name, 'Consumidor Final') AS customer, s.sold_at, s.subtotal,
       s.discount, s.total, s.payment_method, s.status
FROM sale_headers s LEFT JOIN customers c ON c.customer_id = s.customer_id
WHERE s.status <> 'anulada'
  AND s.sold_at >= TIMESTAMP '2024-11-20 00:00:00'
  AND s.sold_at <  TIMESTAMP '2024-12-21 00:00:00'
"""

PRODUCT_SALES_SQL = """
WITH kept AS (
  SELECT sale_id FROM sale_headers
  WHERE status <> 'anulada'
    AND sold_at >= TIMESTAMP '2024-11-20 00:00:00'
    AND sold_at <  TIMESTAMP '2024-12-21 00:00:00'
), lines AS (SELECT DISTINCT * FROM sale_items)
SELECT l.product_name, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(l.subtotal) AS DECIMAL(22,2)) AS revenue
FROM lines l JOIN kept k ON k.sale_id = l.sale_id
GROUP BY l.product_name
"""

SALE_DETAIL_SQL = """
SELECT DISTINCT item_id, sale_id, product_name, quantity, unit_price, subtotal
FROM sale_items
WHERE sale_id IN (SELECT sale_id FROM sale_headers WHERE customer_id = 1)
"""
