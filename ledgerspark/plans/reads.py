"""Report jobs over a ledger directory, with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark import schema as S
from ledgerspark.operators import customers as C
from ledgerspark.operators import history as H
from ledgerspark.operators import inventory as I
from ledgerspark.operators import planning as PL
from ledgerspark.operators import receivables as R
from ledgerspark.operators import reports as P
from ledgerspark.operators import sales as SA
from ledgerspark.operators import statements as ST
from ledgerspark.operators.baskets import bought_together
from ledgerspark.sources.ledger_io import load_ledger, read_table

# The customer whose sales the sale detail job lists.
DETAIL_CUSTOMER_ID = 1


def _period_ledger(spark: SparkSession, ledger_dir: str, start: str | None, end: str | None, as_of: str) -> S.Ledger:
    """The ledger with only the period's months of sales, where they are stored by month."""
    first, last = SA.period_bounds(start, end, as_of)
    return load_ledger(spark, ledger_dir, (f"{first:%Y-%m}", f"{last:%Y-%m}"))


def run_sales_in_period(
    spark: SparkSession, ledger_dir: str, start: str | None = None, end: str | None = None, customer_id: int | None = None,
    as_of: str = S.DEFAULT_AS_OF,
) -> DataFrame:
    """Counted sales of the 31 dates ending on as_of's date."""
    return SA.sales_in_period(_period_ledger(spark, ledger_dir, start, end, as_of).sales, start, end, customer_id, as_of)


def run_sales_today(spark: SparkSession, ledger_dir: str, as_of: str = S.DEFAULT_AS_OF) -> DataFrame:
    """Revenue and number of counted sales on as_of's date."""
    return SA.sales_today(load_ledger(spark, ledger_dir).sales, as_of)


def run_sales_month_to_date(spark: SparkSession, ledger_dir: str, as_of: str = S.DEFAULT_AS_OF) -> DataFrame:
    """Revenue of counted sales from the first of as_of's month on."""
    return SA.sales_month_to_date(load_ledger(spark, ledger_dir).sales, as_of)


def run_period_summary(
    spark: SparkSession, ledger_dir: str, start: str | None = None, end: str | None = None, customer_id: int | None = None,
    as_of: str = S.DEFAULT_AS_OF,
) -> DataFrame:
    """Revenue, number of sales and average ticket of the default period."""
    return SA.period_summary(_period_ledger(spark, ledger_dir, start, end, as_of).sales, start, end, customer_id, as_of)


def run_sales_by_day(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Revenue and number of counted sales per day of the whole history."""
    return SA.sales_by_day(load_ledger(spark, ledger_dir).sales)


def run_sales_by_month(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Revenue and number of counted sales per month, summed from the days."""
    return SA.sales_by_month(load_ledger(spark, ledger_dir).sales)


def run_sales_with_customer(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every sale with its customer's name, walk-in sales as 'Consumidor Final'."""
    return SA.sales_with_customer(load_ledger(spark, ledger_dir))


def run_recent_sales(spark: SparkSession, ledger_dir: str, n: int = 8) -> DataFrame:
    """The eight newest counted sales for the dashboard."""
    return SA.recent_sales(load_ledger(spark, ledger_dir), n)


def run_sales_history(
    spark: SparkSession, ledger_dir: str, start: str | None = None, end: str | None = None, customer_id: int | None = None,
    as_of: str = S.DEFAULT_AS_OF,
) -> DataFrame:
    """Counted sales of the default period with customer names, newest first."""
    return SA.sales_history(_period_ledger(spark, ledger_dir, start, end, as_of), start, end, customer_id, as_of)


def run_product_sales(
    spark: SparkSession, ledger_dir: str, start: str | None = None, end: str | None = None, customer_id: int | None = None,
    as_of: str = S.DEFAULT_AS_OF,
) -> DataFrame:
    """Units and line revenue per stored product name over the default period."""
    return SA.product_sales(_period_ledger(spark, ledger_dir, start, end, as_of), start, end, customer_id, as_of)


def run_sale_detail(
    spark: SparkSession, ledger_dir: str, customer_id: int = DETAIL_CUSTOMER_ID, sale_id: int | None = None
) -> DataFrame:
    """Lines of one sale, or of every sale of one customer."""
    chosen = F.col("customer_id") == customer_id if sale_id is None else F.col("sale_id") == sale_id
    ledger = load_ledger(spark, ledger_dir)
    ids = ledger.sales.filter(chosen).select("sale_id")
    return SA.sale_detail(ledger, ids)


def run_stock_status(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every product with its stock class."""
    return I.stock_status(load_ledger(spark, ledger_dir).products)


def run_search_products(spark: SparkSession, ledger_dir: str, text: str | None = None) -> DataFrame:
    """The catalogue with stock classes (no search text), by name."""
    return I.search_products(load_ledger(spark, ledger_dir).products, text)


def run_sellable_products(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Products with stock above zero, by name."""
    return I.sellable_products(load_ledger(spark, ledger_dir).products)


def run_stock_alert_counts(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Products out of stock and products at or below their minimum."""
    return I.stock_alert_counts(load_ledger(spark, ledger_dir).products)


def run_stock_alerts(spark: SparkSession, ledger_dir: str, n: int = 10) -> DataFrame:
    """The ten lowest-stock products at or below their minimum."""
    return I.stock_alerts(load_ledger(spark, ledger_dir).products, n)


def run_search_customers(spark: SparkSession, ledger_dir: str, text: str | None = None) -> DataFrame:
    """The customer directory (no search text), by name."""
    return C.search_customers(load_ledger(spark, ledger_dir).customers, text)


def run_customer_debts(spark: SparkSession, ledger_dir: str, text: str | None = None) -> DataFrame:
    """Every customer with the sum of their open invoice balances."""
    return C.customer_debts(load_ledger(spark, ledger_dir), text)


def run_paid_per_invoice(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Sum and number of distinct payments per sale."""
    return R.paid_per_invoice(load_ledger(spark, ledger_dir).payments)


def run_invoice_balances(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Open invoices with what has been paid and what remains."""
    ledger = load_ledger(spark, ledger_dir)
    return R.invoice_balances(ledger.sales, ledger.payments)


def run_total_receivables(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Total still owed on open invoices."""
    ledger = load_ledger(spark, ledger_dir)
    return R.total_receivables(ledger.sales, ledger.payments)


def run_receivables_by_customer(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Open invoices summed per customer, largest balance first."""
    return R.receivables_by_customer(load_ledger(spark, ledger_dir))


def run_receivables_aging(spark: SparkSession, ledger_dir: str, as_of: str = S.DEFAULT_AS_OF) -> DataFrame:
    """Open invoices with age in days and aging band, oldest first."""
    return R.receivables_aging(load_ledger(spark, ledger_dir), as_of)


def run_overdue_invoices(
    spark: SparkSession, ledger_dir: str, days: int = 30, as_of: str = S.DEFAULT_AS_OF
) -> DataFrame:
    """Open invoices older than 30 whole days, oldest first."""
    return R.overdue_invoices(load_ledger(spark, ledger_dir), as_of=as_of, days=days)


def run_payable_invoices(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Open invoices offered for payment, oldest first."""
    return R.payable_invoices(load_ledger(spark, ledger_dir))


def run_payment_history(spark: SparkSession, ledger_dir: str, n: int = 50) -> DataFrame:
    """The 50 newest payments of existing sales with the customer's name."""
    return R.payment_history(load_ledger(spark, ledger_dir), n)


def run_aging_band_counts(spark: SparkSession, ledger_dir: str, as_of: str = S.DEFAULT_AS_OF) -> DataFrame:
    """Open invoices and balance in each of the three aging bands."""
    return R.aging_band_counts(load_ledger(spark, ledger_dir), as_of)


def run_settle_invoices(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Sales with open invoices marked paid where payments cover the total."""
    ledger = load_ledger(spark, ledger_dir)
    return R.settle_invoices(ledger.sales, ledger.payments)


def run_dashboard(spark: SparkSession, ledger_dir: str, as_of: str = S.DEFAULT_AS_OF) -> DataFrame:
    """The six headline figures of the shop in one row."""
    return P.dashboard(load_ledger(spark, ledger_dir), as_of)


def run_ledger_overview(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Number of products, number of customers and total debt."""
    return P.ledger_overview(load_ledger(spark, ledger_dir))


def run_format_report(
    spark: SparkSession, ledger_dir: str, start: str | None = None, end: str | None = None, customer_id: int | None = None,
    as_of: str = S.DEFAULT_AS_OF,
) -> DataFrame:
    """The default period's sales history as text for people."""
    return P.format_sales_history(SA.sales_history(_period_ledger(spark, ledger_dir, start, end, as_of), start, end, customer_id, as_of))


def run_customer_statement(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Each customer's charges and payments in time order with the running balance."""
    return ST.customer_statement(load_ledger(spark, ledger_dir))


def run_payment_method_mix(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Revenue and counted sales per month and payment method."""
    return ST.payment_method_mix(load_ledger(spark, ledger_dir).sales)


def run_stale_stock(
    spark: SparkSession, ledger_dir: str, days: int = ST.STALE_DAYS, as_of: str = S.DEFAULT_AS_OF
) -> DataFrame:
    """Products with stock but no counted sale in the last 90 days."""
    return ST.stale_stock(load_ledger(spark, ledger_dir), as_of, days)


def run_sales_by_hour(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Revenue and counted sales per weekday and hour of the day."""
    return ST.sales_by_hour(load_ledger(spark, ledger_dir).sales)


def run_top_customers(
    spark: SparkSession, ledger_dir: str, n: int = 20, start: str | None = None, end: str | None = None,
    as_of: str = S.DEFAULT_AS_OF,
) -> DataFrame:
    """The 20 customers with the most counted revenue in the default period."""
    return ST.top_customers(_period_ledger(spark, ledger_dir, start, end, as_of), n, start, end, as_of)


def run_restock_plan(
    spark: SparkSession, ledger_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Units to order of each product whose stock won't last another such period."""
    return PL.restock_plan(load_ledger(spark, ledger_dir), start, end)


def run_customer_credit_limits(spark: SparkSession, ledger_dir: str, limits_dir: str | None = None) -> DataFrame:
    """Each customer's debt against the credit limit agreed with them."""
    limits = read_table(spark, limits_dir or ledger_dir, "credit_limits", S.CREDIT_LIMITS)
    return PL.customer_credit_limits(load_ledger(spark, ledger_dir), limits)


def run_daily_takings(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Money received per day and payment method."""
    return PL.daily_takings(load_ledger(spark, ledger_dir))


def run_receivables_trend(spark: SparkSession, ledger_dir: str, as_of: str = S.DEFAULT_AS_OF) -> DataFrame:
    """What credit sales owed at each month's end, per aging band."""
    return PL.receivables_trend(load_ledger(spark, ledger_dir), as_of)


def run_bought_together(spark: SparkSession, ledger_dir: str, min_sales: int = 2) -> DataFrame:
    """Pairs of products bought together, and how much more often than by chance."""
    return bought_together(load_ledger(spark, ledger_dir), min_sales)


def run_customer_retention(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """How many customers won in each month come back later, and what they spend."""
    return H.customer_retention(load_ledger(spark, ledger_dir).sales)


def run_days_to_pay(spark: SparkSession, ledger_dir: str, as_of: str = S.DEFAULT_AS_OF) -> DataFrame:
    """How long each customer takes to pay, and how many invoices were late."""
    return H.days_to_pay(load_ledger(spark, ledger_dir), as_of)


def run_price_index(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """How prices moved from month to month, and revenue at the first month's prices."""
    return H.price_index(load_ledger(spark, ledger_dir))


def run_demand_forecast(spark: SparkSession, ledger_dir: str, start: str = H.DEFAULT_FORECAST_START) -> DataFrame:
    """Units of each product expected to sell in the 31 days from start on."""
    return H.demand_forecast(load_ledger(spark, ledger_dir), start)
