"""Declared schemas, value domains and the Ledger record.

Money is DECIMAL(12,2), stored timestamps are zoneless (TIMESTAMP_NTZ) and ids
are BIGINT. Every table is read with these schemas, never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
# Sums of money keep two decimals and widen by ten digits, as Spark's sum does.
MONEY_SUM = DecimalType(22, 2)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


PRODUCTS = _schema(
    ("product_id", LongType()),
    ("name", StringType()),
    ("price", MONEY),
    ("stock", IntegerType()),
    ("min_stock", IntegerType()),
    ("created_at", TimestampNTZType()),
)

CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("name", StringType()),
    ("phone", StringType()),
    ("email", StringType()),
    ("created_at", TimestampNTZType()),
)

CREDIT_LIMITS = _schema(
    ("customer_id", LongType()),
    ("credit_limit", MONEY),
)

SALES = _schema(
    ("sale_id", LongType()),
    ("customer_id", LongType()),
    ("sold_at", TimestampNTZType()),
    ("subtotal", MONEY),
    ("discount", MONEY),
    ("total", MONEY),
    ("payment_method", StringType()),
    ("is_credit", BooleanType()),
    ("status", StringType()),
    ("notes", StringType()),
)

SALE_ITEMS = _schema(
    ("item_id", LongType()),
    ("sale_id", LongType()),
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("subtotal", MONEY),
)

PAYMENTS = _schema(
    ("payment_id", LongType()),
    ("sale_id", LongType()),
    ("amount", MONEY),
    ("paid_at", TimestampNTZType()),
    ("payment_method", StringType()),
    ("notes", StringType()),
)

PRODUCT_REQUESTS = _schema(
    ("seq", LongType()),
    ("action", StringType()),
    ("product_id", LongType()),
    ("name", StringType()),
    ("price", MONEY),
    ("stock", IntegerType()),
    ("min_stock", IntegerType()),
)

CUSTOMER_REQUESTS = _schema(
    ("seq", LongType()),
    ("action", StringType()),
    ("customer_id", LongType()),
    ("name", StringType()),
    ("phone", StringType()),
    ("email", StringType()),
)

CART_EVENTS = _schema(
    ("seq", LongType()),
    ("cart_id", LongType()),
    ("action", StringType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
)

CART_LINES = _schema(
    ("seq", LongType()),
    ("cart_id", LongType()),
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("subtotal", MONEY),
)

CHECKOUTS = _schema(
    ("seq", LongType()),
    ("cart_id", LongType()),
    ("customer_id", LongType()),
    ("discount_kind", StringType()),
    ("discount_value", MONEY),
    ("payment_method", StringType()),
    ("notes", StringType()),
)

PAYMENT_REQUESTS = _schema(
    ("seq", LongType()),
    ("sale_id", LongType()),
    ("amount", MONEY),
    ("payment_method", StringType()),
    ("notes", StringType()),
)

# Ledger tables by their stored name, with the id that keys each one.
LEDGER_SCHEMAS: dict[str, StructType] = {
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "sale_headers": SALES,
    "sale_items": SALE_ITEMS,
    "payments": PAYMENTS,
}
LEDGER_KEYS: dict[str, str] = {
    "products": "product_id",
    "customers": "customer_id",
    "sale_headers": "sale_id",
    "sale_items": "item_id",
    "payments": "payment_id",
}
REQUEST_SCHEMAS: dict[str, StructType] = {
    "product_requests": PRODUCT_REQUESTS,
    "customer_requests": CUSTOMER_REQUESTS,
    "cart_events": CART_EVENTS,
    "checkouts": CHECKOUTS,
    "payment_requests": PAYMENT_REQUESTS,
}

# Stored value domains. Statuses, methods and labels are the shop's Spanish
# terms and are kept byte for byte.
STATUS_PAID = "pagada"
STATUS_PENDING = "pendiente"
STATUS_VOID = "anulada"

METHOD_CREDIT = "Cuenta Corriente"
SALE_METHODS = ("Efectivo", "Tarjeta", "Transferencia", "Cuenta Corriente")
PAYMENT_METHODS = ("Efectivo", "Tarjeta", "Transferencia")

# Stock classes, checked in this order: out of stock, critical, low, normal.
STOCK_OUT = "Sin stock"
STOCK_CRITICAL = "Crítico"
STOCK_LOW = "Bajo"
STOCK_NORMAL = "Normal"

# Aging bands (traffic light): green up to 7 days, yellow up to 30, red beyond.
BAND_GREEN = "verde"
BAND_YELLOW = "amarilla"
BAND_RED = "roja"
AGING_BANDS = (BAND_GREEN, BAND_YELLOW, BAND_RED)

# Customer label for walk-in sales and unknown customers on sales reports, and
# the dash (U+2014) that payment and receivable lists print instead. The same
# dash stands for a missing amount in exported text.
WALK_IN = "Consumidor Final"
DASH = "\u2014"
NO_CUSTOMER = DASH

DISCOUNT_KINDS = ("none", "percent", "fixed")

DEFAULT_AS_OF = "2024-12-20 12:00:00"


@dataclass(frozen=True)
class Ledger:
    """The five ledger tables as DataFrames, and the largest id each ever held where that is recorded."""

    products: DataFrame
    customers: DataFrame
    sales: DataFrame
    sale_items: DataFrame
    payments: DataFrame
    last_ids: dict[str, int] = field(default_factory=dict)

    def tables(self) -> dict[str, DataFrame]:
        """Tables by their stored name (sales are stored as sale_headers)."""
        return {
            "products": self.products,
            "customers": self.customers,
            "sale_headers": self.sales,
            "sale_items": self.sale_items,
            "payments": self.payments,
        }
