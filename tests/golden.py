"""A ten-sale ledger built by hand, with the clock at 2024-04-15 12:00:00.

The rows are made up for the tests; each one pins a rule (void and NULL
statuses, a future sale, ages either side of 30 days, a zero balance,
namesakes, negative stock, cents that only settle in exact decimals).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from ledgerspark import schema as S
from ledgerspark.schema import Ledger

AS_OF = "2024-04-15 12:00:00"
T0 = dt.datetime(2024, 1, 1)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def golden_ledger(spark: SparkSession) -> Ledger:
    products = [
        (1, "Harina 1kg", D("10.05"), 0, 5, T0),
        (2, "Azúcar", D("20.00"), 2, 5, T0),
        (3, "Yerba", D("35.50"), 3, 5, T0),
        (4, "Aceite 100%", D("1250.00"), 5, 5, T0),
        (5, "Sal", D("0.10"), 6, 5, T0),
        (6, "Yerba", D("40.00"), -1, 5, T0),
        (7, "Arroz", D("8.00"), 1, 1, T0),
    ]
    customers = [
        (1, "Ana", "555-0101", "ana@example.com", T0),
        (2, "Ana", None, None, T0),
        (3, "Bruno", "555-0103", None, T0),
        (4, "Carla", None, "carla@example.com", T0),
    ]
    cc = "Cuenta Corriente"
    sales = [
        (1, None, ts("2024-04-15 09:00:00"), D("40.00"), D("0.00"), D("40.00"), "Efectivo", False, "pagada", None),
        (2, 1, ts("2024-04-07 12:00:01"), D("100.00"), D("0.00"), D("100.00"), cc, True, "pendiente", None),
        (3, 1, ts("2024-04-07 12:00:00"), D("71.00"), D("1.00"), D("70.00"), cc, True, "pendiente", None),
        (4, 2, ts("2024-03-15 12:00:01"), D("1250.00"), D("250.00"), D("1000.00"), cc, True, "pendiente", None),
        (5, 2, ts("2024-03-15 12:00:00"), D("80.00"), D("0.00"), D("80.00"), cc, True, "pendiente", None),
        (6, 3, ts("2024-04-01 00:00:00"), D("20.10"), D("0.00"), D("20.10"), cc, True, "pagada", None),
        (7, 3, ts("2024-04-15 10:00:00"), D("20.00"), D("0.00"), D("20.00"), "Tarjeta", False, "anulada", None),
        (8, None, ts("2024-04-16 08:00:00"), D("10.05"), D("5.03"), D("5.03"), "Transferencia", False, "pagada", None),
        (9, 3, ts("2024-04-10 12:00:00"), D("0.80"), D("0.00"), D("0.80"), cc, True, "pendiente", None),
        (10, None, ts("2024-04-15 11:00:00"), D("20.00"), D("0.00"), D("20.00"), "Efectivo", False, None, None),
    ]
    items = [
        (1, 1, 2, "Azúcar", 2, D("20.00"), D("40.00")),
        (2, 2, 2, "Azúcar", 5, D("20.00"), D("100.00")),
        (3, 3, 3, "Yerba", 2, D("35.50"), D("71.00")),
        (4, 4, 4, "Aceite 100%", 1, D("1250.00"), D("1250.00")),
        (5, 5, 6, "Yerba", 2, D("40.00"), D("80.00")),
        (6, 6, 1, "Harina", 2, D("10.05"), D("20.10")),
        (7, 7, 2, "Azúcar", 1, D("20.00"), D("20.00")),
        (8, 8, 1, "Harina 1kg", 1, D("10.05"), D("10.05")),
        (9, 9, 5, "Sal", 8, D("0.10"), D("0.80")),
        (10, 10, 2, "Azúcar", 1, D("20.00"), D("20.00")),
    ]
    payments = [
        (1, 4, D("400.00"), ts("2024-03-20 10:00:00"), "Transferencia", None),
        (2, 6, D("20.10"), ts("2024-04-02 10:00:00"), "Efectivo", None),
        (3, 2, D("30.00"), ts("2024-04-08 10:00:00"), "Efectivo", None),
        (4, 2, D("20.00"), ts("2024-04-09 10:00:00"), "Tarjeta", None),
        (5, 9, D("0.10"), ts("2024-04-11 10:00:00"), "Efectivo", None),
        (6, 9, D("0.70"), ts("2024-04-12 10:00:00"), "Efectivo", None),
    ]
    return Ledger(
        products=spark.createDataFrame(products, S.PRODUCTS),
        customers=spark.createDataFrame(customers, S.CUSTOMERS),
        sales=spark.createDataFrame(sales, S.SALES),
        sale_items=spark.createDataFrame(items, S.SALE_ITEMS),
        payments=spark.createDataFrame(payments, S.PAYMENTS),
    )
