"""Integrity checks the Parquet tables cannot enforce themselves.

The ledger declares a key per table, required columns and four references
(sale to customer, line to sale, line to product, payment to sale). These
operators count or list the rows that break them, and find sales whose stored
amounts disagree with their lines or their own discount arithmetic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark import schema as S
from ledgerspark.operators.common import deal_by_key, distinct_rows, materialize, money_sum
from ledgerspark.schema import Ledger

# Required (NOT NULL) columns of each table, besides its key.
REQUIRED: dict[str, tuple[str, ...]] = {
    "products": ("name", "price", "stock", "min_stock"),
    "customers": ("name",),
    "sale_headers": ("subtotal", "total", "payment_method"),
    "sale_items": ("sale_id", "product_id", "product_name", "quantity", "unit_price", "subtotal"),
    "payments": ("sale_id", "amount", "payment_method"),
}

# References: (table, column, target table).
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("sale_headers", "customer_id", "customers"),
    ("sale_items", "sale_id", "sale_headers"),
    ("sale_items", "product_id", "products"),
    ("payments", "sale_id", "sale_headers"),
)


def _long(df: DataFrame, table: str, rules: list[tuple[str, str]]) -> DataFrame:
    """Turn a one-row aggregate of rule counts into (table_name, rule, violations) rows."""
    arr = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.col(col).cast("bigint").alias("violations"))
            for rule, col in rules
        ]
    )
    return df.select(F.lit(table).alias("table_name"), F.inline(arr)).select(
        "table_name", "rule", "violations"
    )


def _dangling(ledger_tables: dict[str, DataFrame], table: str, col: str, target: str) -> DataFrame:
    """Rows of ``table`` whose non-NULL ``col`` is absent from the target's ids.

    Each reference is looked up once, however many rows make it; the unknown ones are
    usually few, and then the rows that make them are found without sorting the table.
    """
    target_key = S.LEDGER_KEYS[target]
    ids = ledger_tables[target].select(F.col(target_key).alias(col))
    rows = ledger_tables[table].filter(F.col(col).isNotNull())
    unknown = rows.select(col).distinct().join(ids, col, "left_anti")
    return rows.join(unknown, col, "left_semi")


def check_constraints(ledger: Ledger) -> DataFrame:
    """Violations per table and rule, zeros included, counting rows as read.

    Rule ``key`` is rows minus distinct non-NULL ids; ``not_null:COLUMN`` counts
    NULLs in a required column; ``fk:COLUMN`` counts non-NULL references that
    name no row of the target. Each table is scanned once for its key and NULL
    counts; each reference is one anti join.
    """
    tables = ledger.tables()
    parts = []
    for table, df in tables.items():
        key = S.LEDGER_KEYS[table]
        aggs = [
            (F.count(F.lit(1)) - F.count_distinct(F.col(key))).alias("key"),
            *[F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in REQUIRED[table]],
        ]
        rules = [("key", "key")] + [(f"not_null:{c}", f"not_null:{c}") for c in REQUIRED[table]]
        parts.append(_long(df.agg(*aggs), table, rules))
    for table, col, target in REFERENCES:
        counted = _dangling(tables, table, col, target).agg(F.count(F.lit(1)).alias("n"))
        parts.append(_long(counted, table, [(f"fk:{col}", "n")]))
    return reduce(DataFrame.unionByName, parts)


def quarantine_violations(ledger: Ledger) -> tuple[DataFrame, Ledger]:
    """Every (table, row id, rule) broken, and the ledger without those rows.

    Exact repeated rows count once. ``duplicate_key`` marks ids shared by two
    different rows; NULLs in required columns and dangling references are
    listed per row. The clean ledger keeps one copy of each remaining row.
    """
    # Equal rows share their id, so one shuffle by id serves repeats and duplicate keys.
    tables = {t: distinct_rows(deal_by_key([S.LEDGER_KEYS[t]], df)[0], df.columns) for t, df in ledger.tables().items()}
    parts = []
    for table, df in ledger.tables().items():  # repeats go with the final distinct, without a shuffle of whole rows
        key = S.LEDGER_KEYS[table]
        null_rules = F.array(
            *[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in REQUIRED[table]]
        )
        parts.append(
            df.select(F.col(key).alias("row_id"), F.explode(null_rules).alias("rule"))
            .filter(F.col("rule").isNotNull())
            .select(F.lit(table).alias("table_name"), "row_id", "rule")
        )
        parts.append(
            tables[table].groupBy(key)
            .count()
            .filter(F.col("count") > 1)
            .select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), F.lit("duplicate_key").alias("rule"))
        )
    for table, col, target in REFERENCES:
        key = S.LEDGER_KEYS[table]
        parts.append(
            _dangling(ledger.tables(), table, col, target).select(
                F.lit(table).alias("table_name"), F.col(key).alias("row_id"), F.lit(f"fk:{col}").alias("rule")
            )
        )
    # The list feeds the report and five anti joins: store it once.
    violations = materialize(reduce(DataFrame.unionByName, parts).distinct())
    clean = {}
    for table, df in tables.items():
        key = S.LEDGER_KEYS[table]
        bad = violations.filter(F.col("table_name") == table).select(F.col("row_id").alias(key))
        clean[table] = df.join(bad, key, "left_anti")
    return violations, Ledger(
        products=clean["products"],
        customers=clean["customers"],
        sales=clean["sale_headers"],
        sale_items=clean["sale_items"],
        payments=clean["payments"],
    )


def sale_amount_mismatches(ledger: Ledger) -> DataFrame:
    """Sales whose subtotal is not the sum of their lines, or whose total is off.

    ``lines``: subtotal differs from the sum of the distinct line subtotals
    (0.00 without lines). ``total``: total differs by more than 0.01 from
    max(subtotal - discount, 0), a NULL discount counting as 0; a difference of
    one cent comes from rounding discount and total separately.
    """
    line_sums = (
        distinct_rows(ledger.sale_items.select("item_id", "sale_id", "subtotal"), ["sale_id", "item_id"])
        .groupBy("sale_id")
        .agg(money_sum("subtotal").alias("_lines"))
    )
    sales = ledger.sales.select("sale_id", "subtotal", "discount", "total").join(line_sums, "sale_id", "left")
    lines_sum = F.coalesce(F.col("_lines"), F.lit(0)).cast(S.MONEY_SUM)
    expected_total = F.greatest(
        F.col("subtotal") - F.coalesce(F.col("discount"), F.lit(0)), F.lit(0)
    ).cast(S.MONEY_SUM)
    checks = F.array(
        F.when(
            F.col("subtotal") != lines_sum,
            F.struct(
                F.lit("lines").alias("rule"),
                F.col("subtotal").cast(S.MONEY_SUM).alias("stored"),
                lines_sum.alias("computed"),
            ),
        ),
        F.when(
            F.abs(F.col("total") - expected_total) > F.lit(0.01).cast("decimal(3,2)"),
            F.struct(
                F.lit("total").alias("rule"),
                F.col("total").cast(S.MONEY_SUM).alias("stored"),
                expected_total.alias("computed"),
            ),
        ),
    )
    return (
        sales.select("sale_id", F.explode(checks).alias("c"))
        .filter(F.col("c").isNotNull())
        .select("sale_id", "c.rule", "c.stored", "c.computed")
    )


# Reference SQL (DuckDB) for the integrity jobs.

def _check_sql() -> str:
    parts = []
    for table, key in S.LEDGER_KEYS.items():
        parts.append(
            f"SELECT '{table}' AS table_name, 'key' AS rule, "
            f"CAST(COUNT(*) - COUNT(DISTINCT {key}) AS BIGINT) AS violations FROM {table}"
        )
        for col in REQUIRED[table]:
            parts.append(
                f"SELECT '{table}', 'not_null:{col}', "
                f"CAST(COUNT(*) FILTER (WHERE {col} IS NULL) AS BIGINT) FROM {table}"
            )
    for table, col, target in REFERENCES:
        tkey = S.LEDGER_KEYS[target]
        parts.append(
            f"SELECT '{table}', 'fk:{col}', CAST(COUNT(*) AS BIGINT) FROM {table} x "
            f"WHERE x.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {target} t WHERE t.{tkey} = x.{col})"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS_SQL = _check_sql()


def _quarantine_sql() -> str:
    parts = []
    for table, key in S.LEDGER_KEYS.items():
        for col in REQUIRED[table]:
            parts.append(
                f"SELECT '{table}' AS table_name, {key} AS row_id, 'not_null:{col}' AS rule "
                f"FROM {table} WHERE {col} IS NULL"
            )
        parts.append(
            f"SELECT '{table}', {key}, 'duplicate_key' FROM (SELECT DISTINCT * FROM {table}) "
            f"GROUP BY {key} HAVING COUNT(*) > 1"
        )
    for table, col, target in REFERENCES:
        key, tkey = S.LEDGER_KEYS[table], S.LEDGER_KEYS[target]
        parts.append(
            f"SELECT '{table}', x.{key}, 'fk:{col}' FROM {table} x WHERE x.{col} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{tkey} = x.{col})"
        )
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


QUARANTINE_VIOLATIONS_SQL = _quarantine_sql()

SALE_AMOUNT_MISMATCHES_SQL = """
WITH lines AS (
  SELECT sale_id, SUM(subtotal) AS s FROM (SELECT DISTINCT * FROM sale_items) GROUP BY sale_id
), j AS (
  SELECT h.sale_id, h.subtotal, h.total,
         CAST(COALESCE(l.s, 0) AS DECIMAL(22,2)) AS line_sum,
         CAST(greatest(h.subtotal - COALESCE(h.discount, 0), 0) AS DECIMAL(22,2)) AS expected
  FROM sale_headers h LEFT JOIN lines l ON l.sale_id = h.sale_id
)
SELECT sale_id, 'lines' AS rule, CAST(subtotal AS DECIMAL(22,2)) AS stored, line_sum AS computed
FROM j WHERE subtotal <> line_sum
UNION ALL
SELECT sale_id, 'total', CAST(total AS DECIMAL(22,2)), expected
FROM j WHERE abs(total - expected) > 0.01
"""
