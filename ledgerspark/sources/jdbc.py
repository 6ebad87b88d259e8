"""Relational database tables as ledger tables, over JDBC.

A shop that keeps its ledger in a relational database stores it under Spanish
table and column names. Reading renames them to the ledger names and types;
appending renames them back. Reads split the table into id ranges so that
every executor fetches its own slice in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark import schema as S

# Database table name and column names of each ledger table, as
# ledger name -> database name.
DATABASE_NAMES: dict[str, tuple[str, dict[str, str]]] = {
    "products": (
        "productos",
        {
            "product_id": "id", "name": "nombre", "price": "precio", "stock": "stock",
            "min_stock": "stock_minimo", "created_at": "creado_en",
        },
    ),
    "customers": (
        "clientes",
        {"customer_id": "id", "name": "nombre", "phone": "telefono", "email": "email", "created_at": "creado_en"},
    ),
    "sale_headers": (
        "ventas",
        {
            "sale_id": "id", "customer_id": "cliente_id", "sold_at": "fecha", "subtotal": "subtotal",
            "discount": "descuento", "total": "total", "payment_method": "metodo_pago",
            "is_credit": "es_cuenta_corriente", "status": "estado", "notes": "notas",
        },
    ),
    "sale_items": (
        "venta_items",
        {
            "item_id": "id", "sale_id": "venta_id", "product_id": "producto_id",
            "product_name": "nombre_producto", "quantity": "cantidad",
            "unit_price": "precio_unitario", "subtotal": "subtotal",
        },
    ),
    "payments": (
        "pagos_cuenta",
        {
            "payment_id": "id", "sale_id": "venta_id", "amount": "monto", "paid_at": "fecha",
            "payment_method": "metodo_pago", "notes": "notas",
        },
    ),
}


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read one ledger table from the database in ``partitions`` parallel id ranges."""
    db_table, columns = DATABASE_NAMES[table]
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {db_table}) bounds", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], S.LEDGER_SCHEMAS[table])
    raw = spark.read.jdbc(
        url,
        db_table,
        column="id",
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=max(1, partitions),
        properties=props,
    )
    return raw.select(
        *[
            F.col(columns[f.name]).cast(f.dataType).alias(f.name)
            for f in S.LEDGER_SCHEMAS[table].fields
        ]
    )


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append ledger rows to the database table, renaming columns back."""
    db_table, columns = DATABASE_NAMES[table]
    renamed = df.select(*[F.col(name).alias(columns[name]) for name in columns if name in df.columns])
    renamed.write.jdbc(url, db_table, mode="append", properties=dict(properties or {}))
