"""What changed between two ledger versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.common import distinct_rows
from ledgerspark.schema import Ledger


def ledger_diff(old: Ledger, new: Ledger) -> DataFrame:
    """Every row added, removed or changed, by table and id (a table's first column).

    Repeated rows count once. ``changed_columns`` names the differing columns of a
    changed row in table order; NULL equals NULL and nothing else.
    """
    after = new.tables()
    return reduce(DataFrame.unionByName, [_table_diff(t, df, after[t]) for t, df in old.tables().items()])


def _table_diff(table: str, old: DataFrame, new: DataFrame) -> DataFrame:
    key, *others = old.columns
    sides = [
        distinct_rows(df, [key]).select(key, F.struct(F.lit(True).alias("_row"), *others).alias(side))
        for df, side in ((old, "old"), (new, "new"))
    ]
    differing = F.concat_ws(
        ",", *[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in others]
    )
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differing != "", "changed")
    )
    return (
        sides[0]
        .join(sides[1], key, "full")
        .select(
            F.lit(table).alias("table_name"),
            F.col(key).alias("row_id"),
            change.alias("change"),
            F.when(change == "changed", differing).alias("changed_columns"),
        )
        .filter(F.col("change").isNotNull())
    )
