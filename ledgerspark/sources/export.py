"""Delimited text export of formatted reports for people outside the system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_csv(df: DataFrame, folder: str) -> str:
    """Write UTF-8 comma-separated text with a header line into a new folder.

    Fields holding a comma, a double quote or a line break are quoted, with
    inner quotes doubled; every other field is written as is. Each task writes
    its own part file, so the export scales with the data.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    (
        text.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("escapeQuotes", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .csv(folder)
    )
    return folder


# The CSV writer leaves a NULL field empty and quotes an empty string as "".
# Reading with a NULL marker that never occurs in text keeps the two apart:
# an unquoted empty field reads as NULL and "" reads as the empty string.
_READ_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Read an export back as text columns, exactly as written."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _READ_NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(folder)
    )
