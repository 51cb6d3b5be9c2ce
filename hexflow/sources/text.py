"""Delimited text: loading exports, and writing tables and snapshots for GIS tools."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class LoadedText(NamedTuple):
    table: DataFrame
    quarantine: DataFrame


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str) -> LoadedText:
    """Delimited files with columns by position: the rows, and the lines set aside as ``(line, reason)``.

    ``NA`` is null and a field may be quoted.  A line with the right number of fields but
    no whole number in any integer column is a header, wherever it stands, so an
    export may be split into files with or without one.  Any other line that
    doesn't fit the schema is set aside.
    """
    # Lines are parsed whole, so that a line is judged by all its fields, whichever columns are used later.
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    options = {"sep": sep, "nullValue": "NA", "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_line"}
    lines = spark.read.text(path).where(F.trim("value") != "")
    read = lines.select(F.col("value").alias("line"), F.from_csv("value", f"{columns}, _line string", options).alias("row"))
    integers = [F.col(f"row.{f.name}") for f in schema if isinstance(f.dataType, (T.LongType, T.IntegerType))]
    quoted = F.regexp_replace("line", '"([^"]|"")*"', "")
    n_fields = F.size(F.split(quoted, f"[{sep}]"))
    fits = n_fields == len(schema)
    header = fits & ~F.greatest(*[c.isNotNull() for c in integers])
    reason = F.when(fits, "a value is not of its column's type").otherwise(
        F.concat(n_fields.cast("string"), F.lit(f" fields instead of {len(schema)}")))
    bad = F.col("row._line").isNotNull()
    return LoadedText(read.where(~bad).select(*[F.col(f"row.{f.name}") for f in schema]),
                      read.where(bad & ~header).select("line", reason.alias("reason")))


def shortest_text(value: Column) -> Column:
    """Numbers as the shortest text that reads back to the same value.

    Spark's double-to-string cast gives the shortest round-trip digits;
    integral values also lose the trailing ``.0`` (``966.0`` -> ``966``).
    """
    return F.regexp_replace(value.cast("string"), r"\.0$", "")


def write_pipe_text(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write ``columns`` as ``|``-separated text with a header, unquoted, null as NA."""
    out = []
    for name in columns:
        dtype = df.schema[name].dataType
        col = F.col(name)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            col = shortest_text(col)
        out.append(col.cast("string").alias(name))
    (
        df.select(*out)
        .write.mode("overwrite")
        .option("sep", "|")
        .option("header", "true")
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", "NA")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .csv(path)
    )


def read_pipe_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read ``|``-separated text written by :func:`write_pipe_text`, every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.option("sep", "|")
        .option("header", "true")
        .option("quote", "")
        .option("escape", "")
        .schema(schema)
        .csv(path)
    )


def write_snapshots(history: DataFrame, path: str, columns: list[str]) -> None:
    """Comma-separated text with a header, one folder per ``run_id`` and ``step``.

    Fields holding commas (WKT) are quoted.
    """
    (
        history.select("run_id", "step", *columns)
        .write.mode("overwrite")
        .option("header", "true")
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .partitionBy("run_id", "step")
        .csv(path)
    )


def read_snapshots(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read snapshot folders back; ``run_id`` and ``step`` come from folder names."""
    return spark.read.option("header", "true").schema(schema).csv(path)
