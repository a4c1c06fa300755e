"""Strict reader for seeds: hand-edited CSV files with a header row.

Spark's CSV parser silently repairs malformed input: it closes open quotes and guesses field
boundaries. Such lines should be rejected in a seed, so each is validated against the record grammar.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from hailstone.functions.reuse import evaluate_once
from hailstone.operators.frames import any_of

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
# Quotes after the start of an unquoted field are literal text, as long as they are balanced.
_PLAIN_FIELD = r'(?:[^",]++(?:"[^",]*+"[^",]*+)*+)?'
_FIELD = f"({_QUOTED_FIELD}|{_PLAIN_FIELD})"


class Seed(NamedTuple):
    """The typed ``rows`` of a CSV file, and the ``rejected`` lines with their rejection reason."""

    rows: DataFrame
    rejected: DataFrame


def read_seed(spark: SparkSession, path: str, schema: str) -> Seed:
    """Read a UTF-8 CSV file, matching its fields to ``schema`` by position.

    Only empty fields become null. All other values, including 'N/A', are preserved as written.
    """
    schema_fields = StructType.fromDDL(schema).fields
    record_pattern = rf"\A{','.join([_FIELD] * len(schema_fields))}\z"
    raw_fields = F.array(
        *(
            F.regexp_extract("line", record_pattern, i + 1)
            for i in range(len(schema_fields))
        )
    )
    text_cols = [F.col("texts")[i] for i in range(len(schema_fields))]
    typed_cols = [
        _cast_field(text, field) for text, field in zip(text_cols, schema_fields)
    ]
    has_cast_error = any_of(
        text.isNotNull() & value.isNull() for text, value in zip(text_cols, typed_cols)
    )
    reason = (
        F.when(F.regexp_count("line", F.lit('"')) % 2 == 1, "unclosed quote")
        .when(
            ~F.col("line").rlike(record_pattern),
            f"not a record of {len(schema_fields)} fields",
        )
        .when(has_cast_error, "field of the wrong type")
    )
    unquoted_fields = evaluate_once(F.transform(raw_fields, _unquote))
    lines = (
        _read_data_lines(spark, path)
        .withColumn("texts", unquoted_fields)
        .withColumn("reason", reason)
    )
    output_cols = [
        value.alias(field.name) for value, field in zip(typed_cols, schema_fields)
    ]
    return Seed(
        rows=lines.filter(F.isnull("reason")).select(*output_cols),
        rejected=lines.filter(F.isnotnull("reason")).select("line", "reason"),
    )


def _read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty lines, always skipping the first line of each file as its header."""
    split_cols = ["_metadata.file_path", "_metadata.file_block_start"]
    lines = spark.read.text(path).select(
        "value", *split_cols, F.monotonically_increasing_id().alias("place")
    )
    row_number = F.row_number().over(
        Window.partitionBy("file_path", "file_block_start").orderBy("place")
    )
    flagged = lines.withColumn(
        "is_header", (F.col("file_block_start") == 0) & (row_number == 1)
    )
    return flagged.filter(~F.col("is_header") & (F.col("value") != "")).select(
        F.col("value").alias("line")
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(field.startswith('"'), unescaped).otherwise(field), F.lit("")
    )


def _cast_field(text: Column, field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        text = F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text)
    return text.try_cast(field.dataType)
