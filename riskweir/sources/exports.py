"""Read and write CSV exports of payment events: a header line, then the event fields in schema order.

Fields are read as strings by Spark's CSV parser and then cast strictly, because Spark's built-in conversions
also accept exponents, NaN and partial dates. Both readers add ``reject_reason``, which is null when a line
has the expected field count and all required fields.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskweir.functions import literals
from riskweir.functions.strict_json import with_optimization_barrier
from riskweir.operators.validation import failure_category
from riskweir.schemas import EVENT_FIELDS
from riskweir.sources import files

HEADER = ",".join(EVENT_FIELDS)

_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Disable column pruning: the parser only checks a line's field count when it reads every field.
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "columnNameOfCorruptRecord": "misfit",
    "columnPruning": "false",
}
_RAW_CSV_SCHEMA = StructType(
    [StructField(name, StringType()) for name in (*EVENT_FIELDS, "misfit")]
)
_CONVERSIONS = {
    "amount_gbp": literals.plain_number,
    "event_timestamp": literals.plain_time,
    "is_international": literals.boolean,
}
_LINES_PER_PART = 250_000


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse the CSV exports in a directory, adding ``file_name`` and ``line_text``.

    The exports must be either all plain files or all ``file_name=<name>`` partition directories. Large files are
    read in parallel splits.
    """
    schema = _RAW_CSV_SCHEMA
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    if any(
        name.startswith("file_name=") for name in files.list_directory(spark, folder)
    ):
        schema = StructType([*schema]).add("file_name", StringType())
        file_name_expr = "ifnull(file_name, '')"
    raw_df = (
        spark.read.schema(schema).options(**_CSV_READ_OPTIONS).csv(folder, header=True)
    )
    return _cast_and_validate(
        raw_df.select(
            F.expr(file_name_expr).alias("file_name"),
            F.coalesce("misfit", F.to_csv(F.struct(*EVENT_FIELDS), _CSV_DIALECT)).alias(
                "line_text"
            ),
            F.struct(*_RAW_CSV_SCHEMA.names).alias("_fields"),
        )
    )


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse a DataFrame of numbered CSV lines, skipping each file's first line and any empty lines."""
    fields = F.from_csv("line_text", _RAW_CSV_SCHEMA.simpleString(), _CSV_READ_OPTIONS)
    return _cast_and_validate(
        _filter_data_lines(lines_df).withColumn("_fields", fields)
    )


def select_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reject_reason IS NULL").drop("line_text", "reject_reason")


def select_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reject_reason IS NOT NULL").select(
        "file_name", "line_text", "reject_reason"
    )


def write_export_lines(
    lines_df: DataFrame, folder: str, lines_per_part: int = _LINES_PER_PART
) -> None:
    """Write numbered lines partitioned by export, splitting large exports into parts that each have a header."""
    partition_columns = ["file_name", "part"]
    data_lines_df = _filter_data_lines(lines_df).withColumn(
        "part", F.floor(F.col("line_number") / lines_per_part)
    )
    headers_df = (
        data_lines_df.select(*partition_columns)
        .distinct()
        .withColumn("line_text", F.lit(HEADER))
    )
    (
        data_lines_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, F.asc_nulls_first("line_number"))
        .select(*partition_columns, "line_text")
        .write.partitionBy(*partition_columns)
        .text(folder)
    )


def write_exports(events_df: DataFrame, folder: str) -> None:
    """Write events as CSV to a directory that must not already exist. Timestamps are truncated to seconds."""
    formatted_df = events_df.select(*EVENT_FIELDS).withColumn(
        "amount_gbp", F.expr("format_number(amount_gbp, '0.0#########')")
    )
    formatted_df.write.options(**_CSV_DIALECT, timeZone="UTC").csv(
        folder, header=True, timestampFormat="yyyy-MM-dd HH:mm:ss"
    )


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("line_number != 1 AND line_text != ''")


def _cast_and_validate(raw_df: DataFrame) -> DataFrame:
    column_exprs = {name: f"nullif(_fields.{name}, '')" for name in EVENT_FIELDS}
    column_exprs |= {
        name: convert(f"_fields.{name}") for name, convert in _CONVERSIONS.items()
    }
    reject_reason = F.when(
        F.expr("_fields.misfit IS NOT NULL"), "WRONG_FIELD_COUNT"
    ).otherwise(failure_category())
    events_df = raw_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    return with_optimization_barrier(
        events_df.withColumn("reject_reason", reject_reason).drop("_fields"),
        [*EVENT_FIELDS, "reject_reason"],
    )
