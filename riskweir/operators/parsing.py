"""Parse message bodies into typed events. Supports batch and streaming input, and never fails on a malformed body."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from riskweir.functions import literals
from riskweir.functions.strict_json import (
    with_optimization_barrier,
    preserve_quotes_sql,
    quoted_key_schema,
    with_json_object,
)
from riskweir.operators.validation import is_complete
from riskweir.schemas import EVENT_FIELDS, PAYMENTS_SCHEMA

# Maps each non-string field to a temporary column holding its raw JSON, which distinguishes 12.5 from "12.5".
_RAW_JSON_COLUMNS = {
    "amount_gbp": "_amount",
    "event_timestamp": "_time",
    "is_international": "_flag",
}
_WIRE_SCHEMA = StructType(
    [
        StructField(name, VariantType() if name in _RAW_JSON_COLUMNS else StringType())
        for name in EVENT_FIELDS
    ]
)
_PLAIN_SCHEMA = StructType(
    [field for field in _WIRE_SCHEMA if field.name not in _RAW_JSON_COLUMNS]
)
_QUOTED_SCHEMA = quoted_key_schema(_RAW_JSON_COLUMNS)


def _unquote_json_string(json_text: str) -> str:
    return f"""IF(startswith({json_text}, '"'), substr({json_text}, 2, length({json_text}) - 2), NULL)"""


_STRICT_CASTS = {
    "amount_gbp": "IF(contains('-0123456789', left(_amount, 1)), try_cast(_amount AS double), NULL)",
    "event_timestamp": f"coalesce({literals.parse_iso_timestamp_sql('_time_string')}, {literals.parse_epoch_seconds_sql('_time_number')})",
    "is_international": "CASE _flag WHEN 'true' THEN true WHEN 'false' THEN false END",
}
_LENIENT_CASTS = {
    "amount_gbp": f"coalesce({_STRICT_CASTS['amount_gbp']}, {literals.parse_number_sql(_unquote_json_string('_amount'))})",
    "is_international": f"coalesce({_STRICT_CASTS['is_international']}, {literals.boolean(_unquote_json_string('_flag'))})",
    "amount_was_text": f"{_unquote_json_string('_amount')} IS NOT NULL",
}


def parse_events(
    messages: DataFrame, body: str = "body", *, lenient: bool = False
) -> DataFrame:
    """Parse the JSON in column ``body`` and add the event fields and a ``malformed`` flag.

    If the body is not a single JSON object, all fields are null. If a value has the wrong type, only that field is
    null. Both cases set the flag; a missing or null value does not. With ``lenient``, amounts such as "3,200.50"
    and booleans such as "TRUE" are also accepted, and ``amount_was_text`` marks rows whose amount was a string.
    """
    field_exprs = {
        name: f"ifnull(_wire.{name}, _plain.{name})" for name in EVENT_FIELDS
    }
    field_exprs |= _STRICT_CASTS | (_LENIENT_CASTS if lenient else {})
    cast_failures = (
        f"({name} IS NULL AND {raw_column} != 'null') IS TRUE"
        for name, raw_column in _RAW_JSON_COLUMNS.items()
    )
    field_exprs["malformed"] = (
        f"(_wire IS NULL AND _plain IS NULL) OR {' OR '.join(cast_failures)}"
    )
    temp_columns = ", ".join(
        [
            "_wire",
            "_plain",
            "_quoted",
            "_time_string",
            "_time_number",
            *_RAW_JSON_COLUMNS.values(),
        ]
    )
    events = (
        _decode_body(messages, body)
        .selectExpr(
            "*",
            *(
                f'ifnull(to_json(_wire.{name}), _quoted.`"{name}"`) AS {raw_column}'
                for name, raw_column in _RAW_JSON_COLUMNS.items()
            ),
            f"{_unquote_json_string('_time')} AS _time_string",
            # Check the type explicitly, because a variant serializes 5.0 as 5.
            "IF(startswith(schema_of_variant(_wire.event_timestamp), 'DECIMAL'), NULL, _time) AS _time_number",
        )
        .selectExpr(
            f"* EXCEPT ({temp_columns})",
            *(f"{expr} AS {name}" for name, expr in field_exprs.items()),
        )
    )
    return with_optimization_barrier(events, field_exprs)


def message_receipt_id() -> Column:
    """Return a numeric receipt ID derived from the message's partition ID and sequence number."""
    return F.expr("shiftleft(partition_id, 48) ^ sequence_number")


def messages_to_payments(messages: DataFrame, *, lenient: bool = False) -> DataFrame:
    """Convert broker messages to the payments feed schema."""
    return (
        parse_events(messages, lenient=lenient)
        .withColumn("receipt_id", message_receipt_id())
        .select(*PAYMENTS_SCHEMA.names)
    )


def lenient_parse_outcome() -> Column:
    """Classify a leniently parsed message as VALID (passes strict parsing too), RESCUED (lenient only) or INVALID."""
    return (
        F.when(~is_complete(), "INVALID")
        .when(F.col("amount_was_text"), "RESCUED")
        .otherwise("VALID")
    )


def _decode_body(messages: DataFrame, body: str) -> DataFrame:
    """Parse the body into ``_wire``, falling back to ``_plain`` and ``_quoted``.

    A single pass using variants handles nearly every body. Variant parsing rejects nested objects with duplicate
    keys, so rejected bodies that contain a nested object fall back to two slower passes without variants.
    """
    fallback_body_sql = (
        f"IF(_wire IS NULL AND string({body}) LIKE '%{{%{{%', {body}, NULL)"
    )
    decoded = with_json_object(
        with_json_object(messages, body, _WIRE_SCHEMA, "_wire"),
        fallback_body_sql,
        _PLAIN_SCHEMA,
        "_plain",
    )
    return with_json_object(
        decoded,
        preserve_quotes_sql(f"IF(_plain IS NULL, NULL, {body})"),
        _QUOTED_SCHEMA,
        "_quoted",
    )
