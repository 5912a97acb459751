"""Input feed schemas and column lists for the derived tables.

Every field is deliberately nullable. Spark optimises away ``IS NULL`` on a non-nullable column, which would
silently disable validation, so required fields are enforced by filters instead.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampType()


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


EVENT_SCHEMA = StructType(
    _fields(
        transaction_id=_TEXT,
        account_id=_TEXT,
        iban=_TEXT,
        counterparty_iban=_TEXT,
        amount_gbp=_DOUBLE,
        currency=_TEXT,
        transaction_type=_TEXT,
        merchant_category=_TEXT,
        country_code=_TEXT,
        event_timestamp=_TIME,
        device_id=_TEXT,
        ip_country=_TEXT,
        is_international=BooleanType(),
    )
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)

PII_FIELDS = ("account_id", "iban", "counterparty_iban")
HASHED_EVENT_FIELDS = tuple(
    f"{name}_hash" if name in PII_FIELDS else name for name in EVENT_FIELDS
)

MESSAGE_KEY = ("partition_id", "sequence_number")
ENVELOPE_FIELDS = (*MESSAGE_KEY, "broker_offset", "enqueued_time")
RISK_RESULT_FIELDS = ("risk_score", "risk_label")

# Columns whose cardinality stays low regardless of table size.
CATEGORICAL_FIELDS = (
    "currency",
    "transaction_type",
    "merchant_category",
    "country_code",
    "ip_country",
    "publisher",
    "sar_status",
    "review_status",
    *RISK_RESULT_FIELDS,
)

PAYMENTS_SCHEMA = StructType(
    [*_fields(receipt_id=_LONG), *EVENT_SCHEMA, *_fields(enqueued_time=_TIME)]
)
PAYMENT_SILVER_SCHEMA = StructType(
    [
        *(
            StructField(name, field.dataType)
            for name, field in zip(HASHED_EVENT_FIELDS, EVENT_SCHEMA, strict=True)
        ),
        *_fields(
            receipt_id=_LONG, enqueued_time=_TIME, risk_score=_DOUBLE, risk_label=_TEXT
        ),
    ]
)
BROKER_MESSAGES_SCHEMA = StructType(
    _fields(
        partition_id=_LONG,
        sequence_number=_LONG,
        broker_offset=_TEXT,
        enqueued_time=_TIME,
        publisher=_TEXT,
        body=BinaryType(),
    )
)

FEED_SCHEMAS = {
    "payments": PAYMENTS_SCHEMA,
    "broker_messages": BROKER_MESSAGES_SCHEMA,
    "stream_commits": StructType(
        _fields(
            commit_id=_LONG,
            committed_at=_TIME,
            batch_id=_LONG,
            partition_id=_LONG,
            first_sequence=_LONG,
            last_sequence=_LONG,
        )
    ),
    "dead_letter_reviews": StructType(
        _fields(
            review_id=_LONG,
            reviewed_at=_TIME,
            partition_id=_LONG,
            sequence_number=_LONG,
            review_status=_TEXT,
            corrected_body=_TEXT,
        )
    ),
    "export_lines": StructType(
        _fields(file_name=_TEXT, line_number=_LONG, line_text=_TEXT)
    ),
    "sar_reviews": StructType(
        _fields(action_id=_LONG, acted_at=_TIME, transaction_id=_TEXT, sar_status=_TEXT)
    ),
    "fraud_reports": StructType(
        _fields(
            report_id=_LONG,
            reported_at=_TIME,
            transaction_id=_TEXT,
            fraud_type=_TEXT,
            outcome=_TEXT,
            loss_gbp=_DOUBLE,
        )
    ),
    "subject_requests": StructType(
        _fields(
            request_id=_LONG,
            received_at=_TIME,
            request_type=_TEXT,
            raw_identifier=_TEXT,
        )
    ),
    "rule_sets": StructType(
        _fields(rule_set_id=_LONG, valid_from=_TIME, rules_json=_TEXT)
    ),
    "risk_lists": StructType(
        _fields(
            entry_id=_LONG,
            list_name=_TEXT,
            list_code=_TEXT,
            listed_from=_TIME,
            listed_until=_TIME,
        )
    ),
}


def check_schema(actual: StructType, expected: StructType) -> None:
    """Raise unless ``actual`` has every expected column with the expected type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name}: expected {field.dataType.simpleString()}, found {actual_types.get(field.name, 'no such column')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
