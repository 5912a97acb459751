"""PII pseudonymisation, salt rotation, leak detection and data subject lookups."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweir.functions.salt import Salt
from riskweir.functions.text import (
    bytes_as_text,
    distinct_tokens,
    is_token,
    replace_tokens,
)
from riskweir.operators.skew import lookup_join
from riskweir.schemas import MESSAGE_KEY, PII_FIELDS

FREE_TEXT_FIELDS = ("merchant_category", "device_id")
REDACTION = "[PII]"

_PAYEE_HASH_COLUMN = "counterparty_iban_hash"


def pseudonymise(events: DataFrame, salt: Salt) -> DataFrame:
    """Replace each PII column present with its salted hash, ``<name>_hash``, preserving column order."""
    hasher = salt.hasher(events.sparkSession)
    pii_columns = [name for name in PII_FIELDS if name in events.columns]
    return events.withColumns(
        {name: hasher(name) for name in pii_columns}
    ).withColumnsRenamed({name: f"{name}_hash" for name in pii_columns})


def get_hashed_columns(columns: Collection[str]) -> list[str]:
    """Return the hashed PII column names present in ``columns``."""
    return [f"{field}_hash" for field in PII_FIELDS if f"{field}_hash" in columns]


def build_hash_mapping(
    raw_events: DataFrame, old_salt: Salt, new_salt: Salt
) -> DataFrame:
    """Map each identifier's old hash to its new hash. Do not retain the mapping: it can reverse a salt rotation."""
    old_hasher, new_hasher = (
        salt.hasher(raw_events.sparkSession) for salt in (old_salt, new_salt)
    )
    hash_mapping = _extract_identifiers(raw_events).select(
        old_hasher("token").alias("_key"), new_hasher("token").alias("_new")
    )
    return hash_mapping.withColumns(
        {name: _pack_hash(F.col(name)) for name in hash_mapping.columns}
    )


def rotate_salt(
    hashed_df: DataFrame, hash_mapping: DataFrame, new_salt: Salt
) -> DataFrame:
    """Migrate hashes to a new salt, as required when the old salt may have leaked.

    Hashes covered by ``build_hash_mapping`` get the same value as newly ingested data. Unmapped hashes are rehashed,
    so their rows stay joinable but cannot be re-identified with the old salt alone.
    """
    new_hasher = new_salt.hasher(hashed_df.sparkSession)
    hash_columns = get_hashed_columns(hashed_df.columns)

    def rotate_column(df: DataFrame, name: str) -> DataFrame:
        # Give null hashes a synthetic, non-matching join key so that they do not all land in one partition.
        join_key = F.coalesce(
            name, F.xxhash64(*df.columns).cast("string").cast("binary")
        )
        joined = df.join(hash_mapping, join_key == F.col("_key"), "left")
        return joined.withColumn(
            name, F.coalesce("_new", _pack_hash(new_hasher(_unpack_hash(name))))
        ).select(*df.columns)

    rotated = hashed_df.withColumns(
        {name: _pack_hash(F.col(name)) for name in hash_columns}
    )
    if _PAYEE_HASH_COLUMN in hash_columns:
        # Most payments have no payee, and can skip this shuffle.
        has_payee = F.col(_PAYEE_HASH_COLUMN).isNotNull()
        rotated = rotate_column(rotated.filter(has_payee), _PAYEE_HASH_COLUMN).union(
            rotated.filter(~has_payee)
        )
    rotated = reduce(
        rotate_column,
        (name for name in hash_columns if name != _PAYEE_HASH_COLUMN),
        rotated,
    )
    return rotated.withColumns({name: _unpack_hash(name) for name in hash_columns})


def get_requested_identifiers(requests: DataFrame, request_type: str) -> DataFrame:
    """Return the distinct identifiers in requests of the given type, each with its lowest ``request_id``."""
    return (
        requests.filter(
            (F.col("request_type") == request_type) & (F.col("raw_identifier") != "")
        )
        .groupBy("raw_identifier")
        .agg(F.min("request_id").alias("request_id"))
    )


def trace_subjects(silver: DataFrame, requests: DataFrame, salt: Salt) -> DataFrame:
    """Return payments that contain an identifier from a TRACE request, one row per matching field."""
    detail_columns = ["amount_gbp", "event_timestamp", "risk_label"]
    matches = _find_field_matches(
        silver,
        ["transaction_id", *detail_columns],
        get_requested_identifiers(requests, "TRACE"),
        salt,
    )
    return matches.select(
        "request_id", "transaction_id", "matched_on", "identifier_hash", *detail_columns
    )


def find_subject_messages(
    subjects: DataFrame, bronze: DataFrame, hashed_df: DataFrame, salt: Salt
) -> DataFrame:
    """Return one row per request and message where the data subject appears in a hashed field or the message body.

    ``matched_on`` lists the match locations alphabetically. The result contains no raw or hashed identifiers.
    """
    field_matches = _find_field_matches(hashed_df, MESSAGE_KEY, subjects, salt).select(
        "request_id", *MESSAGE_KEY, "matched_on"
    )
    body_matches = _find_body_matches(bronze, subjects).select(
        "request_id", *MESSAGE_KEY, F.lit("body")
    )
    match_locations = F.sort_array(F.collect_set("matched_on")).alias("matched_on")
    return (
        field_matches.union(body_matches)
        .groupBy("request_id", *MESSAGE_KEY)
        .agg(match_locations)
    )


def find_pii_leaks(silver: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Find free-text values in silver that contain a raw identifier and return a redacted version of each."""
    identifiers = _extract_identifiers(raw_payments)
    values = silver.unpivot(
        "transaction_id", list(FREE_TEXT_FIELDS), "column_name", "value"
    ).filter("value != ''")
    # Categories and devices repeat heavily, so search each distinct text once. Key the tokens by a digest of
    # the text to avoid copying a long text into every exploded row.
    values = values.withColumn("text_id", F.unhex(F.sha2("value", 256)))
    distinct_texts = (
        values.select("value")
        .distinct()
        .withColumn("text_id", F.unhex(F.sha2("value", 256)))
    )
    tokens = distinct_texts.select(
        "text_id", F.explode(distinct_tokens("value")).alias("token")
    )
    leaks = (
        lookup_join(tokens, identifiers, "token", "left_semi")
        .groupBy("text_id")
        .agg(F.collect_list("token").alias("leaked"))
    )
    return lookup_join(values, leaks, "text_id").select(
        "transaction_id",
        "column_name",
        F.size("leaked").cast("bigint").alias("leak_count"),
        replace_tokens("value", "leaked", REDACTION).alias("redacted_value"),
    )


def find_messages_to_erase(bronze: DataFrame, requests: DataFrame) -> DataFrame:
    """Find raw messages that mention the subject of an ERASE request, including those with an unparseable body."""
    return (
        _find_body_matches(bronze, get_requested_identifiers(requests, "ERASE"))
        .groupBy(*MESSAGE_KEY, "ingest_date", "request_id")
        .count()
        .groupBy(*MESSAGE_KEY, "ingest_date")
        .agg(
            F.min("request_id").alias("request_id"),
            F.max("count").alias("rows_removed"),
        )
        .select(*MESSAGE_KEY, "request_id", "ingest_date", "rows_removed")
    )


def _find_field_matches(
    hashed_df: DataFrame, columns: Sequence[str], subjects: DataFrame, salt: Salt
) -> DataFrame:
    """Return a row's ``columns`` once per PII field that matches a subject's hash, naming the field in ``matched_on``."""
    subject_hashes = subjects.select(
        "request_id",
        salt.hasher(hashed_df.sparkSession)("raw_identifier").alias("identifier_hash"),
    )
    field_hashes = hashed_df.withColumnsRenamed(
        {f"{name}_hash": name for name in PII_FIELDS}
    ).unpivot(list(columns), list(PII_FIELDS), "matched_on", "identifier_hash")
    return field_hashes.join(subject_hashes, "identifier_hash")


def _find_body_matches(bronze: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return a raw message's key and ingest date once per subject identifier found as a token in its body."""
    # Do not stage the subjects: that would write their raw identifiers to scratch storage.
    subjects = subjects.filter(is_token("raw_identifier"))
    min_length = subjects.agg(F.min(F.length("raw_identifier"))).first()[0]
    # Bodies are mostly keys and short values, so drop tokens shorter than every identifier before the join.
    tokens = distinct_tokens(bytes_as_text("body"), min_length or 1)
    message_tokens = bronze.select(
        *MESSAGE_KEY, "ingest_date", F.explode(tokens).alias("raw_identifier")
    )
    return message_tokens.join(subjects, "raw_identifier")


def _extract_identifiers(raw_events: DataFrame) -> DataFrame:
    return (
        raw_events.select(F.explode(F.array(*PII_FIELDS)).alias("token"))
        .dropna()
        .distinct()
    )


def _pack_hash(text: Column) -> Column:
    """Pack a hex hash as binary to halve its shuffle size. A prefix byte distinguishes it from other text, kept verbatim."""
    is_hex = F.lower(F.hex(F.unhex(text))) == text
    return F.when(is_hex, F.concat(F.lit(b"h"), F.unhex(text))).otherwise(
        F.concat(F.lit(b"t"), text.cast("binary"))
    )


def _unpack_hash(column: str) -> Column:
    payload = F.substr(column, F.lit(2))
    return F.when(
        F.substring(column, 1, 1) == F.lit(b"h"), F.lower(F.hex(payload))
    ).otherwise(payload.cast("string"))
