"""Data quality metrics for incoming feeds: volume, lateness, dead letters and schema drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from riskweir.functions.calendar import (
    MINUTE,
    SECOND,
    floor_to,
    micros_between,
    utc_date,
    utc_hour,
    utc_minute,
)
from riskweir.functions.strict_json import (
    with_optimization_barrier,
    json_kind,
    preserve_quotes_sql,
    unquoted,
    with_json_object,
)
from riskweir.operators.parsing import parse_events, lenient_parse_outcome
from riskweir.operators.running import with_running_aggregates, total
from riskweir.operators.scoring import is_high_value
from riskweir.operators.skew import lookup_join
from riskweir.operators.validation import failure_category, is_complete
from riskweir.schemas import MESSAGE_KEY
from riskweir.sources.scratch import materialize

CANDIDATE_WATERMARK_MINUTES = (1, 2, 5, 10, 30, 60)

_NO_PUBLISHER = "(none)"


def profile_feed(payments: DataFrame) -> DataFrame:
    """Return a one-row profile of a raw feed: row counts and high-value, international and incomplete percentages."""
    conditions = {
        "high_value": is_high_value(),
        "international": F.col("is_international"),
        "incomplete": ~is_complete(),
    }
    counts = payments.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("transaction_id").alias("distinct_transactions"),
        *(
            F.count_if(condition).alias(f"{name}_rows")
            for name, condition in conditions.items()
        ),
    )
    return counts.selectExpr(
        "*",
        *(
            f"try_divide(100 * {name}_rows, total_rows) AS {name}_pct"
            for name in conditions
        ),
    )


def compute_watermark_coverage(
    payments: DataFrame, watermark_minutes: Sequence[int] = CANDIDATE_WATERMARK_MINUTES
) -> DataFrame:
    """Return the percentage of receipts that arrived within each candidate watermark, per payment type."""
    delay = micros_between("event_timestamp", "enqueued_time").alias("delay")
    receipts = (
        payments.select("receipt_id", "transaction_type", delay).dropna().distinct()
    )
    coverage_structs = [
        F.struct(
            F.lit(minutes).alias("watermark_minutes"),
            F.count_if(F.col("delay") <= minutes * MINUTE).alias("covered_count"),
        )
        for minutes in watermark_minutes
    ]
    return (
        receipts.groupBy("transaction_type")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("delay") < 0).alias("early_count"),
            F.array(*coverage_structs).alias("coverage"),
        )
        .selectExpr("*", "inline(coverage)")
        .selectExpr(
            "transaction_type",
            "watermark_minutes",
            "event_count",
            "covered_count",
            "100 * covered_count / event_count AS covered_pct",
            "early_count",
        )
    )


def compute_watermark_state_peaks(
    payments: DataFrame, watermark_minutes: Sequence[int] = CANDIDATE_WATERMARK_MINUTES
) -> DataFrame:
    """Return the peak streaming deduplication state size, and when it occurs, for each candidate watermark.

    This is the state cost of the coverage reported by ``compute_watermark_coverage``. A receipt that arrives within
    the watermark counts as being in state during its event minute and for the watermark duration after it.
    """
    receipts = payments.select(
        "receipt_id",
        floor_to(F.unix_micros("event_timestamp"), MINUTE).alias("minute"),
        F.ceil(micros_between("event_timestamp", "enqueued_time") / MINUTE).alias(
            "delay"
        ),
    )
    state_deltas = materialize(
        receipts.dropna()
        .distinct()
        .withColumn("watermark_minutes", F.explode(F.lit(list(watermark_minutes))))
        .filter("delay <= watermark_minutes")
        .selectExpr(
            "*",
            f"stack(2, minute, 1, minute + (watermark_minutes + 1) * {MINUTE}L, -1) AS (at, step)",
        )
        .groupBy("watermark_minutes", "at")
        .agg(F.sum("step").alias("step"), F.expr("count_if(step > 0) AS admitted"))
    )
    return (
        with_running_aggregates(
            state_deltas, ["watermark_minutes"], ["at"], {"held": total("step")}
        )
        .groupBy("watermark_minutes")
        .agg(
            F.sum("admitted").alias("admitted_count"),
            F.max("held").alias("peak_state_rows"),
            F.expr("timestamp_micros(max_by(at, (held, -at))) AS peak_at"),
        )
    )


def trigger_load(
    messages: DataFrame, interval_seconds: int, batch_limit: int
) -> DataFrame:
    """Return the peak load per trigger interval and the number of intervals over the limit, by ingest date.

    A stream falls behind whenever more than ``batch_limit`` messages arrive between two triggers. Duplicate
    messages are included in the counts.
    """
    intervals = messages.groupBy(
        floor_to(F.unix_micros("enqueued_time"), interval_seconds * SECOND).alias("at")
    ).agg(
        F.count("*").alias("messages"), F.expr("sum(ifnull(length(body), 0)) AS bytes")
    )
    return intervals.groupBy(
        utc_date(F.timestamp_micros("at")).alias("ingest_date")
    ).agg(
        F.sum("messages").alias("message_count"),
        F.max("messages").alias("peak_messages"),
        F.expr("timestamp_micros(max_by(at, (messages, -at))) AS peak_at"),
        F.max("bytes").alias("peak_bytes"),
        F.count_if(F.col("messages") > batch_limit).alias("overfull_triggers"),
    )


def gateway_incidents(
    messages: DataFrame, min_dead_letters: int = 5, baseline_multiplier: int = 3
) -> DataFrame:
    """Return arrival hours where a publisher's dead-letter rate is at least ``baseline_multiplier`` times its baseline.

    The baseline is the publisher's rate over all other hours. A spike can indicate a message format change.
    ``rescuable_count`` is the number of dead letters that lenient parsing would recover.
    """
    group_columns = [
        F.coalesce("publisher", F.lit(_NO_PUBLISHER)).alias("publisher"),
        utc_hour("enqueued_time").alias("hour"),
    ]
    outcomes = parse_events(messages, lenient=True).select(
        *MESSAGE_KEY, *group_columns, lenient_parse_outcome().alias("outcome")
    )
    publisher_window = Window.partitionBy("publisher")
    return (
        outcomes.distinct()
        .groupBy("publisher", "hour")
        .agg(
            F.count("*").alias("message_count"),
            F.expr("count_if(outcome != 'VALID') AS dead_letter_count"),
            F.expr("count_if(outcome = 'RESCUED') AS rescuable_count"),
        )
        # Each window partition has one row per hour, regardless of the publisher's message volume.
        .withColumn(
            "other_messages",
            F.sum("message_count").over(publisher_window) - F.col("message_count"),
        )
        .withColumn(
            "other_letters",
            F.sum("dead_letter_count").over(publisher_window)
            - F.col("dead_letter_count"),
        )
        .selectExpr(
            "publisher",
            "hour AS hour_start",
            "message_count",
            "dead_letter_count",
            "rescuable_count",
            "dead_letter_count / message_count AS dead_letter_share",
            "ifnull(try_divide(other_letters, other_messages), 0) AS usual_share",
        )
        .filter(
            f"dead_letter_count >= {min_dead_letters} AND dead_letter_share >= {baseline_multiplier} * usual_share"
        )
    )


def count_dead_letters_per_minute(messages: DataFrame) -> DataFrame:
    """Count dead letters per arrival minute and failure category, with their percentage of that minute's messages.

    Messages are deduplicated before counting.
    """
    classified = parse_events(messages).select(
        *MESSAGE_KEY,
        utc_minute("enqueued_time").alias("minute_start"),
        failure_category().alias("failure_category"),
    )
    return (
        classified.distinct()
        .groupBy("minute_start", "failure_category")
        .agg(F.count("*").alias("dead_letter_count"))
        .withColumn(
            "message_count",
            F.sum("dead_letter_count").over(Window.partitionBy("minute_start")),
        )
        .filter("failure_category IS NOT NULL")
        .selectExpr("*", "100 * dead_letter_count / message_count AS dead_letter_pct")
    )


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Count messages per day, publisher, field name and JSON type, and flag newly seen field and type pairs.

    ``is_new`` is always false on a publisher's first day. Bodies that are not JSON objects are excluded.
    """
    group_keys = ["ingest_date", "publisher"]
    map_schema = MapType(StringType(), StringType())
    message_schemas = with_json_object(
        messages, preserve_quotes_sql("body"), map_schema, "object"
    ).select(
        *MESSAGE_KEY,
        utc_date("enqueued_time").alias("ingest_date"),
        F.coalesce("publisher", F.lit(_NO_PUBLISHER)).alias("publisher"),
        _extract_field_types(F.col("object")).alias("shape"),
    )
    # There are few distinct schemas, so aggregate by schema before exploding into fields.
    deduplicated = (
        with_optimization_barrier(message_schemas, ["shape"])
        .filter("shape IS NOT NULL")
        .distinct()
    )
    schema_counts = materialize(deduplicated.groupBy(*group_keys, "shape").count())
    daily_counts = schema_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("day_count")
    )
    daily_counts = daily_counts.withColumn(
        "first_day", F.min("ingest_date").over(Window.partitionBy("publisher"))
    )
    field_counts = (
        schema_counts.select(*group_keys, "count", F.inline("shape"))
        .withColumn("field_name", unquoted(F.col("field_name")))
        .groupBy(*group_keys, "field_name", "json_kind")
        .agg(F.sum("count").alias("message_count"))
        .withColumn(
            "first_seen",
            F.min("ingest_date").over(
                Window.partitionBy("publisher", "field_name", "json_kind")
            ),
        )
    )
    return lookup_join(field_counts, daily_counts, group_keys).selectExpr(
        *group_keys,
        "field_name",
        "json_kind",
        "message_count",
        "message_count / day_count AS message_share",
        "ingest_date = first_seen AND ingest_date > first_day AS is_new",
    )


def _extract_field_types(json_map: Column) -> Column:
    """Return the name and JSON type of each field in a parsed object. For duplicate keys, use the last value."""
    keys = F.map_keys(json_map)
    entries = F.map_entries(json_map)
    deduplicated_entries = F.filter(
        entries,
        lambda entry, index: F.array_position(F.reverse(keys), entry.key)
        == F.size(keys) - index,
    )
    return F.transform(
        F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
            deduplicated_entries
        ),
        lambda entry: F.struct(
            entry.key.alias("field_name"), json_kind(entry.value).alias("json_kind")
        ),
    )
