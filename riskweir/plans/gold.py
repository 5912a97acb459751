"""Plans that build the gold tables and their dashboard views."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweir.functions.salt import Salt
from riskweir.jobs.chain import run_pipeline
from riskweir.jobs.gold import update_case_statuses, run_gold
from riskweir.jobs.incremental import upsert_payments
from riskweir.operators import cases, dashboards, kpis
from riskweir.operators.tiers import validate_and_score_messages, dead_letter_rows
from riskweir.plans.inputs import (
    DEMO_SALT,
    HISTORY_CUT_OFF,
    arrived_before,
    create_temp_deployment,
    create_temp_lake,
    create_temp_table,
    silver,
)
from riskweir.sources.feeds import get_max_enqueued_time, read_feed, read_messages
from riskweir.sources.lake import Lake


def gold_fraud_kpis(
    spark: SparkSession, data_dir: str, cut_off: datetime = HISTORY_CUT_OFF
) -> DataFrame:
    """Run the gold job on rows that arrived before ``cut_off``, then on all rows; return the merged KPI table."""
    lake = create_temp_lake(spark)
    lake.silver.append(silver(spark, data_dir))
    run_gold(lake, until=cut_off)
    run_gold(lake)
    return lake.fraud_kpis.read().select(*kpis.KPI_FIELDS)


def gold_sar_queue(
    spark: SparkSession,
    data_dir: str,
    salt: Salt = DEMO_SALT,
    cut_off: datetime = HISTORY_CUT_OFF,
) -> DataFrame:
    """Queue cases and apply reviews before ``cut_off``, then queue the rest, preserving existing review decisions."""
    lake = create_temp_lake(spark)
    lake.silver.append(silver(spark, data_dir, salt))
    run_gold(lake, until=cut_off)
    update_case_statuses(
        lake.sar_queue,
        read_feed(spark, data_dir, "sar_reviews").filter(F.col("acted_at") < cut_off),
    )
    run_gold(lake)
    return lake.sar_queue.read().select(*cases.CASE_FIELDS)


def gold_incremental_kpis(
    spark: SparkSession, data_dir: str, cut_off: datetime = HISTORY_CUT_OFF
) -> DataFrame:
    """Upsert the history, two daily batches and the remainder, refreshing KPIs only for each batch's affected hours."""
    silver_table = create_temp_table(spark, "silver")
    kpi_table = create_temp_table(spark, "fraud-kpis")
    batch_id_col = 1 + sum(
        (~arrived_before(cut_off + timedelta(days=days))).cast("int")
        for days in range(3)
    )
    for batch_id in range(1, 5):
        payments = read_feed(spark, data_dir, "payments").filter(
            batch_id_col == batch_id
        )
        upsert_payments(payments, batch_id, silver_table, kpi_table, DEMO_SALT)
    return kpi_table.read().select(*kpis.KPI_FIELDS, "last_batch")


def broker_to_dashboard(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Run the end-to-end pipeline on the broker messages and return the KPI dashboard."""
    deployment = create_temp_deployment(spark, data_dir)
    run_pipeline(spark, deployment, salt)
    return spark.table(f"{deployment.lake(spark).database}.vw_fraud_kpis").drop(
        "calculated_at"
    )


def vw_fraud_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI dashboard: rounded hourly metrics with a red, amber or green status."""
    return _build_kpi_dashboard(create_temp_lake(spark), data_dir).drop("calculated_at")


def vw_executive_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build the executive dashboard: KPIs by date for the 24 hours up to ``as_of`` (default: latest arrival time)."""
    lake = create_temp_lake(spark)
    _build_kpi_dashboard(lake, data_dir)
    return dashboards.create_executive_summary_view(
        lake, as_of or get_max_enqueued_time(read_feed(spark, data_dir, "payments"))
    )


def vw_sar_queue(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Build the compliance dashboard: cases pending review, timestamped with their payment's arrival time."""
    lake = create_temp_lake(spark)
    new_cases = cases.open_cases(
        silver(spark, data_dir, salt), triggered_at=F.col("enqueued_time")
    )
    lake.sar_queue.append(
        cases.with_case_status(new_cases, read_feed(spark, data_dir, "sar_reviews"))
    )
    return dashboards.create_sar_queue_view(lake)


def vw_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the operations dashboard: dead letters pending review, timestamped with their arrival time."""
    lake = create_temp_lake(spark)
    dead_letters = dead_letter_rows(
        validate_and_score_messages(read_messages(spark, data_dir), DEMO_SALT)
    )
    dead_letters = dead_letters.withColumn("captured_at", F.col("enqueued_time"))
    lake.dead_letters.append(
        cases.with_review_status(
            dead_letters, read_feed(spark, data_dir, "dead_letter_reviews")
        )
    )
    return dashboards.create_dead_letter_view(lake)


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly KPIs with subtotals per type and per hour, and a grand total."""
    return kpis.compute_kpi_rollup(silver(spark, data_dir))


def executive_daily_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs in UK time, with the mean score across payments and a seven-day SAR rate."""
    return kpis.compute_daily_kpis(silver(spark, data_dir))


def _build_kpi_dashboard(lake: Lake, data_dir: str) -> DataFrame:
    lake.fraud_kpis.append(kpis.hourly_kpis(silver(lake.spark, data_dir)))
    return dashboards.create_fraud_kpi_view(lake)
