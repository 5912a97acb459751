"""Point-in-time scoring and backtesting against effective-dated rule set and risk list tables."""

from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweir.functions.calendar import DAY, floor_to
from riskweir.operators.outcomes import with_accuracy, with_fraud_flag
from riskweir.operators.rules import STANDARD_RULES, RiskRules, validate_rule_sets
from riskweir.operators.scoring import (
    FACTORS,
    SAR_ELIGIBLE,
    score_events,
    with_factors,
    with_score_and_label,
)
from riskweir.operators.skew import lookup_join
from riskweir.schemas import RISK_RESULT_FIELDS
from riskweir.sources.scratch import Stage

_PERIOD = 30 * DAY
_RULE_SETS_PER_SCAN = 64
_NO_LIMIT = 2**63 - 1


def score_with_effective_rules(silver: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Score each payment with the latest valid rule set as of its event time, falling back to the standard rules."""
    intervals = (
        validate_rule_sets(rule_sets.filter("valid_from IS NOT NULL"))
        .filter("status = 'OK'")
        .groupBy(F.unix_micros("valid_from").alias("starts"))
        .agg(
            F.max("rule_set_id").alias("rule_set_id"),
            F.max_by("rules", "rule_set_id").alias("rules"),
        )
        # The unpartitioned window is safe: there is one row per rule change, regardless of payment volume.
        .withColumn("ends", F.lead("starts").over(Window.orderBy("starts")))
    )
    staged = Stage(intervals, last_start=F.max("starts"))
    # Explode each validity interval into the 30-day buckets it overlaps, turning the range join into an equi-join.
    # Payments after the last rule change are clamped to that change's bucket.
    first_bucket = floor_to(F.col("starts"), _PERIOD)
    last_bucket = floor_to(F.coalesce("ends", "starts"), _PERIOD)
    bucketed_rules = staged.rows.withColumn(
        "term_period", F.explode(F.sequence(first_bucket, last_bucket, F.lit(_PERIOD)))
    )
    payments = silver.withColumn(
        "at",
        F.least(F.unix_micros("event_timestamp"), F.lit(staged.metrics["last_start"])),
    )
    payments = payments.withColumn("period", floor_to(F.col("at"), _PERIOD))
    is_effective = F.expr(
        "period = term_period AND starts <= at AND (at < ends OR ends IS NULL)"
    )
    joined = payments.join(bucketed_rules, is_effective, "left").withColumn(
        "rules", F.coalesce("rules", STANDARD_RULES.as_column())
    )
    return score_events(joined, F.col("rules")).select(
        "transaction_id", "rule_set_id", *RISK_RESULT_FIELDS
    )


def backtest_rule_sets(silver: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Count the payments that would move from each stored label to each new label under every valid rule set."""
    return _rescore_by_rule_set(
        silver.withColumnRenamed("risk_label", "old_label"), rule_sets, "old_label"
    )


def rule_set_accuracy(
    silver: DataFrame, rule_sets: DataFrame, fraud_reports: DataFrame
) -> DataFrame:
    """Report how many payments each valid rule set would flag and how much confirmed fraud it would catch or miss."""
    label_totals = _rescore_by_rule_set(
        with_fraud_flag(silver, fraud_reports), rule_sets, "is_fraud"
    )
    is_flagged = F.col("new_label") == SAR_ELIGIBLE
    is_fraud = F.col("is_fraud")
    conditions = {
        "flagged_count": is_flagged,
        "caught_count": is_flagged & is_fraud,
        "missed_count": ~is_flagged & is_fraud,
    }
    counts = [
        F.sum(F.col("transaction_count") * condition.cast("int")).alias(name)
        for name, condition in conditions.items()
    ]
    return with_accuracy(label_totals.groupBy("rule_set_id").agg(*counts))


def _rescore_by_rule_set(
    silver: DataFrame, rule_sets: DataFrame, group_column: str
) -> DataFrame:
    """Rescore payments with each valid rule set and aggregate by rule set, ``group_column`` and ``new_label``.

    Rule sets are embedded in the plan as literals, a bounded batch per scan of silver. Payments are aggregated
    map-side by the factors they trigger, so only a small number of aggregate rows are shuffled and scored.
    """
    valid_rule_sets = (
        validate_rule_sets(rule_sets)
        .filter("status = 'OK'")
        .select("rule_set_id", "rules")
        .toLocalIterator()
    )
    results = [
        _rescore_rule_set_batch(
            silver,
            {row.rule_set_id: RiskRules.from_row(row.rules) for row in batch},
            group_column,
        )
        for batch in batched(valid_rule_sets, _RULE_SETS_PER_SCAN)
    ]
    return (
        reduce(DataFrame.union, results)
        if results
        else _rescore_rule_set_batch(silver.limit(0), {0: STANDARD_RULES}, group_column)
    )


def _rescore_rule_set_batch(
    silver: DataFrame, candidates: dict[int, RiskRules], group_column: str
) -> DataFrame:
    rules = F.array(*(candidate.as_column() for candidate in candidates.values()))[
        F.col("candidate")
    ]
    rule_set_ids = F.lit(list(candidates)).cast("array<bigint>")
    exploded = silver.select(
        "*", F.posexplode(rule_set_ids).alias("candidate", "rule_set_id")
    )
    factor_totals = (
        with_factors(exploded.withColumn("rules", rules), F.col("rules"))
        .groupBy("candidate", "rule_set_id", group_column, *FACTORS)
        .agg(F.count("*").alias("payments"), F.sum("amount_gbp").alias("amount"))
    )
    return (
        with_score_and_label(factor_totals.withColumn("rules", rules), F.col("rules"))
        .groupBy("rule_set_id", group_column, F.col("risk_label").alias("new_label"))
        .agg(
            F.sum("payments").alias("transaction_count"),
            F.sum("amount").alias("total_amount_gbp"),
            F.expr("sum(risk_score * payments) / sum(payments) AS avg_new_score"),
        )
    )


def score_with_effective_lists(
    silver: DataFrame, risk_lists: DataFrame, rules: RiskRules = STANDARD_RULES
) -> DataFrame:
    """Score each payment with the country and category risk lists in effect at its event time."""
    countries = risk_lists.filter("list_name = 'COUNTRY'")
    categories = risk_lists.filter("list_name = 'CATEGORY'").withColumn(
        "list_code", F.upper("list_code")
    )
    screened = _with_risk_list_flag(
        silver, countries, F.col("country_code"), "country_listed"
    )
    screened = _with_risk_list_flag(
        screened, categories, F.upper("merchant_category"), "category_listed"
    )
    scored = score_events(
        screened,
        rules,
        risk_international="is_international OR country_listed",
        risk_merchant_category="category_listed",
    )
    return scored.select(
        "transaction_id", "country_listed", "category_listed", *RISK_RESULT_FIELDS
    )


def _with_risk_list_flag(
    payments: DataFrame, entries: DataFrame, code: Column, flag_column: str
) -> DataFrame:
    """Flag whether ``code`` was listed at event time. Overlapping intervals are trimmed so that at most one matches."""
    intervals = entries.selectExpr(
        "list_code",
        f"ifnull(unix_micros(listed_from), -{_NO_LIMIT}) AS starts",
        f"ifnull(unix_micros(listed_until), {_NO_LIMIT}) AS ends",
    ).filter("starts < ends")
    prior_window = (
        Window.partitionBy("list_code")
        .orderBy("starts", "ends")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint = intervals.withColumn(
        "starts", F.greatest("starts", F.max("ends").over(prior_window))
    ).filter("starts < ends")
    is_effective = F.expr(
        "starts <= unix_micros(event_timestamp) AND unix_micros(event_timestamp) < ends"
    )
    joined = lookup_join(
        payments, disjoint, (code == F.col("list_code")) & is_effective, "left"
    )
    return joined.withColumn(flag_column, F.col("list_code").isNotNull()).drop(
        *disjoint.columns
    )
