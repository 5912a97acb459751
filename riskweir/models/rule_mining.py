"""Association rule mining over payment attributes and confirmed fraud, to find candidates for new rules."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweir.operators.outcomes import with_fraud_flag
from riskweir.operators.scoring import FACTORS, with_factors
from riskweir.sources.scratch import Stage

_ITEM_EXPRS = (
    "'type=' || transaction_type",
    "'category=' || upper(merchant_category)",
    "'country=' || country_code",
    *(f"IF({name} > 0, '{name}', NULL)" for name in FACTORS),
)


def mine_rules(
    silver: DataFrame,
    fraud_reports: DataFrame,
    min_frauds: int = 3,
    min_fraud_percent: int = 2,
    min_lift: float = 2,
) -> DataFrame:
    """Return every itemset that meets the minimum fraud support and has a lift of at least ``min_lift``.

    Payments are first counted by their full itemset. A payment has at most eight items, so exhaustively
    enumerating subsets produces at most 255 rows per distinct itemset.
    """
    itemsets = Stage(
        with_fraud_flag(with_factors(silver), fraud_reports)
        .groupBy("transaction_type", "merchant_category", "country_code", *FACTORS)
        .agg(
            F.count("*").alias("match_count"),
            F.count_if("is_fraud").alias("fraud_count"),
        )
        .selectExpr(
            f"array_compact(array({', '.join(_ITEM_EXPRS)})) AS traits",
            "match_count",
            "fraud_count",
        ),
        payments=F.sum("match_count"),
        frauds=F.sum("fraud_count"),
    )
    total_payments = itemsets.metrics["payments"] or 0
    total_frauds = itemsets.metrics["frauds"] or 0
    is_frequent = f"fraud_count >= {min_frauds} AND 100 * fraud_count >= {min_fraud_percent * total_frauds}"
    sum_exprs = [F.sum(name).alias(name) for name in ("match_count", "fraud_count")]
    # Prune infrequent items, which cannot be in a frequent itemset. A field has at most 100 / min_fraud_percent
    # frequent values.
    frequent_items = (
        itemsets.rows.withColumn("trait", F.explode("traits"))
        .groupBy("trait")
        .agg(*sum_exprs)
        .filter(is_frequent)
        .agg(F.collect_list("trait"))
    )
    lift_threshold = Fraction(str(min_lift))
    return (
        itemsets.rows.withColumn(
            "traits", F.sort_array(F.array_intersect("traits", frequent_items.scalar()))
        )
        .groupBy("traits")
        .agg(*sum_exprs)
        .selectExpr(
            "*", "explode(sequence(0, shiftleft(1, size(traits)) - 1)) AS subset"
        )
        .filter("subset > 0")
        .groupBy(
            F.expr("filter(traits, (trait, at) -> getbit(subset, at) = 1) AS rule")
        )
        .agg(*sum_exprs)
        .filter(is_frequent)
        .filter(
            f"fraud_count * {total_payments * lift_threshold.denominator}BD >= match_count * {total_frauds * lift_threshold.numerator}BD"
        )
        .selectExpr(
            "array_join(rule, ' & ') AS rule_text",
            "match_count",
            "fraud_count",
            "fraud_count / match_count AS confidence",
            f"try_divide(fraud_count / match_count * {total_payments}, {total_frauds}) AS lift",
        )
    )
