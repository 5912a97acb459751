"""Mix sources to target weights by upsampling and downsampling documents. Uses built-in Spark functions only.

Only per-source totals are aggregated. Each document's copy count is then derived independently from a hash.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweir.llm.columns import pack_other_columns, uniform, word_count
from riskweir.llm.joins import join_skewed_groups, stage_rows
from riskweir.operators.running import with_running_aggregates, total

_PLAN_COLUMNS = ("size", "source_size", "target", "rate", "copies")


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], *, source_col: str = "source"
) -> DataFrame:
    """Return a ``weight`` per ``source``, cycling through ``pattern`` with sources sorted by code point, nulls last."""
    sources = (
        docs.select(F.col(source_col).alias("source"))
        .distinct()
        .orderBy(F.asc_nulls_last("source"))
    )
    ordered = stage_rows(
        sources.withColumns({"place": F.monotonically_increasing_id(), "one": F.lit(1)})
    )
    ranked = with_running_aggregates(
        ordered.rows, [], ["place"], {"rank": total("one")}
    )
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    return ranked.select(
        "source",
        F.get(weights, ((F.col("rank") - 1) % len(pattern)).cast("int")).alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    scale: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
    size: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add the sampling plan: ``size`` and ``copies`` per document; ``source_size``, ``target`` and ``rate`` per source.

    Sizes are word counts unless ``size`` supplies token counts; null sizes count as 0. A budget of ``scale`` times the
    corpus size is allocated to sources by ``weight``. Each source is capped at ``max_repeats`` times its own size, and
    the excess is redistributed. A document gets floor(rate) copies, plus one with probability equal to the fractional
    part. The draw depends only on the seed, id and text, so reruns and duplicate rows get the same result.

    A null source is treated as a regular source. Sources with no tokens or no positive weight get rate 0. Multiple
    weights for one source are summed. Existing columns with the five output names are overwritten; all others are
    preserved. Empty input returns no rows.
    """
    if scale < 0 or max_repeats <= 0:
        raise ValueError("scale must not be negative, and max_repeats must be positive")
    rows = docs.select(
        _source_key(source_col),
        F.coalesce(
            word_count(text_col) if size is None else size.cast("long"), F.lit(0)
        ).alias("size"),
        uniform(seed, id_col, text_col).alias("draw"),
        pack_other_columns(docs, *_PLAN_COLUMNS).alias("row"),
    )
    source_sizes = rows.groupBy("source").agg(
        F.count("*").alias("group_size"), F.sum("size").alias("source_size")
    )
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key("source"))
        .agg(F.sum("weight").alias("weight"))
    )
    weighted_sources = source_sizes.join(
        positive_weights, "source", "left"
    ).withColumns(
        {
            "weight": F.expr("ifnull(double(weight), 0)"),
            "cap": F.col("source_size") * float(max_repeats),
        }
    )
    with stage_rows(weighted_sources, size=F.sum("source_size")) as sources:
        tokens_per_weight = _solve_tokens_per_weight(
            sources.rows, scale * (sources.metrics["size"] or 0)
        )
        target = F.when(
            F.col("weight") > 0, F.least("cap", F.col("weight") * tokens_per_weight)
        ).otherwise(0.0)
        targets = stage_rows(
            sources.rows.select(
                "source", "group_size", "source_size", target.alias("target")
            )
        )
    return (
        join_skewed_groups(rows, targets, "source", "draw")
        .withColumn("rate", F.expr("ifnull(try_divide(target, source_size), 0)"))
        .withColumn(
            "copies", F.expr("int(floor(rate)) + int(draw < rate - floor(rate))")
        )
        .select("row.*", *_PLAN_COLUMNS)
    )


def replicate_rows(plan_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    return plan_df.withColumn(
        "copies", F.explode(F.array_repeat("copies", F.col("copies")))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    **options: float,
) -> DataFrame:
    """Return the corpus resampled according to ``plan_mix``, with all input columns unchanged."""
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
        F.col(source_col).alias("source"),
        (word_count(text_col) if size is None else size).alias("size"),
        F.struct("*").alias("row"),
    )
    return replicate_rows(
        plan_mix(rows, weights, size=F.col("size"), **options)
    ).select("row.*")


def _source_key(source_col: str) -> Column:
    """Build a null-safe join key by wrapping the source in a struct."""
    return F.struct(F.col(source_col).cast("string").alias("name")).alias("source")


def _solve_tokens_per_weight(sources: DataFrame, token_budget: float) -> float:
    """Return the tokens per unit weight at which the capped targets sum to the budget, or infinity if they cannot."""
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("cap") <= F.col("weight") * tokens_per_weight
        num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight:
            return float("inf")
        if num_capped <= prev_num_capped:
            return tokens_per_weight
        tokens_per_weight = (token_budget - (capped_tokens or 0)) / uncapped_weight
        prev_num_capped = num_capped
