"""Build shuffled training shards from raw documents: language filter, deduplication, decontamination, mixing, sharding.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.

Every stage processes texts without truncation, preserves all input columns regardless of name, and returns empty
output for empty input. The first stage drops null and empty texts, and the second deduplicates repeated rows. A null
id ranks last among duplicates, a null language is excluded from training, and a null source is a separate source.
"""

from pyspark.sql import DataFrame, SparkSession

from riskweir.llm.decontamination import drop_contaminated
from riskweir.llm.joins import stage_rows
from riskweir.llm.language_id import fit_languages, filter_by_language
from riskweir.llm.mixing import mix_sources, assign_cyclic_weights
from riskweir.llm.near_duplicates import drop_near_duplicates
from riskweir.llm.queries import MIX_MAX_REPEATS, MIX_SCALE, MIX_WEIGHTS, SHARDS
from riskweir.llm.sharding import shuffle_into_shards
from riskweir.llm.tables import read_documents, read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents, and drop texts it cannot confidently classify."""
    return filter_by_language(docs, fit_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their content overlapping the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share."""
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, MIX_WEIGHTS),
        scale=MIX_SCALE,
        max_repeats=MIX_MAX_REPEATS,
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents and assign each a shard and slot."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    previous = None
    for _, stage in STAGES:
        staged = stage_rows(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = staged.rows, staged
    return docs
