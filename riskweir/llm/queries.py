"""Predefined reports. Each runs one operator over a corpus directory and returns one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweir.llm.chat import parse_turns, target_texts
from riskweir.llm.columns import in_fold, lower_ascii, or_empty
from riskweir.llm.decontamination import measure_contamination
from riskweir.llm.exact_dedup import find_exact_duplicates
from riskweir.llm.joins import stage_rows
from riskweir.llm.language_id import fit_languages, identify_languages
from riskweir.llm.language_model import fit_katz, score_texts
from riskweir.llm.mixing import replicate_rows, plan_mix, assign_cyclic_weights
from riskweir.llm.near_duplicates import similarity_classes
from riskweir.llm.personal_patterns import PATTERN_KINDS
from riskweir.llm.quality import fit_quality, score_quality
from riskweir.llm.sharding import shuffle_into_shards
from riskweir.llm.tables import read_documents, read_table

# Default data mix: these weights are assigned to sources round-robin, the mix is 1.5 times the corpus size, and no
# source is used more than twice.
MIX_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MIX_MAX_REPEATS = 2
SHARDS = 8


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring ASCII case, and mark the largest id in each group as the one to keep."""
    return find_exact_duplicates(
        read_documents(spark, data_dir), keep="largest", normalise=lower_ascii
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third of the labels is held out of training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 1, 3)
    labels = read_table(spark, data_dir, "labels")
    model = fit_quality(
        docs.filter(~held_out), labels.filter(~held_out), label_col="quality"
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model. A fifth of the corpus is held out of training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 1, 5)
    model = fit_katz(docs.filter(~held_out))
    scores_df = score_texts(docs, model)
    model.discard()
    return scores_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language count. A quarter of the corpus is held out of training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 2, 4)
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("languages").alias("n_languages"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at a Jaccard threshold of 0.8 on word 5-grams."""
    return similarity_classes(read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 13-gram overlap with the benchmark, with a digest of the matching item ids."""
    overlap_df = measure_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the default mix, summed over its emitted copies."""
    docs = read_documents(spark, data_dir)
    plan_df = plan_mix(
        docs,
        assign_cyclic_weights(docs, MIX_WEIGHTS),
        scale=MIX_SCALE,
        max_repeats=MIX_MAX_REPEATS,
    )
    report_cols = ["doc_id", "size", "source_size", "target"]
    staged_df = stage_rows(
        plan_df.select(
            *report_cols, "copies", F.monotonically_increasing_id().alias("serial")
        )
    ).rows
    totals_df = (
        replicate_rows(staged_df).groupBy("serial").agg(F.sum("size").alias("taken"))
    )
    return staged_df.join(totals_df, "serial", "left").select(
        *report_cols, F.zeroifnull("taken").alias("taken"), "copies"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum after a uniform shuffle into shards of equal row count."""
    return shuffle_into_shards(read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        (F.octet_length(or_empty("text")).cast("long") + 1).alias("size"),
        F.crc32(or_empty("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_digest(tagged_df: DataFrame) -> DataFrame:
    """Summarise ``find_personal_data`` output: counts and a digest of pattern matches, and a list of all spans."""
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return tagged_df.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def conversation_digest(windows_df: DataFrame) -> DataFrame:
    """Parse the windows produced by ``format_chats`` and hash each conversation's turns and training targets.

    A digest needs the whole conversation in one row, so each conversation must fit in memory for this audit.
    """
    new_turns = F.filter(
        parse_turns(F.col("text")), lambda _, i: i >= F.col("n_repeated")
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    window_struct = F.struct(
        "first_turn",
        F.array_join(lines, "").alias("turns"),
        F.array_join(target_texts(F.col("text"), F.col("loss_spans")), "").alias(
            "targets"
        ),
    )
    parsed_df = windows_df.withColumn("turns", new_turns).select(
        "is_whole",
        "conv_id",
        F.size("turns").alias("n_turns"),
        F.array(window_struct).alias("parts"),
        F.length("text").alias("formatted_chars"),
    )
    reassembled_df = (
        parsed_df.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns"),
            F.sort_array(F.flatten(F.collect_list("parts"))),
            F.sum("formatted_chars"),
        )
    )
    conversations_df = (
        parsed_df.filter("is_whole").drop("is_whole").union(reassembled_df)
    )
    targets = F.array_join("parts.targets", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(targets).cast("long").alias("loss_chars"),
        F.sha2(targets, 256).alias("loss_sha256"),
        "formatted_chars",
    )
