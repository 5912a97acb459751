"""Detect and remove training documents that overlap with a benchmark, using a positional index of the corpus."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweir.llm.joins import KeyedDocuments, join_lookup, stage_rows, with_keys
from riskweir.llm.phrase_index import build_index, find_passages, indexed_documents
from riskweir.sources.scratch import Stage


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    A word matches if it lies inside an occurrence of ``window`` consecutive words from a benchmark item, or of the
    entire item if that is shorter. Up to ``slop`` intervening words are allowed. A document is contaminated if at
    least ``min_percent`` percent of its words match.
    """

    window: int = 13
    slop: int = 0
    min_percent: float = 5


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``passages`` and ``contaminated`` for each row.

    ``benchmark`` has the columns ``item_id`` and ``text``. ``item_ids`` lists the matched items, sorted as strings,
    and each entry of ``passages`` gives the word range from ``start`` up to ``end`` that matches ``item_id``.

    A document with no words is never contaminated, and an item with no words matches nothing. A null item ID is
    treated as empty, and rows that share an item ID form one item. Every row is evaluated in full, even if its ID is
    null or duplicated. Other columns are ignored, and an empty benchmark flags no rows.
    """
    keyed = with_keys(docs, id_col, text_col)
    return (
        keyed.rows.select("key", "doc_id")
        .join(_measure_overlap(keyed, benchmark, rule).rows, "key")
        .drop("key")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Return the uncontaminated rows with all columns unchanged."""
    keyed = with_keys(docs, id_col, text_col)
    with _measure_overlap(keyed, benchmark, rule) as overlap:
        contaminated_keys = stage_rows(
            overlap.rows.filter("contaminated").select("key")
        )
    return join_lookup(keyed.rows, contaminated_keys, "key", "anti").select("row.*")


def _measure_overlap(
    keyed: KeyedDocuments, benchmark: DataFrame, rule: ContaminationRule
) -> Stage:
    with stage_rows(build_index(keyed.once, key_col="key")) as index:
        matches = (
            find_passages(
                index.rows,
                benchmark,
                window=rule.window,
                slop=rule.slop,
                id_col="item_id",
            )
            .groupBy("key")
            .agg(
                F.expr(
                    "sort_array(collect_set(struct(start, end, query_id AS item_id))) AS passages"
                )
            )
        )
        overlap = (
            indexed_documents(index.rows)
            .join(matches, "key", "left")
            .withColumn("passages", F.coalesce("passages", F.array()))
            .select(
                "key",
                "n_words",
                _count_covered_words(F.col("passages")).alias("n_hit"),
                F.sort_array(F.array_distinct("passages.item_id")).alias("item_ids"),
                "passages",
            )
        )
        is_contaminated = (F.col("n_hit") > 0) & (
            100 * F.col("n_hit") >= rule.min_percent * F.col("n_words")
        )
        return stage_rows(overlap.withColumn("contaminated", is_contaminated))


def _count_covered_words(passages: Column) -> Column:
    """Count the words covered by at least one passage. Passages must be sorted by start position."""

    def add_passage(acc: Column, passage: Column) -> Column:
        max_end = F.greatest(acc["reach"], passage["end"])
        n_covered = acc["words"] + max_end - F.greatest(acc["reach"], passage["start"])
        return F.struct(n_covered.alias("words"), max_end.alias("reach"))

    return F.aggregate(
        passages, F.expr("struct(0L AS words, 0L AS reach)"), add_passage
    )["words"]
