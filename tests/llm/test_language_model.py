import math
import zlib
from collections import Counter, defaultdict

import pytest

from riskweir.llm import queries
from riskweir.llm.language_model import (
    KatzModel,
    PartitionConfig,
    fit_katz,
    score_texts,
)
from riskweir.llm.packets import Exchange
from riskweir.llm.tables import read_table
from riskweir.session import session_settings
from tests.comparing import sort_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)

START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the textbook Katz backoff model."""

    def __init__(self, texts, order, min_count):
        self.order = order
        self.seen = {}
        self.backoff = {}
        self.words = Counter(
            word for text in texts for word in [*split_words(text), END]
        )
        for n in range(1, order + 1):
            counts = Counter(ngram for text in texts for ngram in self.grams(text, n))
            count_of_counts, counts_by_context = Counter(counts.values()), defaultdict(
                dict
            )
            for ngram, count in counts.items():
                counts_by_context[ngram[:-1]][ngram] = count
            for context, ngram_counts in counts_by_context.items():
                discounted_counts = {
                    g: c * self.share(c, count_of_counts)
                    for g, c in ngram_counts.items()
                    if n < 3 or c >= min_count
                }
                total = sum(ngram_counts.values()) + (discounted_counts == ngram_counts)
                lower_order_mass = (
                    sum(self.probability(ngram[1:]) for ngram in discounted_counts)
                    if n > 1
                    else 0
                )
                self.seen |= {
                    ngram: count / total for ngram, count in discounted_counts.items()
                }
                self.backoff[context] = (
                    1 - sum(discounted_counts.values()) / total
                ) / (1 - lower_order_mass)

    @staticmethod
    def grams(text, n):
        padded = [START] * (n - 1) + split_words(text) + [END]
        return zip(*(padded[offset:] for offset in range(n)))

    @staticmethod
    def share(r, n):
        if r > 5 or n[1] <= 6 * n[6]:
            return 1
        discount = ((r + 1) * n[r + 1] / (r * n[r]) - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return discount if 0 < discount <= 1 else 1

    def probability(self, ngram):
        if not ngram:
            return 1
        return self.seen.get(ngram) or self.backoff.get(
            ngram[:-1], 1
        ) * self.probability(ngram[1:])

    def describe(self, text):
        counts = [self.words[word] for (word,) in self.grams(text, 1)]
        total = self.words.total() + 0.5 * (len(self.words) + 1)
        base_score = sum(math.log10((count + 0.5) / total) for count in counts)
        score = sum(
            math.log10(self.probability(ngram))
            for ngram in self.grams(text, self.order)
        )
        return len(counts), sum(map(bool, counts)), base_score, score


def assert_scores_match_reference(reference: ReferenceKatzModel, rows, scores_df):
    actual = sort_rows(
        scores_df.select(
            "doc_id", "n_tokens", "n_known", "base_score", "score"
        ).collect()
    )
    expected = sort_rows((doc_id, *reference.describe(text)) for doc_id, text in rows)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-6
    )


def test_report_matches_reference_model_and_beats_unigram_baseline(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if zlib.crc32(b"%d" % doc_id) % 5 != 1], 3, 1
    )
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert_scores_match_reference(reference, rows, scores_df)
    train_tokens, score_gain = (
        scores_df.filter("held_out")
        .selectExpr("max(train_tokens)", "sum(score - base_score)")
        .first()
    )
    assert train_tokens == reference.words.total() and score_gain > 0


def test_default_model_keeps_singleton_trigrams(spark):
    training_rows = [(1, "a b c"), (2, "d b e")]
    # The last text differs from the first only in that one of its trigrams is unseen in training.
    rows = [*training_rows, (3, "a b e")]
    scores_df = score_texts(
        make_documents_df(spark, rows),
        fit_katz(make_documents_df(spark, training_rows)),
        waves=1,
    )
    scores = dict(scores_df.select("doc_id", "score").collect())
    assert scores[1] > scores[3]
    assert_scores_match_reference(
        ReferenceKatzModel([text for _, text in training_rows], 3, 1), rows, scores_df
    )


def test_conditional_probabilities_sum_to_one():
    reference = ReferenceKatzModel(
        [generate_text(n, 60, 300) for n in range(20)] * 2
        + [generate_text(n, 60, 300) for n in range(20, 60)],
        3,
        2,
    )
    for context in [*list(reference.backoff)[::25], ("w1", UNKNOWN)]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, UNKNOWN]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "min_count", "sizing"),
    [
        (1, 1, PartitionConfig()),
        (3, 1, PartitionConfig(shard_tokens=400, head_size=3000, fan_out=16)),
        (4, 2, PartitionConfig(shard_tokens=8000, head_size=60)),
    ],
)
def test_edge_cases_and_skewed_ngrams_match_reference_across_partition_configs(
    spark, tmp_path, order, min_count, sizing
):
    training_rows = [
        (n, generate_text(n, 80) + " very Hot phrase" * 30) for n in range(60)
    ] + make_edge_case_rows()
    rows = training_rows + [
        (100 + n, generate_text(100 + n, 50, 20_000) + " very hot news")
        for n in range(10)
    ]
    model = fit_katz(
        make_documents_df(spark, training_rows),
        order=order,
        min_count=min_count,
        sizing=sizing,
    )
    model.save(f"{tmp_path}/model")
    model.discard()
    model = KatzModel.load(spark, f"{tmp_path}/model")
    reference = ReferenceKatzModel([row[1] for row in training_rows], order, min_count)
    assert_scores_match_reference(
        reference, rows, score_texts(make_documents_df(spark, rows), model, waves=1)
    )


def test_model_fitted_on_empty_corpus_treats_all_words_as_unknown(spark):
    model = fit_katz(make_documents_df(spark, []), order=2)
    assert score_texts(
        make_documents_df(spark, [(1, "a b")]), model, waves=1
    ).collect() == [(1, 3, 0, 0.0, 0.0, 1.0)]
    assert score_texts(make_documents_df(spark, []), model, waves=1).isEmpty()


def test_large_table_is_built_and_queried_in_batches(spark, monkeypatch):
    rows = [
        (n, generate_text(n, 200))
        for n in range(4 * spark.sparkContext.defaultParallelism)
    ]
    original_deliver = Exchange.deliver
    shuffled_shard_counts = []

    def recording_deliver(exchange, packets, stored=None):
        if stored is not None:
            shuffled_shard_counts.append(stored.select("shard").distinct().count())
        return original_deliver(exchange, packets, stored)

    model = fit_katz(
        make_documents_df(spark, rows),
        order=1,
        sizing=PartitionConfig(shard_tokens=50, head_size=20),
    )
    monkeypatch.setattr(Exchange, "deliver", recording_deliver)
    scores_df = score_texts(make_documents_df(spark, rows), model, waves=1)
    assert_scores_match_reference(
        ReferenceKatzModel([text for _, text in rows], 1, 1), rows, scores_df
    )
    assert (
        len(model.scratch) > 1
        and max(shuffled_shard_counts) < sum(shuffled_shard_counts) / 2
    )


def test_launches_no_tasks_for_shards_outside_current_batch(spark, monkeypatch):
    rows = [
        (n, generate_text(n, 200))
        for n in range(4 * spark.sparkContext.defaultParallelism)
    ]
    original_deliver = Exchange.deliver
    active_task_ratios = []

    def recording_deliver(exchange, packets, stored=None):
        active_task_ratios.append(
            packets.select("shard").distinct().count() / exchange.tasks
        )
        return original_deliver(exchange, packets, stored)

    monkeypatch.setattr(Exchange, "deliver", recording_deliver)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "10000"}):
        model = fit_katz(
            make_documents_df(spark, rows),
            order=1,
            sizing=PartitionConfig(shard_tokens=70, head_size=20),
        )
    assert len(model.scratch) > 2 and min(active_task_ratios) > 0.6
