import corpus_pipeline
from riskweir.llm.tables import read_table
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


def write_corpus(spark, data_dir, document_rows, benchmark_rows) -> str:
    make_documents_df(
        spark, document_rows, ", lang string, source string"
    ).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_exactly_the_expected_documents(spark, tmp_path):
    clean_rows = [(n, generate_text(100 + n, 100)) for n in range(20)]
    bad_rows = [
        (20, "1234 ?!"),
        (21, clean_rows[0][1].upper()),
        (22, clean_rows[1][1] + " more"),
        (23, generate_text(50, 100)),
    ]
    rows = [
        (*row, "xx", f"source{n % 2}" if n % 3 else None)
        for n, row in enumerate(clean_rows + bad_rows + make_edge_case_rows())
    ]
    data_dir = write_corpus(spark, tmp_path, rows, [(1, generate_text(50, 20))])
    docs_df, dropped_ids_by_stage = read_table(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        filtered_df = spark.read.parquet(f"{data_dir}/{name}")
        assert filtered_df.schema == docs_df.schema
        dropped_ids_by_stage.append(
            {row.doc_id for row in docs_df.exceptAll(filtered_df).collect()}
        )
        docs_df = filtered_df
    assert dropped_ids_by_stage == [{20, 9001, 9002, 9003, None}, {21, 22, 9004}, {23}]
    result_df = corpus_pipeline.run_pipeline(spark, data_dir)
    assert (
        result_df.columns == [*docs_df.columns, "shard", "slot"]
        and result_df.count() > docs_df.count()
    )
    assert result_df.drop("shard", "slot").subtract(docs_df).isEmpty()


def test_empty_corpus_returns_no_shards(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(
        spark, write_corpus(spark, tmp_path, [], [])
    ).isEmpty()
