"""Builders for small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "hash",
    "count",
    "size",
    "score",
    "draw",
    "copies",
    "serial",
    "part",
    "spans",
    "a.b`c",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER))


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null and duplicate ids, duplicate rows, and null, empty, non-ASCII and very long texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (None, generate_text(1, 30)),
        (None, generate_text(2, 30)),
        (None, None),
        (9004, generate_text(3, 40)),
        (9004, generate_text(3, 40)),
        (9004, generate_text(4, 40)),
        (-9005, "Ünï ÉÉ 字字 😀 \x00 a b İ"),
        (2**63 - 1, generate_text(5, 60_000)),
        (9006, "x" * 300_000),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_fields: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame of id, text and ``extra_fields``, plus columns that test name collisions."""
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3),
        f"doc_id long, text string{extra_fields}",
    )
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def run_sql(statement: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).to_arrow_table()
