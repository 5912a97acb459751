"""Column expressions for text and IDs. Uses built-in Spark functions only."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which gives the same result much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.regexp_count(or_empty(text), F.lit(r"\S+")).cast("long")


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a hash-based pseudorandom number in [0, 1) that is deterministic when a row is recomputed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(2**53)


def in_fold(id_col: str, fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ID string modulo ``n_folds`` equals ``fold``. Returns false for a null ID."""
    return (F.crc32(F.col(id_col).cast("string")) % n_folds).eqNullSafe(fold)


def pack_other_columns(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except ``excluded_cols`` into a struct to avoid name collisions with an operator's columns."""
    return F.struct(
        *(
            "`" + name.replace("`", "``") + "`"
            for name in df.drop(*excluded_cols).columns
        )
    )
