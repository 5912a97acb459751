"""Key-based upserts, inserts, updates and deletes. Keys are compared with null-safe equality.

Matching uses only the key columns, and only parts that contain a match are rewritten. Incoming rows are written
before being joined to the target, so Spark knows their size and avoids shuffling the table for a small change.
Every change creates the table if it is missing and leaves it unchanged on failure.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweir.operators.dedup import first_per_key
from riskweir.operators.skew import lookup_join
from riskweir.sources.scratch import Stage
from riskweir.sources.table import PART, ConcurrentChange, Load, Table, Version

_MAX_IN_LIST_KEYS = 500


class DuplicateKeyError(ValueError):
    """Raised when the source contains duplicate keys, which would make the merge nondeterministic."""


def upsert(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    *,
    delete_where: Column | None = None,
    check_keys: bool = True,
) -> int:
    """Replace matching rows in full, insert the rest, and return the source row count.

    Unmatched target rows are kept unless they satisfy ``delete_where``. Duplicate source keys raise
    ``DuplicateKeyError``; disable ``check_keys`` if the source is already grouped by its keys.
    """
    version = table.version()
    load = (
        write_unique(table, source_df, keys) if check_keys else table.write(source_df)
    )
    affected_parts, retained_loads = _rewrite_parts_excluding(
        table, version, table.rows_of(load).select(*keys), delete_where
    )
    table.publish([*retained_loads, load], dropping=affected_parts, only_after=version)
    return load.row_count


def insert_new(
    table: Table, source_df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> int:
    """Insert rows whose keys are not in the table and return their count. Existing files are not rewritten.

    Source rows are deduplicated by keeping the first per key by ``order``. Without ``order``, duplicate new keys
    raise ``DuplicateKeyError``.
    """

    def write(df: DataFrame) -> Load:
        return table.write(df) if order else write_unique(table, df, keys)

    version = table.version()
    candidates_df = first_per_key(source_df, keys, order) if order else source_df
    if version.parts:
        with Stage(candidates_df) as stage:
            if not stage.count:
                return 0
            target_df = table.rows_of(version).filter(
                _build_pruning_filter(stage, keys[0])
            )
            existing_keys_df = _match(
                target_df.select(*keys), stage.rows.select(*keys), "left_semi"
            )
            load = write(_match(stage.rows, existing_keys_df, "left_anti"))
    else:
        load = write(candidates_df)
    try:
        if load.row_count or not version.number:
            table.publish([load], only_after=version)
        return load.row_count
    except ConcurrentChange:
        # A concurrent writer may have inserted some of these keys. Only the rows identified as new need a retry.
        inserted_count = insert_new(table, table.rows_of(load), keys, order)
        table.discard(load)
        return inserted_count


def update_column(
    table: Table, column: str, updates_df: DataFrame, keys: Sequence[str]
) -> int:
    """Update ``column`` in matching rows from ``updates_df``, which must have one row per non-null key.

    Return the number of changed rows. Concurrent appends are allowed.
    """
    version = table.version()
    matched_df = lookup_join(
        table.rows_of(version),
        updates_df.select(*keys, F.col(column).alias("_value")),
        keys,
    )
    outdated_df = matched_df.filter(~F.col(column).eqNullSafe(F.col("_value")))
    load = table.write(outdated_df.withColumn(column, F.col("_value")).drop("_value"))
    if load.row_count:
        affected_parts, retained_loads = _rewrite_parts_excluding(
            table, version, table.rows_of(load).select(*keys).distinct()
        )
        table.publish([*retained_loads, load], dropping=affected_parts)
    return load.row_count


def replace_matching(table: Table, keys_df: DataFrame, replacement: Load) -> None:
    """Replace rows that match ``keys_df`` on all of its columns with a previously written load."""
    version = table.version()
    affected_parts, retained_loads = _rewrite_parts_excluding(table, version, keys_df)
    table.publish(
        [*retained_loads, replacement], dropping=affected_parts, only_after=version
    )


def delete_matching(table: Table, keys_df: DataFrame) -> None:
    """Delete rows that match ``keys_df`` on all of its columns. Concurrent appends are allowed."""
    affected_parts, retained_loads = _rewrite_parts_excluding(
        table, table.version(), keys_df
    )
    if affected_parts:
        table.publish(retained_loads, dropping=affected_parts)


def _build_pruning_filter(stage: Stage, key: str) -> Column:
    """Build a file-skipping predicate for a table clustered on ``key``. Large stages get no pruning."""
    if stage.count > _MAX_IN_LIST_KEYS:
        return F.lit(True)
    values = [value for (value,) in stage.rows.select(key).dropna().collect()]
    return F.col(key).isNull() | F.col(key).isin(values)


def _match(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    condition = " AND ".join(
        f"candidate.`{name}` <=> wanted.`{name}`" for name in keys_df.columns
    )
    return df.alias("candidate").join(keys_df.alias("wanted"), F.expr(condition), how)


def write_unique(table: Table, df: DataFrame, keys: Sequence[str]) -> Load:
    """Write rows to new parts. If any key is duplicated, discard the parts and raise ``DuplicateKeyError``."""
    load = table.write(df)
    if load.row_count > 1:
        key_counts_df = (
            table.rows_of(load).groupBy(*keys).agg(F.count("*").alias("_rows"))
        )
        if key_counts_df.filter("_rows > 1").count():
            table.discard(load)
            raise DuplicateKeyError(
                f"several source rows have the same {', '.join(keys)}"
            )
    return load


def _rewrite_parts_excluding(
    table: Table, version: Version, keys_df: DataFrame, condition: Column | None = None
) -> tuple[Sequence[str], list[Load]]:
    """Rewrite the affected parts without the rows that match ``keys_df`` or satisfy ``condition``.

    Return the parts to drop and the new loads containing their remaining rows.
    """
    should_delete = (
        F.lit(False) if condition is None else F.coalesce(condition, F.lit(False))
    )
    affected_parts = version.parts
    # Rewriting a single-file table costs about the same as scanning it for matches.
    if len(affected_parts) > 1 or (affected_parts and table.partition_by):
        target_df = table.scan(version.schema, version.parts, with_part=True)
        deletes_df = target_df.filter(should_delete).union(
            _match(target_df.filter(~should_delete), keys_df, "left_semi")
        )
        # This collects at most one row per part listed in the version file.
        affected_parts = [
            row[PART] for row in deletes_df.select(PART).distinct().collect()
        ]
    if not affected_parts:
        return [], []
    affected_df = table.scan(version.schema, affected_parts)
    return affected_parts, [
        table.write(_match(affected_df.filter(~should_delete), keys_df, "left_anti"))
    ]
