"""Merge-on-read upserts for large tables, with a write cost proportional to the size of the change.

Corrections are spread across all files, so copy-on-write would rewrite nearly the whole table. Instead, an upsert
only appends its source rows, tagged with an increasing generation number. Reads filter out rows superseded by a later
upsert, and ``fold`` compacts the table to remove them whenever a rewrite is convenient.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweir.sources.merge import write_unique
from riskweir.sources.scratch import materialize
from riskweir.sources.table import Table, Version

_GENERATION = "_generation"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. Keys are compared with null-safe equality."""

    table: Table
    keys: Sequence[str]

    def upsert(
        self,
        source_df: DataFrame,
        *,
        check_keys: bool = True,
        batch: tuple[str, int] | None = None,
    ) -> int:
        """Replace matching rows in full, insert the rest, and return the source row count.

        Existing rows are neither read nor rewritten. The table is created if missing and is unchanged on failure.
        Duplicate source keys raise an error; disable ``check_keys`` if the source is already grouped by its keys.
        ``batch`` records the caller's progress and is committed atomically with the rows.
        """
        version = self.table.version()
        tagged_df = source_df.withColumn(
            _GENERATION, F.lit(version.number).cast("long")
        )
        load = (
            write_unique(self.table, tagged_df, self.keys)
            if check_keys
            else self.table.write(tagged_df)
        )
        self.table.publish([load], only_after=version, batch=batch)
        return load.row_count

    def read(self, version_number: int | None = None) -> DataFrame:
        """Return the latest row for each key as of the given version, which defaults to the current one.

        Superseded rows are first identified by key and generation, then materialized in scratch space. Regardless of
        how many rows were inserted, full rows are shuffled only if that set is too large to broadcast.
        """
        version = self.table.version(version_number)
        stored_df = self.table.read(version.number)
        join_columns = [*self.keys, _GENERATION]
        if _get_incremental_parts(version):
            superseded_df = self._match(
                stored_df.select(*join_columns),
                "<",
                self._changes(version).select(*join_columns),
                "left_semi",
            )
            stored_df = self._match(
                stored_df, "=", materialize(superseded_df), "left_anti"
            )
        return stored_df.drop(_GENERATION)

    def needs_folding(self) -> bool:
        """Return whether the files may contain superseded rows. If so, run ``fold`` before any other rewrite."""
        return bool(_get_incremental_parts(self.table.version()))

    def fold(self) -> int:
        """Compact the table to remove superseded rows and return the remaining count. Read results do not change."""
        version = self.table.version()
        load = self.table.write(
            self.read(version.number).withColumn(_GENERATION, F.lit(0).cast("long"))
        )
        self.table.publish([load], dropping=version.parts, only_after=version)
        return load.row_count

    def _match(
        self, stored_df: DataFrame, comparison: str, other_df: DataFrame, how: str
    ) -> DataFrame:
        """Join on null-safe key equality and the given comparison between generations."""
        key_condition = " AND ".join(
            f"stored.`{key}` <=> other.`{key}`" for key in self.keys
        )
        condition = F.expr(
            f"{key_condition} AND stored.{_GENERATION} {comparison} other.{_GENERATION}"
        )
        return stored_df.alias("stored").join(other_df.alias("other"), condition, how)

    def _changes(self, version: Version) -> DataFrame:
        """Scan all loads except the first, which cannot supersede any rows.

        A separate scan gives Spark their size, so it can avoid shuffling the full table.
        """
        return self.table.scan(version.schema, _get_incremental_parts(version))


def _get_incremental_parts(version: Version) -> list[str]:
    load_ids = [part.partition("/")[0] for part in version.parts]
    return [
        part for part, load_id in zip(version.parts, load_ids) if load_id != load_ids[0]
    ]
