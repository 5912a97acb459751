"""Register versioned tables as Spark catalogue views so any session can query them with SQL.

A view references the files of one table version and is updated as soon as the next is published. With a persistent
catalogue, such as a Hive metastore, the view is also visible to other applications and outlives this one.
"""

import re

from riskweir.sources.table import Table, Version


def expose(table: Table, view: str) -> None:
    """Create or replace a view over the table's current version."""
    registered_version = None
    # Recheck the version: a concurrent writer may publish and update the view between our read and CREATE VIEW.
    while (version := table.version()).number != registered_version:
        table.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {_build_select_sql(table, version)}"
        )
        registered_version = version.number


def repoint(view: str, table: Table) -> None:
    """Update the view to the table's current version, if the view exists."""
    if table.spark.catalog.tableExists(view):
        expose(table, view)


def _build_select_sql(table: Table, version: Version) -> str:
    if not version.number:
        raise FileNotFoundError(f"no table at {table.path}")
    column_types = {
        column.name: column.dataType.simpleString() for column in version.schema
    }
    if not version.parts:
        return f"SELECT {', '.join(f'CAST(NULL AS {data_type}) AS `{name}`' for name, data_type in column_types.items())} WHERE false"
    base_path, selects = table.part_path(""), []
    escaped_base_path = re.sub(r"([*?{}\[\]\\])", r"\\\1", base_path).replace("`", "``")
    for parts, source_columns in table.layouts(version.parts):
        columns = ", ".join(
            f"CAST(`{source_columns.get(name, name)}` AS {data_type}) AS `{name}`"
            for name, data_type in column_types.items()
        )
        relation = f"{table.file_format}.`{escaped_base_path}{{{','.join(parts)}}}`"
        selects.append(
            f"SELECT {columns} FROM {relation} WITH (basePath = {base_path!r}, mergeSchema = true)"
        )
    return " UNION ALL ".join(selects)
