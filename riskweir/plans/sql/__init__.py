"""Reference implementations of the plans, written in plain DuckDB SQL over the input feeds.

The queries favour clarity over speed and share no logic with the Spark code, so tests can compare the two
independently. A ``${name}`` placeholder in a file expands to the query in ``name.sql``.
"""

from importlib.resources import files
from string import Template


def load_sql(name: str) -> str:
    """Load the named SQL file and expand its includes."""
    return expand_sql_includes(
        (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_sql_includes(sql: str) -> str:
    """Recursively replace each ``${name}`` placeholder with the query in ``name.sql``."""
    template = Template(sql)
    return template.substitute(
        {name: load_sql(name) for name in template.get_identifiers()}
    )


def has_sql_file(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()
