"""DuckDB reference queries that tests compare the reports against, covering the parts expressible in SQL."""

from importlib.resources import files


def load_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
