"""Jobs: each takes a SparkSession and the folder holding the tables and returns a DataFrame."""

from importlib.resources import files


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over views named after the tables."""
    return files(__name__).joinpath(f"{name}.sql").read_text()
