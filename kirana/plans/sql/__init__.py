"""Result SQL (DuckDB dialect) stating what each exactly specified query returns.

Each ``<query>.sql`` file computes the same result as the Spark job of that
name, written as one plain SQL statement over the input tables.  The tests run
it with DuckDB on the same Parquet files and compare the rows.  Parameters are
written ``{as_of}`` / ``{run_ts}`` in the text.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load_sql(name: str, **params: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for key, value in params.items():
        text = text.replace("{" + key + "}", str(value))
    return text
