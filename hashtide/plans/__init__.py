"""Named reports and jobs, each a function of ``(spark, table_dir)`` returning a DataFrame.

``table_dir`` is the folder that holds the landed tables as ``{name}.parquet``. Reports that
have an independent SQL statement of their result carry it as a ``.sql`` file beside this
module (see :func:`reference_sql`), written for DuckDB over the same tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement, for DuckDB, of the report ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
