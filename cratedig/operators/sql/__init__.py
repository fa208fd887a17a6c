"""DuckDB reference SQL, one file per query, over views named after the landing tables.

Each file states what its query returns in plain relational terms; tests run
it in DuckDB over the same Parquet tables and compare it with the Spark job.
A query's name in braces stands for that query as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda other: f"(\n{reference_sql(other[1])})", text)
