"""Predefined queries. Each takes a Spark session and a directory of Parquet base tables.

Queries that write data use a new namespace under ``spark.checkpoint.dir``. Queries that can be
expressed in SQL have a DuckDB reference implementation in ``sql/<name>.sql``, using a different
algorithm where possible; the tests compare the two.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_reference_sql(name: str, sql_dir: Path = SQL_FOLDER) -> str:
    """Load the named SQL query, prepending its ``-- uses:`` dependencies as CTEs."""
    statements: dict[str, str] = {}

    def add_with_dependencies(name: str, sql_dir: Path) -> None:
        sql = (sql_dir / f"{name}.sql").read_text()
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_with_dependencies(dependency, SQL_FOLDER)
        statements.setdefault(name, sql)

    add_with_dependencies(name, sql_dir)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
