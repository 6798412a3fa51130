"""Scalar and aggregate expressions composed from Spark built-in functions.

Each helper takes and returns Spark SQL strings, so it works with ``selectExpr``, ``where``,
``expr`` and ``spark.sql``. A SQL string also needs only one JVM call, whereas chained ``Column``
methods need several per operator, which adds seconds of overhead on the wide feature tables.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote an arbitrary column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Return a full-precision DOUBLE literal. Spark would parse a bare ``0.5`` as DECIMAL."""
    return f"{float(value)!r}D"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` arguments to aliased columns for ``select`` or ``agg``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]
