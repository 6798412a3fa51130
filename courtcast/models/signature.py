"""Model input signatures: ordered feature names and their SQL types."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from courtcast.functions import quoted
from courtcast.operators.features import input_columns

Signature = Mapping[str, str]

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}


def infer_signature(train_df: DataFrame) -> Signature:
    """Infer a model signature from the schema of the training DataFrame."""
    dtypes = dict(train_df.dtypes)
    return {column: dtypes[column] for column in input_columns(train_df)}


def align(
    df: DataFrame, signature: Signature, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Select ``passthrough_columns``, then the features, ordered and cast to match the signature.

    Missing feature columns, nulls and NaNs are filled with 0. Fractional values for integer
    features are rounded half to even.
    """
    dtypes = dict(df.dtypes)

    def build_value_expr(name: str, target_type: str) -> str:
        if name not in dtypes:
            return "0"
        if dtypes[name] in _INTEGER_TYPES:
            return f"coalesce({quoted(name)}, 0)"
        filled_expr = f"coalesce(nanvl(double({quoted(name)}), 0D), 0D)"
        return (
            f"rint({filled_expr})"
            if target_type.lower() in _INTEGER_TYPES
            else filled_expr
        )

    casts = (
        f"CAST({build_value_expr(name, dtype)} AS {dtype}) AS {quoted(name)}"
        for name, dtype in signature.items()
    )
    return df.selectExpr(*passthrough_columns, *casts)


def feature_array_expr(signature: Signature, *extra_exprs: str) -> str:
    """Return a SQL expression for an array of doubles: aligned features, then ``extra_exprs``."""
    exprs = [*map(quoted, signature), *extra_exprs]
    return f"array({', '.join(f'CAST({expr} AS DOUBLE)' for expr in exprs)})"
