"""Projections that avoid re-evaluating expensive column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from flowsieve.functions.names import quoted


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expression exactly once per row.

    Predicate pushdown inlines projected expressions into filters, which multiplies the work when
    hundreds of tree nodes test the same parsed number. A single-row generator acts as a pushdown
    barrier for those filters, while filters on other columns still reach the scan.
    """
    projected = df.withColumns(dict(columns))
    passthrough_columns = [name for name in projected.columns if name not in columns]
    barrier_expr = f"inline(array(struct({', '.join(map(quoted, columns))})))"
    result = projected.selectExpr(*map(quoted, passthrough_columns), barrier_expr)
    if projected.columns == [*passthrough_columns, *columns]:
        return result
    return result.selectExpr(*map(quoted, projected.columns))
