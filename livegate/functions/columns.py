"""Plan helpers for columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settled(df: DataFrame) -> DataFrame:
    """``df`` with its columns fixed as computed values for the operators above it.

    Catalyst moves a filter below a projection by substituting the projected
    expressions into the filter.  Over the stacked projections that parse JSON,
    that would repeat the parse inside the filter many times over.  A one-row
    generator (``inline`` of a one-element array) is an operator that filters on
    its output cannot move below, so later predicates and join conditions read
    the values computed once.  It stays inside whole-stage code generation and
    adds no shuffle.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
