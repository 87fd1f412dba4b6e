"""Top-k selection."""

from __future__ import annotations

from pyspark.sql import DataFrame


def top_k(df: DataFrame, k: int | None, *order) -> DataFrame:
    """The first ``k`` rows under ``order`` (all rows when ``k`` is None).

    Ties at the cut are not kept, so every ordering should end with a
    unique key.  ``orderBy(...).limit(k)`` is planned as
    ``TakeOrderedAndProject``: each task keeps its own best ``k`` rows
    and only those reach the final merge, so no global sort is done.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)
