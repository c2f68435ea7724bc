"""Ordering, top-k and paging.

``orderBy(...).limit(n)`` plans as a per-task top-n followed by one small
merge, so the newest rows of a huge log never pass through one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order(newest_first: bool, ts_col: str, tie_break: list[str]) -> list[Column]:
    first = F.col(ts_col).desc() if newest_first else F.col(ts_col).asc()
    return [first] + [F.col(c).asc() for c in tie_break]


def order_by_time(df: DataFrame, ts_col: str, descending: bool = True) -> DataFrame:
    return df.orderBy(F.col(ts_col).desc() if descending else F.col(ts_col).asc())


def latest_rows(df: DataFrame, n: int, ts_col: str = "ts", tie_break: list[str] | None = None) -> DataFrame:
    """The ``n`` newest rows, ties broken by the given columns ascending."""
    return df.orderBy(*_order(True, ts_col, tie_break or [])).limit(n)


def page_rows(df: DataFrame, offset: int, n: int, ts_col: str = "ts",
              tie_break: list[str] | None = None) -> DataFrame:
    """Skip the ``offset`` newest rows and keep the next ``n``."""
    return df.orderBy(*_order(True, ts_col, tie_break or [])).offset(offset).limit(n)
