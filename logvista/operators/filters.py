"""Row filters used by the reports: time windows, bot exclusion, scoping."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvista.session import as_of_literal, parse_as_of


def window_start(as_of, days: int) -> Column:
    """The time ``days`` before ``as_of``."""
    return as_of_literal(parse_as_of(as_of) - _dt.timedelta(days=days))


def trailing_window(df: DataFrame, as_of, days: int, inclusive: bool = True,
                    ts_col: str = "ts", truncate_to_second: bool = False,
                    partition_col: str | None = None) -> DataFrame:
    """Rows after ``as_of - days`` with no upper bound.

    ``inclusive`` keeps a row exactly at the cutoff. When the input is a stored
    table partitioned by UTC day, name that column in ``partition_col`` so the
    scan skips older partitions.
    """
    cutoff_dt = parse_as_of(as_of) - _dt.timedelta(days=days)
    if truncate_to_second:
        cutoff_dt = cutoff_dt.replace(microsecond=0)
    cutoff = as_of_literal(cutoff_dt)
    ts = F.col(ts_col)
    out = df.where(ts >= cutoff if inclusive else ts > cutoff)
    if partition_col:
        part = F.col(partition_col)
        # Days after the year 9999 start with a sign, which sorts before the digits.
        out = out.where(part.isNotNull() & ((part >= F.lit(cutoff_dt.strftime("%Y%m%d"))) | (part < "0")))
    return out


def exclude_agents(df: DataFrame, patterns: list[str], ua_col: str = "ua") -> DataFrame:
    """Drop rows whose user agent matches any case-sensitive LIKE pattern.

    Patterns use ``\\`` as the escape character, so ``%feed\\_bot%`` matches a
    literal underscore. A NULL user agent is treated as ''.
    """
    ua = F.coalesce(F.col(ua_col), F.lit(""))
    keep = None
    for pattern in patterns:
        cond = ~ua.like(pattern)
        keep = cond if keep is None else keep & cond
    return df.where(keep) if keep is not None else df


def scope(df: DataFrame, **equals) -> DataFrame:
    """Restrict a log to rows whose columns equal the given values exactly."""
    for name, value in equals.items():
        df = df.where(F.col(name) == F.lit(value))
    return df
