"""Aggregation operators: filtered sums, age buckets, total rows, ranked top-k.

All of them are single ``groupBy().agg()`` passes of built-in aggregates, so
Spark runs a partial aggregate on every map task and shuffles only one row per
group and task.  A hot group (one vendor with a large share of lines) is
therefore combined map-side and never arrives at one task row by row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.expressions import AGE_BUCKETS


def sum_when(cond: Column, value: Column) -> Column:
    """SUM of ``value`` over rows where ``cond`` holds; NULL when none does."""
    return F.sum(F.when(cond, value))


def sum_when_or_zero(cond: Column, value: Column, zero_type: str = "decimal(28,2)") -> Column:
    """Like :func:`sum_when` but 0 when nothing adds (money sums by default)."""
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0).cast(zero_type))


def sum_or_zero(value: Column, zero_type: str = "decimal(28,2)") -> Column:
    return F.coalesce(F.sum(value), F.lit(0).cast(zero_type))


def bucket_sums(age: Column, value: Column, buckets=AGE_BUCKETS,
                zero: bool = False) -> list[Column]:
    """One SUM per age bucket; bucket bounds are inclusive, ``None`` is open."""
    out = []
    for name, low, high in buckets:
        cond = age >= low if high is None else age.between(low, high)
        agg = sum_when_or_zero(cond, value) if zero else sum_when(cond, value)
        out.append(agg.alias(name))
    return out


def with_total_row(grouped: DataFrame, label_col: str, label: str = "Total") -> DataFrame:
    """Append a grand-total row summing every other column of ``grouped``.

    The total is computed from the grouped rows, not from a second scan of the
    input, and exists even when ``grouped`` is empty (a global aggregate always
    yields one row).  Spark reuses the grouped exchange for both branches.
    """
    measures = [c for c in grouped.columns if c != label_col]
    total = grouped.agg(*[F.sum(c).alias(c) for c in measures]).select(
        F.lit(label).alias(label_col), *measures)
    return grouped.unionByName(total)


def top_k_ranked(df: DataFrame, order: Sequence[Column], k: int, rank_col: str,
                 rank_order: Sequence[Column] | None = None) -> DataFrame:
    """Keep the first ``k`` rows by ``order`` and number them 1..n.

    The limit is planned as a distributed top-k (each task keeps its own best
    ``k``), so the window that numbers the rows sees only ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    window = Window.orderBy(*(rank_order or order))
    return top.withColumn(rank_col, F.row_number().over(window))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str) -> DataFrame:
    """Keep the first ``k`` rows of every group and number them 1..k."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)


def share_of_total(df: DataFrame, value: str, partition: Sequence[str] = ()) -> Column:
    """``value`` divided by its total over ``partition`` (all rows if empty), as double."""
    window = Window.partitionBy(*partition) if partition else Window.partitionBy()
    total = F.sum(F.col(value)).over(window)
    return F.when(total != 0, F.col(value).cast("double") / total.cast("double"))


def pct(num: Column, den: Column) -> Column:
    """100 * num / den as double; NULL when den is 0 or NULL."""
    return F.when(den != 0, F.lit(100.0) * num.cast("double") / den.cast("double"))


def whole_pct(num: Column, den: Column) -> Column:
    """100 * num / den rounded half up to a BIGINT; NULL when den is 0 or a term is NULL.

    One whole-number division of exact terms, so the ratio is rounded only once.
    """
    size = F.abs(den)
    whole = F.call_function("div", F.abs(num) * F.lit(200) + size, size * F.lit(2))
    return F.when(den != 0, F.when((num < 0) == (den < 0), whole).otherwise(-whole))


def month_range(as_of: dt.date, months_before: int) -> tuple[dt.date, dt.date]:
    """First day of the month ``months_before`` before ``as_of``'s month, last day of it."""
    from kirana.functions.expressions import months_back

    start = months_back(as_of, months_before)
    nxt = months_back(as_of, -1)
    return start, nxt - dt.timedelta(days=1)
