"""Ordered computations over long recordings, split so no group lands in one task.

A recording (or a user's event log) can be arbitrarily long; a window
partitioned by the recording alone would put all of its rows into one task.
These operators cut each ordered series into *blocks* (a column that is
monotone in the ordering, e.g. ``floor(timestamp / span)``), do the ordered
work with windows partitioned by (series, block), and stitch blocks together
with a tiny per-block summary whose window holds one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _cols(cs):
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def time_block(order_col, span) -> Column:
    """Block index of a numeric or timestamp ordering column."""
    c = F.col(order_col) if isinstance(order_col, str) else order_col
    return F.floor(c / F.lit(span))


def number_rows(df: DataFrame, by: list, order: list, block: Column, out: str = "rn") -> DataFrame:
    """0-based position of each row within ``by``, in ``order``.

    ``block`` must be non-decreasing along ``order`` within a series (a null
    block sorts last).  Null ``by`` keys form their own series.  Equivalent
    to ``row_number() - 1`` over ``partitionBy(by).orderBy(order)``.
    """
    d = df.select("*", F.coalesce(block, F.lit(2 ** 62)).alias("_blk"))
    w = Window.partitionBy(*by, "_blk").orderBy(*_cols(order))
    d = d.select("*", (F.row_number().over(w) - 1).alias("_local"))
    counts = d.groupBy(*by, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(by)], F.col("_blk").alias("_kb"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    cond = F.col("_blk") == F.col("_kb")
    for i, k in enumerate(by):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    out_col = (F.col("_off") + F.col("_local")).cast("long").alias(out)
    keep = [c for c in df.columns]
    return d.join(counts, cond).select(*keep, out_col)


def number_runs(df: DataFrame, by: list, order: list, value: str, block: Column,
                out: str = "run") -> DataFrame:
    """1-based id of runs of equal ``value`` along ``order`` within ``by``.

    The id rises by one each time the value differs from the previous row's
    (nulls compare equal), like ``rleid``.  Rows tied in ``order`` are ordered
    by the value, so the numbering is deterministic.  Within a block the
    change points and their running count come from one window; a per-block
    summary (first value, last value, number of changes) gives each block its
    offset and tells whether its first row starts a new run.
    """
    order = list(order) + [value]
    keep = list(df.columns)
    d = df.select("*", F.coalesce(block, F.lit(-1)).alias("_blk"))
    w = Window.partitionBy(*by, "_blk").orderBy(*_cols(order))
    chg = F.when((F.row_number().over(w) > 1) & ~F.col(value).eqNullSafe(F.lag(value).over(w)), 1).otherwise(0)
    d = d.select("*", chg.alias("_chg"))
    d = d.select("*", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_lr"))
    key = F.struct(*_cols(order))
    summ = d.groupBy(*by, "_blk").agg(
        F.min_by(value, key).alias("_fv"), F.max_by(value, key).alias("_lv"),
        F.sum("_chg").alias("_nc"))
    ws = Window.partitionBy(*by).orderBy("_blk")
    head = F.lag(F.lit(1)).over(ws).isNull()
    starts = F.when(head | ~F.col("_fv").eqNullSafe(F.lag("_lv").over(ws)), 1).otherwise(0)
    summ = summ.select(*by, "_blk", "_nc", starts.alias("_s"))
    summ = summ.select(*by, "_blk", "_s", F.coalesce(
        F.sum(F.col("_s") + F.col("_nc")).over(ws.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    run = (F.col("_off") + F.col("_s") + F.col("_lr")).cast("int").alias(out)
    return d.join(summ, [*by, "_blk"]).select(*keep, run)


def rezero(df: DataFrame, by: list, time: str, out: str, where: Column | None = None) -> DataFrame:
    """Time since the group's first (optionally: first qualifying) row.

    Uses a group aggregate joined back on the keys, which Spark combines map
    side and whose join adaptive execution can split when a group is skewed.
    """
    t = F.col(time) if where is None else F.when(where, F.col(time))
    starts = df.groupBy(*by).agg(F.min(t).alias("_t0"))
    return df.join(starts, by).withColumn(out, F.col(time) - F.col("_t0")).drop("_t0")


def keep_groups(df: DataFrame, by: list, pred: Column) -> DataFrame:
    """Keep every row of the groups in which some row satisfies ``pred``."""
    hit = df.filter(pred).select(*by).distinct()
    return df.join(hit, by, "left_semi")
