"""Running values of ordered series that are cut into blocks of time.

A window over a whole series runs in one task, however long the series is. With blocks, each
is scanned by itself and boils down to one small row; a scan of those rows gives every block what
came before it. A single series of any length is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def time_block(ts: str, days: int) -> Column:
    """Number of the stretch of ``days`` days that holds ``ts``."""
    return F.floor(F.unix_seconds(ts) / (86_400 * days))


def series_window(keys: list[str], order: list[str]) -> WindowSpec:
    """Rows of one series in order; a NULL tie-breaker (no trade) sorts first."""
    return Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def order_key(order: list[str]) -> Column:
    """The order of a series as one value to compare; a missing tie-breaker comes first."""
    return F.struct(*[F.col(c) if c == "ts" else F.coalesce(F.col(c), F.lit(-1)) for c in order])


def scan(df: DataFrame, keys: list[str], order: list[str], columns: dict[str, tuple[str, str]],
         block: str | None = None) -> DataFrame:
    """``df`` with running values: each new column names what it keeps of which column.

    ``last`` is the latest value that is not null, ``max`` the largest so far, ``first`` that of
    the series' first row and ``previous`` that of the row before. ``block`` names a column that
    rises with the order; without it each series is scanned in one piece.
    """
    w = series_window([*keys, block] if block else keys, order)
    inside = {"last": lambda c: F.last(c, ignorenulls=True).over(running(w)), "max": lambda c: F.max(c).over(running(w)),
              "first": lambda c: F.first(c).over(running(w)), "previous": lambda c: F.lag(c).over(w)}
    scanned = df.withColumns({name: inside[how](source) for name, (how, source) in columns.items()})
    if not block:
        return scanned

    at = order_key(order)
    whole = {"last": lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), at)), "max": F.max,
             "first": lambda c: F.min_by(F.struct(F.col(c).alias("v")), at), "previous": lambda c: F.max_by(F.struct(F.col(c).alias("v")), at)}
    blocks = Window.partitionBy(*keys).orderBy(block)
    before = blocks.rowsBetween(Window.unboundedPreceding, -1)
    carry = {"last": lambda c: F.last(c, ignorenulls=True).over(before), "max": lambda c: F.max(c).over(before),
             "first": lambda c: F.first(c).over(before), "previous": lambda c: F.lag(c).over(blocks)}
    carried = (df.groupBy(*keys, block).agg(*[whole[how](source).alias(name) for name, (how, source) in columns.items()])
               .select(*keys, block, *[carry[how](name).alias(f"_{name}") for name, (how, _) in columns.items()]))

    def joined(name: str, how: str) -> Column:
        here, earlier = F.col(name), F.col(f"_{name}")
        if how == "last":
            return F.coalesce(here, earlier)
        if how == "max":
            return F.greatest(here, earlier)
        other_block = earlier.isNotNull() if how == "first" else F.col("_opens")
        return F.when(other_block, earlier["v"]).otherwise(here)

    return (scanned.withColumn("_opens", F.row_number().over(w) == 1).join(carried, [*keys, block])
            .withColumns({name: joined(name, how) for name, (how, _) in columns.items()})
            .drop("_opens", *[f"_{name}" for name in columns]))
