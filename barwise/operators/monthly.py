"""Calendar-month endpoints and returns of ordered series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import month_end, safe_div
from barwise.operators.blocks import order_key


def monthly_endpoints(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """First and last row of every calendar month (UTC) per series.

    For each value column v the result has f<v> from the month's first row
    and l<v> from its last; ``month`` is the month's last day. Months
    without rows do not appear. One aggregate, combined map-side.
    """
    key = order_key(order)
    row = F.struct(*values)
    agg = (df.withColumn("month", month_end("ts"))
             .groupBy(*keys, "month")
             .agg(F.min_by(row, key).alias("f"), F.max_by(row, key).alias("l")))
    cols = [F.col(f"f.{v}").alias(f"f{v}") for v in values] + [F.col(f"l.{v}").alias(f"l{v}") for v in values]
    return agg.select(*keys, "month", *cols)


def monthly_return(first: str, last: str) -> Column:
    """(last - first) / first, NULL when first is 0."""
    return safe_div(F.col(last) - F.col(first), F.col(first))


def monthly_profit(endpoints: DataFrame) -> DataFrame:
    """marketProfit and stratProfit within each month, as fractions.

    The move between one month's last row and the next month's first row is
    not counted, so monthly returns do not compound to the total.
    """
    return (endpoints
            .withColumn("marketProfit", monthly_return("fclose", "lclose"))
            .withColumn("stratProfit", monthly_return("fcurrentBalance", "lcurrentBalance")))
