"""Column-level helpers; each returns a Column and stays inside generated code."""

from barwise.functions.columns import (
    EXACT, bucket_start, exact, month_end, no_neg_zero, safe_div,
)
