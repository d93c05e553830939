"""Half-up rounding computed from exact sums.

Means that are rounded, ranked or compared must not depend on the order in
which partial sums of doubles were added.  Values are summed as decimals
(exact for the feed's one- and two-decimal measures) and divided with
decimal arithmetic, so ``round`` sees the exact mean and rounds half up.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type for exact per-value sums: 20 integer and 8 fractional digits.
EXACT_SUM = "decimal(28,8)"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c) -> Column:
    """Exact decimal sum of a double column (NULLs skipped)."""
    return F.sum(_col(c).cast(EXACT_SUM)).cast(EXACT_SUM)


def rounded_mean(total: Column, count: Column, digits: int) -> Column:
    """``total / count`` by exact decimal division, rounded half up to ``digits``; NULL when count is 0."""
    mean = total.cast(EXACT_SUM) / F.when(count > 0, count.cast("decimal(20,0)"))
    return F.round(mean, digits).cast("double")


def exact_mean_rounded(c, digits: int) -> Column:
    """Aggregate: the mean of ``c`` rounded half up to ``digits`` decimals, as double.

    NULL when the column has no value in the group.
    """
    col = _col(c)
    return rounded_mean(exact_sum(col), F.count(col), digits)


def exact_share_rounded(hits: Column, total: Column, digits: int) -> Column:
    """100 * hits / total rounded half up to ``digits`` decimals; NULL when total is 0."""
    num = (hits.cast("decimal(20,0)") * 100).cast("decimal(20,0)")
    den = F.when(total > 0, total.cast("decimal(20,0)"))
    return F.round(num / den, digits).cast("double")


def round_half_up(c, digits: int) -> Column:
    """Half-up rounding of a scalar double through its decimal text form."""
    return F.round(_col(c).cast("decimal(38,12)"), digits).cast("double")


def exact_above(total: Column, count: Column, threshold: float) -> Column:
    """True when the exact mean ``total / count`` is strictly above ``threshold``.

    Compares ``total > threshold * count`` in decimal arithmetic, so a mean of
    exactly the threshold is never counted as above it.
    """
    limit = F.lit(repr(float(threshold))).cast("decimal(20,8)")
    return total.cast(EXACT_SUM) > limit * count.cast("decimal(20,0)")
