"""Arithmetic on scores, vectors and epoch timestamps. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def ranking_order(score: str, tie_break: str) -> list[Column]:
    """Return the sort order for all rankings: score rounded to six decimals descending, then ``tie_break`` ascending.

    Rounding keeps floating-point error from deciding the order of mathematically equal scores.
    """
    return [F.expr(f"floor({score} * 1e6 + 0.5)").desc(), F.col(tie_break)]


def dot(left: str, right: str) -> Column:
    """Compute the dot product of two numeric arrays in double precision."""
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (sum, x) -> sum + x)"
    )


def cosine(left: str, right: str) -> Column:
    """Compute the cosine similarity of two numeric arrays, or null if either is null or all zeros."""
    return F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))


def squared_distance(left: str, right: str) -> Column:
    """Compute the squared Euclidean distance between two numeric arrays."""
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> a - b), 0D, (sum, x) -> sum + x * x)"
    )


def root_mean_square(error: str) -> Column:
    """Aggregate errors to their root mean square, ignoring nulls. The result is null if no values remain."""
    return F.expr(f"sqrt(avg(pow({error}, 2)))")


def floor_div(value: str, divisor: int) -> Column:
    """Divide and round towards negative infinity. The result is exact for all 64-bit integers."""
    return F.expr(f"({value}) div {divisor:d} - int(({value}) % {divisor:d} < 0)")


def utc_date(seconds: str) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(floor_div(seconds, SECONDS_PER_DAY).cast("int"))
