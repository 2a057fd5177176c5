"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Geography level codes and their numbers, from territory (1) up to nation (5).
LEVEL_NUMBERS = {"TERR": 1, "DIST": 2, "REG": 3, "AREA": 4, "NAT": 5}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """Trim surrounding blanks, keep case."""
    return F.trim(col(c))


def fold(c: str | Column) -> Column:
    """Trim and lower-case, for comparisons that ignore case and blanks."""
    return F.lower(F.trim(col(c)))


def contains_pattern(field: str | Column, pattern: str | Column) -> Column:
    """Case-sensitive LIKE '%pattern%': '%' is any run of characters, '_' one; a backslash stands for itself."""
    literal = F.replace(col(pattern), F.lit("\\"), F.lit("\\\\"))
    return F.like(col(field), F.concat(F.lit("%"), literal, F.lit("%")))


def decimal_text(c: str | Column) -> Column:
    """An integer id written in decimal."""
    return col(c).cast("string")


def parse_long(c: str | Column) -> Column:
    """Trimmed text read as a decimal integer; anything else gives NULL."""
    text = F.trim(col(c))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def level_number(level: str | Column) -> Column:
    """TERR, DIST, REG, AREA, NAT -> 1..5, compared exactly; anything else NULL."""
    expr = None
    for code, number in LEVEL_NUMBERS.items():
        expr = (F.when(col(level) == code, F.lit(number)) if expr is None
                else expr.when(col(level) == code, F.lit(number)))
    return expr.cast("int")


def date_text(c: str | Column) -> Column:
    """A date as yyyyMMdd text."""
    return F.date_format(col(c), "yyyyMMdd")


def date_int(c: str | Column) -> Column:
    """A date as the integer year*10000 + month*100 + day."""
    d = col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def percent_change(new: str | Column, old: str | Column) -> Column:
    """((new - old) / old) * 100; NULL when old is 0 or either side is NULL."""
    n, o = col(new), col(old)
    return F.when(o != 0, F.try_divide(n - o, o) * 100)


def round_half_even(x: str | Column, digits: int = 1) -> Column:
    """Scale, round half to even, scale back: the spreadsheet's rounding of doubles."""
    scale = float(10 ** digits)
    return F.rint(col(x) * scale) / scale


def one_decimal_text(x: str | Column) -> Column:
    """Signed text with exactly one decimal, never in exponent form."""
    return col(x).cast("decimal(38,1)").cast("string")


def any_true(c: str | Column) -> Column:
    """Three-valued OR over a group: true if any is true, else false if any is false, else NULL."""
    return F.bool_or(col(c))


def all_false(cols: list[str | Column]) -> Column:
    """True when every column is false; a NULL makes the result NULL (never true)."""
    return reduce(lambda a, b: a & b, [~col(c) for c in cols])


def sum_or_null(c: str | Column) -> Column:
    """Sum of non-NULL values, NULL when all are NULL (SQL SUM)."""
    return F.sum(col(c))


def null_safe_keys(left_alias: str, right_alias: str, keys: list[str]) -> Column:
    """Join condition matching NULL to NULL on every key."""
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left_alias}.{k}").eqNullSafe(F.col(f"{right_alias}.{k}")) for k in keys])
