"""Exact decimal arithmetic and numeric string parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_quotient(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient truncated toward zero, or null if the divisor is 0."""
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def rounded_ratio(
    dividend: Column, divisor: Column, precision: int, scale: int = 2
) -> Column:
    """Return ``dividend / divisor`` rounded half away from zero, or null if the divisor is 0.

    Spark's decimal division and ``avg`` already round to a few extra places, which can cause double
    rounding errors on large tables. Truncating the quotient one digit past ``scale`` avoids this.
    """
    scale_factor = 10 ** (scale + 1)
    scaled_quotient = truncated_quotient(dividend * scale_factor, divisor).cast(
        "decimal(19,0)"
    )
    return (scaled_quotient / scale_factor).cast(f"decimal({precision},{scale})")


def rounded_mean(value: Column | str, precision: int, scale: int = 2) -> Column:
    """Aggregate the non-null values to their mean, rounded half away from zero."""
    return rounded_ratio(F.sum(value), F.count(value), precision, scale)


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded to two decimal places, or null if the total is 0."""
    return rounded_ratio(part * 100, total, precision=5)


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return ``dividend / divisor`` as an unrounded double, or null if the divisor is 0."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def whole_number(
    text: Column, data_type: str, prefix: str = "", suffix: str = ""
) -> Column:
    """Parse an unsigned integer between a fixed prefix and suffix, ignoring commas: ``$1,250`` becomes 1250.

    Return null if the text has any other format or the number overflows ``data_type``.
    """
    pattern = rf"\A{re.escape(prefix)}(\d+){re.escape(suffix)}\z"
    digits = F.regexp_extract(F.replace(text, F.lit(","), F.lit("")), pattern, 1)
    return F.nullif(digits, F.lit("")).try_cast(data_type)
