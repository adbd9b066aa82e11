"""Strict conversion of decimal text to numbers.

Text is trimmed of spaces and must then be a decimal number (an exponent is
allowed); anything else, including empty text, ``NA``, infinities and values
out of range, becomes null. Integers are truncated toward zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def text_to_double(col: Column) -> Column:
    text = F.trim(col.cast("string"))
    value = F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def text_to_int(col: Column) -> Column:
    return text_to_double(col).try_cast("int")
