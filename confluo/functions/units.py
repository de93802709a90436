"""Unit conversions for product weights and sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from confluo.functions.common import as_col

GRAMS_PER_KILOGRAM = 1000
KILOGRAMS_PER_POUND = "0.453592"
CENTIMETRES_PER_INCH = "2.54"

# Digits with an optional fraction; "1.2.3" holds no number.
_NUMBER = r"([0-9]+(?:\.[0-9]+)?)"


def _sides(size: Column, cross: str, unit: str) -> tuple[Column, Column, Column]:
    """Length, width and height from text that writes crosses between its sides.

    The length is the first number with its unit anywhere.  The width is the first
    side behind a cross that starts with one.  The height is the side behind a further
    cross, where the side before it holds nothing but its own number.
    """
    sides = F.split(size, cross)
    behind = F.slice(sides, 2, F.greatest(F.size(sides), F.lit(1)))
    starts = F.transform(behind, lambda s: F.regexp_extract(s, rf"^\s*{_NUMBER}(?!\.?[0-9]){unit}", 1))
    after_plain = F.transform(behind, lambda s, i: F.when(s.rlike(rf"^\s*{_NUMBER}{unit}\s*$"), F.get(starts, i + 1)))
    first = F.regexp_extract(size, rf"(?<![0-9]|[0-9]\.){_NUMBER}(?!\.?[0-9]){unit}", 1)
    found = (first, *(F.get(F.filter(x, lambda v: v != ""), F.lit(0)) for x in (starts, after_plain)))
    return tuple(F.when(v != "", v).try_cast("double") for v in found)


def weight_to_kg(c, unit: str) -> Column:
    """Weight in ``g``, ``kg`` or ``lb`` to kilograms, exactly, as a decimal."""
    c = as_col(c)
    if unit == "g":
        return c / F.lit(GRAMS_PER_KILOGRAM)
    if unit == "kg":
        return c
    if unit == "lb":
        return c * F.lit(KILOGRAMS_PER_POUND).cast("decimal(7,6)")
    raise ValueError(f"unknown weight unit {unit!r}")


def dimensions_from_mm(c) -> tuple[Column, Column, Column]:
    """Length, width and height in centimetres from millimetre text; NULL when absent."""
    c = as_col(c)
    return tuple(side / 10 for side in _sides(c, "x", "mm"))


def dimensions_from_inches(c) -> tuple[Column, Column, Column]:
    """Length, width and height in centimetres from ``L x W x H`` inch text."""
    c = as_col(c)
    return tuple(side * float(CENTIMETRES_PER_INCH) for side in _sides(c, "[xX]", ""))
