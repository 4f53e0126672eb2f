"""Array expressions for short, bounded arrays (chunks and windows)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_codes(arr: Column, sep: str = ",") -> Column:
    """Comma-joined text of an integer array, e.g. ``6,1,4``."""
    return F.array_join(arr.cast("array<string>"), sep)


def split_codes(text: Column, sep: str = ",") -> Column:
    """Inverse of :func:`join_codes`; empty text gives an empty array."""
    return F.when(text == F.lit(""), F.array().cast("array<int>")).otherwise(
        F.split(text, sep).cast("array<int>"))


def pairs_text(arr: Column) -> Column:
    """Render an array of (feature, label) structs as ``[{151, 0}, {128, 1}]``;
    a NULL token shows as ``null``."""
    return arr.cast("string")


def left_pad(arr: Column, width: int, element_type: str = "int") -> Column:
    """Left-pad an array with zeros to ``width`` elements (longer arrays are kept)."""
    missing = F.greatest(F.lit(width) - F.size(arr), F.lit(0))
    zeros = F.array_repeat(F.lit(0).cast(element_type), missing)
    return F.concat(zeros, arr.cast(f"array<{element_type}>"))
