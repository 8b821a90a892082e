"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bracket holding only ASCII letters, digits or underscores, such as "(1994)".
WORD_BRACKET = r"\(\w+\)"


def clean_title(title: Column) -> Column:
    """Text before the first word-only bracket, trimmed; the title unchanged when none occurs."""
    return F.when(title.rlike(WORD_BRACKET), F.trim(F.split(title, WORD_BRACKET, 2)[0])).otherwise(title)


def path_segment(path: Column, index: int) -> Column:
    """Segment `index` of a '/'-separated path (negative counts from the end; 1-based)."""
    return F.try_element_at(F.split(path, "/"), F.lit(index))


def label_from_path(path: Column) -> Column:
    """The parent folder name of a file path."""
    return path_segment(path, -2)
