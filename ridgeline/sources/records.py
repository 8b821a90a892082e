"""Delimited text that loses nothing: one record a line, with line breaks, separators and NULL escaped.

NULL is \\N and the empty string is empty.  Lines split anywhere, so large files are read in parallel, and
files without a backslash read as they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL = "\\N"


def _codes(sep: str) -> list[tuple[str, str]]:
    """Characters that a field can't hold as they are, and what stands for them; readers drop a byte-order mark."""
    return [("\n", "\\n"), ("\r", "\\r"), (sep, "\\s"), ("﻿", "\\b")]


def escaped(value: Column, sep: str) -> Column:
    text = F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for char, code in _codes(sep):
        text = F.replace(text, F.lit(char), F.lit(code))
    return F.coalesce(text, F.lit(NULL))


def unescaped(field: Column, sep: str) -> Column:
    def plain(piece: Column) -> Column:
        for char, code in _codes(sep):
            piece = F.replace(piece, F.lit(code), F.lit(char))
        return piece

    whole = F.array_join(F.transform(F.split(field, r"\\\\"), plain), "\\")
    return F.when(field == NULL, None).when(F.contains(field, F.lit("\\")), whole).otherwise(field)


def write_records(df: DataFrame, path: str, sep: str = "\t") -> None:
    """All columns of each row as one line, in order and without a header."""
    df.select(F.concat_ws(sep, *(escaped(F.col(f"`{c}`"), sep) for c in df.columns)).alias("value")).write.text(path)


def read_records(spark: SparkSession, path: str, schema: str, sep: str = "\t") -> DataFrame:
    """The lines of headerless text as typed rows; fields that are missing or don't fit their type are NULL."""
    fields = F.split("value", f"\\Q{sep}\\E")
    return spark.read.text(path).select(*(
        unescaped(F.get(fields, F.lit(i)), sep).try_cast(f.dataType).alias(f.name) for i, f in enumerate(StructType.fromDDL(schema))))
