"""Hourly bike rentals: typed rows and one-hot encoded examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.features import one_hot
from ridgeline.sources.tables import read_table

CATEGORICAL = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]
NUMERIC = ["temp", "atemp", "hum", "windspeed"]
LABEL = "cnt"


def bike_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(kept, left_out): rows with no NULL in a used column, and the rest."""
    used = CATEGORICAL + NUMERIC + [LABEL]
    raw = read_table(spark, tables_dir, "bike_hours", ["instant", *used])
    complete = F.lit(True)
    for c in used:
        complete = complete & F.col(c).isNotNull()
    return raw.filter(complete), raw.filter(~complete)


def category_levels(rows: DataFrame, columns: list[str]) -> dict[str, list]:
    """Ascending distinct values of each categorical column, from one aggregate.

    Levels are partially aggregated on every executor, so only the domains reach the driver.
    """
    row = rows.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in columns]).first()
    return {c: list(row[c] or []) for c in columns}


def encode_examples(rows: DataFrame, levels: dict[str, list]) -> DataFrame:
    """instant, features (one-hot blocks then numerics) and label = cnt as double."""
    blocks = [one_hot(F.col(c), levels[c]) for c in CATEGORICAL]
    numerics = F.array(*[F.col(c).cast("double") for c in NUMERIC])
    return rows.select("instant", F.concat(*blocks, numerics).alias("features"),
                       F.col(LABEL).cast("double").alias("label"))


def block_widths(levels: dict[str, list]) -> list[dict]:
    out, start = [], 0
    for c in CATEGORICAL:
        out.append({"column": c, "start": start, "width": len(levels[c])})
        start += len(levels[c])
    for c in NUMERIC:
        out.append({"column": c, "start": start, "width": 1})
        start += 1
    return out


def ordinal_examples(rows: DataFrame) -> DataFrame:
    """instant, the twelve used columns as ordinal doubles, and label = cnt."""
    return rows.select("instant", F.array(*[F.col(c).cast("double") for c in CATEGORICAL + NUMERIC]).alias("features"),
                       F.col(LABEL).cast("double").alias("label"))
