"""Readers for the three input tables of a rating service.

``ratings``       the rating log as it lands (one row per delivered rating event)
``film_lines``    the item catalogue as raw ``id::title (year)::genres`` text lines
``rating_lines``  later rating log drops as raw ``user::item::rating::epoch`` lines

Each reader takes the folder holding ``<name>.parquet`` and selects the columns
it needs, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS = "ratings"
FILM_LINES = "film_lines"
RATING_LINES = "rating_lines"

RATINGS_COLUMNS = ["user_id", "item_id", "rating", "epoch_s", "received_at"]
LINES_COLUMNS = ["file", "line_no", "value"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating log: user_id, item_id, rating, epoch_s, received_at."""
    df = spark.read.parquet(table_path(data_dir, RATINGS))
    return df.select(
        df.user_id.cast("bigint").alias("user_id"),
        df.item_id.cast("bigint").alias("item_id"),
        df.rating.cast("double").alias("rating"),
        df.epoch_s.cast("bigint").alias("epoch_s"),
        df.received_at.cast("timestamp").alias("received_at"),
    )


def read_film_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalogue lines: file, line_no, value."""
    return spark.read.parquet(table_path(data_dir, FILM_LINES)).select(*LINES_COLUMNS)


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating log lines: file, line_no, value."""
    return spark.read.parquet(table_path(data_dir, RATING_LINES)).select(*LINES_COLUMNS)


def input_paths(data_dir: str, names: list[str]) -> list[str]:
    return [table_path(data_dir, name) for name in names]
