"""Catalogue text: parse raw lines, split titles, merge snapshots.

A catalogue line is ``item_id::title (year)::genres``. Titles may themselves hold
``::``, so a line is split into at most three fields and anything after the
second separator stays in the genre field. Catalogue files sit in dated snapshot
folders (``catalog/<yyyy-mm-dd>/...``); the latest snapshot of an item is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import (
    FIELD_SEP,
    INT_FIELD_REGEX,
    drop_trailing_cr,
    genre_list,
    release_year,
    title_without_year,
)

SNAPSHOT_REGEX = r"(\d{4}-\d{2}-\d{2})"


def _split_three(lines: DataFrame) -> DataFrame:
    fields = F.split(drop_trailing_cr("value"), FIELD_SEP, 3)
    return lines.select(
        "file",
        "line_no",
        "value",
        F.size(fields).alias("_n_fields"),
        F.get(fields, 0).alias("_id"),
        F.get(fields, 1).alias("title"),
        F.get(fields, 2).alias("genres"),
    ).withColumn(
        "item_id",
        F.when(F.col("_id").rlike(INT_FIELD_REGEX), F.trim(F.col("_id")).try_cast("bigint")),
    )


def _parsed_condition() -> F.Column:
    return (F.col("_n_fields") == 3) & F.col("item_id").isNotNull()


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parsed catalogue lines: file, line_no, item_id, title, genres.

    Drops one trailing carriage return, splits at '::' into at most three
    fields, and keeps lines whose first field is an integer (blanks allowed).
    Title and genre fields are kept verbatim.
    """
    return _split_three(lines).where(_parsed_condition()).select(
        "file", "line_no", "item_id", "title", "genres"
    )


def catalog_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, with file, line_no, value and a reason."""
    split = _split_three(lines)
    return split.where(~_parsed_condition()).select(
        "file",
        "line_no",
        "value",
        F.when(F.col("_n_fields") < 3, F.lit("too_few_fields")).otherwise(F.lit("bad_item_id")).alias("reason"),
    )


def split_title_year(parsed: DataFrame) -> DataFrame:
    """file, line_no, item_id, title without the year, release_year (both null when no year)."""
    return parsed.select(
        "file",
        "line_no",
        "item_id",
        title_without_year("title").alias("title"),
        release_year("title").alias("release_year"),
    )


def catalog_versions(parsed: DataFrame) -> DataFrame:
    """Every parsed line as an item version: item_id, title, release_year, genres, snapshot, file, line_no."""
    return parsed.select(
        "item_id",
        title_without_year("title").alias("title"),
        release_year("title").alias("release_year"),
        genre_list("genres").alias("genres"),
        F.regexp_extract("file", SNAPSHOT_REGEX, 1).alias("snapshot"),
        "file",
        "line_no",
    )


def _version_order() -> F.Column:
    # Latest snapshot wins; within a snapshot the highest line, then the file name.
    return F.struct("snapshot", "line_no", "file")


def current_catalog(versions: DataFrame) -> DataFrame:
    """One row per item_id from its latest version: item_id, title, release_year, genres, snapshot.

    A plain aggregate by item: each task keeps one running winner per item, so
    the shuffle carries at most one row per item and map task.
    """
    winner = versions.groupBy("item_id").agg(
        F.max_by(F.struct("title", "release_year", "genres", "snapshot"), _version_order()).alias("w")
    )
    return winner.select(
        "item_id",
        F.col("w.title").alias("title"),
        F.col("w.release_year").alias("release_year"),
        F.col("w.genres").alias("genres"),
        F.col("w.snapshot").alias("snapshot"),
    )


def replaced_versions(versions: DataFrame) -> DataFrame:
    """Versions that lost to a later one: the history kept beside the current catalogue."""
    winners = versions.groupBy("item_id").agg(F.max(_version_order()).alias("_best"))
    return (
        versions.join(winners, "item_id")
        .where(_version_order() != F.col("_best"))
        .drop("_best")
    )
