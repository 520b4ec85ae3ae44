"""Rating log drops in raw text: ``user_id::item_id::rating::epoch_s`` lines.

A line parses when, after dropping one trailing carriage return, it splits at
'::' into exactly four fields, each an integer after trimming blanks (the rating
field may be a decimal number). Parsed rows then pass the same validity rules as
the rating log, except that text drops carry no arrival time. Rejected lines go
to quarantine with file, line_no and a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import DECIMAL_FIELD_REGEX, FIELD_SEP, INT_FIELD_REGEX, drop_trailing_cr
from ratewise.operators.cleaning import CLEAN_COLUMNS, current_ratings, row_reason


def split_rating_lines(lines: DataFrame) -> DataFrame:
    """file, line_no, value and typed fields; user_id is null when the line does not parse."""
    fields = F.split(drop_trailing_cr("value"), FIELD_SEP, -1)
    f = [F.get(fields, i) for i in range(4)]
    parses = (
        (F.size(fields) == 4)
        & f[0].rlike(INT_FIELD_REGEX)
        & f[1].rlike(INT_FIELD_REGEX)
        & f[2].rlike(DECIMAL_FIELD_REGEX)
        & f[3].rlike(INT_FIELD_REGEX)
    )
    typed = lines.select(
        "file",
        "line_no",
        "value",
        F.when(parses, F.trim(f[0]).try_cast("bigint")).alias("user_id"),
        F.when(parses, F.trim(f[1]).try_cast("bigint")).alias("item_id"),
        F.when(parses, F.trim(f[2]).try_cast("double")).alias("rating"),
        F.when(parses, F.trim(f[3]).try_cast("bigint")).alias("epoch_s"),
    )
    ok = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull() & F.col("epoch_s").isNotNull()
    return typed.withColumn("_parsed", F.coalesce(ok, F.lit(False)))


def check_rating_lines(lines: DataFrame, known_items: DataFrame) -> DataFrame:
    """Every line with its typed fields, received_at (null) and reason.

    The reason is null for a valid line, else unparsable, bad_rating, bad_time or
    unknown_item. No aggregate follows the join, so Spark can split a hot item's rows.
    """
    typed = split_rating_lines(lines).withColumn("received_at", F.lit(None).cast("timestamp"))
    known = known_items.select("item_id", F.lit(True).alias("_known"))
    reason = (
        F.when(~F.col("_parsed"), F.lit("unparsable"))
        .otherwise(F.coalesce(row_reason(check_arrival=False), F.when(F.col("_known").isNull(), F.lit("unknown_item"))))
    )
    return typed.join(known, "item_id", "left").select("file", "line_no", "value", *CLEAN_COLUMNS, reason.alias("reason"))


def parse_rating_lines(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine) of checked lines.

    valid: user_id, item_id, rating, epoch_s, received_at, exact repeats collapsed.
    quarantine: file, line_no, value, reason.
    """
    valid = checked.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS).distinct()
    return valid, checked.where(F.col("reason").isNotNull()).select("file", "line_no", "value", "reason")


def merge_into_clean(clean: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Upsert parsed rows into clean ratings: per pair the latest epoch_s, then a known arrival, then the higher rating.

    The merge is a maximum per pair, so rerunning the same drops changes nothing.
    """
    return current_ratings(clean.select(*CLEAN_COLUMNS).unionByName(valid_lines.select(*CLEAN_COLUMNS)))
