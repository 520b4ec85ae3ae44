"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside generated code on
the executors; none calls back into Python.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale: half stars from 0.5 to 5.
RATING_SCALE = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Ratings that are whole stars.
WHOLE_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]

# The genre text of an item that carries no genre.
NO_GENRE = "(no genres listed)"

# A catalogue title ends in its release year: "Name (yyyy)". The first group is
# greedy, so only the last parenthesis is the year. Written for Java regex:
# (?s) lets "." cross line breaks and \z is the true end of the text, because
# Java's "$" would also match before a final carriage return.
TITLE_YEAR_REGEX = r"(?s)^(.+) \((\d+)\)\z"

# Field separator of the raw catalogue and rating log lines, and of genre lists.
FIELD_SEP = "::"
GENRE_SEP_REGEX = r"\|"

# An integer field, blanks around it allowed.
INT_FIELD_REGEX = r"^[ \t]*[+-]?[0-9]+[ \t]*$"

# A decimal number field, blanks around it allowed.
DECIMAL_FIELD_REGEX = r"^[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t]*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def on_rating_scale(rating: str | Column) -> Column:
    """True for a non-null, non-NaN rating on the half-star scale; never null."""
    r = col(rating)
    return F.coalesce(r.isNotNull() & ~F.isnan(r) & r.isin(RATING_SCALE), F.lit(False))


def whole_star_flag(rating: str | Column) -> Column:
    """'Yes' for a whole-star rating, else 'No'."""
    return F.when(col(rating).isin(WHOLE_STARS), F.lit("Yes")).otherwise(F.lit("No"))


def drop_trailing_cr(value: str | Column) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(col(value), r"\r\z", "")


def title_without_year(title: str | Column) -> Column:
    """The title part before a trailing ' (yyyy)', or null when the title has no such year."""
    t = col(title)
    return F.when(t.rlike(TITLE_YEAR_REGEX), F.regexp_extract(t, TITLE_YEAR_REGEX, 1))


def release_year(title: str | Column) -> Column:
    """The trailing ' (yyyy)' of a title as an integer, or null."""
    t = col(title)
    return F.when(t.rlike(TITLE_YEAR_REGEX), F.regexp_extract(t, TITLE_YEAR_REGEX, 2).try_cast("int"))


def genre_list(genres: str | Column) -> Column:
    """Split a '|'-separated genre text into its elements, kept verbatim."""
    return F.split(col(genres), GENRE_SEP_REGEX, -1)


def draw_key(seed: int, user: str | Column = "user_id", item: str | Column = "item_id") -> Column:
    """Lower-case hex md5 of 'seed:user:item': a reproducible, order-free random draw."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), col(user).cast("string"), col(item).cast("string")))


def epoch_to_utc(epoch_s: str | Column) -> Column:
    """Epoch seconds as a timestamp (an instant; shown in UTC by the session)."""
    return F.timestamp_seconds(col(epoch_s))


def ceil_fraction(p: float, n: int) -> int:
    """ceil(p * n) computed exactly in decimal, so 0.1 * 30 gives 3 and not 4."""
    return int((Decimal(str(p)) * n).to_integral_value(rounding=ROUND_CEILING))


def lambda_grid(start: float = 0.0, stop: float = 10.0, step: float = 0.25) -> list[float]:
    """Evenly spaced penalties from start to stop inclusive: 0, 0.25, ..., 10 by default."""
    n = int(round((stop - start) / step))
    return [float(Decimal(str(start)) + Decimal(str(step)) * i) for i in range(n + 1)]
