"""Genre statistics: genres are the '|'-separated elements of an item's genre text.

Two matching rules exist. Token matching compares whole elements, so 'Drama'
does not match 'Docudrama'. Substring matching asks whether a vocabulary genre
occurs anywhere in the genre text, which is how a regex test over the text
behaves; then 'Drama' also counts 'Docudrama' items.

Genre texts are item attributes, so the statistics first aggregate ratings per
distinct genre text (a few thousand texts at most per catalogue) and only then
split texts into genres. The ratings are never exploded for a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import NO_GENRE, genre_list


def explode_genres(train: DataFrame) -> DataFrame:
    """One row per train row and element of its genre list (repeats give one row each)."""
    return train.select(
        "user_id", "item_id", "rating", "release_year", F.explode(genre_list("genres")).alias("genre")
    )


def filter_by_genre(train: DataFrame, genre: str = "Drama") -> DataFrame:
    """Rows whose genre list has an element exactly equal to ``genre``."""
    return train.where(F.array_contains(genre_list("genres"), genre))


def filter_by_genre_pattern(train: DataFrame, pattern: str = "Drama") -> DataFrame:
    """Rows whose genre text matches the regular expression anywhere (case-sensitive)."""
    return train.where(F.col("genres").rlike(pattern))


def untagged_items(train: DataFrame) -> DataFrame:
    """Distinct (item_id, title, release_year) of rows whose genre text is the no-genre marker."""
    return train.where(F.col("genres") == NO_GENRE).select("item_id", "title", "release_year").distinct()


def genre_vocabulary(train: DataFrame) -> DataFrame:
    """Distinct genre elements, marker included, ascending in code-point order.

    Distinct texts first, then split: the split touches each text once.
    """
    return (
        train.select("genres")
        .distinct()
        .select(F.explode(genre_list("genres")).alias("genre"))
        .distinct()
        .orderBy("genre")
    )


def _text_totals(train: DataFrame) -> DataFrame:
    """Per distinct genre text: rows, items, sum and sum of squares of the rating."""
    per_item = train.groupBy("item_id", "genres").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("rating").alias("_s"),
        F.sum(F.col("rating") * F.col("rating")).alias("_ss"),
    )
    return per_item.groupBy("genres").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("items"),
        F.sum("_s").alias("s"),
        F.sum("_ss").alias("ss"),
    )


def _token_pairs(texts: DataFrame) -> DataFrame:
    """(genres, genre) for each distinct element of each text."""
    return texts.select("genres", F.explode(F.array_distinct(genre_list("genres"))).alias("genre"))


def _substring_pairs(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(genres, genre) for each vocabulary genre occurring in the text, by an equi-join.

    A vocabulary genre holds no '|', so an occurrence lies inside one element of
    the text. For every element and every distinct vocabulary length L the
    element's substrings of length L are generated and joined with the
    vocabulary on equality: exact, linear in the text length, and without a
    cross join of texts and genres.
    """
    lengths = sorted(r.L for r in vocabulary.select(F.length("genre").alias("L")).distinct().collect())
    tokens = texts.select("genres", F.explode(F.array_distinct(genre_list("genres"))).alias("tok"))
    by_length = tokens.select(
        "genres", "tok", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("L")
    ).where(F.length("tok") >= F.col("L"))
    pieces = by_length.select(
        "genres",
        F.explode(F.sequence(F.lit(1), F.length("tok") - F.col("L") + 1)).alias("pos"),
        "tok",
        "L",
    ).select("genres", F.substring(F.col("tok"), F.col("pos"), F.col("L")).alias("genre"))
    return pieces.join(vocabulary.select("genre"), "genre").select("genres", "genre").distinct()


def _genre_pairs(train: DataFrame, match: str) -> tuple[DataFrame, DataFrame]:
    totals = _text_totals(train)
    if match == "token":
        pairs = _token_pairs(totals.select("genres"))
    elif match == "substring":
        pairs = _substring_pairs(totals.select("genres"), genre_vocabulary(train))
    else:
        raise ValueError("match must be 'token' or 'substring'")
    return totals, pairs


def _per_genre(train: DataFrame, match: str) -> DataFrame:
    totals, pairs = _genre_pairs(train, match)
    return pairs.join(totals, "genres").groupBy("genre").agg(
        F.sum("rows").cast("bigint").alias("n"),
        F.sum("items").cast("bigint").alias("n_items"),
        F.sum("s").alias("s"),
        F.sum("ss").alias("ss"),
    )


def items_per_genre(train: DataFrame, match: str = "token") -> DataFrame:
    """Distinct items carrying each genre, descending n then ascending genre."""
    return (
        _per_genre(train, match)
        .select("genre", F.col("n_items").alias("n"))
        .orderBy(F.desc("n"), "genre")
    )


def ratings_per_genre(train: DataFrame, match: str = "token") -> DataFrame:
    """Train rows carrying each genre, descending n then ascending genre."""
    return _per_genre(train, match).select("genre", "n").orderBy(F.desc("n"), "genre")


def genre_rating_stats(train: DataFrame, match: str = "token") -> DataFrame:
    """Per genre except the marker: n, avg_rating and se = sample sd / sqrt(n) (null for n = 1).

    The sample variance comes from the sums, (ss - s^2/n) / (n - 1), clamped at zero.
    """
    g = _per_genre(train, match).where(F.col("genre") != NO_GENRE)
    n = F.col("n").cast("double")
    var = F.greatest((F.col("ss") - F.col("s") * F.col("s") / n) / (n - 1), F.lit(0.0))
    return g.select(
        "genre",
        "n",
        (F.col("s") / n).alias("avg_rating"),
        F.when(F.col("n") > 1, F.sqrt(var) / F.sqrt(n)).alias("se"),
    ).orderBy(F.desc("avg_rating"), "genre")


def genre_error_bars(stats: DataFrame) -> DataFrame:
    """Mean plus and minus two standard errors, with position by ascending mean then genre.

    ``stats`` has one row per genre, so the ordering window spans a vocabulary.
    """
    from pyspark.sql import Window

    return stats.select(
        "genre",
        "avg_rating",
        (F.col("avg_rating") - 2 * F.col("se")).alias("lo"),
        (F.col("avg_rating") + 2 * F.col("se")).alias("hi"),
        F.row_number().over(Window.orderBy("avg_rating", "genre")).alias("position"),
    )
