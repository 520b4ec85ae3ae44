"""Items that look like an earlier item listed again under another id with a retyped title.

Titles of one release year match when they are equal but for case and white space, or, from
``LEAST_CHARS`` characters on, when at most two characters differ. Comparing all titles of a
year would grow with their square. Instead each title gets keys of which two matching titles
always share one, and only titles with a common key are compared:

* A short title's keys are what is left of it after deleting up to two characters.
* Two edits leave one third of a longer title untouched, moved by at most two places. So its
  keys are its thirds on one side, and on the other side the pieces where such thirds may lie.

Equal titles are folded into one row first, so copies are never paired with one another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
#: Shorter titles match only when they are equal.
LEAST_CHARS = 8
#: Longest title that finds its matches by deletions; their number grows with the square of the length.
SHORT_CHARS = 30


def compared_title(title: Column) -> Column:
    """The title in lower case, without outer white space and with single blanks inside."""
    return F.trim(F.regexp_replace(F.lower(title), r"(?U)\s+", " "))


def _piece(text: Column, start: Column, length: Column) -> Column:
    return F.substring(text, start, length)


def _deletion_keys(year: Column, text: Column) -> Column:
    """Hashes of the text and of all texts left after deleting one or two of its characters."""
    n, one = F.length(text), F.lit(1)

    def without(i: Column, j: Column) -> Column:
        # For i = j one character goes.
        between = F.when(i < j, _piece(text, i + 1, j - i - 1)).otherwise(F.lit(""))
        return F.xxhash64(year, F.concat(_piece(text, one, i - 1), between, _piece(text, j + 1, n)))

    shorter = F.flatten(F.transform(F.sequence(one, n), lambda i: F.transform(F.sequence(i, n), lambda j: without(i, j))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(year, text)), shorter))


def _thirds(n: Column) -> list[tuple[Column, Column]]:
    """Start (from 1) and length of the three parts of a text with ``n`` characters."""
    third = F.floor(n / 3).cast("int")
    return [(F.lit(1), third), (third + 1, third), (2 * third + 1, n - 2 * third)]


def _third_keys(year: Column, text: Column) -> Column:
    n = F.length(text)
    return F.array(*[F.xxhash64(year, n, F.lit(part), _piece(text, *place)) for part, place in enumerate(_thirds(n))])


def _moved_third_keys(year: Column, text: Column) -> Column:
    """Keys under which a title that is up to two characters shorter, or as long, holds a common third."""
    keys = []
    for missing in range(EDITS + 1):
        n = F.length(text) - missing
        for part, (start, length) in enumerate(_thirds(n)):
            for shift in range(-EDITS, EDITS + 1):
                keys.append(F.xxhash64(year, n, F.lit(part), _piece(text, F.greatest(start + shift, F.lit(1)), length)))
    return F.array_distinct(F.array(*keys))


def _near_titles(titles: DataFrame) -> DataFrame:
    """(later, earlier, distance): pairs of ``titles`` (release_year, compared, first) at most two edits apart."""
    year, text, n = F.col("release_year"), F.col("compared"), F.length("compared")
    short = titles.where(n.between(LEAST_CHARS, SHORT_CHARS + EDITS)).select("first", F.explode(_deletion_keys(year, text)).alias("key"))
    long = titles.where(n > SHORT_CHARS)
    thirds = long.select("first", F.explode(_third_keys(year, text)).alias("key"))
    moved = long.select("first", F.explode(_moved_third_keys(year, text)).alias("key"))

    def meet(left: DataFrame, right: DataFrame) -> DataFrame:
        # A title has hundreds of keys, which Spark's estimate leaves out: it would broadcast them all.
        return left.join(right.withColumnRenamed("first", "other").hint("merge"), "key").where("first != other")

    pairs = meet(short, short).where("first > other").unionByName(meet(thirds, moved))
    pairs = pairs.select(F.greatest("first", "other").alias("later"), F.least("first", "other").alias("earlier")).distinct()
    a = titles.select(F.col("first").alias("later"), F.col("release_year").alias("year_a"), F.col("compared").alias("a"))
    b = titles.select(F.col("first").alias("earlier"), F.col("release_year").alias("year_b"), F.col("compared").alias("b"))
    found = pairs.join(a, "later").join(b, "earlier").where("year_a = year_b")
    return found.select("later", "earlier", F.levenshtein("a", "b", EDITS).alias("distance")).where("distance >= 0")


def match_retyped_titles(catalog: DataFrame) -> DataFrame:
    """item_id, title, original_id, original_title and distance of every item that has an original.

    An item's original is, among the matching items of lower id, the one of least distance,
    then of lowest id. ``catalog`` holds one row per item_id with title and release_year;
    items without a release year take no part. Originals may have originals themselves.
    """
    items = catalog.where("release_year is not null").select("item_id", "title", "release_year", compared_title(F.col("title")).alias("compared"))
    titles = items.groupBy("release_year", "compared").agg(F.min("item_id").alias("first"))
    # An item other than the first of its title has that one as its original, at distance 0.
    again = items.join(titles, ["release_year", "compared"]).where("item_id > first").select("item_id", F.col("first").alias("original_id"), F.lit(0).alias("distance"))
    near = _near_titles(titles).groupBy("later").agg(F.min(F.struct("distance", "earlier")).alias("best"))
    originals = again.unionByName(near.select(F.col("later").alias("item_id"), F.col("best.earlier").alias("original_id"), "best.distance"))
    names = catalog.select(F.col("item_id").alias("original_id"), F.col("title").alias("original_title"))
    found = originals.join(catalog.select("item_id", "title"), "item_id").join(names, "original_id")
    return found.select("item_id", "title", "original_id", "original_title", "distance")
