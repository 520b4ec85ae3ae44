"""Reproducible stratified train/validation split.

Rows are cut into at most four rating strata at the rating quartiles. Within a
stratum every row gets a draw, the md5 of 'seed:user:item', and the first
ceil(p x size) rows by (draw, user_id, item_id) are held out. Held rows whose
user or item has no row left in train go back to train, so every validation
user and item is known to the model.

Scale: ranking a stratum with one window would put a quarter of all rows into
one task. Instead the cut-off row is located by counting rows per hash-prefix
bucket: first by the leading four hex digits (at most 4 x 65,536 counts), then
by the next four inside the one bucket that holds the cut-off, and only the
rows of that final bucket (about n / 4e9 of them) are ranked. Each row is then
held when its (draw, user_id, item_id) is at most the cut-off row's. The result
depends on neither partitioning nor row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.columns import ceil_fraction, draw_key

PREFIX = 4  # hex digits per counting level


def rating_cuts(df: DataFrame, rating: str = "rating") -> tuple[float, float, float, float] | None:
    """(min, q1, q2, q3) with linearly interpolated quartiles, or None for no rows.

    The exact percentile keeps one count per distinct rating value, which is at
    most ten on the rating scale, and is combined map-side.
    """
    row = df.agg(
        F.min(rating).alias("lo"),
        F.percentile(F.col(rating), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
    ).first()
    if row is None or row.lo is None:
        return None
    return (row.lo, row.q[0], row.q[1], row.q[2])


def stratum_of(rating: F.Column, cuts: tuple[float, float, float, float]) -> F.Column:
    lo, q1, q2, q3 = cuts
    stratum = F.lit(4)
    # Built inside out so the first matching bin wins.
    for number, q in ((3, q3), (2, q2), (1, q1)):
        if q > lo:
            stratum = F.when(rating <= F.lit(q), F.lit(number)).otherwise(stratum)
    return stratum.cast("int")


def _bucket_cut(counts: list[tuple[str, int]], target: int) -> tuple[str, int]:
    """The bucket holding the target-th row, and the rows in buckets before it."""
    before = 0
    for bucket, n in sorted(counts):
        if before + n >= target:
            return bucket, before
        before += n
    raise ValueError("target beyond the stratum size")


def _lexi_le(cols: list[F.Column], values: list) -> F.Column:
    """(c1, c2, ...) <= (v1, v2, ...) in lexicographic order."""
    c, v = cols[0], F.lit(values[0])
    if len(cols) == 1:
        return c <= v
    return (c < v) | ((c == v) & _lexi_le(cols[1:], values[1:]))


def holdout_cutoffs(
    df: DataFrame,
    p: float = 0.1,
    seed: int = 1,
    rating: str = "rating",
    user: str = "user_id",
    item: str = "item_id",
) -> dict:
    """The few values that decide the holdout: rating cuts and each stratum's cut-off row.

    Runs small aggregate jobs over ``df`` (which should be a written table, as
    it is scanned up to four times) and returns a plain dict:
    {"cuts": (lo, q1, q2, q3) or None, "cutoff": {stratum: [draw, user, item]}}.
    """
    cuts = rating_cuts(df, rating)
    if cuts is None:
        return {"cuts": None, "cutoff": {}}
    ranked = df.select(
        stratum_of(F.col(rating), cuts).alias("stratum"), draw_key(seed, user, item).alias("draw"), user, item
    )

    # Level 1: rows per stratum and leading hex digits.
    level1 = ranked.groupBy("stratum", F.substring("draw", 1, PREFIX).alias("b")).count().collect()
    sizes: dict[int, int] = {}
    per_stratum: dict[int, list[tuple[str, int]]] = {}
    for r in level1:
        sizes[r.stratum] = sizes.get(r.stratum, 0) + r["count"]
        per_stratum.setdefault(r.stratum, []).append((r.b, r["count"]))
    active = {s: t for s, t in ((s, ceil_fraction(p, n)) for s, n in sizes.items()) if t > 0}
    if not active:
        return {"cuts": cuts, "cutoff": {}}
    cut1 = {s: _bucket_cut(per_stratum[s], t) for s, t in active.items()}

    # Level 2: inside the one level-1 bucket of each stratum that holds its cut-off.
    in_bucket1 = F.lit(False)
    for s, (b, _) in cut1.items():
        in_bucket1 = in_bucket1 | ((F.col("stratum") == s) & (F.substring("draw", 1, PREFIX) == b))
    level2 = (
        ranked.where(in_bucket1)
        .groupBy("stratum", F.substring("draw", PREFIX + 1, PREFIX).alias("b"))
        .count()
        .collect()
    )
    per_stratum2: dict[int, list[tuple[str, int]]] = {}
    for r in level2:
        per_stratum2.setdefault(r.stratum, []).append((r.b, r["count"]))
    cut2 = {}
    for s, t in active.items():
        b1, before1 = cut1[s]
        b2, before2 = _bucket_cut(per_stratum2[s], t - before1)
        cut2[s] = (b1 + b2, t - before1 - before2)

    # Level 3: rank only the rows of the final bucket and pick the cut-off row.
    in_bucket2 = F.lit(False)
    for s, (b, _) in cut2.items():
        in_bucket2 = in_bucket2 | ((F.col("stratum") == s) & (F.substring("draw", 1, 2 * PREFIX) == b))
    order = Window.partitionBy("stratum").orderBy("draw", user, item)
    last_rows = (
        ranked.where(in_bucket2)
        .select("stratum", "draw", user, item, F.row_number().over(order).alias("_rn"))
        .collect()
    )
    cutoff = {}
    for r in last_rows:
        if r._rn == cut2[r.stratum][1]:
            cutoff[r.stratum] = [r.draw, r[user], r[item]]
    return {"cuts": cuts, "cutoff": cutoff}


def apply_holdout(
    df: DataFrame, cutoffs: dict, seed: int = 1, rating: str = "rating", user: str = "user_id", item: str = "item_id"
) -> DataFrame:
    """Add stratum, draw and held to every row: a projection with the cut-offs as literals."""
    cuts = cutoffs["cuts"]
    if cuts is None:
        return df.withColumn("stratum", F.lit(None).cast("int")).withColumn(
            "draw", F.lit(None).cast("string")
        ).withColumn("held", F.lit(None).cast("boolean"))
    ranked = df.withColumn("stratum", stratum_of(F.col(rating), cuts)).withColumn("draw", draw_key(seed, user, item))
    held = F.lit(False)
    keys = [F.col("draw"), F.col(user), F.col(item)]
    for s, values in cutoffs["cutoff"].items():
        held = F.when(F.col("stratum") == int(s), _lexi_le(keys, values)).otherwise(held)
    return ranked.withColumn("held", F.coalesce(held, F.lit(False)))


def stratified_holdout(
    df: DataFrame,
    p: float = 0.1,
    seed: int = 1,
    rating: str = "rating",
    user: str = "user_id",
    item: str = "item_id",
) -> DataFrame:
    """Add ``stratum`` (1-4), ``draw`` and ``held`` to every row of ``df``.

    held marks exactly ceil(p x n_s) rows of each stratum s: those first by
    (draw, user, item). Runs a few small aggregate jobs to find the cut-offs;
    the returned frame is a plain projection of ``df``.
    """
    return apply_holdout(df, holdout_cutoffs(df, p, seed, rating, user, item), seed, rating, user, item)


def known_key_flags(held_rows: DataFrame, kept_rows: DataFrame, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """Add ``is_validation`` to held rows: their item and their user each occur among kept rows.

    Two separate tests, not a test of the pair. The distinct keys of the kept
    rows are aggregated map-side; the joins are planned adaptively (broadcast
    when small, split skewed item keys otherwise).
    """
    items = kept_rows.select(item).distinct().withColumn("_item_ok", F.lit(True))
    users = kept_rows.select(user).distinct().withColumn("_user_ok", F.lit(True))
    flagged = held_rows.join(items, item, "left").join(users, user, "left")
    return flagged.withColumn(
        "is_validation", F.coalesce(F.col("_item_ok") & F.col("_user_ok"), F.lit(False))
    ).drop("_item_ok", "_user_ok")


def keep_known_keys(held_rows: DataFrame, kept_rows: DataFrame, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """Held rows whose item and whose user both occur among the kept rows (two semi-joins)."""
    items = kept_rows.select(item).distinct()
    users = kept_rows.select(user).distinct()
    return held_rows.join(items, item, "left_semi").join(users, user, "left_semi")


def rejected_rows(held_rows: DataFrame, validation: DataFrame) -> DataFrame:
    """Held rows not in ``validation``; all shared columns are compared, nulls equal to nulls."""
    cols = [c for c in held_rows.columns if c in validation.columns]
    # Renamed so the condition stays unambiguous when validation derives from held_rows.
    other = validation.select(*[F.col(c).alias(f"_v_{c}") for c in cols])
    cond = [F.col(c).eqNullSafe(F.col(f"_v_{c}")) for c in cols]
    return held_rows.join(other, cond, "left_anti")


def return_to_train(kept_rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Kept rows plus the rejected held rows, duplicates kept."""
    return kept_rows.unionByName(rejected)


def flag_validation(drawn: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` plus is_validation for rows already drawn by ``stratified_holdout``.

    Only the held rows (about p of the data) go through the key joins; the
    kept rows pass straight through.
    """
    kept = drawn.where(~F.col("held"))
    held = drawn.where(F.col("held"))
    flagged = known_key_flags(held, kept)
    out_cols = list(columns) + ["is_validation"]
    return kept.withColumn("is_validation", F.lit(False)).select(*out_cols).unionByName(flagged.select(*out_cols))


def train_validation_split(df: DataFrame, p: float = 0.1, seed: int = 1) -> DataFrame:
    """Add ``is_validation`` to every row: held out and with a known user and item."""
    return flag_validation(stratified_holdout(df, p=p, seed=seed), df.columns)
