"""The analysis as jobs: each takes a SparkSession and the folder of input tables.

Every job reads ``ratings`` and ``film_lines`` (and ``rating_lines`` where
noted) from ``data_dir`` through the staged ingest of ``stages.Stages``, so the
clean ratings, catalogue and split are computed once per input and reused by
every statistic and model. Each job returns a DataFrame; jobs that the
analysis defines as writing a table also write it under the session's
checkpoint folder.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.columns import epoch_to_utc, lambda_grid
from ratewise.operators import approx, audience, distributions, genres, profile, ranking, recommend, residuals, retitled, similarity, split, stats, time_split
from ratewise.operators.cleaning import current_ratings
from ratewise.operators.joins import attach_items as attach_items_op
from ratewise.operators.joins import attach_items_as_of as attach_items_as_of_op
from ratewise.plans import bias_model as bm
from ratewise.plans import item_curves, model_update, tuning
from ratewise.plans import latent_factors as lf
from ratewise.plans.joint_model import fit_joint_bias_model as joint_fit
from ratewise.plans.joint_model import joint_predictions
from ratewise.plans.joint_sweep import joint_curve
from ratewise.plans.rmse_intervals import rmse_intervals as resampled_rmse
from ratewise.plans.stages import SPLIT_COLUMNS, SPLIT_SCHEMA, Stages
from ratewise.plans.store import TableStore
from ratewise.session import checkpoint_dir
from ratewise.sources import catalog_lines as cat
from ratewise.sources import rating_lines as rl
from ratewise.sources.tables import FILM_LINES, RATING_LINES, RATINGS, input_paths, read_film_lines, read_rating_lines, table_path
from ratewise.streaming import ingest

DEFAULT_FULL_LAMBDA = 1.75

_STAGES: dict[tuple[str, str], Stages] = {}


def stages(spark: SparkSession, data_dir: str) -> Stages:
    """The staged ingest for ``data_dir``; a new one whenever the input files have changed."""
    key = (spark.sparkContext.applicationId, data_dir)
    current = Stages(spark, data_dir)
    if key not in _STAGES or _STAGES[key].inputs.root != current.inputs.root:
        _STAGES[key] = current
    return _STAGES[key]


class Models:
    """Fitted models of one staged input, written once per penalty set."""

    def __init__(self, st: Stages):
        self.st = st
        self._fits: dict[tuple[float, ...], bm.BiasFit] = {}

    def fit(self, lambdas: list[float]) -> bm.BiasFit:
        key = tuple(float(v) for v in lambdas)
        if key not in self._fits:
            self._fits[key] = bm.fit_bias_model(self.st.train, list(key))
        return self._fits[key]

    @cached_property
    def curves(self) -> DataFrame:
        """The four tuning curves over the default grid, written as a table."""
        return self.st.store.materialize(
            "tuning_curves", lambda: tuning.tuning_curves(self.st.train, self.st.validation, lambda_grid())
        )

    @cached_property
    def leaderboard(self) -> DataFrame:
        return self.st.store.materialize(
            "leaderboard",
            lambda: tuning.model_leaderboard(self.st.spark, self.st.train, self.st.validation, curves=self.curves),
        )

    def full_effects(self, lam: float) -> DataFrame:
        """Effects of the full model at ``lam``: one table per effect and mu, plus their union."""
        key = f"full_model/lam={lam}"
        if not self.st.store.exists(f"{key}/all"):
            fit = self.fit([lam])
            tables = fit.at(0)
            for name, table in tables.items():
                self.st.store.materialize(f"{key}/{name}", lambda t=table: t)
            self.st.store.materialize(f"{key}/mu", lambda: self.st.spark.range(1).select(F.lit(fit.mu).cast("double").alias("mu")))
            self.st.store.materialize(f"{key}/all", lambda: bm.effect_rows(fit))
        return self.st.store.read(f"{key}/all")

    def scored(self, lam: float) -> DataFrame:
        """Validation rows with the full model's prediction at ``lam``, written as a table."""

        def build() -> DataFrame:
            fit = self.fit([lam])
            return bm.predict(self.st.validation, fit).select(
                "user_id", "item_id", "rating", F.col("p_full").alias("prediction")
            )

        return self.st.store.materialize(f"scored/lam={lam}", build)

    def train_residuals(self, lam: float) -> DataFrame:
        """Train rows with the full model's residual at ``lam``, written as a table."""
        return self.st.store.materialize(
            f"train_residuals/lam={lam}",
            lambda: bm.full_residuals(self.st.train, self.fit([lam]), keep=["rated_at", "genres"]),
        )


_MODELS: dict[Stages, Models] = {}


def models(spark: SparkSession, data_dir: str) -> Models:
    st = stages(spark, data_dir)
    if st not in _MODELS:
        _MODELS[st] = Models(st)
    return _MODELS[st]


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).train


# Ingest --------------------------------------------------------------------------------


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current valid rating per user and item; quarantine and counts are written beside it."""
    return stages(spark, data_dir).clean_ratings


def parse_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed catalogue lines; unparsable lines are written to a quarantine table."""
    st = stages(spark, data_dir)
    st.catalog_rejects
    return cat.parse_catalog_lines(read_film_lines(spark, data_dir))


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current catalogue; replaced versions are kept in a history table."""
    return stages(spark, data_dir).catalog


def match_retyped_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue items that look like an earlier item listed again under another id with a retyped title."""
    return retitled.match_retyped_titles(stages(spark, data_dir).catalog)


def split_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.split_title_year(cat.parse_catalog_lines(read_film_lines(spark, data_dir)))


def _rating_drops(spark: SparkSession, data_dir: str) -> tuple[TableStore, DataFrame]:
    """The store of all three inputs, so that a later drop makes new tables, and the drops' valid lines.

    Each line is checked once; valid and quarantined ones are the two parts of one written table.
    """
    known = stages(spark, data_dir).catalog.select("item_id")
    drops = TableStore.for_inputs(spark, input_paths(data_dir, [RATINGS, FILM_LINES, RATING_LINES]))
    checked = drops.materialize(
        "checked_rating_lines",
        lambda: rl.check_rating_lines(read_rating_lines(spark, data_dir), known).withColumn("valid", F.col("reason").isNull()),
        partition_by=["valid"],
    )
    return drops, rl.parse_rating_lines(checked)[0]


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating log drops merged into the clean ratings; the merged table is a new version."""
    drops, valid = _rating_drops(spark, data_dir)
    return drops.materialize("clean_ratings_with_drops", lambda: rl.merge_into_clean(stages(spark, data_dir).clean_ratings, valid))


def attach_items(spark: SparkSession, data_dir: str) -> DataFrame:
    st = stages(spark, data_dir)
    return attach_items_op(st.clean_ratings, st.catalog).select(
        "user_id", "item_id", "rating", "epoch_s", "title", "release_year", "genres"
    )


def attach_items_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings with the catalogue entry that was in force when they were given, instead of today's."""
    st = stages(spark, data_dir)
    return attach_items_as_of_op(st.clean_ratings, st.catalog_versions).select(
        "user_id", "item_id", "rating", epoch_to_utc("epoch_s").alias("rated_at"), "snapshot", "title", "release_year", "genres"
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.epoch_to_timestamp(stages(spark, data_dir).clean_ratings.select("user_id", "item_id", "rating", "epoch_s"))


# Split ---------------------------------------------------------------------------------


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).split.select(*SPLIT_COLUMNS, "is_validation")


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).holdout.select("user_id", "item_id", "rating", "stratum", "held")


def _held_and_kept(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    h = stages(spark, data_dir).holdout.select("user_id", "item_id", "rating", "held")
    return h.where(F.col("held")).drop("held"), h.where(~F.col("held")).drop("held")


def keep_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    held, kept = _held_and_kept(spark, data_dir)
    return split.keep_known_keys(held, kept)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    held, kept = _held_and_kept(spark, data_dir)
    return split.rejected_rows(held, split.keep_known_keys(held, kept))


def return_to_train(spark: SparkSession, data_dir: str) -> DataFrame:
    held, kept = _held_and_kept(spark, data_dir)
    return split.return_to_train(kept, split.rejected_rows(held, split.keep_known_keys(held, kept)))


# Profiling -----------------------------------------------------------------------------


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_shape(_train(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.schema_report(spark, spark.createDataFrame([], SPLIT_SCHEMA))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    st = stages(spark, data_dir)
    return profile.null_audit(st.train).select(F.lit("train").alias("split"), "has_null").unionByName(
        profile.null_audit(st.validation).select(F.lit("validation").alias("split"), "has_null")
    )


# Row-level views of train ----------------------------------------------------------------


def flag_whole_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.flag_whole_star(_train(spark, data_dir)).select("user_id", "item_id", "rating", "whole_star")


def filter_by_genre(spark: SparkSession, data_dir: str, genre: str = "Drama") -> DataFrame:
    return genres.filter_by_genre(_train(spark, data_dir), genre).select("user_id", "item_id", "rating", "genres")


def filter_by_genre_substring(spark: SparkSession, data_dir: str, pattern: str = "Drama") -> DataFrame:
    return genres.filter_by_genre_pattern(_train(spark, data_dir), pattern).select("user_id", "item_id", "rating", "genres")


def untagged_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.untagged_items(_train(spark, data_dir))


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.explode_genres(_train(spark, data_dir))


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.item_catalog(_train(spark, data_dir))


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_vocabulary(_train(spark, data_dir))


def sort_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.sort_ratings(_train(spark, data_dir))


def preview(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    return stats.preview(_train(spark, data_dir), n)


# Statistics ------------------------------------------------------------------------------


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.distinct_counts(_train(spark, data_dir))


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.column_ranges(_train(spark, data_dir))


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).item_stats


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages(spark, data_dir).user_stats


def user_mean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.user_mean_summary(user_stats(spark, data_dir))


def popularity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.popularity_correlation(item_stats(spark, data_dir))


def releases_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.releases_per_year(_train(spark, data_dir))


def mean_rating_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.mean_rating_by_release_year(_train(spark, data_dir))


def items_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.items_per_genre(_train(spark, data_dir), "token")


def ratings_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.ratings_per_genre(_train(spark, data_dir), "token")


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_rating_stats(_train(spark, data_dir), "token")


def items_per_genre_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.items_per_genre(_train(spark, data_dir), "substring")


def ratings_per_genre_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.ratings_per_genre(_train(spark, data_dir), "substring")


def genre_rating_stats_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_rating_stats(_train(spark, data_dir), "substring")


def rating_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_frequencies(_train(spark, data_dir))


def whole_star_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.whole_star_by_year(_train(spark, data_dir))


def whole_star_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.whole_star_share(_train(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_counts(_train(spark, data_dir))


def approx_item_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_item_medians(_train(spark, data_dir))


# Rankings ------------------------------------------------------------------------------


def top_n_with_ties(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    users = user_stats(spark, data_dir).select("user_id", F.col("n").alias("n_ratings"))
    return ranking.top_n_with_ties(users, n, "n_ratings", rank_name="rank").select("user_id", "n_ratings", "rank")


def most_rated_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ranking.most_rated_items(item_stats(spark, data_dir), k)


def best_items_by_mean(spark: SparkSession, data_dir: str, k: int = 10, min_count: int = 1000) -> DataFrame:
    return ranking.best_items_by_mean(item_stats(spark, data_dir), k, min_count)


def worst_items_by_mean(spark: SparkSession, data_dir: str, k: int = 10, min_count: int = 1000) -> DataFrame:
    return ranking.worst_items_by_mean(item_stats(spark, data_dir), k, min_count)


def best_items_by_median(spark: SparkSession, data_dir: str, k: int = 10, min_count: int = 1000) -> DataFrame:
    return ranking.best_items_by_median(item_stats(spark, data_dir), k, min_count)


def worst_items_by_median(spark: SparkSession, data_dir: str, k: int = 10, min_count: int = 1000) -> DataFrame:
    return ranking.worst_items_by_median(item_stats(spark, data_dir), k, min_count)


def most_divisive_items(spark: SparkSession, data_dir: str, k: int = 10, min_count: int = 100) -> DataFrame:
    return ranking.most_divisive_items(item_stats(spark, data_dir), k, min_count)


def most_active_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ranking.most_active_users(user_stats(spark, data_dir), k)


def busiest_release_years(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ranking.busiest_release_years(releases_per_year(spark, data_dir), k)


# Distributions ---------------------------------------------------------------------------


def item_mean_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return distributions.histogram(spark, item_stats(spark, data_dir), "avg_rating", bins)


def item_median_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    return distributions.histogram(spark, item_stats(spark, data_dir), "median_rating", bins)


def user_mean_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return distributions.histogram(spark, user_stats(spark, data_dir), "avg_rating", bins)


def popularity_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.popularity_boxplot(item_stats(spark, data_dir))


def genre_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_error_bars(genre_rating_stats(spark, data_dir))


def popularity_trend(spark: SparkSession, data_dir: str, points: int = 80) -> DataFrame:
    return distributions.popularity_trend(spark, item_stats(spark, data_dir), points=points)


# Models ----------------------------------------------------------------------------------


def model_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir).agg(F.avg("rating").alias("mu"))


def model_item(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    return models(spark, data_dir).fit([lam]).at(0)["item"]


def model_item_user(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    return models(spark, data_dir).fit([lam]).at(0)["user"]


def model_item_user_year(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    return models(spark, data_dir).fit([lam]).at(0)["year"]


def model_full(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    return models(spark, data_dir).fit([lam]).at(0)["genre"]


def predict(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    m = models(spark, data_dir)
    return bm.predict(m.st.validation, m.fit([lam]))


def attach_effects(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    m = models(spark, data_dir)
    return bm.effects_of_rows(m.st.validation, m.fit([lam]))


def fit_full_model(spark: SparkSession, data_dir: str, lam: float = DEFAULT_FULL_LAMBDA) -> DataFrame:
    return models(spark, data_dir).full_effects(lam)


def score_ratings(spark: SparkSession, data_dir: str, lam: float = DEFAULT_FULL_LAMBDA) -> DataFrame:
    return models(spark, data_dir).scored(lam)


def score_new_ratings(spark: SparkSession, data_dir: str, lam: float = DEFAULT_FULL_LAMBDA) -> DataFrame:
    """Later rating drops scored with the model fitted on train; unseen users and items count with an effect of 0."""
    m = models(spark, data_dir)
    _, valid = _rating_drops(spark, data_dir)
    return bm.predict_any(current_ratings(valid), m.fit([lam]), m.st.catalog)


def update_model(spark: SparkSession, data_dir: str, lam: float = DEFAULT_FULL_LAMBDA) -> DataFrame:
    """The full model's effects after the later rating drops, without a refit: effect, key, value.

    Ratings of validation pairs stay out. The sums behind the model, mu and the effects are
    written as tables by the inputs' state, so taking in the same files again changes nothing.
    """
    st = stages(spark, data_dir)
    drops, valid = _rating_drops(spark, data_dir)
    store = TableStore(spark, f"{drops.root}/updated_model/p={st.p},seed={st.seed},lam={lam}")

    def build() -> DataFrame:
        rows = st.train.select("user_id", "item_id", "rating")
        if not st.store.exists(f"model_sums/lam={lam}/users"):
            model_update.fit_sums(rows, lam, lambda df, name: st.store.materialize(f"model_sums/lam={lam}/{name}", lambda: df))
        sums = model_update.ModelSums(*[st.store.read(f"model_sums/lam={lam}/{side}") for side in ("items", "users")])
        pair = ["user_id", "item_id"]
        met = valid.select(*pair).distinct()
        after = parse_rating_lines(spark, data_dir).join(met, pair, "left_semi").join(st.validation.select(*pair), pair, "left_anti")
        changes = store.materialize("changes", lambda: model_update.rating_changes(rows.join(met, pair, "left_semi"), after))
        updated = model_update.update_sums(sums, rows, changes, lam, lambda df, name: store.materialize(name, lambda: df))
        mu, tables = model_update.model_effects(updated, st.catalog, lam)
        effects = spark.range(1).select(F.lit("mu").alias("effect"), F.lit(None).cast("string").alias("key"), F.lit(mu).cast("double").alias("value"))
        for name, table in tables.items():
            effects = effects.unionByName(table.select(F.lit(name).alias("effect"), "key", "value"))
        return effects

    return store.materialize("effects", build)


def _item_positions(m: Models, lam: float) -> DataFrame:
    """Train items in the order in which the full model recommends them, written as a table."""
    store = m.st.store
    partitions = int(m.st.spark.conf.get("spark.sql.shuffle.partitions"))
    return store.materialize(
        f"item_positions/lam={lam}",
        lambda: recommend.item_positions(bm.item_scores(m.fit([lam])), partitions, lambda df: store.write(df, "item_order")),
    )


def recommend_items(spark: SparkSession, data_dir: str, lam: float = DEFAULT_FULL_LAMBDA, k: int = 10) -> DataFrame:
    """For every train user, the ``k`` train items they haven't rated that the full model predicts highest."""
    m = models(spark, data_dir)
    users = m.fit([lam]).at(0)["user"].select("user_id", "b_user")
    lists = recommend.recommend_items(users, _item_positions(m, lam), m.st.clean_ratings, k)
    return lists.join(m.st.item_stats.select("item_id", "title"), "item_id").select(
        "user_id", "position", "item_id", "title", (F.col("score") + F.col("b_user")).alias("prediction")
    )


def recommendation_quality(spark: SparkSession, data_dir: str, lam: float = DEFAULT_FULL_LAMBDA) -> DataFrame:
    """How many held-out items that users rated 4 or more are in the full model's top-k lists for them."""
    m = models(spark, data_dir)
    liked = m.st.validation.where(F.col("rating") >= 4)
    return recommend.recommendation_quality(liked, _item_positions(m, lam), m.st.train, [1, 5, 10, 20, 50, 100])


def rmse(spark: SparkSession, data_dir: str, lam: float = DEFAULT_FULL_LAMBDA) -> DataFrame:
    """RMSE over the scored validation rows; null when any prediction is null."""
    scored = score_ratings(spark, data_dir, lam)
    err = F.col("rating") - F.col("prediction")
    return scored.agg(
        F.when(
            (F.count_if(F.col("prediction").isNull()) == 0) & (F.count(F.lit(1)) > 0), F.sqrt(F.avg(err * err))
        ).alias("rmse")
    )


def _sweep(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return tuning.curve(models(spark, data_dir).curves, model)


def sweep_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sweep(spark, data_dir, "item")


def sweep_item_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sweep(spark, data_dir, "item_user")


def sweep_item_user_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sweep(spark, data_dir, "item_user_year")


def sweep_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sweep(spark, data_dir, "full")


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.best_lambda(models(spark, data_dir).curves)


def flag_best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.flag_best_lambda(models(spark, data_dir).curves)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return models(spark, data_dir).leaderboard


def rmse_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard with a bootstrap interval of each RMSE, and how surely it beats the target and the model before."""
    m = models(spark, data_dir)

    def build() -> DataFrame:
        board = m.leaderboard.orderBy("position").collect()  # nine rows
        fit = m.fit(sorted({0.0} | {row.lam for row in board if row.lam is not None}))
        scored = bm.attach_effects(m.st.validation.select("user_id", "item_id", "rating"), fit)
        predictions = bm.ladder_predictions(scored, fit.mu or 0.0)

        def error(model: str, lam: float | None) -> Column:
            if model == "mean":
                return F.col("rating") - F.lit(float(fit.mu or 0.0))
            if lam is None:
                return F.lit(None).cast("double")
            return F.col("rating") - predictions[model.removesuffix("_reg")][list(fit.lambdas).index(lam)]

        found = resampled_rmse(scored, [error(row.model, row.lam) for row in board], tuning.TARGET_RMSE)
        return m.leaderboard.select("position", "model", "lam", "rmse").join(found, "position", "left")

    return m.st.store.materialize("rmse_intervals", build)


def nested_holdout_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    st = stages(spark, data_dir)
    return st.store.materialize(
        "nested_leaderboard",
        lambda: tuning.nested_holdout_leaderboard(spark, st.train, st.validation, curves=models(spark, data_dir).curves),
    )


def temporal_drift(spark: SparkSession, data_dir: str, lam: float = DEFAULT_FULL_LAMBDA) -> DataFrame:
    """Mean residual of the full model on train per month of rating: is a time effect worth adding?"""
    return residuals.monthly_drift(models(spark, data_dir).train_residuals(lam))


def user_genre_affinity(spark: SparkSession, data_dir: str, lam: float = DEFAULT_FULL_LAMBDA) -> DataFrame:
    """Per user and genre, the user's shrunk mean residual after the full model: a personalised term."""
    return residuals.genre_affinity(models(spark, data_dir).train_residuals(lam), lam)


def _time_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train and validation of the split that holds out each user's latest ratings, written once."""
    st = stages(spark, data_dir)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def build() -> DataFrame:
        # Ratings are ranked and sorted out without their items' texts, which would make up most of each shuffle.
        rated = st.clean_ratings.select("user_id", "item_id", "rating", epoch_to_utc("epoch_s").alias("rated_at"))
        parts = time_split.time_validation_split(rated, p=st.p, partitions=partitions, write=lambda df: st.store.write(df, "time_ranked"))
        return attach_items_op(parts, st.catalog).select(*SPLIT_COLUMNS, "is_validation")

    st.store.materialize("time_split", build, partition_by=["is_validation"])
    # Partition folder values are read back as text.
    parts = st.store.read("time_split").select(*SPLIT_COLUMNS, F.col("is_validation").cast("boolean").alias("is_validation"))
    return (
        parts.where(~F.col("is_validation")).drop("is_validation"),
        parts.where(F.col("is_validation")).drop("is_validation"),
    )


def time_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the split that holds out each user's latest ratings, with is_validation."""
    train, validation = _time_split(spark, data_dir)
    return train.withColumn("is_validation", F.lit(False)).unionByName(validation.withColumn("is_validation", F.lit(True)))


def time_holdout_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-model leaderboard when each user's latest ratings are held out instead of a random draw."""
    st = stages(spark, data_dir)
    train, validation = _time_split(spark, data_dir)
    return st.store.materialize("time_leaderboard", lambda: tuning.model_leaderboard(spark, train, validation))


def fit_joint_bias_model(spark: SparkSession, data_dir: str, lam: float = DEFAULT_FULL_LAMBDA) -> DataFrame:
    return joint_fit(_train(spark, data_dir), lam)


def joint_model_rmse(spark: SparkSession, data_dir: str, lam: float = DEFAULT_FULL_LAMBDA) -> DataFrame:
    """Validation RMSE of the item and user model fitted in sequence and fitted jointly, at one lambda.

    Both minimise the same penalised error in spirit; the sequential ladder fits
    the item effect first and the user effect on its residual, the joint fit
    solves for both at once. Rows: model, lam, rmse, meets_target.
    """
    m = models(spark, data_dir)
    st = m.st
    effects = st.store.materialize(f"joint_model/lam={lam}", lambda: joint_fit(st.train, lam))
    mu = bm.train_mean(st.train)
    scored = joint_predictions(st.validation.select("user_id", "item_id", "rating"), effects, mu)
    err = F.col("rating") - F.col("prediction")
    joint = scored.agg(
        F.when(
            (F.count_if(F.col("prediction").isNull()) == 0) & (F.count(F.lit(1)) > 0), F.sqrt(F.avg(err * err))
        ).alias("rmse")
    ).select(F.lit("item_user_joint").alias("model"), F.lit(float(lam)).alias("lam"), "rmse")
    ladder = bm.score_curves(st.validation, m.fit([lam])).where(F.col("model") == "item_user").select(
        F.lit("item_user_ladder").alias("model"), "lam", "rmse"
    )
    return ladder.unionByName(joint).withColumn("meets_target", F.col("rmse") < F.lit(tuning.TARGET_RMSE))


def fit_latent_factors(spark: SparkSession, data_dir: str, lam: float = DEFAULT_FULL_LAMBDA, rank: int = 10, reg: float = 10.0) -> DataFrame:
    """Taste vectors of train users and items, fitted to the full model's residuals and written as a table.

    Also writes what they are worth, see ``latent_factor_rmse``.
    """
    factors = _latent_factors(spark, data_dir, lam, rank, reg)
    latent_factor_rmse(spark, data_dir, lam, rank, reg)
    return factors


def joint_model_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the item and user model at every penalty, fitted jointly and in sequence."""
    m = models(spark, data_dir)
    joint = m.st.store.materialize("joint_curve", lambda: joint_curve(m.st.train, m.st.validation, lambda_grid()))
    ladder = tuning.curve(m.curves, "item_user").withColumnRenamed("rmse", "rmse_ladder")
    return joint.withColumnRenamed("rmse", "rmse_joint").join(ladder, "lam", "left").select("lam", "rmse_joint", "rmse_ladder")


def similar_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each train item, the ``k`` items that the same users rated most alike, written as a table."""
    st = stages(spark, data_dir)
    return st.store.materialize(f"similar_items/{k}", lambda: similarity.similar_items(st.train, k))


def _latent_factors(spark: SparkSession, data_dir: str, lam: float, rank: int, reg: float) -> DataFrame:
    m = models(spark, data_dir)
    return m.st.store.materialize(f"latent_factors/{lam}-{rank}-{reg}", lambda: lf.fit_latent_factors(m.train_residuals(lam), rank, reg))


def _rmse_rows(scored: DataFrame, errors: dict[str, Column], lam: float) -> DataFrame:
    """model, lam, rmse, meets_target: one row per named error."""
    found = scored.agg(*[F.sqrt(F.avg(e * e)).alias(name) for name, e in errors.items()])
    rows = found.select(F.explode(F.array(*[F.struct(F.lit(name).alias("model"), F.col(name).alias("rmse")) for name in errors])).alias("row"))
    return rows.select("row.model", F.lit(float(lam)).alias("lam"), "row.rmse", (F.col("row.rmse") < F.lit(tuning.TARGET_RMSE)).alias("meets_target"))


def latent_factor_rmse(spark: SparkSession, data_dir: str, lam: float = DEFAULT_FULL_LAMBDA, rank: int = 10, reg: float = 10.0) -> DataFrame:
    """Validation RMSE of the full model with and without taste vectors: model, lam, rmse, meets_target."""
    m = models(spark, data_dir)

    def build() -> DataFrame:
        scored = lf.add_taste(m.scored(lam), _latent_factors(spark, data_dir, lam, rank, reg))
        full = F.col("rating") - F.col("prediction")
        return _rmse_rows(scored, {"full": full, "full_and_taste": full - F.col("taste")}, lam)

    return m.st.store.materialize(f"latent_factor_rmse/{lam}-{rank}-{reg}", build)


def core_ratings(spark: SparkSession, data_dir: str, min_user: int = 20, min_item: int = 20) -> DataFrame:
    """The clean ratings among users and items that all have enough ratings among each other, written as a table."""
    st = stages(spark, data_dir)
    return st.inputs.materialize(f"core_ratings/{min_user}-{min_item}", lambda: audience.core_ratings(st.clean_ratings, min_user, min_item))


def active_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month and genre, the ratings of the twelve months up to then and the different users who gave them."""
    st = stages(spark, data_dir)
    return audience.active_raters(st.clean_ratings, st.catalog)


def _item_curves(spark: SparkSession, data_dir: str, lam: float, smooth: float) -> DataFrame:
    m = models(spark, data_dir)
    return m.st.store.materialize(
        f"item_curves/{lam}-{smooth}", lambda: item_curves.fit_item_curves(m.train_residuals(DEFAULT_FULL_LAMBDA), lam, smooth)
    )


def item_effects_over_time(spark: SparkSession, data_dir: str, lam: float = 1.75, smooth: float = 100.0) -> DataFrame:
    """Each train item's appeal by month, as a smooth curve on top of the full model.

    Also writes what the curves are worth, see ``item_curve_rmse``.
    """
    item_curve_rmse(spark, data_dir, lam, smooth)
    return item_curves.curve_rows(_item_curves(spark, data_dir, lam, smooth))


def item_curve_rmse(spark: SparkSession, data_dir: str, lam: float = 1.75, smooth: float = 100.0) -> DataFrame:
    """Validation RMSE of the full model with and without the items' monthly curves: model, lam, rmse, meets_target."""
    m = models(spark, data_dir)

    def build() -> DataFrame:
        left = bm.full_residuals(m.st.validation, m.fit([DEFAULT_FULL_LAMBDA]), keep=["rated_at"])
        scored = item_curves.add_curve(left, _item_curves(spark, data_dir, lam, smooth))
        return _rmse_rows(scored, {"full": F.col("residual"), "full_and_curves": F.col("residual") - F.col("curve")}, DEFAULT_FULL_LAMBDA)

    return m.st.store.materialize(f"item_curve_rmse/{lam}-{smooth}", build)


# Whole runs ------------------------------------------------------------------------------


def descriptive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every descriptive statistic over train, each written as a table.

    Returns one row per written table: name, rows and path.
    """
    st = stages(spark, data_dir)
    jobs = {
        "table_shape": table_shape,
        "schema_report": schema_report,
        "null_audit": null_audit,
        "distinct_counts": distinct_counts,
        "column_ranges": column_ranges,
        "item_stats": item_stats,
        "user_stats": user_stats,
        "user_mean_summary": user_mean_summary,
        "popularity_correlation": popularity_correlation,
        "releases_per_year": releases_per_year,
        "mean_rating_by_release_year": mean_rating_by_release_year,
        "genre_vocabulary": genre_vocabulary,
        "untagged_items": untagged_items,
        "items_per_genre": items_per_genre,
        "ratings_per_genre": ratings_per_genre,
        "genre_rating_stats": genre_rating_stats,
        "items_per_genre_substring": items_per_genre_substring,
        "ratings_per_genre_substring": ratings_per_genre_substring,
        "genre_rating_stats_substring": genre_rating_stats_substring,
        "rating_frequencies": rating_frequencies,
        "whole_star_by_year": whole_star_by_year,
        "whole_star_share": whole_star_share,
        "top_n_with_ties": top_n_with_ties,
        "most_rated_items": most_rated_items,
        "best_items_by_mean": best_items_by_mean,
        "worst_items_by_mean": worst_items_by_mean,
        "best_items_by_median": best_items_by_median,
        "worst_items_by_median": worst_items_by_median,
        "most_divisive_items": most_divisive_items,
        "most_active_users": most_active_users,
        "busiest_release_years": busiest_release_years,
        "item_mean_histogram": item_mean_histogram,
        "item_median_histogram": item_median_histogram,
        "user_mean_histogram": user_mean_histogram,
        "popularity_boxplot": popularity_boxplot,
        "genre_error_bars": genre_error_bars,
        "popularity_trend": popularity_trend,
    }
    rows = []
    for name, job in jobs.items():
        table = st.store.materialize(f"report/{name}", lambda job=job: job(spark, data_dir))
        rows.append((name, table.count(), st.store.finished_path(f"report/{name}")))
    return spark.createDataFrame(rows, "name STRING, rows BIGINT, path STRING")


def analysis_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, split, write the tables, tune the models and return the leaderboard.

    Every step writes a finished-once table, so a rerun after a stop resumes
    from the last finished table and returns the same leaderboard.
    """
    st = stages(spark, data_dir)
    st.clean_ratings
    st.catalog
    st.split
    return models(spark, data_dir).leaderboard



# Streams ---------------------------------------------------------------------------------


def _stream_root(spark: SparkSession, data_dir: str, name: str) -> str:
    source = hashlib.sha1(table_path(data_dir, RATINGS).encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/ratewise/streams/{source}/{name}"


def _rating_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.rating_stream(spark, ingest.as_glob(table_path(data_dir, RATINGS)))


def rating_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating log ingested as a stream into the clean ratings table.

    The stream's checkpoint and change tables are kept by the log's path, so a
    rerun resumes from the last committed micro-batch, also after the log has grown.
    """
    known = stages(spark, data_dir).catalog.select("item_id")
    root = _stream_root(spark, data_dir, "ingest")
    ingest.ingest_ratings(spark, _rating_stream(spark, data_dir), known, root)
    return ingest.read_ingested(spark, root, known)


def stream_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-item count and mean rating, kept from the rating stream."""
    known = stages(spark, data_dir).catalog.select("item_id")
    root = _stream_root(spark, data_dir, "item_stats")
    ingest.stream_totals(spark, _rating_stream(spark, data_dir), known, root)
    return ingest.read_item_stats(spark, root, known)


def trending_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each month, the ``k`` items whose number of ratings rose most over the month before.

    Kept from the rating stream: the lists are written anew after every batch, late and
    changed ratings included. The result also follows a changed catalogue.
    """
    catalog = stages(spark, data_dir).catalog
    root = _stream_root(spark, data_dir, f"trending-{k}")

    def follow(totals: DataFrame) -> DataFrame:
        return ranking.trending_items(totals, catalog, k)

    ingest.stream_totals(spark, _rating_stream(spark, data_dir), catalog, root, by_month=True, follow=follow)
    return follow(ingest.read_totals(spark, root, by_month=True))
