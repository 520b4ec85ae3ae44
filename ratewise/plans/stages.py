"""The staged ingest of the analysis: clean ratings, catalogue, train and validation.

Every stage is written once as a table under the session's checkpoint folder,
keyed by a fingerprint of the input files, and read back by later stages and by
every statistic and model. Writing the stages cuts the lineage (an executor
lost later recomputes from the written table, not from the raw log) and lets a
rerun after a stop resume from the last finished stage.
"""

from __future__ import annotations

import json
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.columns import epoch_to_utc
from ratewise.operators import stats
from ratewise.operators.cleaning import clean_ratings, cleaning_counts
from ratewise.operators.joins import attach_items
from ratewise.operators.split import apply_holdout, flag_validation, holdout_cutoffs
from ratewise.plans.store import TableStore, path_exists, stored_bytes
from ratewise.session import prepare, spread_shuffles
from ratewise.sources import catalog_lines as cat
from ratewise.sources.tables import (
    FILM_LINES,
    RATINGS,
    input_paths,
    read_film_lines,
    read_ratings,
)

SPLIT_COLUMNS = ["user_id", "item_id", "rating", "title", "release_year", "genres", "rated_at"]
SPLIT_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, title STRING, release_year INT, genres STRING, rated_at TIMESTAMP"
CATALOG_COLUMNS = ["item_id", "title", "release_year", "genres", "snapshot"]


class Stages:
    """Lazily built, written-once stage tables for one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str, p: float = 0.1, seed: int = 1, store: TableStore | None = None):
        self.spark = prepare(spark)
        self.data_dir = data_dir
        self.p = p
        self.seed = seed
        # Ingested tables depend on the inputs; everything from the split on also on p and seed.
        paths = input_paths(data_dir, [RATINGS, FILM_LINES])
        self.inputs = store or TableStore.for_inputs(spark, paths)
        spread_shuffles(spark, stored_bytes(spark, paths))
        self.store = TableStore(spark, f"{self.inputs.root}/p={p},seed={seed}")

    # Catalogue ---------------------------------------------------------------------

    @cached_property
    def catalog_versions(self) -> DataFrame:
        return self.inputs.materialize(
            "catalog_versions",
            lambda: cat.catalog_versions(cat.parse_catalog_lines(read_film_lines(self.spark, self.data_dir))),
        )

    @cached_property
    def catalog_rejects(self) -> DataFrame:
        return self.inputs.materialize(
            "catalog_rejects", lambda: cat.catalog_line_rejects(read_film_lines(self.spark, self.data_dir))
        )

    @cached_property
    def catalog(self) -> DataFrame:
        """Current catalogue: item_id, title, release_year, genres (array), snapshot."""
        versions = self.catalog_versions
        self.inputs.materialize("catalog_history", lambda: cat.replaced_versions(versions))
        return self.inputs.materialize("catalog", lambda: cat.current_catalog(versions).select(*CATALOG_COLUMNS))

    # Ratings -----------------------------------------------------------------------

    @cached_property
    def clean_ratings(self) -> DataFrame:
        """One current valid rating per (user_id, item_id)."""
        # The outputs are scans of the Parquet log rather than one cached scan: caching would
        # hold the whole log in executor memory and local disk, and a lost executor would lose
        # its blocks. Each is written on its own, so a stop between them loses none.
        ratings = read_ratings(self.spark, self.data_dir)
        clean, quarantine = clean_ratings(ratings, self.catalog)
        rejected = self.inputs.materialize("rating_quarantine", lambda: quarantine)
        kept = self.inputs.materialize("clean_ratings", lambda: clean)
        if not self.inputs.exists("cleaning_counts"):
            # Row counts of Parquet tables come from their footers.
            counts = cleaning_counts(ratings.count(), rejected.count(), kept.count())
            self.inputs.materialize("cleaning_counts", lambda: self.spark.createDataFrame([counts]))
        return kept

    @cached_property
    def quarantine(self) -> DataFrame:
        self.clean_ratings
        return self.inputs.read("rating_quarantine")

    @cached_property
    def counts(self) -> DataFrame:
        self.clean_ratings
        return self.inputs.read("cleaning_counts")

    # Split -------------------------------------------------------------------------

    @cached_property
    def holdout_cutoffs(self) -> dict:
        """The rating cuts and per-stratum cut-off rows of the holdout, kept as a one-row table."""
        if not self.store.exists("holdout_cutoffs"):
            found = holdout_cutoffs(self.clean_ratings, p=self.p, seed=self.seed)
            self.store.materialize(
                "holdout_cutoffs", lambda: self.spark.createDataFrame([(json.dumps(found),)], "cutoffs STRING")
            )
        found = json.loads(self.store.read("holdout_cutoffs").first().cutoffs)
        found["cutoff"] = {int(s): v for s, v in found["cutoff"].items()}
        return found

    @cached_property
    def holdout(self) -> DataFrame:
        """Clean ratings with rated_at, stratum, draw and held (before unseen keys return): a projection."""
        rated = self.clean_ratings.select("user_id", "item_id", "rating", epoch_to_utc("epoch_s").alias("rated_at"))
        return apply_holdout(rated, self.holdout_cutoffs, seed=self.seed)

    @cached_property
    def _split_path(self) -> str:
        """The split written once, partitioned by is_validation; train and validation are its partitions."""

        def build() -> DataFrame:
            # Held rows meet the kept keys without their items' texts, which would make up most of the shuffle.
            flagged = flag_validation(self.holdout, ["user_id", "item_id", "rating", "rated_at"])
            return attach_items(flagged, self.catalog).select(*SPLIT_COLUMNS, "is_validation")

        self.store.materialize("split", build, partition_by=["is_validation"])
        return self.store.finished_path("split")

    def _part(self, flag: bool) -> DataFrame:
        part = f"{self._split_path}/is_validation={'true' if flag else 'false'}"
        if not path_exists(self.spark, part):
            # A split with no rows on this side writes no partition folder.
            return self.spark.createDataFrame([], SPLIT_SCHEMA)
        return self.spark.read.parquet(part).select(*SPLIT_COLUMNS)

    @cached_property
    def split(self) -> DataFrame:
        """All rows with is_validation."""
        return self.train.withColumn("is_validation", F.lit(False)).unionByName(
            self.validation.withColumn("is_validation", F.lit(True))
        )

    @cached_property
    def train(self) -> DataFrame:
        return self._part(False)

    @cached_property
    def validation(self) -> DataFrame:
        return self._part(True)

    # Statistics that many tables and charts start from ---------------------------------

    @cached_property
    def item_stats(self) -> DataFrame:
        return self.store.materialize("item_stats", lambda: stats.item_stats(self.train))

    @cached_property
    def user_stats(self) -> DataFrame:
        return self.store.materialize("user_stats", lambda: stats.user_stats(self.train))
