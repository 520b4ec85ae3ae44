"""Ranges of a key with about equal weight, found from a weighted sample of keys."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

#: Expected sampled keys for each range.
SAMPLED_KEYS = 32


def draw_splitters(rows: DataFrame, ranges: int, seed: int = 7) -> np.ndarray:
    """Upper ends of all but the last of ``ranges`` ranges of ``key``.

    ``rows`` has ``key`` (long) and ``size``. A key is drawn with a chance in proportion
    to its row's size, so quantiles of the sample split the size evenly. The draw hangs on
    the key, not on a random state, and is the same when a task is repeated.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    chance = F.col("size") * F.lit(ranges * SAMPLED_KEYS / max(total, 1))
    draw = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    keys = np.sort([r.key for r in rows.where(draw < chance).select("key").collect()])  # SAMPLED_KEYS a range or so
    if not len(keys):
        return np.zeros(0, np.int64)
    return np.unique(keys[np.arange(1, ranges) * len(keys) // ranges]).astype(np.int64)


def range_of(key: Column, splitters: np.ndarray) -> Column:
    """Number of the range that holds a key; keys equal to an upper end belong to it."""

    @F.pandas_udf(IntegerType())
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="left").astype(np.int32))

    return find(key)
