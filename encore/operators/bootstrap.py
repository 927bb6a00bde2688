"""How sure is a mean? The spread of means over samples drawn with replacement, in one pass over the rows.

In a sample of n rows drawn with replacement each row occurs about Poisson(1) times. So every row draws its
weight for each of the samples by itself, from a generator seeded by its key, and only the weighted sums of the
samples are added up. The weights do not depend on how rows are partitioned.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DRAWS = 2000


def _weighted_sums(columns: list[str], draws: int):
    def run(batches):
        for pdf in batches:
            if not len(pdf):
                continue
            values = np.column_stack([np.ones(len(pdf)), pdf[columns].to_numpy(np.float64)])
            total = np.zeros((draws, values.shape[1]))
            for a in range(0, len(pdf), 1024):
                seeds = pdf["_seed"].to_numpy()[a : a + 1024].view(np.uint64)
                weights = np.stack([np.random.default_rng(int(s)).poisson(1.0, draws) for s in seeds])
                total += weights.T.astype(np.float64) @ values[a : a + 1024]
            yield pd.DataFrame(total, columns=["_weight", *columns]).assign(draw=np.arange(draws))

    return run


def resampled_means(rows: DataFrame, key: str, columns: list[str], draws: int = DRAWS, seed: int = 42) -> DataFrame:
    """(draw, *columns): the means of ``columns`` over each of ``draws`` samples of ``rows`` with replacement.

    A row's columns are always drawn together, so differences between them can be judged too.
    """
    given = rows.select(F.xxhash64(F.lit(seed), key).alias("_seed"), *[F.col(c).cast("double").alias(c) for c in columns])
    schema = f"_weight double, {', '.join(f'{c} double' for c in columns)}, draw int"
    sums = given.mapInPandas(_weighted_sums(columns, draws), schema).groupBy("draw").agg(*[F.sum(c).alias(c) for c in ("_weight", *columns)])
    return sums.where(F.col("_weight") > 0).select("draw", *[(F.col(c) / F.col("_weight")).alias(c) for c in columns])
