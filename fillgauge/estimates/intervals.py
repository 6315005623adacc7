"""Bootstrap confidence intervals whose cost does not grow with the number of resamples times trades.

Drawing n trades with replacement decides how many come from each bin of a fine histogram, and those
counts follow a multinomial law. So the cluster builds one histogram per venue in a single pass, and the
resamples are drawn from it. The sum of the draws within one narrow bin is taken to be normal.
"""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, floor, var_pop

from fillgauge.plans.scoring import clip_scores

_BINS_PER_UNIT = 128


def bootstrap_venue_intervals(
    trades: DataFrame,
    confidence: float = 0.95,
    resamples: int = 4000,
    min_trades: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Each venue's mean clipped slippage with a percentile interval. The same seed gives the same interval."""
    tails = [(1 - confidence) / 2, (1 + confidence) / 2]

    def resample(histogram: pd.DataFrame) -> pd.DataFrame:
        venue = histogram["venue"].iat[0]
        bins = histogram.sort_values("bin")
        counts, means, variances = (
            bins[name].to_numpy() for name in ("trades", "mean", "variance")
        )
        size = counts.sum()
        random = np.random.default_rng([seed, zlib.crc32(venue.encode())])
        draws = random.multinomial(size, counts / size, resamples)
        totals = draws @ means + np.sqrt(draws @ variances) * random.standard_normal(
            resamples
        )
        return pd.DataFrame(
            [(venue, size, counts @ means / size, *np.quantile(totals / size, tails))]
        )

    histograms = (
        clip_scores(trades)
        .groupBy("venue", floor(col("slippage") * _BINS_PER_UNIT).alias("bin"))
        .agg(
            count("*").alias("trades"),
            avg("slippage").alias("mean"),
            var_pop("slippage").alias("variance"),
        )
    )
    schema = "venue string, num_scored bigint, mean_slippage double, ci_low double, ci_high double"
    return (
        histograms.groupBy("venue")
        .applyInPandas(resample, schema)
        .filter(col("num_scored") >= min_trades)
    )
