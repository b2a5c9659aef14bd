"""Forecast daily transfer counts per destination chain.

Most chains have too few transfers to fit individually, but all follow overall traffic. The forecast is therefore
top-down: trend and weekly seasonality are fitted to daily totals, which are allocated by each chain's recent share.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.time import utc_date
from spanledger.sources.catalog import Sources
from spanledger.sources.workspace import checkpoint

# Half-life of the exponential decay used to weight historical observations.
HALF_LIFE_DAYS = 28

# Ridge penalty on the trend and weekday coefficients, comparable to this many days of observing no effect.
_SHRINKAGE = 0.5

# Days with an absolute log-scale residual above this are downweighted as outliers (outages or spikes).
_TYPICAL_DEVIATION = 0.25


def forecast_totals(totals: dict[int, int], horizon: int) -> list[float]:
    """Forecast total transfers for days 0 to ``horizon`` - 1 from ``totals``, keyed by negative day offset.

    Fits a linear trend and weekday effects to the log totals using robust least squares.
    The trend is damped over the horizon.
    """

    def build_design_matrix(days: np.ndarray, elapsed: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(days)), elapsed / 7, np.eye(7)[days % 7]])

    days = np.arange(min(totals), max(totals) + 1)
    features = build_design_matrix(days, days - days[-1])
    log_totals = np.log1p([totals.get(day, 0) for day in days])
    recency_weights = 0.5 ** ((days[-1] - days) / HALF_LIFE_DAYS)
    penalty = np.diag([0.0] + [_SHRINKAGE] * 8)
    weights = recency_weights
    for _ in range(10):
        coefficients = np.linalg.solve(
            features.T * weights @ features + penalty, features.T * weights @ log_totals
        )
        weights = recency_weights / np.maximum(
            1, np.abs(log_totals - features @ coefficients) / _TYPICAL_DEVIATION
        )
    forecast_days = np.arange(horizon)
    damped_elapsed = HALF_LIFE_DAYS * -np.expm1(
        (days[-1] - forecast_days) / HALF_LIFE_DAYS
    )
    return np.maximum(
        np.expm1(build_design_matrix(forecast_days, damped_elapsed) @ coefficients), 0
    ).tolist()


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median, which has a lower expected absolute error than the mean."""
    return F.greatest(
        F.floor(mean + 1 / 3 - 0.02 / F.greatest(mean, F.lit(0.02))), F.lit(0)
    ).cast("double")


def forecast_transfers(
    bridge_activity: DataFrame, first_day: date, horizon: int
) -> DataFrame:
    """Return a daily ``forecast`` per chain starting at ``first_day``, fitted only on earlier rows.

    The result also includes the ``actual`` count and the chain's unweighted daily average as a ``baseline``.
    """
    offset = F.col("offset")
    transfers = F.col("transfers")
    day_offset = F.datediff(utc_date("block_timestamp"), F.lit(first_day))
    events = bridge_activity.select("destination_chain", day_offset.alias("offset"))
    daily = checkpoint(
        events.filter(offset < horizon)
        .groupBy(*events.columns)
        .agg(F.count("*").alias("transfers"))
    )
    # Collects at most one row per calendar day of history to the driver.
    totals = dict(
        daily.filter(offset < 0).groupBy("offset").agg(F.sum(transfers)).collect()
    ) or {-1: 1}

    last_offset = max(totals)
    weighted_total = sum(
        count * 0.5 ** ((last_offset - day) / HALF_LIFE_DAYS)
        for day, count in totals.items()
    )
    weighted_count = transfers * F.pow(0.5, (last_offset - offset) / HALF_LIFE_DAYS)
    chains = (
        daily.filter(offset < 0)
        .groupBy("destination_chain")
        .agg(
            (F.sum(transfers) / -min(totals)).alias("baseline"),
            (F.sum(weighted_count) / weighted_total).alias("share"),
        )
    )
    forecasts = chains.select(
        "*",
        F.posexplode(F.lit(forecast_totals(totals, horizon))).alias(
            "offset", "expected"
        ),
    )
    return forecasts.join(daily, ["destination_chain", "offset"], "left").select(
        "destination_chain",
        F.date_add(F.lit(first_day), offset).alias("day"),
        F.zeroifnull(transfers).alias("actual"),
        "baseline",
        _poisson_median(F.col("share") * F.col("expected")).alias("forecast"),
    )


def chain_transfer_forecast(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date = date(2024, 1, 8),
    horizon: int = 7
) -> DataFrame:
    """Forecast daily transfer counts per destination chain and return them with the actual counts."""
    return forecast_transfers(
        Sources(spark, source_dir).read("bridge_activity"), first_day, horizon
    )
