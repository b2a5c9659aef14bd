"""Fill date gaps in sparse time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanledger.operators.bounds import get_column_max
from spanledger.sources.workspace import checkpoint


def fill_dates(
    df: DataFrame, keys: Sequence[str], date_column: str, step_days: int = 1
) -> DataFrame:
    """Fill in missing dates at ``step_days`` intervals, from each key's first date to the last date of any key.

    ``df`` must have one row per key and date, and its other columns must be numeric. Added rows are zero-filled.
    """
    observed = checkpoint(df)
    dates = F.sequence(
        F.min(date_column),
        get_column_max(observed, date_column),
        F.make_dt_interval(F.lit(step_days)),
    )
    date_spine = (
        observed.groupBy(*keys)
        .agg(dates.alias(date_column))
        .withColumn(date_column, F.explode(date_column))
    )
    return date_spine.join(observed, [*keys, date_column], "left").fillna(0)
