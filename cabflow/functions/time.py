"""Time parsing helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def with_timestamps(df: DataFrame, cols: list[str], fmt: str = TRIP_TIME_FORMAT) -> DataFrame:
    """Parse text columns in ``fmt`` into timestamps; text that does not match becomes NULL."""
    return df.withColumns({c: F.try_to_timestamp(F.col(c), F.lit(fmt)) for c in cols})
