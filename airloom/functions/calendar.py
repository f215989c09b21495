"""Calendar features derived from a station's local time."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    dayofmonth,
    dayofweek,
    hour,
    month,
    sin,
    weekofyear,
    year,
)

# The `dayofweek` values for Sunday and Saturday, and the peak commuting hours.
WEEKEND_DAYS = (1, 7)
RUSH_HOURS = (7, 8, 9, 17, 18, 19)

CYCLE_LENGTHS = {"hour": 24, "month": 12, "day_of_week": 7}


def calendar_fields(local_time: Column) -> dict[str, Column]:
    """Return date parts, weekend and rush-hour flags, and the season (1-4, where 1 is Dec-Feb)."""
    return {
        "year": year(local_time),
        "month": month(local_time),
        "day": dayofmonth(local_time),
        "hour": hour(local_time),
        "day_of_week": dayofweek(local_time),
        "week_of_year": weekofyear(local_time),
        "is_weekend": dayofweek(local_time).isin(*WEEKEND_DAYS).cast("int"),
        "is_rush_hour": hour(local_time).isin(*RUSH_HOURS).cast("int"),
        "season": (month(local_time) % 12 / 3).cast("int") + 1,
    }


def cyclic_encodings(local_time: Column) -> dict[str, Column]:
    """Encode hour, month and weekday as sine/cosine pairs, so that each cycle wraps around."""
    fields = calendar_fields(local_time)
    return {
        f"{name}_{suffix}": trig_fn(math.tau * fields[name] / period)
        for name, period in CYCLE_LENGTHS.items()
        for suffix, trig_fn in (("sin", sin), ("cos", cos))
    }
