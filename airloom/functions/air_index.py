"""Health scales: the ozone air quality index (AQI) and the daily risk band."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, rint, when

OZONE = "o3"
MASS_UNIT = "µg/m³"


class IndexBand(NamedTuple):
    """A concentration range (`low`, `high`] over which the AQI increases linearly."""

    low: int
    high: int
    index_low: int
    index_high: int
    category: str


# Ozone breakpoints in µg/m³, with their AQI ranges, categories and health advice.
INDEX_BANDS = (
    IndexBand(0, 108, 0, 50, "Good"),
    IndexBand(108, 140, 51, 100, "Moderate"),
    IndexBand(140, 170, 101, 150, "Unhealthy for Sensitive Groups"),
    IndexBand(170, 210, 151, 200, "Unhealthy"),
    IndexBand(210, 400, 201, 300, "Very Unhealthy"),
)
ABOVE_INDEX_CATEGORY = "Hazardous"
HEALTH_ADVICE = {
    "Good": "Air quality is satisfactory. No health concerns.",
    "Moderate": (
        "Acceptable for most. "
        "Unusually sensitive people should consider limiting prolonged outdoor exertion."
    ),
    "Unhealthy for Sensitive Groups": "Sensitive groups may experience health effects.",
    "Unhealthy": "Everyone may begin to experience health effects.",
    "Very Unhealthy": "Health alert: everyone may experience serious health effects.",
    "Hazardous": "Health alert: everyone may experience serious health effects.",
}
GOOD_UPPER_BOUND = INDEX_BANDS[0].high
ALERT_THRESHOLD = INDEX_BANDS[1].high

# Inclusive lower bound of each risk band, applied to the daily maximum.
MODERATE_RISK_THRESHOLD = 60
HIGH_RISK_THRESHOLD = 100
HAZARDOUS_RISK_THRESHOLD = 180


def matches_pollutant(parameter: str, unit: str) -> Column:
    """Check whether a reading has exactly this parameter and unit."""
    return (col("parameter") == parameter) & (col("unit") == unit)


def is_ozone() -> Column:
    """Check whether a reading is an ozone mass concentration, as the AQI and forecast require."""
    return matches_pollutant(OZONE, MASS_UNIT)


def index_value(concentration: Column) -> Column:
    """Compute the unrounded AQI, capped at the maximum of the highest band."""

    def interpolate(band: IndexBand) -> Column:
        slope = (band.index_high - band.index_low) / (band.high - band.low)
        return band.index_low + slope * (concentration - band.low)

    return _map_by_band(concentration, interpolate, float(INDEX_BANDS[-1].index_high))


def index_category(concentration: Column) -> Column:
    """Return the health category of a concentration."""
    return _map_by_band(concentration, lambda band: band.category, ABOVE_INDEX_CATEGORY)


def index_columns(concentration: Column) -> list[Column]:
    """Return columns for the raw AQI, the AQI rounded for display, category and health advice."""
    aqi = index_value(concentration)
    advice = _map_by_band(
        concentration,
        lambda band: HEALTH_ADVICE[band.category],
        HEALTH_ADVICE[ABOVE_INDEX_CATEGORY],
    )
    return [
        aqi.alias("aqi_raw"),
        (rint(aqi * 10) / 10).alias("aqi"),
        index_category(concentration).alias("category"),
        advice.alias("health_implications"),
    ]


def health_risk(
    daily_maximum: Column, unknown_label: str | None = "Hazardous"
) -> Column:
    """Return the risk band of a daily maximum. By default, null is treated as the worst case."""
    return (
        when(daily_maximum.isNull(), lit(unknown_label))
        .when(daily_maximum < MODERATE_RISK_THRESHOLD, "Low (Good)")
        .when(daily_maximum < HIGH_RISK_THRESHOLD, "Moderate")
        .when(daily_maximum < HAZARDOUS_RISK_THRESHOLD, "High (Unhealthy)")
        .otherwise("Hazardous")
    )


def _map_by_band(
    concentration: Column,
    get_band_value: Callable[[IndexBand], Column | str],
    above_range_value: float | str,
) -> Column:
    case_expr = when(concentration > INDEX_BANDS[-1].high, above_range_value)
    for band in INDEX_BANDS:
        case_expr = case_expr.when(concentration <= band.high, get_band_value(band))
    return case_expr
