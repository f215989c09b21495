"""Forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, try_divide, var_pop, when


def error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return aggregate expressions for `mae`, `rmse`, `r2` and `mape`.

    R² is null when the actual values are all equal. MAPE is a percentage and excludes rows
    whose actual value is zero.
    """
    error = actual - predicted
    mse = avg(error * error)
    r_squared = 1 - try_divide(mse, var_pop(actual))
    return [
        avg(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
        when(F.min(actual) < F.max(actual), r_squared).alias("r2"),
        (100 * avg(F.abs(try_divide(error, actual)))).alias("mape"),
    ]
