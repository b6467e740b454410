"""Day-ahead PM2.5 forecasting with one linear model for all locations, fitted on recent log levels."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, try_divide

from airlens.functions.numbers import MEASURE_LIMIT
from airlens.functions.times import subtract_hours
from airlens.models.splits import with_age
from airlens.operators.series import total_between, with_lagged_running_totals
from airlens.session import checkpoint

HORIZON_HOURS = 24
# Each feature is the mean log level over a window of this many hours, ending a day before the forecast hour.
# The longest window smooths out weather effects and approximates the location's long-term mean.
FEATURE_HOURS = {"last_hour": 1, "last_3_hours": 3, "last_day": 24, "last_4_weeks": 672}
# Regularises towards the persistence forecast (same as yesterday), with roughly the weight of one training sample.
_RIDGE = 1.0


@dataclass(frozen=True)
class ForecastModel:
    """Linear model of ``ln(1 + PM2.5)`` on the features from :func:`build_forecast_features`."""

    intercept: float
    weights: dict[str, float]

    def prediction(self) -> Column:
        log_level = " + ".join(
            [
                f"{self.intercept}D",
                *(f"{weight}D * {name}" for name, weight in self.weights.items()),
            ]
        )
        return expr(f"least(greatest(expm1({log_level}), 0D), {MEASURE_LIMIT}D)")


def build_forecast_features(gold: DataFrame) -> DataFrame:
    """Build features for each reading (``actual``) that has a reading exactly one day earlier (``baseline``)."""
    readings = gold.filter("pm2_5 >= 0").selectExpr(
        "geo_id", "ts", "double(pm2_5) AS actual", "log1p(pm2_5) AS level"
    )
    measures = {"levels": col("level"), "readings": lit(1)}
    start_lags = {name: HORIZON_HOURS + hours for name, hours in FEATURE_HOURS.items()}
    features = {
        name: try_divide(
            *(total_between(measure, start_lag, HORIZON_HOURS) for measure in measures)
        )
        for name, start_lag in start_lags.items()
    }
    running_totals = with_lagged_running_totals(
        readings, ["geo_id"], measures, [HORIZON_HOURS, *start_lags.values()]
    )
    forecast_ts = subtract_hours("ts", -HORIZON_HOURS).alias("ts")
    baselines = readings.select("geo_id", forecast_ts, col("actual").alias("baseline"))
    return (
        running_totals.withColumns(features)
        .drop("totals")
        .join(baselines, ["geo_id", "ts"])
    )


def fit(samples: DataFrame) -> ForecastModel | None:
    """Fit a log-scale ridge regression, which targets the median and is robust to spikes. Return None for empty input."""
    terms = ["1D", *FEATURE_HOURS, "level"]
    sums = samples.selectExpr(
        *[f"sum({row} * {column})" for row in terms[:-1] for column in terms]
    ).first()
    if sums[0] is None:
        return None
    products = np.array(sums).reshape(-1, len(terms))
    prior = np.array([term == "last_hour" for term in terms[:-1]])
    coefficients = np.linalg.solve(
        products[:, :-1] + _RIDGE * np.eye(len(products)),
        products[:, -1] + _RIDGE * prior,
    )
    # Round off floating-point noise that depends on the order in which task results were summed.
    intercept, *weights = coefficients.round(6).tolist()
    return ForecastModel(intercept, dict(zip(FEATURE_HOURS, weights)))


def backtest(gold: DataFrame, test_hours: int = 48) -> DataFrame:
    """Forecast the last ``test_hours``, leaving a one-day gap after the training data to prevent leakage."""
    samples = checkpoint(with_age(build_forecast_features(gold), gold))
    model = fit(samples.filter(f"age_hours >= {test_hours + HORIZON_HOURS}"))
    predicted = model.prediction() if model else col("baseline")
    held_out = samples.filter(f"age_hours < {test_hours}")
    return held_out.select(
        "geo_id", "ts", "actual", "baseline", predicted.alias("predicted")
    )
