"""Air-quality categories and the risk score."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Labels of the provider's air-quality index.
AQI_CATEGORIES = {1: "Good", 2: "Fair", 3: "Moderate", 4: "Poor", 5: "Very Poor"}
UNKNOWN_CATEGORY = "Unknown"

# Risk points per unit of each measure, in summation order.
RISK_WEIGHTS = {"aqi": 10.0, "pm2_5": 0.8, "pm10": 0.3, "o3": 0.05, "no2": 0.05}


def aqi_category() -> Column:
    """Map ``aqi`` to its category label. Null and out-of-range values map to Unknown."""
    when_clauses = " ".join(
        f"WHEN {level} THEN '{label}'" for level, label in AQI_CATEGORIES.items()
    )
    return expr(f"CASE aqi {when_clauses} ELSE '{UNKNOWN_CATEGORY}' END")


def is_valid_aqi() -> Column:
    """Return whether ``aqi`` is within the provider's range of 1 to 5."""
    return expr("aqi BETWEEN 1 AND 5")


def is_poor() -> Column:
    """Return whether ``aqi`` is in the Poor or Very Poor category."""
    return expr("aqi IN (4, 5)")


def risk_score(weights: Mapping[str, float] = RISK_WEIGHTS) -> Column:
    """Compute the weighted sum of the measures with nulls as 0, rounded half to even in units of thousandths."""
    weighted_sum = " + ".join(
        f"coalesce(double({name}), 0D) * {weight}D" for name, weight in weights.items()
    )
    return expr(f"rint(({weighted_sum}) * 1000D) / 1000D")
