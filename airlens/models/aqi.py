"""Impute missing or invalid provider AQI values from pollutant concentrations."""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from airlens.functions.scoring import AQI_CATEGORIES, is_valid_aqi
from airlens.functions.times import DEFAULT_HISTORY_HOURS
from airlens.models.splits import with_age
from airlens.operators.conform import nullify_failed_readings
from airlens.schemas import GOLD_KEY, POLLUTANTS
from airlens.session import checkpoint, get_shuffle_partitions

# Lower than any valid concentration, so the tree can split missing values into their own branch.
_MISSING_SENTINEL = -1.0
_AQI_MIDPOINT = sorted(AQI_CATEGORIES)[len(AQI_CATEGORIES) // 2]


def _with_features(df: DataFrame) -> DataFrame:
    assembler = VectorAssembler(inputCols=list(POLLUTANTS), outputCol="features")
    return assembler.transform(df.fillna(_MISSING_SENTINEL, list(POLLUTANTS)))


def fit(labelled: DataFrame) -> DecisionTreeClassificationModel | None:
    """Fit a decision tree, since AQI is the worst of several concentration bands. Return None for empty input."""
    # Candidate splits are sampled per partition, so fix the partitioning and sort order for a deterministic tree.
    num_partitions = get_shuffle_partitions(labelled.sparkSession)
    repartitioned = labelled.repartition(
        num_partitions, *GOLD_KEY
    ).sortWithinPartitions(*GOLD_KEY)
    training = checkpoint(repartitioned.select("aqi", *POLLUTANTS))
    if training.isEmpty():
        return None
    tree = DecisionTreeClassifier(
        labelCol="aqi", maxDepth=9, maxBins=128, minInstancesPerNode=10, seed=1
    )
    return (
        tree.setRawPredictionCol("").setProbabilityCol("").fit(_with_features(training))
    )


def impute(gold: DataFrame, test_hours: int = DEFAULT_HISTORY_HOURS) -> DataFrame:
    """Predict AQI for unlabelled rows (the ``impute`` split) and held-out labelled rows (the ``test`` split)."""
    readings = nullify_failed_readings(gold.select(*GOLD_KEY, "aqi", *POLLUTANTS))
    valid_readings = readings.dropna("all", subset=list(POLLUTANTS))
    samples = with_age(valid_readings, gold).withColumn(
        "aqi", when(is_valid_aqi(), col("aqi"))
    )
    model = fit(samples.filter(f"aqi IS NOT NULL AND age_hours >= {test_hours}"))
    to_predict = _with_features(
        samples.filter(f"aqi IS NULL OR age_hours < {test_hours}")
    )
    predictions = (
        model.transform(to_predict)
        if model
        else to_predict.withColumn("prediction", lit(_AQI_MIDPOINT))
    )
    return predictions.selectExpr(
        *GOLD_KEY,
        "if(aqi IS NULL, 'impute', 'test') AS split",
        "aqi AS actual_aqi",
        "int(prediction) AS predicted_aqi",
    )
