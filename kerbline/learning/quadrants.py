"""Quadrant classification from coordinates, to impute missing or unknown quadrants."""

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import QUADRANTS, has_position, known_quadrant


def predict_quadrants(current: DataFrame, hold_out_from: datetime) -> DataFrame:
    """Return the reported and predicted quadrant for each incident with coordinates.

    Incidents that start at or after `hold_out_from` are held out of training for evaluation.
    A shallow decision tree learns the quadrant boundaries and is robust to label noise.
    """
    quadrant_names = F.lit(list(QUADRANTS))
    incidents = current.where(has_position()).select(
        "incident_id",
        known_quadrant().alias("known_quadrant"),
        F.coalesce(F.col("start_ts") >= hold_out_from, F.lit(False)).alias("held_out"),
        array_to_vector(F.array("latitude", "longitude")).alias("features"),
    )
    # Declaring the number of classes avoids an extra pass over the data to count them.
    label = (F.array_position(quadrant_names, F.col("known_quadrant")) - 1).alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": len(QUADRANTS)}}
    )
    training = incidents.where(F.isnotnull("known_quadrant") & ~F.col("held_out"))
    if training.isEmpty():
        predictions = incidents.withColumn("prediction", F.lit(0))
    else:
        tree = DecisionTreeClassifier(
            maxDepth=5, maxBins=256, minInfoGain=0.002, seed=0
        )
        predictions = tree.fit(training.select("features", label)).transform(incidents)
    quadrant = F.get(quadrant_names, F.col("prediction").cast("int")).alias(
        "predicted_quadrant"
    )
    return predictions.select("incident_id", "known_quadrant", "held_out", quadrant)
