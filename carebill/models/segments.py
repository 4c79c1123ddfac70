"""Patient segmentation by completed visits, cancellations and total billed amount."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from carebill.reports.patients import patient_activity
from carebill.runtime import materialize
from carebill.tables import Tables

FEATURE_COLUMNS = ("completed_count", "cancelled_count", "billed_total")

# Grid cell width in standard deviations. Patients in one cell are fitted as one weighted point.
GRID_STEP = 0.02


def segment_patients(db: Tables, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each patient's three features and a k-means ``segment``, numbered by ascending visits.

    Features are log-transformed and standardized. On that scale a fine grid has few occupied
    cells regardless of the number of patients, so k-means iterates over the cells. Patient rows
    are only read to populate the grid and to be assigned to the nearest centroid.
    """
    activity = materialize(patient_activity(db))
    features = _standardize_log_features(activity)
    if not features:
        return activity.withColumn("segment", lit(0))

    model = _fit_kmeans(activity, features, num_segments, seed)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = model.transform(
        activity.withColumn("features", array_to_vector(array(*features)))
    )
    return predictions.select(
        *activity.columns, segment_ids[col("prediction")].alias("segment")
    )


def _standardize_log_features(activity: DataFrame) -> list[Column]:
    """Return the z-score of each log-transformed feature, skipping constant features."""
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in FEATURE_COLUMNS
    ]
    stats = (struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_features)
    return [
        (x - mean) / stddev
        for x, (mean, stddev, has_variance) in zip(
            log_features, activity.agg(*stats).first(), strict=True
        )
        if has_variance
    ]


def _fit_kmeans(
    activity: DataFrame, features: list[Column], num_segments: int, seed: int
) -> KMeansModel:
    cell_centre = array(
        *((floor(feature / GRID_STEP) + 0.5) * GRID_STEP for feature in features)
    )
    cells = activity.groupBy(cell_centre.alias("cell")).count()
    # Initial centroids are sampled by row position, so sort the cells for reproducibility.
    points = materialize(cells.sortWithinPartitions("cell"))
    kmeans = KMeans(
        k=num_segments, seed=seed, weightCol="count", maxIter=50, tol=GRID_STEP / 2
    )
    return kmeans.fit(points.withColumn("features", array_to_vector(col("cell"))))
