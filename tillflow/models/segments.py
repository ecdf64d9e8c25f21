"""Customer segmentation by view, cart add and purchase counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, log1p

from tillflow.events import SHOP_TYPES, is_type, type_counts
from tillflow.models.figures import save_metrics
from tillflow.storage.scratch import materialize

_COUNT_COLUMNS = ("views_count", "carts", "total_orders")


def segment_customers(
    events: DataFrame, path: str, k: int = 4, seed: int = 7
) -> DataFrame:
    """Cluster users with k-means on their log1p-transformed counts and save the centroids.

    Segments are numbered from least to most active. Many users have identical counts, so the
    model is fitted on the distinct points, weighted by their number of users.
    """
    users = materialize(
        events.where(is_type(*SHOP_TYPES)).groupBy("user_id").agg(*type_counts())
    )
    features = [log1p(name) for name in _COUNT_COLUMNS]
    points = materialize(
        users.groupBy(*_COUNT_COLUMNS)
        .count()
        .withColumn("features", array_to_vector(array(*features)))
    )
    centroids = [[0.0] * len(_COUNT_COLUMNS)]
    if not points.isEmpty():
        model = KMeans(k=k, weightCol="count", seed=seed, maxIter=100, tol=1e-3).fit(
            points
        )
        centroids = sorted(
            (centroid.tolist() for centroid in model.clusterCenters()), key=sum
        )
    save_metrics(
        events.sparkSession, path, {"axes": _COUNT_COLUMNS, "centres": centroids}
    )

    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    nearest = array_position(distances, array_min(distances)) - 1
    return users.withColumn("segment", nearest.cast("int"))
