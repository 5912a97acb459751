"""Account segmentation by k-means clustering on standardised behavioural features."""

import json
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweir.models import UNLIMITED_ITERATIONS
from riskweir.sources import files

FEATURES = ("log_count", "log_amount", "card_share", "avg_risk_score")

# A standard deviation this small is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9


def build_account_features(silver: DataFrame) -> DataFrame:
    return silver.groupBy("account_id_hash").agg(
        F.expr("ln(count(*)) AS log_count"),
        F.expr("log1p(avg(abs(amount_gbp))) AS log_amount"),
        F.expr("avg(int(transaction_type = 'CARD')) AS card_share"),
        F.expr("avg(risk_score) AS avg_risk_score"),
    )


@dataclass(frozen=True)
class Segmentation:
    """Feature standardisation parameters and the cluster centres in the standardised space."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, features: DataFrame, num_segments: int = 6, seed: int = 1
    ) -> "Segmentation":
        """Cluster accounts. ``features`` is read several times, so pass a materialized DataFrame."""
        stats = features.agg(
            F.array(*map(F.avg, FEATURES)),
            F.array(*map(F.stddev_pop, FEATURES)),
            F.count("*"),
        )
        means, stddevs, account_count = stats.first()
        zeros = [0.0] * len(FEATURES)
        if not account_count:
            return cls(zeros, zeros, [zeros])
        scales = [1 / stddev if stddev > _MIN_STDDEV else 0.0 for stddev in stddevs]
        points = features.selectExpr(
            f"array({', '.join(cls(means, scales, [])._scaled())}) AS point"
        )
        centres = [row.point for row in points.distinct().take(num_segments + 1)]
        # With at most num_segments distinct points, each is its own centre; Spark's k-means would fail on so few.
        if len(centres) > num_segments:
            kmeans = KMeans(
                k=num_segments, seed=seed, maxIter=UNLIMITED_ITERATIONS, tol=0.01
            )
            model = kmeans.fit(
                points.select(array_to_vector("point").alias("features"))
            )
            centres = [centre.tolist() for centre in model.clusterCenters()]
        return cls(means, scales, sorted(centres))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        return cls(**json.loads(files.read_text(spark, path)))

    def save(self, spark: SparkSession, path: str) -> None:
        files.RunFileManager(spark).publish_text(path, json.dumps(asdict(self)))

    def assign(self, features: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest cluster centre."""
        distance_exprs = ", ".join(
            " + ".join(
                f"pow({scaled_expr} - {coordinate}D, 2)"
                for scaled_expr, coordinate in zip(self._scaled(), centre)
            )
            for centre in self.centres
        )
        return features.selectExpr(
            "*", f"array({distance_exprs}) AS distances"
        ).selectExpr(
            *features.columns,
            "int(array_position(distances, array_min(distances))) - 1 AS segment",
        )

    def _scaled(self) -> list[str]:
        return [
            f"({name} - {mean}D) * {scale}D"
            for name, mean, scale in zip(FEATURES, self.means, self.scales)
        ]
