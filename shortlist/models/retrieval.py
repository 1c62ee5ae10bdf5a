"""The retrieval model: user and item vectors whose dot product scores a user-item pair."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from shortlist.operators.indexing import ITEM, USER, IdMaps, union_by_kind
from shortlist.operators.ordering import count_before
from shortlist.sources import files, versions


@dataclass(frozen=True)
class AlsParams:
    """ALS hyperparameters.

    Each sweep (iteration) solves for all users, then all items. Regularisation is applied once per
    rated user-item pair.
    """

    n_factors: int = 64
    regularisation: float = 0.05
    sweeps: int = 20
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_factors < 1 or self.sweeps < 1 or self.regularisation <= 0:
            raise ValueError(
                f"factors, sweeps and regularisation must be positive: {self}"
            )


@dataclass(frozen=True)
class RetrievalModel:
    """``vectors`` has columns ``kind, raw_id, factors``, plus a dense ``idx`` in a loaded model."""

    vectors: DataFrame
    params: AlsParams = AlsParams()

    @classmethod
    def of_vectors(
        cls,
        items: DataFrame,
        users: DataFrame | None = None,
        params: AlsParams | None = None,
    ) -> RetrievalModel:
        """Build a model from vectors. ``users`` is optional: serving uses fold-in from history."""
        if params is None:
            first_row = items.select(size("factors")).first()
            params = (
                AlsParams() if first_row is None else AlsParams(n_factors=first_row[0])
            )
        factors = col("factors").cast("array<float>")
        if users is None:
            users = items.withColumnRenamed("item_id", "user_id").limit(0)
        vectors = union_by_kind(
            users.select("user_id", factors), items.select("item_id", factors)
        )
        return cls(vectors, params)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RetrievalModel:
        """Load a saved model, or a plain ``item_id, factors`` table with default parameters."""
        path = versions.current_path(spark, folder)
        if not files.exists(spark, f"{path}/params.json"):
            return cls.of_vectors(spark.read.parquet(path))
        params = AlsParams(**files.read_json(spark, f"{path}/params.json"))
        return cls(versions.read_parquet(spark, f"{path}/vectors"), params)

    @property
    def users(self) -> DataFrame:
        return self._side(USER)

    @property
    def items(self) -> DataFrame:
        return self._side(ITEM)

    @property
    def id_maps(self) -> IdMaps:
        return IdMaps(self._numbered().select("kind", "raw_id", "idx"))

    def save(self, folder: str, label: str = "run") -> None:
        """Publish the model as the folder's latest version."""
        with versions.publish(self.vectors.sparkSession, folder, label) as path:
            self.write(path)

    def write(self, path: str) -> None:
        """Write vectors, id maps and parameters to a version directory that is being published."""
        versions.write_parquet(self._numbered(), f"{path}/vectors", ["kind"])
        files.write_json(
            self.vectors.sparkSession, f"{path}/params.json", asdict(self.params)
        )

    def _numbered(self) -> DataFrame:
        if "idx" in self.vectors.columns:
            return self.vectors
        return count_before(self.vectors, ["kind"], ["raw_id"], "idx")

    def _side(self, kind: str) -> DataFrame:
        vectors = self.vectors.filter(col("kind") == kind)
        return vectors.select(col("raw_id").alias(f"{kind}_id"), "factors")
