"""Directory layout shared by the jobs in a deployment."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from oddsmith.sources.scratch import new_temp_path


@dataclass(frozen=True)
class Workspace:
    """A root directory for the sources, features, models and reports shared between jobs."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Workspace":
        """Return the workspace at ``root``, or a new one under the shared checkpoint directory."""
        return cls(
            spark, str(root).rstrip("/") if root else new_temp_path(spark, "workspace")
        )

    @property
    def raw(self) -> str:
        """Path to the directory of raw CSV sources."""
        return f"{self.root}/raw"

    @property
    def features(self) -> str:
        """Path to the feature table."""
        return self.table("features")

    @property
    def audit(self) -> str:
        """Path to the append-only audit log of steps and decisions."""
        return f"{self.root}/audit"

    def source(self, name: str) -> str:
        """Return the path of a CSV source."""
        return f"{self.raw}/{name}.csv"

    def table(self, name: str) -> str:
        """Return the path of a Parquet table read by downstream jobs."""
        return f"{self.root}/tables/{name}"

    def model(self, name: str) -> str:
        """Return the path of a model saved as a JSON file."""
        return f"{self.root}/models/{name}.json"

    def model_folder(self, name: str) -> str:
        """Return the directory of a model saved as multiple artifacts."""
        return f"{self.root}/models/{name}"

    def report(self, name: str) -> str:
        """Return the path of a user-facing report table or document."""
        return f"{self.root}/reports/{name}"

    def progress(self, name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return f"{self.root}/progress/{name}"
