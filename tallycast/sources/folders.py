"""Output folders for named results and saved models."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, Row, SparkSession

from tallycast.filesystem import create_marker, exists
from tallycast.sources.delimited import csv_writer
from tallycast.workspace import new_scratch_path, create_small_df


@dataclass(frozen=True)
class Folder:
    """An output folder on any file system Spark can write to, with one subfolder per result.

    Rewriting a result overwrites its entire subfolder, so a rerun leaves no stale part files.
    Only results registered in ``_results`` can be overwritten; writing to any other existing
    subfolder raises ValueError.
    """

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> "Folder":
        """Return the folder at ``path``, defaulting to a new folder in the shared scratch space."""
        return cls(
            spark, str(path).rstrip("/") if path else new_scratch_path(spark, "results")
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        if not name.isidentifier():
            raise ValueError(
                f"'{name}' cannot name a result; use letters, digits and underscores."
            )
        return f"{self.path}/{name}"

    def write_csv(self, name: str, df: DataFrame) -> None:
        csv_writer(df).save(self._claim(name), mode="overwrite")

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as JSON Lines, with dates as yyyy-MM-dd, and read it back."""
        df.write.json(self._claim(name), mode="overwrite", ignoreNullFields=False)
        return self.spark.read.json(self.path_of(name), schema=df.schema)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back."""
        df.write.parquet(self._claim(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path_of(name))

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path_of(name))

    def write_rows(self, name: str, rows: Iterable[Sequence], schema: str) -> None:
        """Write a small set of model parameter rows, preserving their order."""
        indexed_rows = [(index, *row) for index, row in enumerate(rows)]
        self.write_table(
            name,
            create_small_df(self.spark, indexed_rows, f"row_no int, {schema}").coalesce(
                1
            ),
        )

    def read_rows(self, name: str) -> list[Row]:
        return (
            self.read_table(name).coalesce(1).orderBy("row_no").drop("row_no").collect()
        )

    def write_model(self, name: str, model: MLWritable) -> None:
        model.write().overwrite().save(self._claim(name))

    def _claim(self, name: str) -> str:
        sc = self.spark.sparkContext
        path = self.path_of(name)
        marker_path = f"{self.path}/_results/{name}"
        if not exists(sc, marker_path):
            if exists(sc, path):
                raise ValueError(
                    f"{path} is not an earlier result and will not be replaced."
                )
            create_marker(sc, marker_path)
        return path
