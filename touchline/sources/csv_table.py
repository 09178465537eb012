"""A table stored as a flat folder of CSV files, for loaders that support no other format."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import upper
from pyspark.sql.types import StructType

from touchline.schemas import FLAG
from touchline.sources import files
from touchline.sources.csv import create_csv_writer, read_csv
from touchline.sources.versioned import cast_to_schema


@dataclass(frozen=True)
class CsvTable:
    """An append-only CSV table stored at ``path``. Supports one writer at a time.

    Appends are staged in a hidden subfolder and moved into place once Spark has written the success marker. An
    interrupted append therefore either adds nothing or is recovered by :meth:`open`.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def open(self, initial_df: DataFrame | None = None) -> "CsvTable":
        """Create the table if it is missing, seeded with ``initial_df`` if given, and recover interrupted appends."""
        if not files.exists(self.spark, self.path):
            parent, _, name = self.path.rpartition("/")
            df = (
                self.spark.createDataFrame([], self.schema)
                if initial_df is None
                else initial_df
            )
            files.rename(self.spark, self._write(df, f"{parent}/_{name}"), self.path)
        for marker in files.matching(self.spark, f"{self.path}/_incoming-*/_SUCCESS"):
            self._admit(marker.removesuffix("/_SUCCESS"))
        return self

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later appends do not affect the result."""
        return read_csv(self.spark, self.path, self.schema)

    def next_id(self) -> int:
        """Return the maximum ID in the first column plus one, or 1 for an empty table."""
        return (self.read().agg(F.max(self.schema.names[0])).first()[0] or 0) + 1

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df``, matching columns by name, and return the rows as stored."""
        staging_folder = self._write(df, f"{self.path}/_incoming")
        committed_paths = self._admit(staging_folder)
        files.delete_folder(self.spark, staging_folder)
        return read_csv(self.spark, committed_paths, self.schema)

    def _write(self, df: DataFrame, prefix: str) -> str:
        uppercase_flags = {
            field.name: upper(field.name)
            for field in self.schema
            if field.dataType == FLAG
        }
        folder = f"{prefix}-{uuid4().hex}"
        create_csv_writer(
            cast_to_schema(df, self.schema).withColumns(uppercase_flags)
        ).options(**files.SUCCESS_MARKER_SETTINGS).save(folder)
        return folder

    def _admit(self, staging_folder: str) -> list[str]:
        part_files = files.matching(self.spark, f"{staging_folder}/*.csv")
        target_paths = {
            part_file: f"{self.path}/{part_file.rpartition('/')[2]}"
            for part_file in part_files
        }
        for part_file, target_path in target_paths.items():
            files.rename(self.spark, part_file, target_path)
        return list(target_paths.values())
