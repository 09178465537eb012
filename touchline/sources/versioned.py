"""Versioned Parquet tables with atomic commits.

Spark's own append and overwrite can fail midway and leave a table partially updated. Here each commit
is a regular Spark write to a new numbered subfolder, and readers only see subfolders that contain
Spark's success marker. Nothing is overwritten or deleted. A table supports one writer at a time.
"""

from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from touchline.sources import files

_APPEND = "append"
_REPLACE = "replace"


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table stored at ``path``. It is empty until the first commit."""

    spark: SparkSession
    path: str
    schema: StructType

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        return max((commit.version for commit in self._changes()), default=0)

    def read(self, version: int | None = None) -> DataFrame:
        """Return a snapshot as of ``version`` (default: latest). Later commits do not affect the result."""
        return self._read(self.folders(version))

    def next_id(self) -> int:
        """Return the maximum ID in the first column plus one, or 1 for an empty table.

        The maximum is almost always in the latest commit, so file statistics let the scan skip older commits.
        """
        id_column = col(self.schema.names[0])
        folders = self.folders()
        max_id = None
        for folder_group in filter(None, (folders[-1:], folders[:-1])):
            df = (
                self._read(folder_group)
                if max_id is None
                else self._read(folder_group).filter(id_column > max_id)
            )
            max_id = df.agg(coalesce(F.max(id_column), lit(max_id))).first()[0]
        return (max_id or 0) + 1

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df``, matching columns by name, and return the rows as stored."""
        return self._write(df, _APPEND, version)

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the table's contents with ``df``, which may derive from this table, and return the rows as stored."""
        return self._write(df, _REPLACE, version)

    def _write(self, df: DataFrame, kind: str, version: int | None) -> DataFrame:
        """Write the next commit. The write is skipped if ``version`` already exists, which makes retries idempotent."""
        commits = self._changes()
        for commit in commits:
            if commit.version == version:
                return self._read([commit.folder])
        version = version or (commits[-1].version + 1 if commits else 1)
        folder = f"{self.path}/{version:010d}-{kind}-{uuid4().hex[:8]}"
        cast_to_schema(df, self.schema).write.options(
            **files.SUCCESS_MARKER_SETTINGS
        ).parquet(folder)
        return self._read([folder])

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def folders(self, version: int | None = None) -> list[str]:
        """Return the commit folders that make up the table as of ``version`` (default: latest), oldest first."""
        folders = []
        for commit in self._changes():
            if version is None or commit.version <= version:
                if commit.kind == _REPLACE:
                    folders.clear()
                folders.append(commit.folder)
        return folders

    def _changes(self) -> list[_Commit]:
        commits = []
        for marker in files.matching(self.spark, f"{self.path}/[0-9]*-*-*/_SUCCESS"):
            folder_name = marker.split("/")[-2]
            version, kind, _ = folder_name.split("-")
            commits.append(_Commit(int(version), kind, f"{self.path}/{folder_name}"))
        return commits
