"""CSV readers and writers.

Folders written by Spark have a single column order and use Spark's CSV reader. Delivered files each have their
own column order, which that reader would silently misalign. It also cannot split a file with quoted line breaks
across tasks. Delivered files are therefore read as raw text and parsed by ``touchline.deliveries.records``.
"""

import re
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    shiftleft,
    shiftrightunsigned,
    substr,
    try_url_decode,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from touchline.functions.values import null_if_empty, parse_value
from touchline.schemas import CSV_FILE_SCHEMA, TABLES, TEXT
from touchline.sources import files
from touchline.sources.csv_ranges import record_pieces
from touchline.sources.tables import repartition_for_parsing

# Larger files are read by byte range and divided into splits of about this size.
PIECE_BYTES = 8 << 20
# Codegen for all fields of a wide record can exceed the JIT's method size limit, so fall back to smaller methods.
WIDE_RECORD_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Maximum records per output file. Values may contain line breaks, so each file has to be read by a single task.
FILE_RECORDS = 250_000
DEFAULT_LEAGUE, DEFAULT_DELIVERY = "default", 1

_NAME_BITS = 53
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": "NULL",
    "dateFormat": "yyyy-MM-dd",
}


def create_csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that writes headers, preserves strings exactly and limits the records per file."""
    writer = rows.write.format("csv").option("maxRecordsPerFile", FILE_RECORDS)
    return writer.options(
        **_CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def write_csv(rows: DataFrame, folder: str, mode: str = "overwrite") -> bool:
    """Write a CSV folder and return whether any rows were written.

    Empty input leaves the folder unchanged, because an empty extraction usually indicates a failure.
    """
    if rows.isEmpty():
        return False
    create_csv_writer(rows).mode(mode).save(folder)
    return True


def write_named_files(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Replace ``folder`` with one file per row, using its ``name`` and ``content``. Names must not require escaping.

    Files are written to a staging folder that is then renamed into place, so an interruption never mixes old and new.
    An existing folder is backed up under a hidden name. Between the two renames, ``folder`` does not exist.
    """
    spark, (parent, _, folder_name), run_id = (
        rows.sparkSession,
        folder.rpartition("/"),
        uuid4().hex,
    )
    staging_folder = f"{parent}/_{folder_name}-new-{run_id}"
    writer = rows.select(*partition_by, "name", "content").write.options(
        **files.NO_LOCAL_CHECKSUM_SETTINGS
    )
    writer.partitionBy(*partition_by, "name").text(staging_folder)
    files.name_after_folders(
        spark, f"{staging_folder}{'/*' * len(partition_by)}/name=*/part-*"
    )
    if files.exists(spark, folder):
        files.rename(spark, folder, f"{parent}/_{folder_name}-replaced-{run_id}")
    files.rename(spark, staging_folder, folder)


def read_csv(
    spark: SparkSession, folder: str | list[str], schema: StructType
) -> DataFrame:
    """Read a folder, or a list of files, written by :func:`write_csv`. Missing-value tokens in strings become null.

    A header or value that does not match the schema fails the job instead of producing nulls.
    """
    df = spark.read.csv(
        folder,
        schema,
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    string_columns = [field.name for field in schema if field.dataType == TEXT]
    return df.withColumns(
        {name: parse_value(f"`{name}`", TEXT) for name in string_columns}
    )


def read_delivered_files(spark: SparkSession, source: str, *tables: str) -> DataFrame:
    """Read delivered files for ``tables`` (default: all) from ``<source>/csv_file.parquet`` or via :func:`read_folder`.

    Each row is a whole file or a split whose record offset is ``records_before``. That column is an int for
    ``csv_file`` rows, which cannot hold enough records to overflow it, and a bigint for raw files.
    """
    table_path = f"{source}/csv_file.parquet"
    if not files.exists(spark, table_path):
        return read_folder(spark, source, *tables)
    files_df = (
        spark.read.schema(CSV_FILE_SCHEMA)
        .parquet(table_path)
        .filter(_build_table_filter(col("table_name"), tables))
    )
    return repartition_for_parsing(files_df, "file_id").withColumn(
        "records_before", lit(0)
    )


def read_folder(spark: SparkSession, folder: str, *tables: str) -> DataFrame:
    """Recursively read the ``*.csv`` files for ``tables`` (default: all), with ``path`` relative to the folder.

    ``goal.csv``, ``goal-2.csv`` and any file in a folder ``goal`` or ``goal.csv`` belong to the table ``goal``.
    Partition folders ``league=<name>`` and ``delivery=<number>`` identify a file's origin; without them all files
    belong to one default delivery. Partition folders may also be nested inside the table folder.

    ``file_id`` is derived from the file's league, delivery and path, so it is stable as other files are added or removed.
    IDs increase with the first number in the file name, capped at 1023. Files can be any size, but each record must fit
    in memory.
    """
    options = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
    file_uri = col("_metadata.file_path")
    table_filter = _build_table_filter(
        _extract_table_name(_url_decode(file_uri)), tables
    )
    is_large = col("_metadata.file_size") > PIECE_BYTES
    files_df = (
        spark.read.format("binaryFile").load(folder, **options).filter(table_filter)
    )
    metadata_columns = file_uri.alias("path"), col("modificationTime").alias(
        "arrived_at"
    )
    df = files_df.filter(~is_large).select(
        *metadata_columns, expr("0L AS records_before"), col("content").cast("string")
    )
    if not (
        large_files_df := files_df.filter(is_large).select(*metadata_columns)
    ).isEmpty():
        lines_df = spark.read.text(folder, lineSep="\n", **options).filter(
            table_filter & is_large
        )
        lines_df = lines_df.select(
            file_uri.alias("path"),
            col("_metadata.file_block_start").alias("start"),
            "value",
        )
        splits_df = record_pieces(
            lines_df.withColumnRenamed("value", "line"), large_files_df, PIECE_BYTES
        )
        df = df.unionByName(splits_df)

    uri_prefix_pattern = "^[^/]*(?://[^/]*)?"
    root = re.sub(uri_prefix_pattern, "", files.get_absolute_path(spark, folder))
    df = df.withColumn(
        "path", regexp_replace(_url_decode(col("path")), uri_prefix_pattern, "")
    )
    path = col("path")
    league = _extract_path_part(col("path"), "/league=([^/]+)/")
    enriched_df = df.select(
        coalesce(_url_decode(league), league, lit(DEFAULT_LEAGUE)).alias("league"),
        coalesce(
            _extract_path_part(path, r"/delivery=(\d+)/").cast("int"),
            lit(DEFAULT_DELIVERY),
        ).alias("delivery"),
        _extract_table_name(path).alias("table_name"),
        *("arrived_at", "content", "records_before"),
        substr(path, lit(len(root) + 2)).alias("path"),
    )
    file_number = least(
        zeroifnull(_extract_path_part(path, r"(\d+)[^/]*$").try_cast("long")),
        lit(2 ** (63 - _NAME_BITS) - 1),
    )
    name_hash = shiftrightunsigned(
        xxhash64("league", "delivery", "table_name", path), 64 - _NAME_BITS
    )
    return enriched_df.select(
        (shiftleft(file_number, _NAME_BITS) + name_hash).alias("file_id"), "*"
    )


def _extract_table_name(path: Column) -> Column:
    table_pattern = "|".join(TABLES)
    patterns = (
        rf"/({table_pattern})(?:[-.][^/]*)?\.csv$",
        rf"/({table_pattern})(?:\.csv)?/(?:[^/]+=[^/]*/)*[^/]+$",
        r"([^/]*)\.csv$",
    )
    return coalesce(*(_extract_path_part(path, pattern) for pattern in patterns))


def _extract_path_part(path: Column, pattern: str) -> Column:
    return null_if_empty(regexp_extract(path, pattern, 1))


def _url_decode(text: Column) -> Column:
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def _build_table_filter(table_name: Column, tables: tuple[str, ...]) -> Column:
    return table_name.isin(*tables) if tables else lit(True)
