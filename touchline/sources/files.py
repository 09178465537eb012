"""File utilities for any Hadoop-compatible file system."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Writer options that ensure a _SUCCESS marker is written when a job completes.
SUCCESS_MARKER_SETTINGS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Writer options that disable the local file system's hidden checksum files, which make a file unreadable once it has
# been edited by hand. Other file systems ignore these options.
NO_LOCAL_CHECKSUM_SETTINGS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
MAX_CONCURRENT_RENAMES = 16


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a possibly relative path."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not already exist."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    if exists(spark, new_path) or not filesystem.rename(
        hadoop_path, get_filesystem_and_path(spark, new_path)[1]
    ):
        raise OSError(f"Could not rename {path} to {new_path}.")


def name_after_folders(spark: SparkSession, pattern: str) -> None:
    """Replace each ``name=<file name>`` partition folder with its matching file, renamed to ``<file name>``.

    Spark generates its own output file names, but partition folder names come from the data. Only use this on output
    the caller has just written.
    """
    filesystem, hadoop_path = get_filesystem_and_path(spark, pattern)
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def flatten_partition(status) -> None:
        folder = (file := status.getPath()).getParent()
        if not filesystem.rename(
            file, path_class(folder.getParent(), folder.getName().removeprefix("name="))
        ):
            raise OSError(f"Could not rename {file.toString()}.")
        filesystem.delete(folder, True)

    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(flatten_partition, filesystem.globStatus(hadoop_path) or ()))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Only use this on a uniquely named folder the caller created in this run."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    filesystem.delete(hadoop_path, True)
    filesystem.cancelDeleteOnExit(hadoop_path)
