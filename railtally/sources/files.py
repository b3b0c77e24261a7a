"""File and directory utilities built on the Hadoop FileSystem API."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def join(folder: str, *parts: str) -> str:
    """Join path components onto a directory. Supports URIs as well as plain paths."""
    return "/".join([str(folder).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, resolving relative paths against the working directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if the target already exists."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} was written by another run in the meantime")
    if not fs.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    overwrite = False
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
