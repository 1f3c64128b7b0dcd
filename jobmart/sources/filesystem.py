"""File system helpers for the data lake that work on any file system Spark can read."""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, _PATH_CLASS)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.isDirectory(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path (absolute, with scheme), as it appears in Spark's file listings."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def list_entry_names(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a directory's entry names, a file's own name, or nothing if the location does not exist."""
    fs, path = _resolve(spark, location)
    if fs.exists(path):
        for status in fs.listStatus(path):
            yield status.getPath().getName()


def listed_files(scan_df: DataFrame) -> DataFrame:
    """Return the percent-encoded ``path`` of each input file of a scan, without collecting the paths into Python."""
    spark = scan_df.sparkSession
    input_files = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(scan_df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    sc = spark._jsc.sc()
    paths_rdd = sc.parallelize(input_files, sc.defaultParallelism(), encoder.clsTag())
    return DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, encoder).toDF(), spark
    ).toDF("path")


def read_bytes(spark: SparkSession, location: str) -> bytes:
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def claim(spark: SparkSession, folder: str, name: str, text: str) -> bool:
    """Atomically create ``folder`` with one small file in it, returning False if the folder already exists.

    Among concurrent callers with distinct file names, exactly one succeeds. The file is written to a temporary
    directory that is then renamed, which is atomic on local disks and HDFS. If the target was created in the meantime,
    Hadoop moves the temporary directory inside it instead, so success is determined by the file's final path.
    """
    temp_name = f"draft-{uuid.uuid4().hex}"
    temp_dir = f"{folder.rpartition('/')[0]}/{temp_name}"
    nested_temp_dir = f"{folder}/{temp_name}"
    fs, target = _resolve(spark, folder)
    stream = fs.create(_resolve(spark, f"{temp_dir}/{name}")[1], False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not exists(spark, folder) and fs.rename(_resolve(spark, temp_dir)[1], target):
        if exists(spark, f"{folder}/{name}"):
            return True
    delete_owned_folder(spark, temp_dir)
    delete_owned_folder(spark, nested_temp_dir)
    if not exists(spark, folder):
        raise OSError(f"could not create {folder}")
    return False


def delete_owned_folder(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory. Use only on randomly named directories created by the current run."""
    fs, path = _resolve(spark, own_folder)
    fs.delete(path, True)


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    (fs, path), target = _resolve(spark, location), _resolve(spark, new_location)[1]
    if fs.exists(target) or not fs.rename(path, target):
        raise OSError(f"could not rename {location} to {new_location}")
