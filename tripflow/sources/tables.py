"""Named tables in a data folder, and lake-table writes with explicit save modes."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, format: str = "parquet",
               schema: T.StructType | None = None, **options) -> DataFrame:
    """Scan a table stored at ``location`` in any Spark source format."""
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(location)


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder."""
    return read_table(spark, table_path(data_dir, name))


def write_table(df: DataFrame, location: str, format: str = "parquet", mode: str = "errorifexists",
                partition_by: list[str] | None = None, **options) -> None:
    """Write a table; by default fail when it already exists.

    ``mode`` is any Spark save mode (``errorifexists``, ``append``,
    ``overwrite``, ``ignore``).  ``partitionOverwriteMode=dynamic`` may be
    passed in ``options`` to replace only the partitions present in ``df``.
    """
    writer = df.write.format(format).mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark can reach."""
    fs, p = _fs_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def text_lines(spark: SparkSession, path: str) -> Iterator[str]:
    """The lines of a text file, read one by one as they are asked for, on any file system Spark can reach."""
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        yield from iter(reader.readLine, None)
    finally:
        reader.close()


def move_in_order(spark: SparkSession, staged: str, folder: str) -> None:
    """Move the Parquet files of ``staged`` to ``folder`` one by one, by name, with later times of change than all before.

    A file stream over ``folder`` takes them in this order.  It is an error if the file system does not keep the times.
    """
    fs, target = _fs_path(spark, folder)
    source = _fs_path(spark, staged)[1]
    fs.mkdirs(target)
    files = sorted((f for f in fs.listStatus(source) if f.getPath().getName().endswith(".parquet")), key=lambda f: f.getPath().getName())
    time = max([f.getModificationTime() for f in (*fs.listStatus(target), *files)], default=0)
    for file in files:
        time += 1
        fs.setTimes(file.getPath(), time, -1)
        moved = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target, file.getPath().getName())
        if not fs.rename(file.getPath(), moved) or fs.getFileStatus(moved).getModificationTime() != time:
            raise OSError(f"{folder} does not keep times of change; stream the records from a broker or another file system")


# Files per micro-batch when a table is streamed from files.  Bounding the
# batch bounds what each stateful group (one topic partition) holds at once.
DEFAULT_FILES_PER_TRIGGER = 64


def stream_named(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a named table as a stream of its files, at most ``max_files_per_trigger`` per micro-batch.

    A table that is a folder is streamed file by file; a single-file table is
    streamed from its parent folder with a file-name filter, since a stream
    source must be a folder.
    """
    path = table_path(data_dir, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger or DEFAULT_FILES_PER_TRIGGER
    )
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
