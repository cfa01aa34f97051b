"""Message topics: reading and publishing records with the broker's envelope.

A topic is read either from a broker (``format="kafka"``) or from a dump of
its records with the same envelope columns (``key, value, topic, partition,
offset, timestamp``) stored as files.  The same code serves batch and
streaming reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow import schemas
from tripflow.session import work_dir
from tripflow.sources.tables import exists, move_in_order

#: Records in one file of a replayed topic.
REPLAY_ROWS = 250_000


def read_topic(spark: SparkSession, location: str | None = None, format: str = "parquet",
               streaming: bool = False, **options) -> DataFrame:
    """Records of a topic as a DataFrame with the envelope columns.

    For ``format="kafka"`` pass the broker options (``subscribe``,
    ``kafka.bootstrap.servers``...) and no location; for a file dump pass its
    folder.  ``streaming=True`` returns a streaming DataFrame.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(format).options(**options)
    if format != "kafka":
        reader = reader.schema(schemas.TOPIC_SCHEMA)
    df = reader.load(location) if location else reader.load()
    return df.select(*[F.col(f.name) for f in schemas.TOPIC_SCHEMA.fields])


def replay_topic(messages: DataFrame, folder: str, files_per_batch: int | None = None, rows_per_file: int = REPLAY_ROWS) -> DataFrame:
    """Stream stored records in offset order, as a broker delivers them, however their rows and files are arranged.

    New records are sorted into files by ranges of offsets and added to ``folder``, which the stream reads in that order.
    Records at or below a partition's last offset in the folder are redeliveries and are left out.  A stream that is
    started again needs the same folder.
    """
    spark = messages.sparkSession
    if exists(spark, folder):
        last = spark.read.schema(messages.schema).parquet(folder).groupBy("partition").agg(F.max("offset").alias("last"))
        messages = messages.join(last, "partition", "left").filter("last is null or offset > last").select(messages.columns)
    staged = work_dir(spark, "replay")
    files = max(1, -(-messages.count() // rows_per_file))
    messages.repartitionByRange(files, "offset").sortWithinPartitions("offset").write.parquet(staged)
    move_in_order(spark, staged, folder)
    return spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", files_per_batch or 4).parquet(folder)


def encode_text(df: DataFrame, column: str, topic: str, key: str | None = None) -> DataFrame:
    """Messages whose value is a text column encoded as UTF-8."""
    k = F.encode(F.col(key), "UTF-8") if key else F.lit(None).cast("binary")
    return df.select(k.alias("key"), F.encode(F.col(column), "UTF-8").alias("value"), F.lit(topic).alias("topic"))


def encode_json(df: DataFrame, columns: list[str], topic: str, key: str | None = None) -> DataFrame:
    """Messages whose value is a JSON object of ``columns``, nulls written as JSON null.

    JSON has no infinite or undefined numbers, so those are written as null too.
    """
    k = F.encode(F.col(key), "UTF-8") if key else F.lit(None).cast("binary")
    def finite(name: str) -> Column:
        number = F.col(name)
        if df.schema[name].dataType.simpleString() not in ("float", "double"):
            return number
        return F.when(~F.isnan(number) & (F.abs(number) < float("inf")), number).alias(name)

    body = F.to_json(F.struct(*[finite(c) for c in columns]), {"ignoreNullFields": "false"})
    return df.select(k.alias("key"), F.encode(body, "UTF-8").alias("value"), F.lit(topic).alias("topic"))


def write_topic(messages: DataFrame, location: str | None = None, format: str = "parquet",
                checkpoint: str | None = None, mode: str = "append", **options) -> StreamingQuery | None:
    """Publish ``key, value, topic`` messages to a broker or a folder.

    A streaming DataFrame is started as a checkpointed query, which is
    returned; a batch DataFrame is written at once.
    """
    if messages.isStreaming:
        writer = messages.writeStream.format(format).options(**options)
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start(location) if location else writer.start()
    writer = messages.write.format(format).mode(mode).options(**options)
    if location:
        writer.save(location)
    else:
        writer.save()
    return None
