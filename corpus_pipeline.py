"""From raw documents to token sequences: filter, deduplicate, protect, mix and encode.

Every stage takes the documents that the stage before it left and, but for the last, returns the same columns.
``run`` writes each stage's result as Parquet under the shared checkpoint folder and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.bpe import encode_documents
from tripflow.llm.disclosure import sanitise
from tripflow.llm.jaccard import jaccard_components
from tripflow.llm.mixing import mixed_documents
from tripflow.llm.repetition import repetition_rules
from tripflow.llm.tables import saved
from tripflow.sources.tables import read_named

#: Row numbers of removed copies sent to every task; more go through a shuffle join.
BROADCAST_ROWS = 1_000_000


def _recounted(documents: DataFrame) -> DataFrame:
    """Bring the length column in line with changed texts."""
    return documents.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in documents.columns else documents


def drop_repetitive(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the repetition rules reject, those without text among them."""
    rows = documents.select(F.struct("*").alias("document"), "text")
    return repetition_rules(rows, carry=("document",)).filter("kept").select("document.*")


def keep_one_copy(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest identifier of every group of near copies.

    Documents are told apart by their rows, so those without an identifier, or with one that others have too, stay
    unless their text is a copy.  In a group, identifiers go before none.
    """
    numbered = saved(documents.withColumn("own row", F.monotonically_increasing_id()), "numbered")
    groups = saved(jaccard_components(numbered, key="own row").select("own row", "component_id"), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "own row")
    first = (groups.join(numbered.select("own row", "doc_id"), "own row").groupBy("component_id")
             .agg(F.min_by("own row", order).alias("own row")).select("own row"))
    copies = saved(groups.select("own row").join(first, "own row", "left_anti"), "copies")
    copies = F.broadcast(copies) if copies.count() <= BROADCAST_ROWS else copies
    return numbered.join(copies, "own row", "left_anti").select(documents.columns)


def mask_personal_data(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data and the terms that disclose it; every document stays."""
    return _recounted(sanitise(documents))


def mix_by_source(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Take from every source what its target weight asks for, some documents twice and some in part."""
    return _recounted(mixed_documents(documents))


def encode(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of the mixed documents."""
    return encode_documents(documents, carry=("doc_id", "source"))


STAGES = [
    ("quality rules", drop_repetitive),
    ("n-gram Jaccard join", keep_one_copy),
    ("personal data", mask_personal_data),
    ("source mix", mix_by_source),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    documents = read_named(spark, data_dir, "documents")
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, data_dir), name.replace(" ", "-"))
    return documents
