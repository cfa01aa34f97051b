"""Conversations rebuilt from the quotations in their messages.

A quoted line begins with one mark for each level of quotation.  What a reply quotes is matched, by hash, to the latest
earlier message that wrote it: the whole passage with what that quotes in turn, the passage alone, or single lines.  All
steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.tables import saved


def parsed_lines(text: Column) -> Column:
    """The lines of a message as structs of quote level, body and hash of the normalised body (null if blank)."""
    def line(raw: Column) -> Column:
        body = F.regexp_extract(raw, r"(?s)^(?:[ \t]*>)*+[ \t]?(.*)$", 1)
        plain = F.trim(F.regexp_replace(F.lower(body), r"[\s\p{Punct}]+", " "))
        marks = F.regexp_extract(raw, r"^((?:[ \t]*>)*+)", 1)
        return F.struct(F.char_length(F.regexp_replace(marks, "[^>]", "")).alias("level"), body.alias("body"),
                        F.when(plain != "", F.xxhash64(plain, F.char_length(plain))).alias("hash"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n", -1), line)


def _passages(lines: Column) -> Column:
    """Hashes of what a message writes or quotes at each level, as structs of level, kind and hash.

    Kind 2 is a whole passage with the passage one level deeper, which tells equal texts of two conversations apart;
    kind 1 is the passage alone, and kind 0 a single line.
    """
    def at(level: Column) -> Column:
        return F.transform(F.filter(lines, lambda x: (x["level"] == level) & x["hash"].isNotNull()), lambda x: x["hash"])

    def key(level: Column, kind: int, value: Column) -> Column:
        return F.struct(level.alias("level"), F.lit(kind).alias("kind"), value.alias("hash"))

    def whole(level: Column) -> Column:
        own, deeper = at(level), at(level + 1)
        return F.array(key(level, 1, F.when(F.size(own) > 0, F.xxhash64(F.lit(1), own))),
                       key(level, 2, F.when((F.size(own) > 0) & (F.size(deeper) > 0), F.xxhash64(F.lit(2), F.size(own), own, deeper))))

    levels = F.array_distinct(F.transform(lines, lambda x: x["level"]))
    return F.concat(F.transform(lines, lambda x: key(x["level"], 0, x["hash"])), F.flatten(F.transform(levels, whole)))


def _authors(passages: DataFrame) -> DataFrame:
    """For every passage that a message quotes, the latest earlier message that wrote it.

    Passages are dealt out by ranges of hash and message, so one that everybody writes is spread over many tasks; what
    earlier ranges know of a passage is added from their ends.
    """
    rows = (passages.groupBy("hash", "kind", "id").agg(F.max(F.col("level") == 0).alias("writes"),
                                                       F.min(F.when(F.col("level") > 0, F.col("level"))).alias("level"))
            .withColumn("writer", F.when(F.col("writes"), F.col("id"))).drop("writes"))
    rows = saved(rows.repartitionByRange("hash", "kind", "id").withColumn("range", F.spark_partition_id()), "quoted-passages")
    edges = rows.groupBy("range").agg(F.array(F.min("hash"), F.max("hash")).alias("ends")).select(F.explode("ends").alias("hash")).distinct()
    earlier = (rows.join(F.broadcast(edges), "hash", "left_semi").groupBy("hash", "kind", "range").agg(F.max("writer").alias("last"))
               .select("hash", "kind", "range", F.max("last").over(Window.partitionBy("hash", "kind").orderBy("range").rowsBetween(
                   Window.unboundedPreceding, -1)).alias("earlier")))
    inside = Window.partitionBy("range", "hash", "kind").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.max("writer").over(inside)).filter("level is not null")
            .join(F.broadcast(earlier), ["hash", "kind", "range"], "left")
            .select("id", "level", "kind", F.coalesce("inside", "earlier").alias("author")).filter("author is not null"))


def link_quotations(messages: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """Link replies to the messages they quote and take the quotations out.

    Keys rise in the order of sending.  Returns one row per input row: the key, ``parent_id`` (the earlier message that
    wrote the passage quoted at the first level, else most of its lines; of equal ones the latest; where none is known,
    the same for the next level), ``conversation_id`` (the first message
    of the chain), ``depth`` (0 for it) and ``own_text`` without quotations, so that (conversation_id, depth, key) is
    reply order.  A message that quotes nothing known begins a conversation.  A null text gives an empty own text.
    Rows with a null key begin their own, unnamed conversation; rows with equal keys share their links.
    Other columns are ignored.
    """
    own = F.trim(F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["body"]), "\n"), F.lit(" \t\r\n"))
    rows = saved(messages.select(F.col(key).alias("id"), parsed_lines(F.col(text)).alias("lines"))
                 .withColumn("own_text", own), "message-lines")
    passages = (rows.filter("id is not null").select("id", F.explode(_passages(F.col("lines"))).alias("passage"))
                .select("id", "passage.*").filter("hash is not null"))
    parents = (_authors(passages).groupBy("id", "level", "kind", "author").count()
               .groupBy("id").agg(F.max_by("author", F.struct(-F.col("level"), "kind", "count", "author")).alias("parent")))
    nodes = rows.filter("id is not null").select("id").distinct().join(parents, "id", "left")
    chains = saved(nodes.select("id", "parent", F.coalesce("parent", "id").alias("top"), F.col("parent").isNotNull().cast("long").alias("depth")),
                   "reply-chains")
    while True:
        # Doubling: every message takes over the way that its current top has already gone.
        above = chains.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        longer = saved(chains.join(above, "top").select("id", "parent", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"),
                                                        (F.col("more") > 0).alias("moved")), "reply-chains")
        chains = longer.drop("moved")
        if longer.filter("moved").isEmpty():
            break
    return (rows.select("id", "own_text").join(chains, "id", "left")
            .select(F.col("id").alias(key), F.col("parent").alias("parent_id"), F.col("top").alias("conversation_id"),
                    F.coalesce("depth", F.lit(0)).alias("depth"), "own_text"))
