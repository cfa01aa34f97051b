"""Mix document sources towards target weights, in blocks of words.

The words of a source, document after document, are packed into blocks of fixed length.  Every output shard draws how
many of its slots each source fills, multinomially by the sources' targets.  A source's slots run through pseudorandom
permutations of its block numbers, one permutation per pass, and blocks are joined by number.
All steps are DataFrame expressions, and the same input gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARD_SLOTS = 8192
#: Slots that one task draws or fills.
TASK_SLOTS = 100_000
WEIGHTS = (5, 2, 1)
SHARE = 1.5
REPEATS = 2
#: Each source is packed in so many independent stretches, so no task orders a whole source.
STRETCHES = 1024
ROUNDS = 24


def permuted(number: Column, size: Column, *seed: Column) -> Column:
    """Send the numbers below ``size`` to each other one to one, at random (swap-or-not shuffle)."""
    def swap(x: Column, step: Column) -> Column:
        partner = (F.pmod(F.xxhash64(step, *seed), size) + size - x) % size
        return F.when(F.xxhash64(step, F.greatest(x, partner), *seed) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), number, swap)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   repeats: int = REPEATS) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``source_no``, ``target``.

    Sources in code point order, null last, have the ``weights`` in turn and share ``share`` times all words.  None
    gets more than ``repeats`` times its size; what that leaves over is shared again by weight.  So the targets are
    the smaller of the cap and weight times one common level, which the sources not at their cap determine.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    in_turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("source_no", F.row_number().over(by_name)).withColumn("weight", in_turn)
              .withColumn("cap", F.col("source_size") * float(repeats)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - capped) / rest
    return (ranked.withColumn("own_level", level)
            .withColumn("level", F.max(F.expr("if(own_level * weight < cap, own_level, null)")).over(everything))
            .select("source", "source_size", "source_no",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")))


def _placed(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each document's words begin in its source."""
    rows = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
            .withColumn("stretch", F.pmod(F.xxhash64("id"), F.lit(STRETCHES))))
    inner = Window.partitionBy("source_no", "stretch").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, 0)
    outer = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    begins = (rows.groupBy("source_no", "stretch").agg(F.sum("size").alias("words"))
              .select("source_no", "stretch", F.coalesce(F.sum("words").over(outer), F.lit(0)).alias("stretch_start")))
    return (rows.withColumn("end", F.sum("size").over(inner)).join(begins, ["source_no", "stretch"])
            .withColumn("start", F.col("stretch_start") + F.col("end") - F.col("size")).drop("end", "stretch", "stretch_start"))


def _running(draws: DataFrame) -> DataFrame:
    """The draws with ``start`` and ``end``: a source's slots before the shard, and with it.

    The sums run within stretches of shards and then over these, so no task orders all shards of a source.
    """
    rows = draws.withColumn("stretch", F.expr(f"shard div {STRETCHES}"))
    inner = Window.partitionBy("source_no", "stretch").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    outer = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("source_no", "stretch").agg(F.sum("slots").alias("sum"))
               .select("source_no", "stretch", F.coalesce(F.sum("sum").over(outer), F.lit(0)).alias("earlier")))
    return (rows.withColumn("within", F.sum("slots").over(inner)).join(earlier, ["source_no", "stretch"])
            .select("shard", "source_no", (F.col("earlier") + F.col("within") - F.col("slots")).alias("start"),
                    (F.col("earlier") + F.col("within")).alias("end")))


def drawn_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 1, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The output slots: ``shard``, ``source_no`` and the ``block`` of the source that fills the slot.

    The source counts of a shard are a multinomial draw of ``shard_slots`` slots.  A source that has reached its total
    gets nothing in later shards, and one closing shard holds what the draws left short, so the totals are exact.
    """
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    plan = (targets.filter("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / block_words))
            .withColumn("picks", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long"))
            .withColumn("first", F.coalesce(F.sum("picks").over(before), F.lit(0))))
    total = plan.agg(F.coalesce(F.sum("picks"), F.lit(0))).first()[0]
    # Sources meet the drawn numbers by equal sections of the number range, then by their exact share of it.
    section = max(total // 2048, 1)
    ranges = plan.filter("picks > 0").withColumn(
        "section", F.explode(F.sequence(F.expr(f"first div {section}"), F.expr(f"(first + picks - 1) div {section}"))))
    tasks = total // TASK_SLOTS + 1
    draws = saved(targets.sparkSession.range(0, total, 1, tasks)
                  .select(F.expr(f"id div {shard_slots}").alias("shard"), F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(total)).alias("drawn"))
                  .withColumn("section", F.expr(f"drawn div {section}"))
                  .join(ranges, "section").filter("drawn >= first and drawn < first + picks")
                  .groupBy("shard", "source_no").agg(F.count("*").alias("slots")), "draws")
    short = (plan.join(draws.groupBy("source_no").agg(F.sum("slots").alias("had")), "source_no", "left")
             .select(F.lit(total // shard_slots + 1).cast("long").alias("shard"), "source_no", F.coalesce("had", F.lit(0)).alias("start"),
                     F.col("picks").alias("end")))
    turns = (_running(draws).unionByName(short).join(plan.select("source_no", "blocks", "picks"), "source_no")
             .withColumn("end", F.least("end", "picks")).filter("start < end")
             .repartition(tasks, "shard", "source_no")
             .select("shard", "source_no", "blocks", F.explode(F.expr("sequence(start, end - 1)")).alias("turn")))
    return turns.select("shard", "source_no", permuted(F.col("turn") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source_no"),
                                                       F.floor(F.col("turn") / F.col("blocks"))).alias("block"))


def _used(documents: DataFrame, key: str, text: str, source: str, block_words: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Each document with its place, and its parts: words from ``low`` to ``high`` are taken ``uses`` times."""
    sizes = saved(documents.select(F.col(key).alias("id"), F.col(source).alias("source"),
                                   F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                  "sizes")
    targets = saved(source_targets(sizes), "targets")
    placed = saved(_placed(sizes, targets), "places")
    uses = drawn_slots(targets, block_words, seed).groupBy("source_no", "block").agg(F.count("*").alias("uses"))
    parts = (placed.filter("size > 0").withColumn("block", F.explode(F.sequence(
        F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))))
        .join(uses, ["source_no", "block"])
        .withColumns({"low": F.greatest(F.expr(f"block * {block_words} - start"), F.lit(0)),
                      "high": F.least(F.expr(f"(block + 1) * {block_words} - start"), F.col("size"))}))
    return placed, parts


def mix_sources(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """How many words the mix takes from every document.

    Returns one row per input row: the key, ``size`` in words, ``source_size`` and ``target`` of its source, and
    ``taken``, repeats counted, at most twice the size.  A null or empty text has size 0 and gives nothing; null
    sources form one source, the last.  Repeated rows and keys are separate documents.  Other columns are ignored.
    """
    placed, parts = _used(documents, key, text, source, block_words, seed)
    place = ["source_no", "start"]
    taken = parts.groupBy(place).agg(F.sum(F.expr("uses * (high - low)")).alias("taken"))
    full = placed.filter("size > 0").join(taken, place, "left")
    return (full.unionByName(placed.filter("size = 0").withColumn("taken", F.lit(0).cast("long")))
            .select(F.col("id").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                    block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """The mix itself, in the columns of ``documents``: one row per document and pass over it.

    The text of a row is the document's words that the pass takes, with the white space after each; a pass that takes
    them all leaves the text as it is.  Documents without words, or of which nothing is taken, have no row.  Where
    rows agree in key, source and size, one of them decides how much is taken from all.
    """
    _, parts = _used(documents, key, text, source, block_words, seed)
    passes = (parts.withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("uses"))))
              .groupBy("id", "source", "size", "start", "pass")
              .agg(F.array_sort(F.collect_list(F.struct("low", "high"))).alias("taken parts"),
                   F.sum(F.expr("high - low")).alias("taken words")))
    first = passes.groupBy("id", "source", "size", "pass").agg(
        F.min_by(F.struct("taken parts", "taken words"), "start").alias("taken mix"))
    chosen = first.groupBy("id", "source", "size").agg(F.collect_list("taken mix").alias("taken mixes"))
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    rows = (documents.join(chosen, documents[key].eqNullSafe(chosen["id"]) & documents[source].eqNullSafe(chosen["source"])
                           & (size == chosen["size"]))
            .select(*[documents[c] for c in documents.columns], chosen["size"].alias("mixed size"),
                    F.explode("taken mixes").alias("taken mix")))
    # The one-element array binds the words to a name; written inside the inner function, they would be cut anew for
    # every part of a long text.
    words = F.array(F.regexp_extract_all(F.col(text), F.lit(f"({WORD}[\\x20\\x09-\\x0D]*)"), 1))
    cut = F.array_join(F.flatten(F.flatten(F.transform(words, lambda every: F.transform(
        "taken mix.taken parts", lambda p: F.slice(every, (p["low"] + 1).cast("int"), (p["high"] - p["low"]).cast("int")))))), "")
    return (rows.withColumn(text, F.when(F.col("taken mix.taken words") == F.col("mixed size"), F.col(text)).otherwise(cut))
            .select(documents.columns))
