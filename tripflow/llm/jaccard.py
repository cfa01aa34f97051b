"""Similarity join of documents by the Jaccard similarity of their word shingles.

Every pair of texts at or above the threshold is found, without comparing all pairs:

1. *Screen.*  In hash order, two similar sets share many of their first tokens.  Each text sends that short
   prefix, a little extended, through one shuffle; texts with too few shared tokens in it have no partner.
2. *Index.*  The remaining texts order their tokens from rare to frequent.  A prefix of rare tokens is indexed
   token by token.  Where only frequent tokens are left, the prefix is extended and pairs of them are indexed,
   so texts that share one common passage rarely meet.
3. *Verify.*  Texts with a common index entry are compared on their whole shingle sets: first each with the one
   text it shares most entries with, its home, then in blocks only those that are still in different groups.

Texts with equal shingle sets are one node throughout, and groups of copies never expand into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.tables import components, saved
from tripflow.llm.words import mix, runs, shingle_sets

#: Tokens in more texts than this are indexed in combinations.
FREQUENT = 64
#: Frequent tokens combined with each other within one part of the vocabulary; larger parts make more combinations.
COMBINED = 2
#: Tokens in one block of texts that are compared with another block.
BLOCK_TOKENS = 250_000
#: Node identifiers sent to every task for a join; more go through an ordinary shuffle join.
BROADCAST_ROWS = 1_000_000


def misses(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many of its tokens a set can lack in a partner at the threshold."""
    return size - (size * percent + 99) // 100


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(values.view(np.int64)))


def _node(tokens: np.ndarray) -> int:
    """Identifier of a shingle set; zero for the empty set."""
    if not len(tokens):
        return 0
    total = np.bitwise_xor.reduce(mix(tokens), keepdims=True) ^ mix(np.array([len(tokens)], np.uint64))
    return int(mix(total).view(np.int64)[0]) or 1


def _sketch(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Per document: set size, node and the tokens to screen.

    Tokens that different sets of the same batch share are known to be shared: they add to ``known``, and only two
    witnesses go on, so a token in a third of all documents stays a few rows per batch.  Of equal sets in a batch,
    the first speaks for all.
    """
    for batch in batches:
        sets = [tokens for run in runs(batch.column(1)) for tokens in shingle_sets(run, words)]
        sizes = np.array([len(s) for s in sets], np.int64)
        nodes = np.array([_node(s) for s in sets], np.int64)
        speaks = np.zeros(len(sets), bool)
        speaks[np.unique(nodes, return_index=True)[1]] = True
        speaks &= sizes > 0
        length = np.where(speaks, misses(sizes, percent) + 1 + sizes // 10, 0)
        tokens = np.concatenate([s[:k] for s, k in zip(sets, length)]) if len(sets) else np.zeros(0, np.uint64)
        row = np.repeat(np.arange(len(sets)), length)
        order = np.argsort(tokens, kind="stable")
        begins = np.flatnonzero(np.r_[True, np.diff(tokens[order]) != 0][: len(order)])
        spread = np.diff(np.r_[begins, len(order)])
        shared = np.zeros(len(tokens), bool)
        shared[order] = np.repeat(spread > 1, spread)
        witness = np.zeros(len(tokens), bool)
        witness[order[begins[spread > 1]]] = witness[order[begins[spread > 1] + 1]] = True
        counted = np.bincount(row[~shared], minlength=len(sets))
        kept = np.flatnonzero(~shared | witness)
        kept = kept[np.lexsort((shared[kept], row[kept]))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), pa.array(nodes), pa.array(speaks.astype(np.int64)),
             pa.array(np.bincount(row[shared], minlength=len(sets))), pa.array(counted),
             _lists(tokens[kept], np.bincount(row[kept], minlength=len(sets)))],
            ["id", "size", "node", "speaks", "known", "counted", "tokens"])


def _whole_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [tokens for run in runs(batch.column(0)) for tokens in shingle_sets(run, words)]
        sizes = np.array([len(s) for s in sets], np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array([_node(s) for s in sets], np.int64)), pa.array(sizes),
             _lists(np.concatenate(sets) if sets else np.zeros(0, np.uint64), sizes)], ["node", "size", "tokens"])


def index_entries(size: int, tokens: np.ndarray, counts: np.ndarray, percent: int,
                  frequent: int = FREQUENT, combined: int = COMBINED) -> list[int]:
    """Index entries of one set: ``tokens`` are those that other sets have too, with how many sets have each.

    Two sets at the threshold have an entry in common.  A set lacks at most ``misses`` tokens in its partner, so a
    prefix in which more tokens count than that shares one.  A rare token counts by itself.  Frequent tokens are dealt
    into parts; with ``combined`` tokens to an entry, a part with c of them counts for c - combined + 1.

    The number of parts follows from the smaller set's size class, a power of two; a set just above a class border
    makes the entries of the class below too.  Small sets use single tokens.
    """
    entries: list[int] = []
    needed = misses(size, percent) - (size - len(tokens)) + 1
    if needed < 1:
        return entries
    order = np.lexsort((tokens, counts))
    tokens, rare = tokens[order], int((counts <= frequent).sum())
    own = size.bit_length() - 1
    for level in {own, max(own - 1, 0) if size * percent < (100 << own) else own}:
        parts = (1 << level) // 16 if combined > 1 else 0
        salt = np.uint64(2 * level + 1)
        single = rare if parts else len(tokens)
        found = [mix(tokens[: min(single, needed)] * np.uint64(2) + np.uint64(1) ^ (salt << np.uint64(48)))]
        left, held = needed - single, [[] for _ in range(parts)]
        for token in tokens[single:].tolist() if left > 0 else ():
            part = held[(token >> 20) % parts]
            for others in combinations(part, combined - 1):
                entry = np.array([*others, token], np.uint64)
                found.append(mix(np.array([np.bitwise_xor.reduce(mix(entry + salt))], np.uint64)))
            part.append(token)
            left -= len(part) >= combined
            if left <= 0:
                break
        entries += np.concatenate(found).view(np.int64).tolist()
    return entries


def _index(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(2)
        tokens = lists.flatten().field("token").to_numpy(zero_copy_only=False).view(np.uint64)
        counts = lists.flatten().field("texts").to_numpy(zero_copy_only=False)
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
        made = [index_entries(size, tokens[a:b], counts[a:b], percent)
                for size, a, b in zip(batch.column(1).to_pylist(), np.r_[0, ends[:-1]], ends)]
        lengths = np.array([len(m) for m in made], np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column(0).to_numpy(), lengths)), pa.array(np.repeat(batch.column(1).to_numpy(), lengths)),
             pa.array(np.concatenate([np.array(m, np.int64) for m in made]) if made else np.zeros(0, np.int64))],
            ["node", "size", "entry"])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets reach the threshold."""
    both = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return (pairs.join(sets.selectExpr("node as a", "size as a_size", "tokens as a_tokens"), "a")
            .join(sets.selectExpr("node as b", "size as b_size", "tokens as b_tokens"), "b")
            .filter(100 * both >= percent * (F.col("a_size") + F.col("b_size") - both)).select("a", "b"))


def _match(table: pa.Table, percent: int) -> pa.Table:
    """Compare the asking sets of a block with the others; one link for each other component is enough."""
    asks = table["asks"].to_numpy()
    nodes, sizes, groups = (table[c].to_numpy() for c in ("node", "size", "component"))
    tokens = table["tokens"].combine_chunks()
    rows = np.repeat(np.arange(len(asks)), tokens.value_lengths().to_numpy())
    _, codes = np.unique(tokens.flatten().to_numpy(), return_inverse=True)
    held = ~asks[rows]
    order = np.argsort(codes[held], kind="stable")
    owners = rows[held][order]
    begins = np.searchsorted(codes[held][order], np.arange(codes.max() + 2))
    bounds = np.searchsorted(rows, np.arange(len(asks) + 1))
    a, b = [], []
    for row in np.flatnonzero(asks):
        own = codes[bounds[row] : bounds[row + 1]]
        both = np.bincount(np.concatenate([owners[begins[c] : begins[c + 1]] for c in own]), minlength=len(asks))
        near = np.flatnonzero((100 * both >= percent * (sizes[row] + sizes - both)) & (groups != groups[row]) & ~asks)
        near = near[np.unique(groups[near], return_index=True)[1]]
        a += [nodes[row]] * len(near)
        b += nodes[near].tolist()
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_within(held: DataFrame, asking: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the texts that ask in a home and those it holds, for texts of different components.

    Both have columns home, node, size and component.  They are compared block against block, so that no pair becomes a
    row and no task holds more than two blocks.
    """
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("home").agg(F.ceil(F.sum("size") / BLOCK_TOKENS).alias(name))

    homes = blocks(held, "blocks").join(blocks(asking, "asked_blocks"), "home")
    columns = ["home", "asked", "block", "asks", "node", "size", "component", "tokens"]

    def placed(df: DataFrame, asks: bool) -> DataFrame:
        own, other = ("asked", "block") if asks else ("block", "asked")
        return (df.join(homes, "home").join(sets.select("node", "tokens"), "node")
                .withColumn(other, F.explode(F.expr(f"sequence(0, {'blocks' if asks else 'asked_blocks'} - 1)")))
                .withColumns({own: F.expr(f"abs(xxhash64(node)) % {'asked_blocks' if asks else 'blocks'}"), "asks": F.lit(asks)})
                .select(columns))

    return (placed(held, False).union(placed(asking, True)).groupBy("home", "asked", "block")
            .applyInArrow(lambda table: _match(table, percent), "a long, b long"))


def _home_links(state: DataFrame, index: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that are still missing between components.

    A home is the texts that share most entries with the same text.  Those outside its largest component ask in their own
    home, and every text asks in the homes that have more texts in one of its entries than its own home has.
    """
    sized = state.groupBy("home", "component").agg(F.sum("size").alias("tokens"))
    largest = sized.groupBy("home").agg(F.max_by("component", F.struct("tokens", "component")).alias("largest"))
    inside = state.join(largest, "home").filter("component <> largest").drop("largest")

    placed = index.select("entry", "node").join(state.select("node", "home"), "node")
    homes = placed.groupBy("entry", "home").agg(F.struct(F.count("*"), "home").alias("rank"))
    larger = homes.join(homes.select("entry", F.col("rank").alias("other")), "entry").filter("rank < other")
    visits = (placed.join(larger.select("entry", "home", F.col("other.home").alias("visited")), ["entry", "home"])
              .select("node", "visited").distinct())
    guests = state.drop("home").join(visits, "node").withColumnRenamed("visited", "home").select(state.columns)
    return _links_within(state, saved(inside.select(state.columns).union(guests), "asking"), sets, percent)


def jaccard_components(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                       percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` hundredths of their shingle sets.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; a set holds the distinct
    windows of ``words`` words, or the whole sequence of a shorter text.  Returns one row per input row: the key,
    ``n_shingles`` and ``component_id``, the smallest key reachable by links.  A null, empty or blank text has no
    shingles and links with nothing, so its component is its own key.  Repeated rows and repeated keys each keep
    their row; null keys are allowed and never name a component that has another key.  Other columns are ignored.
    """
    id_type = documents.schema[key].dataType
    texts = documents.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    sketch = T.StructType([T.StructField("id", id_type)] + [
        T.StructField(c, T.LongType()) for c in ("size", "node", "speaks", "known", "counted")] + [
        T.StructField("tokens", T.ArrayType(T.LongType()))])
    sketches = saved(texts.mapInArrow(lambda b: _sketch(b, words, percent), sketch), "shingles")

    nodes = (sketches.filter("size > 0").groupBy("node")
             .agg(F.first("size").alias("size"), F.sum("speaks").alias("speaks"), F.sum("known").alias("known"),
                  F.min("id").alias("id")))
    token = Window.partitionBy("token")
    shared = (sketches.select("node", "counted", F.posexplode("tokens").alias("at", "token"))
              .select("token", "node", (F.col("at") < F.col("counted")).alias("counts"))
              .withColumns({"low": F.min("node").over(token), "high": F.max("node").over(token)})
              .filter("counts and low < high").groupBy("node").agg(F.count("*").alias("found")))
    kept = saved(nodes.join(shared, "node", "left")
                 .filter("known + coalesce(found, 0) >= speaks * (1 + size div 10)").select("node", "id"), "screened")

    ids = kept.select("id").distinct()
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    whole = "node long, size long, tokens array<long>"
    sets = saved(texts.join(ids, texts["id"].eqNullSafe(ids["id"]), "left_semi").select("text")
                 .mapInArrow(lambda b: _whole_sets(b, words), whole)
                 .join(kept.select("node"), "node", "left_semi").dropDuplicates(["node"]), "sets")

    tokens = sets.select("node", "size", F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("texts")).filter("texts > 1")
    lists = (tokens.join(common, "token").groupBy("node", "size")
             .agg(F.collect_list(F.struct("token", "texts")).alias("tokens"))
             .filter(100 * F.size("tokens") >= percent * F.col("size")))
    index = saved(lists.mapInArrow(lambda b: _index(b, percent), "node long, size long, entry long"), "index")

    met = (index.join(kept, "node").groupBy("entry")
           .agg(F.min(F.struct("id", "node"))["node"].alias("b"), F.count("*").alias("texts")).filter("texts > 1"))
    nearest = (index.join(met, "entry").filter("node <> b").groupBy("node", "b").count()
               .groupBy(F.col("node").alias("a")).agg(F.max_by("b", F.struct("count", "b")).alias("b")))
    links = saved(_linked(nearest, sets, percent), "links")
    members = index.select("node").distinct()
    first = components(members, links)

    state = saved(first.join(index.groupBy("node").agg(F.first("size").alias("size")), "node")
                  .join(nearest.withColumnRenamed("a", "node"), "node", "left")
                  .select("node", "size", "component", F.coalesce("b", "node").alias("home")), "homes")
    final = components(members, links.union(_home_links(state, index, sets, percent)))

    named = nodes.join(final, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "id")
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    names = named.join(smallest, "component").select("node", "component_id")
    return (sketches.select("id", "size", "node").join(names, "node", "left")
            .select(F.col("id").alias(key), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id")))
