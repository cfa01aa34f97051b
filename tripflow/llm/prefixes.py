"""The tree of common beginnings of conversations, from their sorted order.

In sorted order, the conversations that begin alike stand together.  How many first turns two neighbours share is
their common length; the members of a prefix reach as far to both sides as no common length falls below its depth.  A
table of minima over all stretches of two, four, eight... neighbours finds both ends by binary search, for every prefix
by itself.

Equal conversations are one entry with a weight.  The sorted entries are cut into blocks, one task each.  Prefixes that
go on beyond a block give a part of their figures from each block, and these parts add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.tables import saved

#: Different conversations in a block.
BLOCK = 20_000
#: Conversation numbers that are joined to one text before they are hashed.
LISTED = 4096


class Minima:
    """Least value of any stretch of an array: one row of minima for each power of two."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while len(self.rows[-1]) > (half := 1 << len(self.rows) - 1):
            self.rows.append(np.minimum(self.rows[-1][:-half], self.rows[-1][half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.rows[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.rows[k][first[at]], self.rows[k][last[at] - (1 << k) + 1])
        return out


def extents(common: np.ndarray, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last entry that share the first ``depth`` turns of entry ``at``.

    ``common[i]`` is how many first turns entry i shares with the one before it; its first value is not used.
    """
    left, right, table = at.copy(), at.copy(), Minima(common)
    for k in reversed(range(len(table.rows))):
        step, row = 1 << k, table.rows[k]
        fits = np.flatnonzero(right + step < len(common))
        fits = fits[row[right[fits] + 1] >= depth[fits]]
        right[fits] += step
        fits = np.flatnonzero(left >= step)
        fits = fits[row[left[fits] - step + 1] >= depth[fits]]
        left[fits] -= step
    return left, right


def common_lengths(codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Turns that each entry shares with the one before it; ``begins`` has one more value than there are entries."""
    lengths = np.diff(begins)
    shortest = np.minimum(lengths[1:], lengths[:-1])
    ends = np.cumsum(shortest + 1)
    starts = ends - shortest - 1
    within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(starts, shortest + 1)
    over = within == np.repeat(shortest, shortest + 1)
    own, other = (np.where(over, 0, np.repeat(b, shortest + 1) + within) for b in (begins[1:-1], begins[:-2]))
    differ = np.flatnonzero(over | (codes[own] != codes[other])) if len(codes) else np.flatnonzero(over)
    return np.r_[0, differ[np.searchsorted(differ, starts)] - starts].astype(np.int64)


def _names(codes: np.ndarray, depth: int) -> np.ndarray:
    """A name for each of the first ``depth`` + 1 prefixes of an entry, the same in every block."""
    digest, names = blake2b(digest_size=16), []
    for code in [None, *codes[: max(depth, 0)]]:
        if code is not None:
            digest.update(code.tobytes())
        names.append(digest.hexdigest())
    return np.array(names, object)


def _block_nodes(table: pa.Table) -> pa.Table:
    """All prefixes in one block of sorted entries, with the figures of their members in it."""
    table = table.sort_by("at")
    before, after = table["before"][0].as_py(), table["after"][0].as_py()
    paths, sizes = table["path"].combine_chunks(), table["sizes"].combine_chunks()
    codes, lengths = paths.flatten().to_numpy(), paths.value_lengths().to_numpy().astype(np.int64)
    begins, last = np.r_[0, np.cumsum(lengths)], len(lengths) - 1
    spoken = np.r_[0, np.cumsum(sizes.flatten().to_numpy())]
    members, names = table["members"].to_numpy(), Minima(table["conv_id"].to_numpy())

    common = common_lengths(codes, begins)
    common[0] = before
    follows = np.r_[common[1:], after]
    known = np.r_[-1, common[1:]]  # the first entry proposes all its prefixes, those of earlier blocks too
    at = np.repeat(np.arange(last + 1), lengths - known)
    depth = np.arange(1, len(at) + 1) - np.repeat(np.cumsum(lengths - known) - lengths, lengths - known)
    left, right = extents(common, at, depth)
    upper_left, upper_right = extents(common, at, depth - 1)

    def total(values: np.ndarray) -> np.ndarray:
        return np.r_[0, np.cumsum(values)]

    def up_to(entry: np.ndarray, turns: np.ndarray) -> np.ndarray:
        return spoken[begins[entry] + np.maximum(turns, 0)] - spoken[begins[entry]]

    def goes_on(first: np.ndarray, final: np.ndarray, turns: np.ndarray) -> np.ndarray:
        return (first == 0) & (turns <= before) | (final == last) & (turns <= after)

    every = np.arange(last + 1)
    whole = up_to(every, lengths)
    weights, heard, fresh = total(members), total(members * whole), total(whole - up_to(every, common))
    n_convs = weights[right + 1] - weights[left]
    # A text of a prefix counts once for each member, less once where the prefix begins.
    said = heard[right + 1] - heard[left] - n_convs * up_to(left, depth - 1)
    first_said = fresh[right + 1] - fresh[left + 1] + whole[left] - up_to(left, np.maximum(depth - 1, common[left]))
    branches = np.sort(common[1:] * (last + 2) + every[1:])
    children = (np.searchsorted(branches, depth * (last + 2) + right, "right")
                - np.searchsorted(branches, depth * (last + 2) + left, "right")
                + ((lengths[left] > depth) & ((left > 0) | (depth >= before))))
    leaves = total(follows < lengths)

    opened, upper_opened = goes_on(left, right, depth), goes_on(upper_left, upper_right, depth - 1) & (depth > 0)
    first_names = _names(codes[: lengths[0]], before)
    last_names = _names(codes[begins[last] :], after)

    def named(where: np.ndarray, first: np.ndarray, turns: np.ndarray) -> pa.Array:
        out = np.full(len(at), None, object)
        early = where & (first == 0) & (turns <= before)
        out[early] = first_names[turns[early]]
        late = where & ~early
        out[late] = last_names[turns[late]]
        return pa.array(out, pa.string())

    upper = names.least(upper_left, upper_right)
    ends = table["ends"].combine_chunks().take(pa.array(np.where(depth == lengths[left], left, -1), pa.int64(), mask=depth != lengths[left]))
    return pa.table({
        "block": pa.array(np.full(len(at), table["block"][0].as_py()), pa.int64()),
        "name": named(opened, left, depth), "upper": named(upper_opened, upper_left, depth - 1),
        "conv_id": names.least(left, right), "depth": depth,
        "parent_conv_id": pa.array(upper, pa.int64(), mask=(depth == 0) | upper_opened), "n_convs": n_convs,
        "n_children": children.astype(np.int64), "n_leaves": leaves[right + 1] - leaves[left],
        "saved_tokens": said - first_said, "ends": ends})


NODES = ("block long, name string, upper string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends string")


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the lists of each entry, which follow each other in order, as one comma-joined text."""
    key, digest = None, None
    for batch in batches:
        done: list[tuple] = []
        for a, b, listed in zip(*(c.to_pylist() for c in batch.columns)):
            if key == (a, b):
                digest.update(b"," + listed.encode())
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = (a, b), sha256(listed.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "chained"), row)) for row in done], CHAINED)
    if key:
        yield pa.RecordBatch.from_pylist([{"a": key[0], "b": key[1], "chained": digest.hexdigest()}], CHAINED)


CHAINED = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("chained", pa.string())])


def _entries(turns: DataFrame, conversations: DataFrame, listed: int) -> DataFrame:
    """Different conversations as sequences of turn hashes, with their number, smallest member and member hash."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("code"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    alone = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"))
    paths = (rows.union(alone).filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select("conv_id", F.col("turns.code").alias("path"), F.col("turns.size").alias("sizes"))
             .withColumns({"a": F.xxhash64("path"), "b": F.xxhash64(F.lit(1), F.col("path")), "part": F.floor(F.col("conv_id") / listed)}))
    lists = saved(paths.groupBy("a", "b", "part").agg(
        F.first("path").alias("path"), F.first("sizes").alias("sizes"), F.count("*").alias("members"), F.min("conv_id").alias("conv_id"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("listed")), "equal-conversations")
    entries = lists.groupBy("a", "b").agg(
        F.first("path").alias("path"), F.first("sizes").alias("sizes"), F.sum("members").alias("members"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("lists"), F.sha2(F.min("listed"), 256).alias("only"))
    long = entries.filter("lists > 1").select("a", "b")
    chained = (lists.join(long, ["a", "b"], "left_semi").repartition("a", "b").sortWithinPartitions("a", "b", "part")
               .select("a", "b", "listed").mapInArrow(_chained, "a long, b long, chained string"))
    return (entries.join(chained, ["a", "b"], "left")
            .select("path", "sizes", "members", "conv_id", F.coalesce("chained", "only").alias("ends")))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame, block: int = BLOCK, listed: int = LISTED) -> DataFrame:
    """Every distinct sequence of first turns that a conversation begins with, and what its members share.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns count as equal when role and text are.
    ``conversations`` has the ``conv_id`` of all conversations, also of those without turns.  Returns one row per
    prefix, from the empty one (``depth`` 0): ``conv_id``, its smallest member; ``depth``; ``parent_conv_id``, that of
    the prefix one turn shorter; ``n_convs``, its members; ``n_children``, the prefixes one turn longer; ``n_leaves``,
    the prefixes from here on that no other continues; ``saved_tokens``, the bytes of text saved if every prefix from
    here on kept its last text once instead of once per member; ``ends_sha256``, the hash of the ascending,
    comma-joined numbers of the members that end here.

    A null role or text counts as empty.  Turns go by number, those without one first and equal numbers in a fixed order;
    a repeated row is a further turn.  Rows without ``conv_id`` take no part, other columns are ignored, and without
    conversations there are no rows.  A conversation must fit in a task as a list of 16 bytes per turn.
    """
    entries = saved(_entries(turns, conversations, listed), "conversation-entries")
    blocks = max(1, -(-entries.count() // block))
    ordered = saved(entries.repartitionByRange(blocks, "path").sortWithinPartitions("path")
                    .withColumn("at", F.monotonically_increasing_id()).withColumn("block", F.expr("at >> 33")), "sorted-conversations")

    def shared(a: str, b: str):
        alike = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
        return F.coalesce(F.array_position(alike, False) - 1, F.lit(-1))

    order = Window.orderBy("block")
    borders = (ordered.groupBy("block").agg(F.min("path").alias("first"), F.max("path").alias("last"))
               .withColumns({"earlier": F.lag("last").over(order), "later": F.lead("first").over(order)})
               .select("block", shared("earlier", "first").alias("before"), shared("last", "later").alias("after")))
    nodes = saved(ordered.join(borders, "block").groupBy("block").applyInArrow(_block_nodes, NODES), "prefixes")

    parts = nodes.filter("name is not null")
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    across = saved(parts.groupBy("name").agg(F.first("upper").alias("upper"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                             *[F.sum(c).alias(c) for c in figures], F.max("ends").alias("ends")), "long-prefixes")
    upper = across.select(F.col("name").alias("upper"), F.col("conv_id").alias("upper_conv_id"))
    # By block, no parent has more children than a block holds.
    placed = parts.select("block", F.col("name").alias("upper")).join(upper, "upper")
    inside = nodes.filter("name is null")
    columns = ["conv_id", "depth", "parent_conv_id", *figures, F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    return (inside.filter("upper is null").select(columns)
            .union(inside.filter("upper is not null").drop("parent_conv_id").join(placed, ["block", "upper"])
                   .withColumnRenamed("upper_conv_id", "parent_conv_id").select(columns))
            .union(across.join(upper, "upper", "left").withColumnRenamed("upper_conv_id", "parent_conv_id").select(columns)))
