"""Rolling sums over ordered records, distributed by offset blocks.

A window partitioned only by topic partition would put every record of a
partition into one task.  Instead records are cut into blocks of
``block_size`` consecutive offsets.  Within a block, each record takes the
values before it from an ordinary row window.  The first records of a block
take the rest from the last ``n - 1`` records of the blocks before it: those
"tail" records form a sequence ``block_size / (n - 1)`` times shorter, whose
own predecessors are found the same way with blocks ``block_size`` times
larger.  After ``levels`` rounds the remaining sequence (about
``N (n-1)^levels / block_size^levels`` rows per topic partition) is small
enough for one window.  Every task is bounded by the block size, however
large a partition is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16
DEFAULT_LEVELS = 2


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def with_previous(df: DataFrame, value: str, order_by: str, keys: list[str], k: int,
                  block_size: int = DEFAULT_BLOCK, levels: int = DEFAULT_LEVELS, output: str = "_prev") -> DataFrame:
    """Add ``output``: the ``k`` values before each row within ``keys`` in ``order_by`` order, nearest first.

    Missing predecessors (at the start of a key) are null, as are null values.
    """
    if levels <= 0:
        w = Window.partitionBy(*keys).orderBy(order_by)
        return df.withColumn(output, F.array(*[F.lag(value, i).over(w) for i in range(1, k + 1)]))

    # Temporary columns carry the level, so the nested call's names never clash.
    blk, rn, rev, inside, halo, first = (f"{c}{levels}" for c in ("_blk", "_rn", "_rev", "_in", "_halo", "_first"))
    block = F.floor(F.col(order_by) / F.lit(block_size))
    in_block = Window.partitionBy(*keys, blk).orderBy(order_by)
    body = df.withColumn(blk, block).withColumns({
        rn: F.row_number().over(in_block),
        inside: F.array(*[F.lag(value, i).over(in_block) for i in range(1, k + 1)]),
        rev: F.row_number().over(Window.partitionBy(*keys, blk).orderBy(F.col(order_by).desc())),
    })

    # The last k rows of every block, and their own predecessors in that shorter sequence.
    tails = body.where(F.col(rev) <= k).select(*keys, order_by, value)
    tails = with_previous(tails, value, order_by, keys, k, min(block_size * block_size, 2**62), levels - 1, halo)
    # The earliest tail row of a block is preceded only by rows of earlier blocks:
    # its predecessors are the values the block's first rows are missing.
    first_tail = Window.partitionBy(*keys, blk).orderBy(order_by)
    halos = tails.withColumn(blk, block).withColumn(first, F.row_number().over(first_tail)) \
        .where(F.col(first) == 1).select(*keys, blk, halo)

    joined = body.join(halos, on=_null_safe_on(body, halos, keys + [blk]), how="left") \
        .select(body["*"], halos[halo])
    # Predecessor i of a row at block position r: in-block lag i when i < r,
    # else entry i - r + 1 of the block's halo.
    prev = F.transform(
        F.sequence(F.lit(1), F.lit(k)),
        lambda i: F.when(i < F.col(rn), F.element_at(F.col(inside), i))
        .otherwise(F.element_at(F.col(halo), i - F.col(rn) + 1)),
    )
    return joined.withColumn(output, prev).drop(blk, rn, rev, inside, halo)


def rolling_sum(df: DataFrame, value: str = "number", order_by: str = "offset",
                keys: list[str] | None = None, n: int = 3, block_size: int = DEFAULT_BLOCK,
                output: str = "rolling_sum", levels: int = DEFAULT_LEVELS) -> DataFrame:
    """Sum of each row's ``value`` and the ``n - 1`` rows before it within ``keys``.

    Rows are ordered by ``order_by`` (unique within ``keys``).  Null values
    add nothing; a window of nulls sums to 0; partial windows at the start
    count.
    """
    keys = list(keys or ["partition"])
    if n < 1:
        raise ValueError("window length must be positive")
    zero = F.lit(0).cast("bigint")
    own = F.coalesce(F.col(value).cast("bigint"), zero)
    if n == 1:
        return df.withColumn(output, own)
    with_prev = with_previous(df, value, order_by, keys, n - 1, block_size, levels)
    before = F.aggregate(F.col("_prev"), zero, lambda acc, x: acc + F.coalesce(x.cast("bigint"), zero))
    return with_prev.withColumn(output, own + before).drop("_prev")
