"""Streaming rolling sum with per-partition state.

State per topic partition holds the last ``n - 1`` values and the last
offset processed.  Each micro-batch's records of a partition are sorted by
offset; records at or below the last processed offset (redeliveries) are
dropped.  Output is append-only, and state and progress are checkpointed, so
a restart neither repeats nor loses a record.  The final rows equal the
batch rolling sum over the same records when records arrive in offset order
across micro-batches, as a broker delivers them per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _state_function(n: int, keys: list[str], value: str, order_by: str, output: str):
    """Build the per-group function; it imports what it needs so workers only need pandas."""

    def step(key, frames, state):
        from itertools import accumulate

        import numpy as np
        import pandas as pd

        if state.exists:
            last_offset, previous = state.get
            previous = list(previous)
        else:
            last_offset, previous = None, []
        parts = [f for f in frames if not f.empty]
        if not parts:
            return
        batch = pd.concat(parts, ignore_index=True)
        batch = batch.sort_values(order_by, kind="stable").drop_duplicates(order_by)
        if last_offset is not None:
            batch = batch[batch[order_by] > last_offset]
        if batch.empty:
            return
        # Numbers arrive as text: pandas turns a column of integers with nulls into floats, which round above 2**53.
        filled = batch[value].fillna("0").to_numpy(dtype=object).astype("int64")
        values = pd.arrays.IntegerArray(filled, batch[value].isna().to_numpy(dtype=bool))
        seq = np.concatenate([np.array([v or 0 for v in previous], dtype="int64"), filled])
        csum = np.concatenate([np.zeros(1, dtype="int64"), np.cumsum(seq)])
        ends = np.arange(len(previous) + 1, len(seq) + 1)
        starts = np.maximum(ends - n, 0)
        sums = csum[ends] - csum[starts]
        if np.abs(seq.astype("float64")).max() * n >= 2.0**63:
            # Add up as the batch form does, the value's own number last, and stop where that stops.
            for start, end in zip(starts, ends):
                window = [*seq[start : end - 1][::-1].tolist(), int(seq[end - 1])]
                if any(not -(2**63) <= total < 2**63 for total in accumulate(window)):
                    raise OverflowError(f"a rolling sum of {keys} = {key} exceeds 64 bits")
        out = pd.DataFrame({k: [key[i]] * len(batch) for i, k in enumerate(keys)})
        out[order_by] = batch[order_by].to_numpy()
        out[value] = values
        out[output] = sums
        tail = ([None if v is None else int(v) for v in previous]
                + [None if pd.isna(v) else int(v) for v in values])[-(n - 1):] if n > 1 else []
        state.update((int(batch[order_by].iloc[-1]), tail))
        yield out

    return step


def rolling_sum_stream(numbers: DataFrame, keys: list[str] | None = None, n: int = 3, value: str = "number",
                       order_by: str = "offset", output: str = "rolling_sum") -> DataFrame:
    """Append-mode stream of ``keys, offset, number, rolling_sum`` over a stream of numbers.

    A sum beyond 64 bits stops the stream, as it stops the batch form.
    """
    keys = list(keys or ["partition"])
    key_fields = [numbers.schema[k] for k in keys]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [
            T.StructField(order_by, T.LongType(), True),
            T.StructField(value, T.LongType(), True),
            T.StructField(output, T.LongType(), True),
        ]
    )
    state_schema = T.StructType([
        T.StructField("last_offset", T.LongType(), True),
        T.StructField("values", T.ArrayType(T.LongType(), True), True),
    ])
    rows = numbers.select(*keys, order_by, F.col(value).cast("bigint").cast("string").alias(value))
    return rows.groupBy(*keys).applyInPandasWithState(
        _state_function(n, keys, value, order_by, output), out_schema, state_schema, "append", "NoTimeout"
    )
