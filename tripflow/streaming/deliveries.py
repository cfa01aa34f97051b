"""Let each record of a topic through once, whatever the order and number of its deliveries.

The offsets seen are kept as bit sets, one per block of offsets, so the state grows by a bit per record.  Offsets of one
block are dealt out over several sets, so that the newest block of a busy partition is not the work of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Offsets in a block, and the sets that it is dealt out over.
BLOCK, LANES = 1 << 16, 8


def _first_seen(key, frames, state):
    import numpy as np

    seen = np.zeros(BLOCK // LANES, bool)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)).astype(bool)
    for frame in frames:
        place = (frame["offset"].to_numpy() % BLOCK) // LANES
        _, first = np.unique(place, return_index=True)
        first = np.sort(first[~seen[place[first]]])
        seen[place] = True
        yield frame.iloc[first]
    state.update((np.packbits(seen).tobytes(),))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """The first delivery of each (topic, partition, offset) of a stream of records with these and any other columns.

    Append mode.  The result is the same for every order of arrival, number of micro-batches and restart.
    """
    # Times pass through Python as numbers, which no time zone shifts.
    times = [f.name for f in messages.schema if isinstance(f.dataType, T.TimestampType)]
    rows = messages.withColumns({c: F.unix_micros(c) for c in times}).withColumns(
        {"_block": F.floor(F.col("offset") / BLOCK), "_lane": F.pmod("offset", F.lit(LANES))})
    once = rows.groupBy("topic", "partition", "_block", "_lane").applyInPandasWithState(
        _first_seen, rows.schema, T.StructType([T.StructField("seen", T.BinaryType())]), "append", "NoTimeout")
    return once.drop("_block", "_lane").withColumns({c: F.timestamp_micros(c) for c in times})
