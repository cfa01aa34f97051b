"""Remove passages that earlier documents already have, found as runs of consecutive sentences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.tables import saved
from tripflow.llm.words import Run, mix, runs

#: A run takes sentences until it has this many of them and of words; one sentence of ``LONG`` words is a run too.
LEAST_SENTENCES, LEAST_WORDS, LONG = 2, 16, 40
#: Where the last so many words end no sentence, one word in ``CUT_RATE`` does, chosen by its and its predecessor's hash.
UNBROKEN, CUT_RATE = 12, 4
#: Hashes of repeated runs sent to every task, 8 bytes each; more go through a shuffle join.
BROADCAST_ROWS = 4_000_000

_STOP = np.zeros(256, bool)
_STOP[list(b".!?")] = True


def sentence_runs(run: Run) -> tuple[np.ndarray, ...]:
    """Sentences of a run of texts, and the shortest sufficient runs that begin or end with each of them.

    A sentence ends with a word that ends in a full stop, exclamation or question mark, or with its line.  Longer
    stretches without an end are cut where the words themselves decide, so a passage that two texts share is cut alike
    in both.  Returns each sentence's first byte, the index of every text's first sentence (one more at the end), and
    for every run of sentences the first one, the last one and the hash of its words.
    """
    starts, ends, bounds = run.words()
    feeds = np.r_[0, np.cumsum(run.data == 10)]
    last = np.ones(len(starts), bool)
    last[:-1] = _STOP[run.data[ends[:-1] - 1]] | (feeds[starts[1:]] > feeds[ends[:-1]])
    last[bounds[1:][bounds[1:] > 0] - 1] = True
    words = run.hashes(starts, ends, fold=True)
    before, place = np.r_[np.zeros(1, np.uint64), words][:-1], np.arange(len(words))
    unbroken = place - np.maximum.accumulate(np.where(last, place, -1)) >= UNBROKEN
    last |= unbroken & ((mix(before * np.uint64(3) + words) % np.uint64(CUT_RATE) == 0) | (before == words))
    stop = np.flatnonzero(last) + 1
    start = np.r_[0, stop[:-1]].astype(np.int64)[: len(stop)]
    of_text = np.searchsorted(start, bounds)
    at = np.arange(len(start))
    text_start, text_end = np.repeat(of_text[:-1], np.diff(of_text)), np.repeat(of_text[1:], np.diff(of_text))
    long = stop - start >= LONG
    last_one = np.where(long, at, np.maximum(np.searchsorted(stop, start + LEAST_WORDS), at + LEAST_SENTENCES - 1))
    forward = last_one < text_end
    first_one = np.where(long, at, np.minimum(np.searchsorted(start, stop - LEAST_WORDS, "right") - 1, at - LEAST_SENTENCES + 1))
    backward = first_one >= text_start
    backward[backward] = last_one[first_one[backward]] != at[backward]
    first, final = np.r_[at[forward], first_one[backward]], np.r_[last_one[forward], at[backward]]
    # The hash of a stretch of words comes from one running sum over the words' hashes.
    up = np.multiply.accumulate(np.r_[1, np.full(len(words), 0x9E3779B97F4A7C15, np.uint64)].astype(np.uint64))
    down = np.multiply.accumulate(np.r_[1, np.full(len(words), pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64)].astype(np.uint64))
    sums = np.r_[np.zeros(1, np.uint64), np.cumsum(words * up[:-1])]
    return starts[start], of_text, first, final, mix((sums[stop[final]] - sums[start[first]]) * down[start[first]])


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in runs(batch.column(1)):
            _, of_text, first, last, hashes = sentence_runs(run)
            rows = np.repeat(np.arange(len(of_text) - 1), np.diff(of_text))[first]
            whole = run.hashes(run.offsets[:-1], run.offsets[1:]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch.column(0).take(pa.array(rows + run.first)), pa.array(whole[rows]),
                 pa.array((first - of_text[rows]).astype(np.int32)), pa.array((last - of_text[rows]).astype(np.int32))],
                ["span", "id", "whole", "first", "last"])


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in runs(batch.column(0)):
            found, times = np.unique(sentence_runs(run)[-1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times > 1)], ["span", "again"])


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, texts = [], [], []
        lists = batch.column(batch.num_columns - 1).to_pylist()
        column = batch.column(batch.num_columns - 2)
        nulls = column.is_null().to_numpy(zero_copy_only=False)
        for run in runs(column):
            begin, of_text, *_ = sentence_runs(run)
            whole = run.hashes(run.offsets[:-1], run.offsets[1:]).view(np.int64)
            for i, (a, b) in enumerate(zip(of_text[:-1], of_text[1:])):
                drop = np.zeros(b - a, bool)
                for span in lists[run.first + i] or ():
                    if span["whole"] == whole[i]:
                        drop[span["first"] : span["last"] + 1] = True
                low, high = run.offsets[i], run.offsets[i + 1]
                edges = np.r_[begin[a:b], high] if b > a else np.array([high])
                parts = [run.data[low : edges[0]], *(run.data[edges[j] : edges[j + 1]] for j in np.flatnonzero(~drop))]
                counts.append(b - a)
                removed.append(int(drop.sum()))
                texts.append(None if nulls[run.first + i] else b"".join(p.tobytes() for p in parts).decode())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
            [*batch.schema.names[:-2], "n_sentences", "n_removed", "text"])


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every sentence that lies in a run of sentences which an earlier place in the table also has.

    The first place is the one with the smallest key, then the earliest in the text.  Runs compare by their words, with
    A-Z lower-cased, whatever the white space.  Returns one row per input row: the key, ``n_sentences``, ``n_removed``
    and ``text`` without the removed sentences.  A null text stays null and an empty one empty.  Repeated rows (equal
    key and text) count as one document and are cut alike.  Rows with a null key are neither cut nor first.
    Other columns are ignored.
    """
    source = documents.select(F.col(key).alias("id"), F.col(text).cast("string").alias("whole text"))
    id_field = T.StructField("id", documents.schema[key].dataType)
    held = source.filter("id is not null")
    # Most runs occur once.  Bare hashes find the others, and only those are written with their places.
    common = saved(held.select("whole text").mapInArrow(_hashes, "span long, again boolean").groupBy("span")
                   .agg(F.count("*").alias("batches"), F.max("again").alias("again")).filter("again or batches > 1").select("span"), "repeated-hashes")
    common = F.broadcast(common) if common.count() <= BROADCAST_ROWS else common
    spans = saved(held.mapInArrow(_spans, T.StructType(
        [T.StructField("span", T.LongType()), id_field, T.StructField("whole", T.LongType()),
         T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType())])).join(common, "span", "left_semi"), "repeated-runs")
    place = F.struct("id", "whole", "first")
    repeated = spans.groupBy("span").agg(F.min(place).alias("origin"))
    covered = (spans.join(repeated, "span").filter(place != F.col("origin")).select("id", "whole", "first", "last").distinct()
               .groupBy("id").agg(F.collect_list(F.struct("whole", "first", "last")).alias("covered")))
    out = T.StructType([id_field, T.StructField("n_sentences", T.LongType()), T.StructField("n_removed", T.LongType()),
                        T.StructField("text", T.StringType())])
    return (source.join(covered, "id", "left").select("id", "whole text", "covered").mapInArrow(_cleaned, out)
            .withColumnRenamed("id", key))
