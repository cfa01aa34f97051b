"""Quality rules that measure how much of a text repeats itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.words import Run, mix, runs, windows

#: Largest share of a text's word characters that may lie in repeated n-grams, by n.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's word characters that may lie in repeated lines.
LINE_LIMIT = 0.20
#: The basic rule: at least so many words, and at most so many of 100 in repeated windows.
LEAST_WORDS, WINDOW, WINDOW_PERCENT = 20, 8, 30

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["dup_line_share"] + [f"dup_{n}gram_share" for n in NGRAM_LIMITS]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether an equal one comes earlier, and whether an equal one exists at all."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] |= same
    any_[order[:-1]] |= same
    return later, any_


def _covered(starts: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a window of ``size`` words from one of the starts."""
    change = np.zeros(count + 1, np.int64)
    change[starts] += 1
    change[np.minimum(starts + size, count)] -= 1
    return np.cumsum(change)[:-1] > 0


def measure(run: Run) -> dict[str, np.ndarray]:
    """All counts and shares for each text of a run."""
    starts, ends, bounds = run.words()
    texts = len(run.offsets) - 1
    text_of = np.repeat(np.arange(texts), np.diff(bounds))
    points = run.code_points()
    lengths = points[ends] - points[starts]

    def total(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(values)][borders]).astype(np.int64)

    out = {"n_words": np.diff(bounds), "word_chars": total(lengths, bounds),
           "n_symbols": total(_SYMBOL[run.data], run.offsets)}
    chars = np.maximum(out["word_chars"], 1)

    begin, end, line_bounds = run.lines()
    first_word, last_word = np.searchsorted(starts, begin), np.searchsorted(starts, end)
    line_text = np.repeat(np.arange(texts), np.diff(line_bounds))
    again, _ = _repeats(mix(run.hashes(begin, end) + line_text.astype(np.uint64)))
    again &= last_word > first_word
    before = np.r_[0, np.cumsum(lengths)]
    out["n_dup_lines"] = total(again, line_bounds)
    out["dup_line_share"] = total(again * (before[last_word] - before[first_word]), line_bounds) / chars

    hashes = run.hashes(starts, ends)
    out["n_repeat_words"] = np.zeros(texts, np.int64)
    at = np.arange(len(hashes))
    for size in NGRAM_LIMITS:
        # A repeated n-gram begins with a repeated (n-1)-gram, so each length looks only where the last one repeats.
        at = at[at + size <= bounds[text_of[at] + 1]] if len(at) else at
        grams = windows(hashes, size)[at]
        later, repeated = _repeats(mix(grams + text_of[at].astype(np.uint64)))
        out[f"dup_{size}gram_share"] = total(lengths * _covered(at[later], size, len(hashes)), bounds) / chars
        at = at[repeated]
        if size == WINDOW:
            out["n_repeat_words"] = total(_covered(at, size, len(hashes)), bounds)
    return out


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [measure(run) for run in runs(batch.column(batch.num_columns - 1))]
        columns = [pa.array(np.concatenate([p[c] for p in parts]) if parts else [], pa.int64() if c in COUNTS else pa.float64())
                   for c in COUNTS + SHARES]
        yield pa.RecordBatch.from_arrays(batch.columns[:-1] + columns, batch.schema.names[:-1] + COUNTS + SHARES)


def repetition_rules(documents: DataFrame, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Measure repetition in every text and say whether to keep it.

    Words are runs of characters other than ASCII white space.  Returns the ``carry`` columns, one row per input row,
    with ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of #*$%&|<>), ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words in 8-word windows that occur twice or more), the share
    of word characters in repeated lines and in n-grams that occurred before, ``base_failed`` (too few words, or too
    many in repeated windows) and ``kept`` (the basic rule holds and no share exceeds its limit).

    A null or empty text has zero words and is not kept.  Repeated rows each get their row.  Other columns are ignored.
    """
    source = documents.select(*[F.col(c) for c in carry], F.col(text).cast("string").alias("measured text"))
    schema = T.StructType([documents.schema[c] for c in carry] + [T.StructField(c, T.LongType()) for c in COUNTS]
                          + [T.StructField(c, T.DoubleType()) for c in SHARES])
    rows = source.mapInArrow(_measured, schema)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > WINDOW_PERCENT * F.col("n_words"))
    within = F.col("dup_line_share") <= LINE_LIMIT
    for size, limit in NGRAM_LIMITS.items():
        within &= F.col(f"dup_{size}gram_share") <= limit
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & within)
