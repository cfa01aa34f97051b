"""A quality classifier trained without labels, from overlapping rules of thumb.

Several rules each call a text good or bad or say nothing.  Expectation-maximisation over the counts of their joint
votes estimates how accurate each rule is, and so how likely a text with given votes is good.  A linear scorer over
hashed byte trigrams learns these likelihoods from a bounded sample and then scores every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.repetition import measure
from tripflow.llm.words import Run, runs

BAD, GOOD, SILENT = 0, 1, 2
RULES = 6
BUCKETS = 1 << 14
#: About so many texts train the scorer, chosen by a hash of key and text.
TRAINING_TEXTS = 4000
STEPS = 300
#: A text is kept from this quality on; low, so that unusual good texts stay.
KEPT_FROM = 0.1

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?")] = True


def votes(run: Run) -> np.ndarray:
    """Each rule's vote on each text of a run, one column per rule."""
    found = measure(run)
    starts, ends, bounds = run.words()
    words = np.maximum(found["n_words"], 1)

    def total(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags)][borders])

    letters = np.maximum(total(_LETTER[run.data], run.offsets), 1)
    upper = total(_UPPER[run.data], run.offsets) / letters
    symbols = found["n_symbols"] / words
    repeated = found["n_repeat_words"] / words
    length = found["word_chars"] / words
    stops = total(_STOP[run.data[ends - 1]], bounds) / words
    lengths = ends - starts
    short = total(lengths <= 3, bounds) / words

    def rule(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
        return np.where(bad, BAD, np.where(good, GOOD, SILENT))

    return np.stack([rule(upper > 0.4, upper < 0.15), rule(symbols > 0.2, symbols < 0.02), rule(repeated > 0.3, repeated < 0.02),
                     rule((length < 2.5) | (length > 12), (length > 3.5) & (length < 8)),
                     rule((stops < 0.01) | (stops > 0.5), (stops > 0.03) & (stops < 0.25)),
                     rule((short < 0.05) | (found["n_words"] < 10), (short > 0.15) & (found["n_words"] >= 30))], 1)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [votes(run) @ 3 ** np.arange(RULES) for run in runs(batch.column(0))]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(codes) if codes else [], pa.int64())], ["votes"])


def estimate(codes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns each pattern's likelihood of a good text, and for good and bad texts each rule's chance of each vote.
    The rules start out as right nine times of ten when they speak.
    """
    cast = codes[:, None] // 3 ** np.arange(RULES) % 3
    good = np.clip(((cast == GOOD).sum(1) + 1) / ((cast != SILENT).sum(1) + 2), 0.05, 0.95)
    chances = np.zeros((2, RULES, 3))
    for _ in range(rounds):
        for side, weight in enumerate((1 - good, good)):
            held = np.stack([((cast == v) * (weight * counts)[:, None]).sum(0) for v in range(3)], 1) + 1
            chances[side] = held / held.sum(1, keepdims=True)
        share = np.clip((good * counts).sum() / counts.sum(), 0.001, 0.999)
        odds = np.log(share / (1 - share)) + (np.log(chances[1]) - np.log(chances[0]))[np.arange(RULES), cast].sum(1)
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good, chances


def trigrams(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of a run, and for each text the index of its first one (one more at the end)."""
    data = run.data.astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(run.offsets), np.int64)
    codes = (data[:-2] * np.uint32(65536) + data[1:-1] * np.uint32(256) + data[2:]) * np.uint32(2654435761) >> np.uint32(18)
    ends = np.minimum(run.offsets, len(codes))
    return codes.astype(np.int64), ends


def _train(table: pa.Table, likely: dict[int, float]) -> pa.Table:
    """Fit the linear scorer to the sample's likelihoods by gradient steps on the logistic loss."""
    rows, codes, shares, goal = [], [], [], []
    for run in runs(table["text"]):
        wanted = votes(run) @ 3 ** np.arange(RULES)
        grams, bounds = trigrams(run)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            found, times = np.unique(grams[a:b], return_counts=True)
            rows.append(np.full(len(found), len(goal)))
            codes.append(found)
            shares.append(np.sqrt(times / max(times.sum(), 1)))
            goal.append(likely.get(int(wanted[i]), 0.5))
    row, code, value, target = np.concatenate(rows), np.concatenate(codes), np.concatenate(shares), np.array(goal)
    weights, bias, speed = np.zeros(BUCKETS), 0.0, np.zeros(BUCKETS)
    each = np.where(target > 0.5, 0.5 / max((target > 0.5).sum(), 1), 0.5 / max((target <= 0.5).sum(), 1))
    for _ in range(STEPS):
        score = np.bincount(row, weights[code] * value, minlength=len(target)) + bias
        miss = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target) * each
        speed = 0.9 * speed + np.bincount(code, miss[row] * value, minlength=BUCKETS) + 1e-5 * weights
        weights -= 5 * speed
        bias -= 5 * miss.sum()
    return pa.table({"weights": pa.array([np.r_[weights, bias]], pa.list_(pa.float64()))})


def _scored(batches: Iterator[pa.RecordBatch], weights: np.ndarray, likely: dict[int, float]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label, score = [], []
        for run in runs(batch.column(1)):
            label += [likely.get(int(c), 0.5) for c in votes(run) @ 3 ** np.arange(RULES)]
            grams, bounds = trigrams(run)
            for a, b in zip(bounds[:-1], bounds[1:]):
                times = np.bincount(grams[a:b])
                found = np.flatnonzero(times)
                score.append(weights[-1] + weights[found] @ np.sqrt(times[found] / max(b - a, 1)))
        chance = 1 / (1 + np.exp(-np.clip(np.array(score, float), -30, 30)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(label, pa.float64()), pa.array(chance)],
                                         [batch.schema.names[0], "weak_label", "quality"])


def classify_quality(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text from 0 (bad) to 1 (good), without labelled data.

    Returns one row per input row: the key, ``weak_label`` (what the rules' votes say), ``quality`` (what the trained
    scorer says) and ``kept`` (quality of at least ``KEPT_FROM``).  A null text counts as empty.  All texts vote; about
    ``TRAINING_TEXTS`` of them, chosen by hash, train the scorer.  Repeated rows and null keys each keep their row.  An
    empty table gives an empty result.  Other columns are ignored.
    """
    source = documents.select(F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    # At most three votes to the power of the rules: a few hundred rows whatever the input.
    patterns = source.select("text").mapInArrow(_coded, "votes long").groupBy("votes").count().orderBy("votes").toPandas()
    total = int(patterns["count"].sum())
    likely, weights = {}, np.zeros(BUCKETS + 1)
    if total:
        good, _ = estimate(patterns["votes"].to_numpy(), patterns["count"].to_numpy().astype(float))
        likely = dict(zip(patterns["votes"].tolist(), good.tolist()))
        share = min(1.0, TRAINING_TEXTS / total)
        sample = source.filter(F.pmod(F.xxhash64("id", "text"), F.lit(1_000_000_007)) < int(share * 1_000_000_007) + 1)
        fitted = sample.withColumn("sample", F.lit(1)).groupBy("sample").applyInArrow(lambda t: _train(t, likely), "weights array<double>").first()
        weights = np.array(fitted[0]) if fitted else weights
    schema = T.StructType([T.StructField("id", documents.schema[key].dataType), T.StructField("weak_label", T.DoubleType()),
                           T.StructField("quality", T.DoubleType())])
    return (source.mapInArrow(lambda b: _scored(b, weights, likely), schema)
            .withColumn("kept", F.col("quality") >= KEPT_FROM).withColumnRenamed("id", key))
