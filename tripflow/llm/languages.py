"""Language of web pages, from the text and from where and how it is published.

Four kinds of evidence multiply: how likely the page's text is in each language, the language its markup declares, the
last part of its address, and what other pages of its host are written in.  Grouped aggregation over all pages
estimates how far declarations and suffixes can be trusted, and smooths each host's languages towards those of its
domain, its suffix and the whole crawl.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tables import saved
from tripflow.llm.words import runs

BUCKETS = 1 << 14
#: Text evidence counts as that of so many words at most, since words of one text are not independent.
TEXT_WEIGHT = 25.0
#: How many pages' worth of belief each level takes from the level above.
SMOOTHING = 5.0

_HIDDEN = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)


def _word_buckets(run) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, bounds = run.words()
    return (run.hashes(starts, ends, fold=True) >> np.uint64(64 - 14)).astype(np.int64), bounds


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words per language and bucket, added up over a partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for name in pc.unique(batch.column(0)).to_pylist():
            part = batch.filter(pc.equal(batch.column(0), name)).column(1)
            held = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
            for run in runs(part):
                held += np.bincount(_word_buckets(run)[0], minlength=BUCKETS)
    for name, held in totals.items():
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(found)), pa.array(found), pa.array(held[found])],
                                         ["language", "bucket", "words"])


def word_model(texts: DataFrame, text: str = "text", language: str = "lang") -> tuple[list[str], np.ndarray]:
    """Log-chances of hashed words in each labelled language, from all labelled texts; rows without a label or text are skipped."""
    counts = (texts.select(F.col(language).cast("string").alias("language"), F.col(text).cast("string").alias("text")).dropna()
              .mapInArrow(_counted, "language string, bucket long, words long").groupBy("language", "bucket")
              .agg(F.sum("words").alias("words")).toPandas())
    names = sorted(counts["language"].unique())
    table = np.full((len(names), BUCKETS), 0.5)
    table[[names.index(x) for x in counts["language"]], counts["bucket"]] += counts["words"]
    return names, np.log(table / table.sum(1, keepdims=True))


def visible_text(html: str | None) -> str:
    """Text outside tags, comments, scripts and styles."""
    return _HIDDEN.sub(" ", html or "")


def _likelihoods(batches: Iterator[pa.RecordBatch], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            rows = []
            for run in runs(pa.array([visible_text(x) for x in part.column(part.num_columns - 1).to_pylist()], pa.string())):
                buckets, bounds = _word_buckets(run)
                sums = np.concatenate([np.zeros((len(model), 1)), np.cumsum(model[:, buckets], 1)], 1)
                words = np.diff(bounds)
                rows.append((sums[:, bounds[1:]] - sums[:, bounds[:-1]]) / np.maximum(words, 1) * np.minimum(words, TEXT_WEIGHT))
            found = np.concatenate(rows, 1).T
            found = np.exp(found - found.max(1, keepdims=True))
            found /= found.sum(1, keepdims=True)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(list(found), pa.list_(pa.float64()))],
                                             [*part.schema.names[:-1], "by_text"])


def identify_languages(pages: DataFrame, labelled: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The most likely language of every page.

    ``labelled`` holds texts (``text``) of known language (``lang``).  Returns one row per input row: the key,
    ``language``, its ``probability``, ``text_language`` (by the text alone), ``declared`` and ``host``.  A page without
    text, address or declaration is judged by what it has; with nothing at all, by the languages of the whole crawl.
    Repeated rows and null keys each keep their row.  Without labelled texts every language is null.
    """
    names, model = word_model(labelled)
    if not names:
        nothing = F.lit(None).cast("string")
        return pages.select(F.col(key), nothing.alias("language"), F.lit(None).cast("double").alias("probability"),
                            nothing.alias("text_language"), nothing.alias("declared"), nothing.alias("host"))
    address = F.coalesce(F.col(url).cast("string"), F.lit(""))
    host = F.lower(F.regexp_extract(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1))
    # The opening tag stands at the start, so the search for its attribute stays there.
    declared = F.lower(F.regexp_extract(F.coalesce(F.col(html).cast("string"), F.lit("")),
                                        r"(?i)^[^<]*(?:<!doctype[^>]*>[^<]*)?<html\b[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1))
    source = pages.select(F.col(key).alias("id"), host.alias("host"), declared.alias("declared"), F.col(html).cast("string").alias("html"))
    fields = "host string, declared string, by_text array<double>"
    id_type = pages.schema[key].dataType.simpleString()
    scored = saved(source.mapInArrow(lambda b: _likelihoods(b, model), f"id {id_type}, {fields}")
                   .withColumns({"domain": F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1), "suffix": F.regexp_extract("host", r"([^.]+)$", 1)}),
                   "page-text")

    size = len(names)

    def sums(*by: str) -> DataFrame:
        return scored.groupBy(*by).agg(F.array(*[F.sum(F.col("by_text")[i]) for i in range(size)]).alias("pages"))

    def smoothed(counts: Column, above: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(counts, above, lambda n, p: (n + SMOOTHING * p) / (total + SMOOTHING))

    even = F.array(*[F.lit(1.0 / size)] * size)
    crawl = sums().select(smoothed(F.coalesce("pages", even), even).alias("crawl")).first()
    crawl = F.array(*[F.lit(x) for x in crawl[0]])
    suffixes = sums("suffix").select("suffix", smoothed(F.col("pages"), crawl).alias("suffix_prior"))
    domains = (sums("suffix", "domain").join(suffixes, "suffix")
               .select("suffix", "domain", "suffix_prior", smoothed(F.col("pages"), F.col("suffix_prior")).alias("domain_prior")))
    hosts = sums("suffix", "domain", "host").join(domains, ["suffix", "domain"]).select("host", F.col("pages").alias("host_pages"), "domain_prior")
    # How often each language's pages declare this value, against how often all pages do.
    trust = sums("declared").select("declared", F.when(F.col("declared") == "", even).otherwise(
        smoothed(F.col("pages"), crawl)).alias("declared_share"))

    # A page's own text counts once: it leaves its host's sum before that is smoothed.
    others = F.zip_with("host_pages", "by_text", lambda n, p: F.greatest(n - p, F.lit(0.0)))
    prior = F.when(F.col("host") == "", crawl).otherwise(smoothed(others, F.col("domain_prior")))
    declaration = F.when(F.col("declared") == "", even).otherwise(F.zip_with("declared_share", crawl, lambda p, c: p / c))
    weight = F.zip_with(F.zip_with("by_text", prior, lambda t, p: (t + 1e-9) * p), declaration, lambda a, d: a * d)
    languages = F.array(*[F.lit(n) for n in names])

    def top(values: Column) -> Column:
        return F.element_at(languages, F.array_position(values, F.array_max(values)).cast("int"))

    return (scored.join(hosts, "host").join(trust, "declared").withColumn("weight", weight)
            .select(F.col("id").alias(key), top(F.col("weight")).alias("language"),
                    (F.array_max("weight") / F.aggregate("weight", F.lit(0.0), lambda a, x: a + x)).alias("probability"),
                    top(F.col("by_text")).alias("text_language"), F.nullif("declared", F.lit("")).alias("declared"),
                    F.nullif("host", F.lit("")).alias("host")))
