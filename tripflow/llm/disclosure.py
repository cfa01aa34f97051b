"""Find personal data, and the terms near it that give it away.

Fixed patterns find the values to protect.  Then the corpus shows which nearby words reveal them: a word that occurs
almost only beside one value carries nearly all the information of that value, even where the value itself is masked.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tables import saved

#: Kinds of personal data in the order of their spans.  Repetition is possessive where giving back cannot help, and a
#: search does not begin inside a run that has failed as a whole, so long runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PARTS = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"
BEFORE_TERM, AFTER_TERM = r"(?<![\p{L}\p{N}@._%+-])", r"(?![\p{N}@_%+-]|\.[\p{L}\p{N}])"
TERM = BEFORE_TERM + r"\p{L}{3,}+" + AFTER_TERM

#: Characters on each side of a value in which terms are weighed.
REACH = 80
#: A term is taken to be in so many more texts than were seen, all without the value.  So values with a single mention
#: are weighed too, while in a handful of texts no word counts as rare.
UNSEEN_TEXTS = 1
#: Share of a value's information that a term may carry; above the first it is generalised, above the second removed.
GENERALISE, REMOVE = 0.8, 0.95
#: Revealing terms sent to every task; more go through a shuffle join.
BROADCAST_ROWS = 1_000_000

SPAN = "array<struct<start:int,end:int,found:string>>"


def matches(text: Column, pattern: str | Column) -> Column:
    """Leftmost matches that do not overlap, with code point offsets, end exclusive."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    between = F.split(text, pattern, -1)
    step = F.zip_with(F.regexp_extract_all(text, pattern, 0), between, lambda found, gap: F.struct(
        F.char_length(gap).alias("gap"), found.alias("found")))
    first = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.coalesce(F.char_length(part["found"]), F.lit(0))
        return F.struct(end.alias("at"), F.when(part["found"].isNull(), done["spans"]).otherwise(F.concat(
            done["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), part["found"].alias("found"))))).alias("spans"))

    return F.aggregate(step, first, place, lambda done: done["spans"])


def _valid(kind: str, span: Column) -> Column:
    digits = F.regexp_replace(span["found"], "[^0-9]", "")
    return {"email": F.lit(True), "ip": span["found"].rlike(IP_PARTS),
            "card": F.char_length(digits).between(12, 19) & F.call_function("luhn_check", digits),
            "phone": F.char_length(digits).between(9, 15)}[kind]


def personal_data(text: Column) -> dict[str, Column]:
    """The valid spans of each kind in a text."""
    text = F.coalesce(text, F.lit(""))
    needs = {"email": text.contains("@"), "phone": text.contains("+"), "ip": text.rlike(r"[0-9]\.[0-9]"),
             "card": text.rlike(r"[0-9][\x20-]?[0-9][\x20-]?[0-9]")}

    def found(kind: str) -> Column:
        spans = F.when(needs[kind], matches(text, PATTERNS[kind])).otherwise(F.array().cast(SPAN))
        return F.filter(spans, lambda span: _valid(kind, span))

    return {kind: found(kind) for kind in PATTERNS}


def _nearby(text: Column, span: Column) -> Column:
    """A value and the whole words within its reach; words that the reach cuts are left out."""
    low = F.greatest(span["start"] - REACH, F.lit(0))
    before, after = F.substring(text, low + 1, span["start"] - low), F.substring(text, span["end"] + 1, F.lit(REACH))

    def whole(part: Column, begins: Column, ends: Column) -> Column:
        return F.transform(F.filter(matches(part, TERM), lambda t: ((t["start"] > 0) | begins) & ((t["end"] < F.char_length(part)) | ends)),
                           lambda t: F.lower(t["found"]))

    return F.struct(F.lower(span["found"]).alias("value"), F.concat(
        whole(before, low == 0, F.lit(False)),
        whole(after, F.lit(False), span["end"] + REACH >= F.char_length(text))).alias("terms"))


def _revealing(near: DataFrame, words: DataFrame, total: int) -> DataFrame:
    """Terms that give a value away, with the largest share of a value's information that each carries."""
    pairs = near.select("row", "value", F.explode("terms").alias("term")).distinct()
    values = near.groupBy("value").agg(F.countDistinct("row").alias("value_texts"))
    own = F.log(F.lit(float(total)) / F.col("value_texts"))

    def share(texts: Column) -> Column:
        return F.when(own > 0, F.log(F.lit(float(total)) * F.col("both") / (F.col("value_texts") * (texts + UNSEEN_TEXTS))) / own)

    # A term is in at least as many texts as it is near values in.  Where even that is too many, as for common words,
    # it cannot give a value away and needs no count.
    seen = pairs.groupBy("term").agg(F.countDistinct("row").alias("near_texts"))
    often = saved(pairs.groupBy("value", "term").agg(F.count("*").alias("both"))
                  .join(values, "value").join(seen, "term")
                  .filter(share(F.col("near_texts")) >= GENERALISE), "near-terms")
    terms = often.select("term").distinct()
    # Counted before the join: joined first, common words would give a row for every text they are in.
    counts = words.groupBy("term").agg(F.count("*").alias("texts")).join(terms, "term", "left_semi")
    return (often.join(counts, "term").withColumn("share", share(F.greatest("texts", "both")))
            .filter(F.col("share") >= GENERALISE).groupBy("term").agg(F.max("share").alias("share")))


def _searched(documents: DataFrame, text: str) -> DataFrame:
    """Every document as ``carried``, with its base spans and the spans of revealing terms wherever they stand."""
    body = F.col("carried")[text]
    kinds = personal_data(F.col(text))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("carried"), F.col(text).alias("searched text"),
                            *[c.alias(f"{k} spans") for k, c in kinds.items()])
    found = F.concat(*[F.col(f"{k} spans") for k in PATTERNS])
    rows = saved(rows.withColumns({"row": F.monotonically_increasing_id(), "near": F.transform(
        found, lambda span: _nearby(F.col("searched text"), span))}).drop("searched text"), "personal")
    near = rows.select("row", F.explode("near").alias("near")).select("row", "near.*")
    words = rows.select(F.explode(F.array_distinct(F.transform(F.regexp_extract_all(body, F.lit(TERM), 0), F.lower))).alias("term"))
    revealing = saved(_revealing(near, words, rows.count()), "revealing-terms")
    revealing = F.broadcast(revealing) if revealing.count() <= BROADCAST_ROWS else revealing
    forms = (rows.select("row", F.explode(F.array_distinct(F.regexp_extract_all(body, F.lit(TERM), 0))).alias("form"))
             .withColumn("term", F.lower("form")).join(revealing, "term")
             .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("form", "share"))).alias("forms")))
    # The terms of one text, as written there, make one pattern, so a long text is searched once.
    pattern = F.concat(F.lit(BEFORE_TERM + "(?:"), F.array_join(F.map_keys("forms"), "|"), F.lit(r")(?!\p{L})" + AFTER_TERM))
    spans = F.transform(matches(body, pattern), lambda t: F.struct(
        t["start"].alias("start"), t["end"].alias("end"), F.element_at("forms", t["found"]).alias("share")))
    return (rows.drop("near").join(forms, "row", "left")
            .withColumn("term spans", F.when(F.col("forms").isNotNull(), spans)).drop("forms"))


def _named(kind: str, order: int, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"),
                                                 F.lit(kind).alias("kind")))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_disclosures(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data and revealing terms of every document.

    Returns one row per input row: the key, ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, ``base_sha256`` (the
    SHA-256 of these spans written as kind:start:end by start and kind, comma-joined) and ``spans``, the same list with
    the spans of revealing terms (kind ``term``).  Offsets count code points, the end is exclusive.  A null text counts
    as empty and has no spans.  Repeated rows and keys each keep their row.  Other columns are ignored.
    """
    rows = _searched(documents.select(key, text), text)
    base = F.concat(*[_named(kind, i, F.col(f"{kind} spans")) for i, kind in enumerate(PATTERNS)])
    added = _named("term", len(PATTERNS), F.coalesce("term spans", F.array().cast("array<struct<start:int,end:int,share:double>>")))
    return (rows
            .select(F.col("carried")[key].alias(key), *[F.size(f"{k} spans").cast("long").alias(f"n_{k}") for k in PATTERNS],
                    F.sha2(_written(base), 256).alias("base_sha256"), _written(F.concat(base, added)).alias("spans")))


def sanitise(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with personal data masked by its kind and revealing terms generalised or removed.

    Keeps all rows and columns; a text without findings stays as it is, and a null text stays null.
    """
    rows = _searched(documents, text)
    base = F.transform(F.concat(*[_named(kind, i, F.col(f"{kind} spans")) for i, kind in enumerate(PATTERNS)]), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("mask")))
    added = F.transform("term spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.when(s["share"] >= REMOVE, "").otherwise("[TERM]").alias("mask")))
    spans = F.array_sort(F.concat(base, F.coalesce(added, F.array().cast("array<struct<start:int,end:int,mask:string>>"))))
    body = F.col("carried")[text]
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(done: Column, span: Column) -> Column:
        inside = span["start"] < done["at"]  # a span that overlaps the last one only lengthens the mask
        piece = F.array(F.substring(body, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0))), span["mask"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(inside, done["parts"]).otherwise(F.concat(done["parts"], piece)).alias("parts"))

    masked = F.aggregate(spans, start, cut, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(body, done["at"] + 1, F.char_length(body))))
    return rows.select([F.when(F.size(spans) > 0, masked).otherwise(body).alias(c) if c == text else F.col("carried")[c].alias(c)
                        for c in documents.columns])
