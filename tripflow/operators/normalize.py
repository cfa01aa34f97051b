"""Map each raw layout onto the lake's columns, still as text.

Output columns are the 19 trip columns, the two zone ids and ``with_areas``,
in lake order; ``keep`` names extra raw columns (such as ``source_file``) to
carry along after them.  No value is cast or trimmed here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow import schemas

PASSTHROUGH = ("source_file",)


def _null_text() -> Column:
    return F.lit(None).cast("string")


def _keep(raw: DataFrame, keep) -> list[Column]:
    return [raw[c] for c in keep]


def normalize_legacy(raw: DataFrame, keep=()) -> DataFrame:
    """Layout A: bind by name, ``surcharge`` becomes ``extra``, ``improvement_surcharge`` is 0."""
    cols = []
    for name in schemas.TRIP_COLUMNS:
        if name == "extra":
            cols.append(raw["surcharge"].alias("extra"))
        elif name == "improvement_surcharge":
            cols.append(F.lit("0").alias(name))
        else:
            cols.append(raw[name].alias(name))
    return raw.select(
        *cols,
        _null_text().alias("PULocationID"),
        _null_text().alias("DOLocationID"),
        F.lit(False).alias("with_areas"),
        *_keep(raw, keep),
    )


def normalize_positional(raw: DataFrame, order: list[str] | None = None, keep=()) -> DataFrame:
    """Layout B: name the 19 stored trip columns by position, whatever their headers.

    ``order`` gives the lake names of the stored columns when a file stores
    them in another order; by default they are in lake order.
    """
    order = list(order or schemas.TRIP_COLUMNS)
    stored = [c for c in raw.columns if c not in PASSTHROUGH and c not in keep]
    if len(stored) != len(schemas.TRIP_COLUMNS) or sorted(order) != sorted(schemas.TRIP_COLUMNS):
        raise ValueError(f"layout B needs 19 trip columns named by {order}, got {stored}")
    by_name = dict(zip(order, stored))
    return raw.select(
        *[raw[by_name[name]].alias(name) for name in schemas.TRIP_COLUMNS],
        _null_text().alias("PULocationID"),
        _null_text().alias("DOLocationID"),
        F.lit(False).alias("with_areas"),
        *_keep(raw, keep),
    )


def normalize_zoned(raw: DataFrame, keep=()) -> DataFrame:
    """Layout C: four renames, null coordinates, ``with_areas`` true."""
    source = {v: k for k, v in schemas.ZONED_RENAMES.items()}
    cols = []
    for name in schemas.TRIP_COLUMNS:
        if name in schemas.COORDINATE_COLUMNS:
            cols.append(_null_text().alias(name))
        else:
            cols.append(raw[source.get(name, name)].alias(name))
    return raw.select(
        *cols,
        raw["PULocationID"].alias("PULocationID"),
        raw["DOLocationID"].alias("DOLocationID"),
        F.lit(True).alias("with_areas"),
        *_keep(raw, keep),
    )


def normalize_layout(raw: DataFrame, layout: str, keep=()) -> DataFrame:
    """Normalize raw rows of layout ``A``, ``B`` or ``C``."""
    return {"A": normalize_legacy, "B": normalize_positional, "C": normalize_zoned}[layout](raw, keep=keep)


def union_layouts(legacy: DataFrame | None, positional: DataFrame | None, zoned: DataFrame | None,
                  keep=("source_file",)) -> DataFrame:
    """Stack normalized layouts (``UNION ALL``) with a ``layout`` column first.

    Every row stays, duplicates included.  Each branch is normalized to text
    before the union, so no branch's types leak into another.
    """
    frames = []
    for layout, raw in (("A", legacy), ("B", positional), ("C", zoned)):
        if raw is None:
            continue
        n = normalize_layout(raw, layout, keep=keep)
        frames.append(n.select(F.lit(layout).alias("layout"), *n.columns))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
