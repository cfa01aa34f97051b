"""Keep Spark from computing costly columns several times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(*columns: Column) -> Column:
    """The named columns, for a ``select``, each computed once per row.

    Spark moves a filter below the columns it reads and repeats their expressions there, one copy per use.  With parsed
    text that costs much time, and the code generated for it grows so long that Java only interprets it.  Columns taken
    from an array of one row keep later filters above them.
    """
    return F.inline(F.array(F.struct(*columns)))
