"""Printing scores the way the report shows them.

Report lines print each score as the shortest decimal that reads back as the
same double: ``1.2``, ``6.0``, ``0.0``, ``0.0005``, ``1e-05``, ``12345678.9``.
Spark's own cast to string prints ``5.0E-4`` and ``1.23456789E7``, so the
formatting is Python's ``repr`` of the float, applied as an Arrow-batched
pandas UDF. It only ever runs after the top-k cut, on at most k values per
category.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shortest_repr(value: float) -> str:
    """Shortest round-trip decimal text of a float, in Python notation."""
    return repr(float(value))


@F.pandas_udf(T.StringType())
def _format_scores(scores: pd.Series) -> pd.Series:
    return scores.map(shortest_repr)


def score_text(col: Column | str) -> Column:
    """String column holding each score as its shortest round-trip decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(_format_scores(c))
