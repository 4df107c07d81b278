"""Min-max scaling and its inverse, unclipped."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minmax_scale(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``; a constant column (``hi = lo``) scales to ``x - lo``."""
    return F.when(hi > lo, (x - lo) / (hi - lo)).otherwise(x - lo)


def minmax_inverse(y: Column, lo: Column, hi: Column) -> Column:
    """Undo :func:`minmax_scale`; identity when there is no scaler (null ``lo``)."""
    return (F.when(lo.isNull() | hi.isNull(), y)
            .when(hi > lo, y * (hi - lo) + lo)
            .otherwise(y + lo))
