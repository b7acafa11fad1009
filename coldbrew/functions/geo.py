"""Grid rounding of positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldbrew.schemas import GRID_DECIMALS


def round_to_grid(col: Column | str, decimals: int = GRID_DECIMALS) -> Column:
    """Round a coordinate half away from zero on its shortest decimal form.

    Spark's ``round`` on a double goes through the shortest decimal text, so
    40.715 gives 40.72, -0.125 gives -0.13 and -0.001 gives 0.0 (never -0.0).
    ``bround`` (half even) would move points across cell edges.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.round(col, decimals)
