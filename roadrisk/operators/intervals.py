"""Point-in-interval join: crashes (route, milepost) to segments (route, begin, end).

Spark plans an equality on the route plus a ``BETWEEN`` as an equi-join on
the route with a residual filter, so one long route would compare every
crash on it with every segment on it.  Here both sides also carry a
milepost bin: a point falls in exactly one bin, and an interval is
exploded into the bins it covers, so the join key is (route, bin) and each
(point, interval) pair is produced exactly once, without de-duplication.

Intervals use one of two bin widths by their length, and a point carries its
bin of either width, so one join serves a street and a cross-country route.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN_MILES = (0.5, 32.0)


def _bin(c: Column, width: Column) -> Column:
    return F.floor(c / width).cast("bigint")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    *,
    point_key: str,
    interval_key: str,
    position: str,
    begin: str,
    end: str,
    bounds: str = "closed",
    continued: str | None = None,
    bin_widths: tuple[float, float] = BIN_MILES,
) -> DataFrame:
    """Inner join of points to the intervals that contain them.

    ``bounds="closed"`` tests begin <= position <= end, so a point on a shared
    end matches both intervals.  ``bounds="half_open"`` tests
    begin <= position < end, but still closes the end of an interval whose
    boolean column ``continued`` is false (no interval starts where it ends).
    The two inputs must not share column names.
    """
    pos, lo, hi = F.col(position), F.col(begin), F.col(end)
    if bounds == "closed":
        inside = (pos >= lo) & (pos <= hi)
    elif bounds == "half_open":
        if continued is None:
            raise ValueError("half_open bounds need the 'continued' column")
        inside = (pos >= lo) & ((pos < hi) | ((pos == hi) & ~F.col(continued)))
    else:
        raise ValueError(f"bounds must be 'closed' or 'half_open', not {bounds!r}")

    usable = intervals.filter(lo.isNotNull() & hi.isNotNull() & (lo <= hi) & F.col(interval_key).isNotNull())
    narrow, wide = map(F.lit, bin_widths)
    width = F.when(hi - lo <= wide, narrow).otherwise(wide)
    binned = usable.withColumn("_iwidth", width).withColumn(
        "_ibin", F.explode(F.sequence(_bin(lo, F.col("_iwidth")), _bin(hi, F.col("_iwidth"))))
    )
    located = points.filter(pos.isNotNull() & F.col(point_key).isNotNull())
    located = located.withColumn("_pwidth", F.explode(F.array(narrow, wide))).withColumn("_pbin", _bin(pos, F.col("_pwidth")))
    same = (F.col(point_key) == F.col(interval_key)) & (F.col("_pwidth") == F.col("_iwidth")) & (F.col("_pbin") == F.col("_ibin"))
    return located.join(binned, same & inside, "inner").drop("_pwidth", "_pbin", "_iwidth", "_ibin")
