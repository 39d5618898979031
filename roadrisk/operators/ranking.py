"""Positions and ranks over large groups without gathering a group into one task.

A window such as ``row_number() OVER (PARTITION BY class ORDER BY delta)``
sends a whole class to one task, and an unpartitioned one sends the whole
table.  A highway class can hold a large share of all segments, so ranks
are computed instead over range partitions:

1. ``repartitionByRange`` on (group, order keys) splits the rows into
   contiguous, similarly sized slices of the total order, so a big group
   spans many partitions;
2. rows are sorted within each partition and numbered there
   (``monotonically_increasing_id`` is consecutive within a partition);
3. a summary of one row per (group, partition) gives each slice its offset
   within the group; it has at most (partitions + groups) rows, so it is
   broadcast when its counted size allows (always, for the few groups of a
   class or report order);
4. position = offset + row number within the slice.

The numbered slices are written once as a table in the cluster's
checkpoint folder before the summary is taken, so the summary and the rows
it offsets are the same stored data, even if a task is retried.  An input
that is costly to compute is staged the same way first (``stage_input``),
so the range partitioner's sampling pass does not run its plan again.

A tie group's average rank is the mean of its first and last position.  Both are
found within each slice; only groups at the edge of a slice can go on in the next
one, and these few are carried over.  So a large tie group is never gathered, nor
joined by its value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.config import CURRENT, ScreeningConfig
from roadrisk.functions.scoring import MEASURES
from roadrisk.sources.sinks import cut_lineage


def range_slices(df: DataFrame, keys: list[Column], ranges: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``keys`` and sorted within each slice.

    Without ``ranges`` the slice count follows ``spark.sql.shuffle.partitions``
    and adaptive execution may merge adjacent small slices; merged slices stay
    contiguous and in order, so slice numbers still follow the total order.
    """
    parted = df.repartitionByRange(ranges, *keys) if ranges else df.repartitionByRange(*keys)
    return parted.sortWithinPartitions(*keys)


def ordered_positions(
    df: DataFrame,
    order: list[Column],
    group_cols: list[str] | None = None,
    out: str = "Position",
    ranges: int | None = None,
    stage_input: bool = False,
    slices: bool = False,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` within its group.

    ``order`` should end with a unique key so positions are deterministic.  With
    ``slices``, ``_slice`` stays, and ``_from`` and ``_to`` are the positions of
    the group's first and last row in that slice.
    """
    group_cols = list(group_cols or [])
    spark = df.sparkSession
    if stage_input:
        df = cut_lineage(df, "positions-input")
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    tagged = cut_lineage(
        range_slices(df, keys, ranges)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        "positions",
    )
    summary = tagged.groupBy(*group_cols, "_slice").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    summary = summary.select(
        *[F.col(c).alias(f"_g_{c}") for c in group_cols], F.col("_slice").alias("_s_slice"), "_first", "_before", "_n"
    )
    cond = tagged["_slice"] == summary["_s_slice"]
    for c in group_cols:
        cond = cond & tagged[c].eqNullSafe(summary[f"_g_{c}"])
    # Without groups the summary has one row per range partition (at most n),
    # a proven bound; with groups its size depends on the data and is counted.
    small = summary if group_cols else F.broadcast(summary)  # one row for each slice
    joined = tagged.join(small, cond, "inner")
    position = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    placed = joined.withColumn(out, position)
    if slices:
        placed = placed.withColumns({"_from": F.col("_before") + 1, "_to": F.col("_before") + F.col("_n")})
    else:
        placed = placed.drop("_slice")
    return placed.drop("_row", "_first", "_before", "_n", "_s_slice", *[f"_g_{c}" for c in group_cols])


def average_rank(
    df: DataFrame,
    value: str,
    group_cols: list[str],
    tie_break: list[str],
    out: str,
    ranges: int | None = None,
) -> DataFrame:
    """Rank by ``value`` descending within each group; ties share the mean rank.

    Equivalent to 1 + (rows with a larger value) + (other rows with an equal
    value) / 2.  Rows with a NULL value get a NULL rank and are not counted.
    """
    known = df.filter(F.col(value).isNotNull())
    order = [F.col(value).desc()] + [F.col(c).asc_nulls_last() for c in tie_break]
    placed = ordered_positions(known, order, group_cols, "_pos", ranges, slices=True)
    first, last = F.min("_pos"), F.max("_pos")
    ties = ["_slice", *group_cols, value]
    here = Window.partitionBy(*ties)
    # Tie groups that reach the edge of a slice: two for each slice and group at most.
    edges = placed.groupBy(*ties, "_from", "_to").agg(first.alias("_a"), last.alias("_b")).filter("_a = _from or _b = _to")
    spans = edges.groupBy(*[F.col(c).alias(f"_t_{c}") for c in [*group_cols, value]]).agg(F.min("_a").alias("_a"), F.max("_b").alias("_b"))
    same = F.col(value) == F.col(f"_t_{value}")
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    ranked = placed.withColumns({"_first": first.over(here), "_last": last.over(here)}).join(F.broadcast(spans), same, "left")
    rank = (F.coalesce("_a", "_first") + F.coalesce("_b", "_last")) / F.lit(2.0)
    ranked = ranked.withColumn(out, rank).select(*df.columns, out)
    unranked = df.filter(F.col(value).isNull()).withColumn(out, F.lit(None).cast("double"))
    return ranked.unionByName(unranked)


LOCATION_ORDER = ["LRSID", "BeginLogMile", "EndLogMile"]


def rank_excess(
    scored: DataFrame, class_col: str = "HighwayClassCode", key: str = "HWYSectionsSK", cfg: ScreeningConfig = CURRENT
) -> DataFrame:
    """TL_Rank and FI_Rank within the class by excess crashes, largest first.

    ``cfg.rank_method="average"``: ties share the mean rank, NULL excess gives a
    NULL rank.  Excess is compared to 9 decimals, so that equal excess ties
    whatever its last bits.  ``"ordinal"``: positions 1..n (NULL excess last, ties broken by
    location and key), and 0 for every class in ``cfg.no_rank_classes``.

    Both measures are ranked in one pass: the rows are stacked to one row
    per (segment, measure), positioned per (class, measure), and the two
    ranks are folded back to one row per ``key`` (which must be unique) and
    joined to the scored rows.  Scoring is column arithmetic over a staged
    table, so it is recomputed for the join rather than staged again.
    """
    if cfg.rank_method not in ("average", "ordinal"):
        raise ValueError(f"rank_method must be 'average' or 'ordinal', not {cfg.rank_method!r}")
    tie_break = LOCATION_ORDER + [key]
    stacked = scored.select(
        class_col,
        *tie_break,
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("_measure"), F.col(f"{m}Cr_Delta").alias("_delta")) for m in MEASURES])
        ).alias("_m"),
    ).select(class_col, *tie_break, "_m._measure", "_m._delta")
    groups = [class_col, "_measure"]
    if cfg.rank_method == "average":
        known = stacked.filter(F.col("_delta").isNotNull()).withColumn("_delta", F.round("_delta", 9))
        ranked = average_rank(known, "_delta", groups, tie_break, "_rank")
    else:
        order = [F.col("_delta").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
        ranked = ordered_positions(stacked, order, groups, "_rank")
    ranks = ranked.groupBy(key).agg(
        *[F.max(F.when(F.col("_measure") == m, F.col("_rank"))).alias(f"{m}_Rank") for m in MEASURES]
    )
    out = scored.join(ranks, key, "left")
    if cfg.rank_method == "ordinal":
        excluded = F.col(class_col).isin(list(cfg.no_rank_classes))
        out = out.withColumns(
            {f"{m}_Rank": F.when(excluded, F.lit(0)).otherwise(F.col(f"{m}_Rank")).cast("bigint") for m in MEASURES}
        )
    else:
        out = out.withColumns({f"{m}_Rank": F.col(f"{m}_Rank").cast("double") for m in MEASURES})
    return out


def hpsi_rank(shortlist: DataFrame, class_col: str | list[str] = "HighwayClassCode", key: str = "HWYSectionsSK") -> DataFrame:
    """HPSI_Rank: position within the class by FSM_5y, then FICr_Delta, both descending.

    Several columns in ``class_col`` rank within each combination of them.
    """
    order = [F.col("FSM_5y").desc_nulls_last(), F.col("FICr_Delta").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in LOCATION_ORDER + [key]
    ]
    return ordered_positions(shortlist, order, [class_col] if isinstance(class_col, str) else class_col, "HPSI_Rank")


def segment_ids(
    segments: DataFrame, key: str | list[str] | None = "HWYSectionsSK", out: str = "ID", stage_input: bool = True
) -> DataFrame:
    """Number segments 1..N by route (binary order), begin, end and ``key``
    (one column or several, which should make the order unique).

    The segments are staged first by default: they usually come from the
    merge, whose shuffle should not run again for the range sampling.
    """
    keys = [key] if isinstance(key, str) else list(key or [])
    order = [F.col(c).asc_nulls_last() for c in LOCATION_ORDER + keys]
    return ordered_positions(segments, order, [], out, stage_input=stage_input)


def class_number(class_col: str = "HighwayClassCode") -> Column:
    """The class code as a number when it is whole-number text, else NULL."""
    c = F.col(class_col)
    return F.when(c.rlike("^[0-9]{1,18}$"), c.cast("bigint"))


def report_order_keys(class_col: str = "HighwayClassCode") -> list[Column]:
    """Class as a number (non-numeric codes after, by text), then location."""
    number = class_number(class_col)
    text = F.when(number.isNull(), F.col(class_col))
    return [number.asc_nulls_last(), text.asc_nulls_last()]


def report_positions(df: DataFrame, class_col: str = "HighwayClassCode", key: str = "HWYSectionsSK") -> DataFrame:
    """Position 1..N in report order: class as a number, then route, mileposts, key."""
    order = report_order_keys(class_col) + [F.col(c).asc_nulls_last() for c in LOCATION_ORDER + [key]]
    return ordered_positions(df, order, [], "Position")
