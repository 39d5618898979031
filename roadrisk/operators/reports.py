"""Published lists and network summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.config import CURRENT, ScreeningConfig
from roadrisk.operators.ranking import LOCATION_ORDER, report_order_keys


def hpsi_filter(scored: DataFrame, cfg: ScreeningConfig = CURRENT) -> DataFrame:
    """The high-priority shortlist: at least ``min_fsm`` severe crashes and the
    fatal-injury grade ``hpsi_level``.  Cut by threshold, never by count."""
    return scored.filter((F.col("FSM_5y") >= cfg.min_fsm) & (F.col("FI_LOSS") == F.lit(cfg.hpsi_level)))


def append_unscored(scored: DataFrame, missing: DataFrame) -> DataFrame:
    """Scored rows plus NULL-traffic rows, by column name; the latter keep their
    totals and rates and have NULL coefficients, scores, grades and ranks."""
    return scored.unionByName(missing, allowMissingColumns=True)


def order_for_report(df: DataFrame, class_col: str = "HighwayClassCode", rank: str | None = None, key: str | None = None) -> DataFrame:
    """Sort by class as a number (non-numeric codes last, by text), then by
    ``rank`` if given, then by location.  A distributed range sort."""
    keys = report_order_keys(class_col)
    if rank:
        keys.append(F.col(rank).asc_nulls_last())
    keys += [F.col(c).asc_nulls_last() for c in LOCATION_ORDER + ([key] if key else [])]
    return df.orderBy(*keys)


def crashes_by_class(segments: DataFrame, classes: DataFrame) -> DataFrame:
    """Sections and total crashes per class description; unknown classes left out."""
    c = classes.select("HighwayClassCode", "HighwayClass").dropDuplicates(["HighwayClassCode"])
    described = segments.join(c, "HighwayClassCode", "inner").filter(
        F.col("HighwayClass").isNotNull()
    )
    return described.groupBy("HighwayClass").agg(
        F.count(F.lit(1)).alias("Sections"), F.sum("TotalCrashes").cast("bigint").alias("TotalCrashes")
    )


def crashes_by_parish(routes: DataFrame) -> DataFrame:
    """Routes and total crashes per combination of parishes (a sorted array)."""
    return routes.groupBy("Parishes").agg(
        F.count(F.lit(1)).alias("Routes"), F.sum("TotalCrashes").cast("bigint").alias("TotalCrashes")
    )
