"""Column functions on the 18-character route identifier (LRSID).

Layout by character position: parish FIPS code (1-3), prefix (4), road
name (5-10), street type (11-13), suffix (14), feature type (15: 1 main
carriageway, 2 opposite carriageway, 3 other) and sequence (16-18).  The
identifier stays text: it has leading zeros and letters in the sequence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUTE_ID_LENGTH = 18
FEATURE_POSITION = 15

# Field name, first character, width.
ROUTE_FIELDS = (
    ("ParishFips", 1, 3),
    ("Prefix", 4, 1),
    ("RoadName", 5, 6),
    ("StreetType", 11, 3),
    ("Suffix", 14, 1),
    ("FeatureType", 15, 1),
    ("Sequence", 16, 3),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feature_type(lrsid: str | Column = "LRSID") -> Column:
    return F.substring(_col(lrsid), FEATURE_POSITION, 1)


def parish_prefix(lrsid: str | Column = "LRSID") -> Column:
    return F.substring(_col(lrsid), 1, 3)


def is_route_id(lrsid: str | Column = "LRSID", types: tuple[str, ...] | None = None) -> Column:
    """True for an 18-character ID whose feature type is in ``types``."""
    c = _col(lrsid)
    cond = c.isNotNull() & (F.char_length(c) == ROUTE_ID_LENGTH)
    if types is not None:
        cond = cond & feature_type(c).isin(list(types))
    return cond


def route_key(lrsid: str | Column = "LRSID") -> Column:
    """Direction-neutral key: the ID with its feature type replaced by ``_``.

    Both carriageways of a divided road then share one key.  NULL for an ID
    shorter than 15 characters, which cannot carry a feature type.
    """
    c = _col(lrsid)
    return F.when(
        F.char_length(c) >= FEATURE_POSITION,
        F.overlay(c, F.lit("_"), F.lit(FEATURE_POSITION), F.lit(1)),
    )


def route_fields(lrsid: str | Column = "LRSID") -> list[Column]:
    c = _col(lrsid)
    return [F.substring(c, start, width).alias(name) for name, start, width in ROUTE_FIELDS]
