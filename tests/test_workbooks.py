"""Workbooks: exact round trips of odd values, many files, split parts."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from roadrisk.schemas import SPF_COEFFICIENTS
from roadrisk.sources.tables import read_input
from roadrisk.sources.workbooks import build_workbook, parse_first_sheet, read_workbooks, sheet_records, write_workbooks

from .helpers import canonical

SCHEMA = StructType(
    [StructField("Code", StringType()), StructField("Name", StringType()), StructField("Value", DoubleType()),
     StructField("Count", LongType())]
)


def test_codec_round_trip_keeps_text_numbers_and_blanks():
    rows = [
        ["007", "Saint-Étienne <Rd> & \"Co\"", 1.5, 3],
        ["19", None, None, None],
        [" padded ", "x" * 400, -0.000123, 0],
    ]
    content = build_workbook(["Code", "Name", "Value", "Count"], rows)
    assert parse_first_sheet(content)[0] == ["Code", "Name", "Value", "Count"]
    assert sheet_records(content, SCHEMA) == [
        ("007", 'Saint-Étienne <Rd> & "Co"', 1.5, 3),
        ("19", None, None, None),
        (" padded ", "x" * 400, -0.000123, 0),
    ]


def test_numeric_class_cell_reads_as_whole_text():
    content = build_workbook(["HwyClassCode", "Y"], [[19, 0.5], [19.0, 1.0]])
    assert [r[0] for r in sheet_records(content, SPF_COEFFICIENTS)] == ["19", "19"]


def test_coefficients_round_trip_through_many_workbooks(spark, small, scratch_dir):
    spf = read_input(spark, small, "spf_coefficients")
    manifest = write_workbooks(spf, scratch_dir, by="HwyClassCode", order_by=[F.col("HwyClassCode")]).collect()
    assert len(manifest) == spf.count()
    assert len(glob.glob(f"{scratch_dir}/*/*.xlsx")) == len(manifest)
    back = read_workbooks(spark, f"{scratch_dir}/*/*.xlsx", SPF_COEFFICIENTS, source_column=None)
    assert canonical(back.collect()) == canonical(spf.collect())


def test_large_group_is_split_into_parts(spark, scratch_dir):
    df = spark.range(0, 2500).select(
        F.when(F.col("id") < 2300, F.lit("big")).otherwise(F.lit("small")).alias("Code"),
        F.concat(F.lit("n"), F.col("id").cast("string")).alias("Name"),
        (F.col("id") / 10).alias("Value"),
        F.col("id").alias("Count"),
    )
    manifest = write_workbooks(df, scratch_dir, by="Code", order_by=[F.col("Count")], max_rows=1000).collect()
    parts = sorted((m.Group, m.Part, m.Rows) for m in manifest)
    assert parts == [("big", 0, 1000), ("big", 1, 1000), ("big", 2, 300), ("small", 0, 200)]
    back = read_workbooks(spark, f"{scratch_dir}/*/*.xlsx", SCHEMA)
    assert back.count() == 2500
    first_part = back.filter(F.col("SourceFile").endswith("Code=big/part-00000.xlsx")).agg(F.max("Count")).first()[0]
    assert first_part == 999


def test_empty_and_blank_text_cells_stay_text():
    content = build_workbook(["Code", "Name", "Value", "Count"], [["", "  ", None, None]])
    assert sheet_records(content, SCHEMA) == [("", "  ", None, None)]


def test_rows_are_written_as_they_arrive():
    import io
    import tracemalloc

    from roadrisk.sources.workbooks import write_workbook

    class Sink(io.RawIOBase):
        def writable(self):
            return True

        def write(self, data):
            return len(data)

    def peak(rows):
        tracemalloc.start()
        assert write_workbook(Sink(), ["Name", "Value"], ((f"n{k}", k / 7) for k in range(rows))) == rows
        found = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return found

    assert peak(40_000) < 1.5 * peak(4_000)
