"""Tests for table storage, blue-green releases, staging and CSV files."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, table
from tripmart.plans.mart import Mart
from tripmart.plans.silver import clean_trips
from tripmart.quality.deliveries import count_cast_failures
from tripmart.schemas import (
    DATE,
    INT,
    RAW_LOOKUP_SCHEMAS,
    TEXT,
    TRIP_FILE_LINES_SCHEMA,
    build_schema,
)
from tripmart.sources.csv_files import (
    parse_csv_lines,
    read_csv_with_schema,
    read_csv_with_schema_drift,
)
from tripmart.sources.landing import land_lookup_files, land_trip_files
from tripmart.sources.records import from_records
from tripmart.sources.releases import BlueGreenTable
from tripmart.sources.scratch import stage
from tripmart.sources.tables import DatePartitionedTable, Periods, Table

BATCHED_SCHEMA = build_schema(batch=TEXT, value=INT)


def test_replace_partitions_clears_listed_partitions_and_preserves_others(
    spark, tmp_path
):
    target = Table(spark, f"{tmp_path}/t", BATCHED_SCHEMA, "batch")
    target.overwrite(
        from_records(
            spark, [("007", 1), ("../it's", 2), (None, 3), ("kept", 4)], BATCHED_SCHEMA
        )
    )
    updated_df = target.read_partitions(["007"]).withColumn(
        "value", F.col("value") + 10
    )
    target.replace_partitions(
        updated_df, including=["007", "../it's", None, "never written"]
    )
    assert collect_sorted_rows(target.read()) == [("007", 11), ("kept", 4)]


def test_failed_partition_replacement_preserves_existing_rows(spark, tmp_path):
    target = Table(spark, f"{tmp_path}/t", BATCHED_SCHEMA, "batch")
    target.overwrite(from_records(spark, [("a", 1)], BATCHED_SCHEMA))
    with pytest.raises(Exception, match="lost"):
        target.replace_partitions(
            target.read().withColumn("value", F.raise_error("lost").cast("int")), ["a"]
        )
    assert collect_sorted_rows(target.read()) == [("a", 1)]


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path), BATCHED_SCHEMA).overwrite(
            from_records(spark, [("a", 1)], BATCHED_SCHEMA)
        )
    assert (tmp_path / "notes.txt").exists()


def test_schema_evolution_allows_new_columns(spark, tmp_path):
    target = Table(spark, f"{tmp_path}/t", BATCHED_SCHEMA, "batch", evolving=True)
    assert target.read_merged().isEmpty()
    target.append(from_records(spark, [("01", 1)], BATCHED_SCHEMA))
    initial_files = set(target.read().inputFiles())
    target.append(
        from_records(spark, [("02", 2)], BATCHED_SCHEMA).withColumn(
            "note", F.lit("new")
        )
    )
    assert collect_sorted_rows(target.read_merged(), "batch", "value", "note") == [
        ("01", 1, None),
        ("02", 2, "new"),
    ]
    assert initial_files < set(target.read().inputFiles())


def test_dates_after_the_horizon_are_partitioned_by_month(spark, tmp_path):
    target = DatePartitionedTable(
        spark,
        f"{tmp_path}/t",
        build_schema(trip_date=DATE),
        Periods("week", date(2019, 12, 31)),
    )
    dates = [
        date(2019, 1, 9),
        date(2031, 1, 2),
        date(2031, 1, 31),
        date(2031, 2, 1),
        None,
    ]
    target.overwrite(table(spark, "trip_date date", zip(dates)))
    assert target.periods_of(target.read()) == {
        date(2019, 1, 7),
        date(2031, 1, 1),
        date(2031, 2, 1),
        None,
    }
    partitions = [None, date(2031, 1, 1)]
    assert (
        target.read(partitions).count()
        == target.read()
        .filter(target.layout().contain("trip_date", partitions))
        .count()
        == 3
    )


def test_output_file_count_is_independent_of_task_count(spark, tmp_path):
    df = spark.range(5000).selectExpr(
        "id", "date_add(DATE '2019-01-01', int(id % 90)) AS trip_date"
    )
    target = DatePartitionedTable(
        spark, f"{tmp_path}/t", build_schema(id=INT, trip_date=DATE)
    )
    target.overwrite(df.repartition(32, "id").withColumn("id", F.spark_partition_id()))
    assert len(target.read().inputFiles()) == 3


def test_table_keeps_its_partition_grain_until_overwritten(spark, tmp_path):
    df = table(spark, "trip_date date", [(date(2019, 1, 9),)])
    DatePartitionedTable(spark, f"{tmp_path}/t", df.schema, Periods("day")).append(df)
    reopened = DatePartitionedTable(spark, f"{tmp_path}/t", df.schema, Periods("month"))
    assert reopened.read(reopened.periods_of(df)).count() == 1
    reopened.overwrite(df)
    assert reopened.periods_of(df) == {date(2019, 1, 1)}


def test_release_is_not_visible_until_committed(spark, tmp_path):
    target = BlueGreenTable(spark, str(tmp_path), BATCHED_SCHEMA)
    target.replace(from_records(spark, [("a", 1)], BATCHED_SCHEMA))
    with pytest.raises(KeyboardInterrupt), target.release() as release_dir:
        target.table_in(release_dir).overwrite(
            from_records(spark, [("half done", 0)], BATCHED_SCHEMA)
        )
        raise KeyboardInterrupt
    for expected in (1, 2, 3):
        assert collect_sorted_rows(target.read()) == [("a", expected)]
        target.replace(target.read().withColumn("value", F.col("value") + 1))
    assert [marker.name for marker in (tmp_path / "released").glob("[0-9]*")] == ["4"]


def test_stage_writes_to_the_shared_checkpoint_directory(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    # Both files are synthetic, and the last line's quoting is malformed on purpose.
    (tmp_path / "a b+c.csv").write_bytes(
        b'\xef\xbb\xbfID,Fare,FARE\r\n1, 2.5 ,9\r\n\r\n2\r\n3,"",9,surplus\r\n'
    )
    (tmp_path / "second.csv").write_text(
        'note,batch_id,id\n"x, ""y""",b,4\n"open,b,5\n'
    )
    df = read_csv_with_schema_drift(spark, str(tmp_path))
    assert df.columns == [
        "delivered_batch_id",
        "fare",
        "id",
        "note",
        "source_path",
        "source_file",
    ]
    assert df.count() == 5
    assert collect_sorted_rows(
        df.filter("id < '5'"), "id", "fare", "note", "source_file"
    ) == [
        ("1", " 2.5 ", None, "a b+c.csv"),
        ("2", None, None, "a b+c.csv"),
        ("3", None, None, "a b+c.csv"),
        ("4", None, 'x, "y"', "second.csv"),
    ]


# All lines are synthetic, and the quoting in the last two files is malformed on purpose.
EDGE_CASE_FILES = {
    "marked.csv": (["\ufeffvendor_id,fare_amount", "2,5"], [("2", "5")]),
    "late_header.csv": (
        ["", "vendor_id,fare_amount", "3,5"],
        [(None, None), (None, None)],
    ),
    "return.csv": (["note,vendor_id,fare_amount\r", '"one\rtwo",4,5\r'], [("4", "5")]),
    "echo.csv": (["vendor_id,fare_amount"] * 3, [("vendor_id", "fare_amount")] * 2),
    "spaced.csv": (["vendor_id,fare_amount", '6,"5" '], [("6", '"5" ')]),
    "open.csv": (["vendor_id,fare_amount", '7,"5', "8,5"], [("7", '"5'), ("8", "5")]),
}


def test_csv_files_and_archived_lines_parse_identically(spark, tmp_path):
    records = [
        (name, line_no, "b", text)
        for name, (lines, _) in EDGE_CASE_FILES.items()
        for line_no, text in enumerate(lines, 1)
    ]
    lines_df = from_records(spark, records, TRIP_FILE_LINES_SCHEMA)
    batch_dir = land_trip_files(lines_df, f"{tmp_path}/in")["b"]
    csv_df = read_csv_with_schema_drift(spark, batch_dir).withColumn(
        "batch_id", F.lit("b")
    )
    for df in (csv_df, parse_csv_lines(lines_df, ["vendor_id", "fare_amount"])):
        expected = [
            (name, *row)
            for name, (_, file_rows) in sorted(EDGE_CASE_FILES.items())
            for row in file_rows
        ]
        assert (
            collect_sorted_rows(df, "source_file", "vendor_id", "fare_amount")
            == expected
        )
        expected_typed = [
            (None, None),
            (2, 5.0),
            (4, 5.0),
            (6, None),
            (7, None),
            (8, 5.0),
        ]
        assert (
            collect_sorted_rows(clean_trips(df), "vendor_id", "fare_amount")
            == expected_typed
        )
        failures = collect_sorted_rows(
            count_cast_failures(df).filter("failed_count > 0"),
            "column_name",
            "failed_count",
        )
        assert failures == [("fare_amount", 4), ("vendor_id", 2)]


def test_headerless_file_adds_no_columns(spark, tmp_path):
    (tmp_path / "sound.csv").write_text("id,note\n1,x\n")
    (tmp_path / "headless.csv").write_text("2,y\n3,z\n")
    assert read_csv_with_schema_drift(spark, str(tmp_path), ["id"]).columns == [
        "id",
        "note",
        "source_path",
        "source_file",
    ]


def test_header_applies_to_every_input_split(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "id,double\n" + "".join(f"{n},{2 * n}\n" for n in range(2000))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = collect_sorted_rows(
            read_csv_with_schema_drift(spark, str(tmp_path)), "id", "double"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == sorted((str(n), str(2 * n)) for n in range(2000))


def test_large_file_is_landed_in_chunks_and_read_as_one_source_file(spark, tmp_path):
    lines = [
        ("big.csv", line_no, "b", text)
        for line_no, text in enumerate(["id", *"abcdefghij"], 1)
    ]
    batch_dirs = land_trip_files(
        from_records(spark, lines, TRIP_FILE_LINES_SCHEMA),
        f"{tmp_path}/in",
        lines_per_piece=4,
    )
    df = read_csv_with_schema_drift(spark, batch_dirs["b"])
    assert collect_sorted_rows(df, "id", "source_file") == [
        (letter, "big.csv") for letter in "abcdefghij"
    ]
    assert df.select("source_path").distinct().count() == 3


def test_lookups_round_trip_through_csv(spark, awkward_dir, tmp_path):
    lookups = Mart(spark, awkward_dir).raw_lookups
    land_lookup_files(spark, lookups, str(tmp_path))
    for name, schema in RAW_LOOKUP_SCHEMAS.items():
        actual_df = read_csv_with_schema(spark, f"{tmp_path}/{name}.csv", schema)
        assert collect_sorted_rows(actual_df, *schema.names) == collect_sorted_rows(
            lookups[name].replace("", None)
        )


def test_lookup_accepts_lf_line_endings(spark, tmp_path):
    (tmp_path / "rates.csv").write_bytes(
        b'RATE_CODE_ID,RATE_CODE_NAME\n1,"two\r\nlines"\n2,\n'
    )
    rates = read_csv_with_schema(
        spark, f"{tmp_path}/rates.csv", RAW_LOOKUP_SCHEMAS["rate_codes"]
    )
    assert collect_sorted_rows(rates.drop("source_path")) == [
        (1, "two\r\nlines"),
        (2, None),
    ]


def test_lookup_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "rates.csv").write_bytes(b"RATE_CODE_NAME,RATE_CODE_ID\r\nMeter,1\r\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv_with_schema(
            spark, f"{tmp_path}/rates.csv", RAW_LOOKUP_SCHEMAS["rate_codes"]
        ).collect()
