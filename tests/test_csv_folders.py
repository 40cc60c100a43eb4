"""Tests for reading, importing and exporting CSV feed folders. Malformed files are synthetic."""

import csv
import io
import logging
import random

import pytest

from signalbox import open_feed
from signalbox.plans import publishing, reports
from signalbox.schema import LINKED_TABLES, ROUTES, STOPS
from signalbox.sources.csv_folder import read_feed_folder
from signalbox.sources.records import typed_records
from tests.support.compare import collect_rows
from tests.support.feeds import write_csv_folder


def collect_in_file_order(feed, spec, *columns):
    return collect_rows(
        typed_records(feed.records[spec.name], spec).orderBy("line_no").select(*columns)
    )


def test_fields_are_mapped_by_header_and_cast(spark, tmp_path, caplog):
    routes_csv = (
        "\N{BOM}route_type,route_desc,route_id\r\n"
        '01,"say ""hi"", ok",01\r\n'
        "\r\n"
        '1.0,"two\r\n\nlines",R2,surplus\n'
        'abc,5" pipe,R3\n'
        ',"",NULL\n'
        " 2 , \\ "
    )
    folder = write_csv_folder(
        tmp_path / "feed",
        routes=routes_csv,
        stops="",
        trips="\ntrip_id\nT1\n",
        agency="agency_id,extra",
    )
    feed = read_feed_folder(spark, folder)

    assert (feed.row_counts, feed.faults) == ({"routes": 5}, [])
    assert collect_in_file_order(
        feed, ROUTES, "route_id", "route_type", "route_desc", "route_url"
    ) == [
        ("01", 1, 'say "hi", ok', None),
        ("R2", 1, "two\r\n\nlines", None),
        ("R3", None, '5" pipe', None),
        ("NULL", None, None, None),
        (None, 2, " \\ ", None),
    ]
    assert "has no transfers.txt" in caplog.text


def test_reports_all_validation_errors(spark, tmp_path):
    folder = write_csv_folder(
        tmp_path / "feed",
        stop_times="stop_id\n",
        stops="stop_id,Stop_Name\nA,a\n",
        calendar_dates="date\n20240101\n",
    )
    assert read_feed_folder(spark, folder).faults == [
        "calendar_dates lacks required values in service_id",
        "stop_times lacks the headers stop_sequence, trip_id",
        "stops has the unknown headers Stop_Name",
    ]


def test_empty_folder_returns_empty_feed_and_missing_folder_raises(spark, tmp_path):
    assert not read_feed_folder(spark, str(tmp_path)).row_counts
    with pytest.raises(FileNotFoundError):
        read_feed_folder(spark, str(tmp_path / "absent"))


def test_job_reads_csv_folder_without_import(spark, tmp_path):
    calls_csv = "trip_id,stop_sequence,departure_time\nT,1,08:00:00\nT,1.0,09:00:00\nT,2,08:30:00\n"
    folder = write_csv_folder(tmp_path / "feed", stop_times=calls_csv)
    assert collect_rows(reports.peak_hours(spark, folder)) == [(8, 2)]


@pytest.mark.usefixtures("everything_is_large")
def test_preserves_row_order_and_multiline_fields_across_input_splits(
    spark, tmp_path, settings
):
    rng = random.Random(11)
    tokens = ["a", "é", ",", '"', "\n", "\r\n", " "]
    rows = [
        (f"S{n}", "".join(rng.choices(tokens, k=5)), "".join(rng.choices(tokens, k=2)))
        for n in range(400)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("stop_id", "stop_name", "stop_desc"), *rows])
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 1_000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )

    feed = read_feed_folder(
        spark, write_csv_folder(tmp_path / "feed", stops=buffer.getvalue())
    )
    assert (
        collect_in_file_order(feed, STOPS, "stop_id", "stop_name", "stop_desc") == rows
    )


def test_literal_quote_before_multiline_field_does_not_split_record(spark, tmp_path):
    routes_csv = (
        'route_id,route_short_name,route_desc\nR1,5" gauge,"two\nlines"\nR2,x,y\n'
    )
    feed = read_feed_folder(
        spark, write_csv_folder(tmp_path / "feed", routes=routes_csv)
    )
    assert collect_in_file_order(
        feed, ROUTES, "route_id", "route_short_name", "route_desc"
    ) == [
        ("R1", '5" gauge', "two\nlines"),
        ("R2", "x", "y"),
    ]
    assert (
        "LeftAnti"
        not in feed.records["stops"]._jdf.queryExecution().optimizedPlan().toString()
    )


def test_mixed_literal_quotes_and_quoted_fields_match_python_csv_reader(
    spark, tmp_path
):
    rng = random.Random(5)
    fields = [
        '5" x',
        'a""b',
        'x"',
        "y",
        '"a\nb"',
        '"\n,""\n\n"',
        '"a"",\r\n""b"',
        '"c,d"',
    ]
    text = "stop_id,stop_name,stop_desc\n"
    text += "".join(",".join(rng.choices(fields, k=3)) + "\n" for _ in range(400))
    _, *expected = map(tuple, csv.reader(io.StringIO(text, newline="")))

    feed = read_feed_folder(spark, write_csv_folder(tmp_path / "feed", stops=text))
    assert (
        collect_in_file_order(feed, STOPS, "stop_id", "stop_name", "stop_desc")
        == expected
    )


@pytest.mark.parametrize("few_tasks", [True, False])
def test_exported_feed_round_trips(spark, awkward, tmp_path, settings, few_tasks):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": few_tasks})
    report_df = publishing.export_agency_feeds(spark, awkward, output=str(tmp_path))
    counts = dict(
        collect_rows(
            report_df.filter("agency_id = 'A1' AND row_count > 0").drop("agency_id")
        )
    )

    exported = read_feed_folder(spark, str(tmp_path / "A1"))
    original = open_feed(spark, awkward)
    table_dirs = list(tmp_path.glob("[!_]*/*.txt"))
    assert len(table_dirs) == report_df.count() and all(
        any(d.glob("part-*.csv")) for d in table_dirs
    )
    assert (exported.row_counts, exported.faults) == (counts, [])
    for spec in LINKED_TABLES:
        clean_rows = iter(
            collect_rows(
                original.table(spec.name).orderBy("row_id").select(*spec.columns)
            )
        )
        assert all(
            row in clean_rows
            for row in collect_in_file_order(exported, spec, *spec.columns)
        )
