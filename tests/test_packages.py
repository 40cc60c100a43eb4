"""Compare jobs that read feed packages against a reference built on Python's CSV reader."""

from collections import defaultdict

from signalbox import Store
from signalbox.definitions import load_definitions
from signalbox.plans import loading, publishing, quality
from signalbox.schema import TABLES, TEXT
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.feeds import write_raw
from tests.support.packages import cast_field, import_sequentially, packaged_files


def test_read_feed_csv_matches_reference(spark, folder):
    expected = [
        (file.file_id, record_number, file.headers, list(record.values()))
        for file in packaged_files(folder)
        for record_number, record in enumerate(file.records, 1)
    ]
    assert_same_rows(quality.read_feed_csv(spark, folder), expected)


def test_read_typed_stop_times_matches_reference(spark, folder):
    expected = [
        (file.package_id, record_number, *row.values())
        for file in packaged_files(folder)
        if file.file_name == "stop_times.txt"
        for record_number, row in enumerate(file.typed, 1)
    ]
    assert_same_rows(quality.read_typed_stop_times(spark, folder), expected)


def test_check_feed_headers_matches_reference(spark, folder):
    files = packaged_files(folder)
    expected = {
        (file.package_id, name): ("absent", [], []) for file in files for name in TABLES
    }
    expected |= {
        (f.package_id, f.spec.name): (f.status, f.missing, f.unknown)
        for f in files
        if f.spec
    }
    assert_same_rows(
        quality.check_feed_headers(spark, folder), [k + v for k, v in expected.items()]
    )


def test_check_number_fields_matches_reference(spark, folder):
    cells = defaultdict(list)
    for file in packaged_files(folder):
        for record in file.records:
            for column, text in record.items():
                cells[file.file_name, column] += [(file.file_id, text)] if text else []

    expected = []
    for spec in TABLES.values():
        for column, data_type in spec.columns.items():
            if data_type != TEXT:
                non_empty = cells[spec.file_name, column]
                invalid = [
                    cell for cell in non_empty if cast_field(cell[1], data_type) is None
                ]
                example = min((text for _, text in invalid), default=None)
                expected.append(
                    (
                        spec.name,
                        column,
                        len(non_empty),
                        len(invalid),
                        len(dict(invalid)),
                        example,
                    )
                )
    assert_same_rows(quality.check_number_fields(spark, folder), expected)


def test_bulk_import_matches_sequential_import(spark, awkward, tmp_path):
    report, tables = import_sequentially(awkward)
    assert len({row[2] for row in report}) == 4
    assert_same_rows(
        loading.import_feed_packages(spark, awkward, store=str(tmp_path)), report
    )

    store = Store(spark, str(tmp_path))
    for name, spec in TABLES.items():
        stored_df = store.read(name).orderBy("row_id").select(*spec.columns)
        assert collect_rows(stored_df) == [tuple(row.values()) for row in tables[name]]
    errors = dict(collect_rows(store.read("rejected_files").select("file_id", "error")))
    for file in packaged_files(awkward):
        if file.spec and file.missing:
            headers = ", ".join(file.missing)
            assert (
                errors[file.file_id] == f"{file.spec.name} lacks the headers {headers}"
            )


def test_summary_report_matches_sql_on_imported_packages(spark, folder, tmp_path):
    reference_feed = write_raw(tmp_path / "imported", **import_sequentially(folder)[1])
    store = Store(spark, str(tmp_path / "store"))
    summary_rows = sorted(
        collect_rows(
            publishing.feed_files_to_report(spark, folder, store=store.folder.path)
        )
    )

    columns_by_report = {
        "amenity_coverage": ("route_long_name", "total_trips", "either_amenity_pct"),
        "busiest_platforms": ("platform_code", "departure_count", "NULL"),
        "morning_destinations": ("trip_headsign", "trip_count", "NULL"),
        "peak_hours": ("string(hour_of_day)", "departure_count", "NULL"),
        "service_frequency": (
            "frequency_category",
            "service_count",
            "percentage_share",
        ),
    }
    expected = []
    for name, columns in columns_by_report.items():
        report_df = store.read(name)
        assert_matches_sql(
            report_df.drop("route_id"), load_definitions()[name], reference_feed
        )
        ranked_df = report_df.orderBy(
            report_df[columns[1]].desc(), report_df.columns[0]
        ).selectExpr(*columns)
        expected += [
            (name, rank, *row) for rank, row in enumerate(collect_rows(ranked_df), 1)
        ]
    assert summary_rows == expected
