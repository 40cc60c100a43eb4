"""End-to-end CLI tests, from CSV import to job output."""

import pytest

from signalbox.cli import main
from tests.support.compare import collect_rows
from tests.support.feeds import write_csv_folder


def test_import_query_and_run_job(spark, tmp_path, capsys):
    store = str(tmp_path / "store")
    output = str(tmp_path / "answer")
    query = tmp_path / "query.sql"
    folder = write_csv_folder(
        tmp_path / "feed",
        trips="trip_id,trip_headsign\nT1,Port\nT2,Mill\n",
        stop_times="trip_id,stop_sequence,departure_time\nT1,1,08:00:00\nT2,1,10:00:00\n",
    )
    query.write_text(
        "-- The last train.\nSELECT max(departure_time) AS last FROM stop_times;\n"
    )

    assert main(["create", store]) == 0
    assert main(["import", folder, store]) == 0
    capsys.readouterr()
    assert main(["sql", store, str(query)]) == 0
    assert "10:00:00" in capsys.readouterr().out
    options = ["before=09:00:00", "k=5", "--output", output]
    assert main(["run", "morning_destinations", store, *options]) == 0
    assert collect_rows(spark.read.parquet(output)) == [("Port", 1)]


@pytest.mark.usefixtures("spark")
def test_import_fails_on_invalid_feed(tmp_path, caplog):
    folder = write_csv_folder(tmp_path / "feed", stops="stop_name\nPort\n")
    assert main(["import", folder, str(tmp_path / "store")]) == 1
    assert "stops lacks the headers stop_id" in caplog.text


def test_unknown_option_exits_with_error_message(capsys):
    with pytest.raises(SystemExit):
        main(["run", "morning_destinations", "anywhere", "top=3"])
    assert "has no option top" in capsys.readouterr().err


def test_jobs_command_lists_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "Count timetable departures per hour" in capsys.readouterr().out
