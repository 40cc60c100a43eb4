"""Test splitting and running multi-statement SQL scripts."""

import pytest

from signalbox import Store
from signalbox.plans.publishing.user_sql import run_sql_on_store, split_statements
from tests.support.compare import collect_rows


@pytest.mark.parametrize(
    "statement",
    [
        r"""SELECT 'a;b', 'it\'s;', "c;""d", r'\', ';' AS `e;``f`""",
        "-- it's; a remark\nSELECT 1 -- another;\n",
        "/* a; /* nested; */ it's; */ SELECT /*+ REBALANCE */ '--', '/*'",
    ],
)
def test_split_statements_ignores_semicolons_in_quotes_and_comments(spark, statement):
    script = f";\n;{statement};{statement}; /* nothing; */ ; -- the end;"
    assert list(split_statements(script)) == [statement, statement]
    assert spark.sql(statement).count() == 1


def test_runs_statements_in_order_and_outputs_each_query_result(
    spark, tmp_path, capsys
):
    store = Store(spark, str(tmp_path / "store"))
    script = tmp_path / "script.sql"
    store.publish(numbers=spark.range(4))
    script.write_text(
        "CREATE OR REPLACE TEMP VIEW some AS SELECT id FROM numbers WHERE id > 1;"
        "SELECT sum(id) AS total FROM some;"
        "CREATE OR REPLACE TEMP VIEW some AS SELECT id FROM numbers WHERE id = 1;"
        "SELECT id, 'a;b' AS text FROM some"
    )

    assert collect_rows(run_sql_on_store(spark, store, sql_file=str(script))) == [
        (1, "a;b")
    ]
    assert capsys.readouterr().out == "total\n5\n"
    run_sql_on_store(spark, store, sql_file=str(script), results=str(tmp_path))
    assert collect_rows(spark.read.parquet(f"{tmp_path}/statement_2")) == [(5,)]

    script.write_text("-- nothing;")
    with pytest.raises(ValueError, match="no statement"):
        run_sql_on_store(spark, store, sql_file=str(script))
