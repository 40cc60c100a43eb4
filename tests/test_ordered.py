"""Running aggregates match a plain Python reference, with and without group slicing."""

import random

import pytest
from pyspark.sql.functions import col

from signalbox.limits import MAX_GROUP_ROWS
from signalbox.operators import ordered
from signalbox.operators.relational import literal_rows
from tests.support.compare import assert_same_rows


def reference_window_results(rows):
    for group, step, value in rows:
        before = [v for g, s, v in rows if g == group and s < step]
        after = [v for g, s, v in rows if g == group and s > step]
        non_null_before, non_null_after = (
            [v for v in side if v is not None] for side in (before, after)
        )
        yield (
            *(group, step, value),
            *(bool(before), before[-1] if before else None),
            *(bool(after), after[0] if after else None),
            non_null_before[-1] if non_null_before else None,
            non_null_after[0] if non_null_after else None,
            max(non_null_before, default=None),
            min(non_null_before, default=None),
            sum(non_null_before),
            len(before),
        )


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize("sliced", [False, True])
def test_running_aggregates_match_reference(spark, sliced):
    rng = random.Random(7)
    rows = [
        (
            rng.choice(["big"] * 6 + ["small", None]),
            step,
            rng.choice([None] * 12 + [rng.randint(-9, 9)]),
        )
        for step in range(-60, 60)
    ]
    value = col("value")
    aggregates = {
        "last_known": ordered.last_known(value),
        "next_known": ordered.next_known(value),
        "highest": ordered.max_before(value),
        "lowest": ordered.min_before(value),
        "total": ordered.sum_before(value),
        "position": ordered.row_index(),
    }
    result_df = ordered.with_running_aggregates(
        literal_rows(spark, rows, "name string, step bigint, value bigint"),
        ["name"],
        ["step"],
        sliced=sliced,
        previous=ordered.previous_row("value"),
        next=ordered.next_row("value"),
        **aggregates,
    )
    lag_lead_exprs = [
        "previous IS NOT NULL",
        "previous.value",
        "next IS NOT NULL",
        "next.value",
    ]
    assert_same_rows(
        result_df.selectExpr("name", "step", "value", *lag_lead_exprs, *aggregates),
        reference_window_results(rows),
    )


def test_group_is_large_only_above_row_limit(spark, settings):
    settings({MAX_GROUP_ROWS: 2})
    df = literal_rows(spark, [(1, 1), (1, 1), (1, 2)], "a int, b int")
    assert ordered.has_large_group(df, ["a"])
    assert not ordered.has_large_group(df, ["a", "b"])
