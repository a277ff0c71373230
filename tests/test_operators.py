"""Test the operators against plain Python reference implementations, using input with many partitions."""

from collections import Counter
from datetime import timedelta
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.rows import INF, NAN, NOON, create_df, reading, collect_sorted
from tilth.operators.cleaning import clean_readings, get_rejected_readings
from tilth.operators.components import connected_components
from tilth.operators.effects import fit_unit_offsets
from tilth.operators.joins import lookup_join, semi_join, anti_join
from tilth.operators.ordered import (
    aggregate_as_of,
    find_constant_runs,
    add_running_aggregates,
)
from tilth.operators.percentiles import (
    nearest_rank_percentile,
    percentile,
    compute_cumulative_weights,
)
from tilth.operators.ranking import get_latest_per_key
from tilth.operators.reshape import number_duplicates
from tilth.operators.sessions import merge_spans, aggregate_to_spans

pytestmark = pytest.mark.usefixtures("like_a_cluster")
few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)

KEYS = ["hot"] * 6 + ["a", "b", None]
SERIES_SCHEMA = "key string, step int, value int"


def generate_series(length, values, seed=0):
    rng = Random(seed)
    return [(rng.choice(KEYS), step, rng.choice(values)) for step in range(length)]


def test_readings_are_split_into_clean_and_rejected(spark):
    rows = [
        reading(i, ph=ph)
        for i, ph in enumerate([0.0, 14.0, None, NAN, -0.1, 14.1, INF])
    ]
    rows += [
        reading(7, n=None, ph=20.0),
        reading(8, k=None),
        reading(9, temperature=NAN, label=None, ts=None),
    ]
    readings_df = create_df(spark, "farm_readings", rows)
    assert collect_sorted(clean_readings(readings_df), "reading_id", "temperature") == [
        (0, 25.0),
        (1, 25.0),
        (9, None),
    ]
    assert collect_sorted(clean_readings(readings_df, "temperature"), "reading_id") == [
        (0,),
        (1,),
    ]
    reasons = ["missing_ph"] * 2 + ["ph_out_of_range"] * 3 + ["missing_n", "missing_k"]
    assert collect_sorted(
        get_rejected_readings(readings_df), "reading_id", "reason"
    ) == list(enumerate(reasons, start=2))


def test_latest_per_key_returns_one_whole_row(spark):
    rows = [
        reading(1, ts=NOON),
        *[reading(2, ts=NOON, temperature=None)] * 2,
        reading(3, ts=None),
        reading(4, farm_id=None, ts=None),
    ]
    latest_df = get_latest_per_key(create_df(spark, "farm_readings", rows), ["farm_id"])
    assert collect_sorted(latest_df, "farm_id", "reading_id", "temperature") == [
        (None, 4, 25.0),
        ("FARM_1", 2, None),
    ]


def test_joins_are_null_safe_and_distinguish_null_from_empty_string(spark):
    df = create_df(spark, "a string, b string", [(None, "x"), ("", "x"), ("x", None)])
    lookup_df = create_df(spark, "a string, b string, found int", [(None, "x", 1)])
    assert collect_sorted(lookup_join(df, lookup_df, ["a", "b"])) == [
        (None, "x", 1),
        ("", "x", None),
        ("x", None, None),
    ]
    assert collect_sorted(semi_join(df, lookup_df, ["a", "b"])) == [(None, "x")]
    assert collect_sorted(anti_join(df, lookup_df, ["a", "b"])) == [
        ("", "x"),
        ("x", None),
    ]


def test_duplicates_are_numbered_across_chunks(spark):
    rows = [("a",)] * 25 + [(None,)] * 10 + [("b",)]
    expected = [
        (key, i)
        for key, count in [(None, 10), ("a", 25), ("b", 1)]
        for i in range(count)
    ]
    assert (
        collect_sorted(
            number_duplicates(create_df(spark, "key string", rows), "copy", chunk=10)
        )
        == expected
    )


def test_running_aggregates_carry_across_partitions(spark):
    rows = [
        (key, step, value, value)
        for key, step, value in generate_series(400, [None, None, -5, 1, 7, 30])
    ]
    series_df = create_df(spark, f"{SERIES_SCHEMA}, peak int", rows)
    actual = add_running_aggregates(
        series_df, ["key"], ["step"], sums=["value"], maxima=["peak"]
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        key_series = [
            (step, value)
            for key, step, value, _ in rows
            if key == row.key and value is not None
        ]
        preceding = [value for step, value in key_series if step < row.step]
        assert (row.value_before, row.peak_before) == (
            sum(preceding),
            max(preceding, default=None),
        )
        assert row.value_total == sum(value for _, value in key_series)


def test_as_of_includes_events_at_the_same_time(spark):
    events = [
        (key, step // 40, value)
        for key, step, value in generate_series(300, range(100))
    ]
    probes = [
        (key, step) for key in ("hot", "a", "unknown") for step in (-1, 0, 3, 3, 99)
    ]
    probes_df = create_df(spark, "key string, step int", probes)
    result_df = aggregate_as_of(
        probes_df,
        create_df(spark, SERIES_SCHEMA, events),
        ["key"],
        "step",
        sums=["value"],
    )
    expected = [
        (key, step, sum(v for k, s, v in events if k == key and s <= step))
        for key, step in probes
    ]
    assert collect_sorted(result_df) == sorted(expected)


@few_examples
@given(
    seed=st.integers(0, 99),
    sameness=st.sampled_from([1, 5, 60]),
    min_length=st.sampled_from([1, 3, 40]),
)
def test_constant_runs_are_merged_across_partitions(spark, seed, sameness, min_length):
    rows = generate_series(300, [1] * sameness + [2, None], seed)
    expected = Counter()
    for key in set(KEYS):
        for value, run in groupby(
            (row for row in rows if row[0] == key), key=lambda row: row[2]
        ):
            steps = [row[1] for row in run]
            if len(steps) >= min_length:
                expected[key, value, steps[0], steps[-1], len(steps)] += 1
    runs_df = find_constant_runs(
        create_df(spark, SERIES_SCHEMA, rows), ["key"], ["step"], ["value"], min_length
    )
    assert (
        Counter(
            collect_sorted(runs_df, "key", "value", "first.step", "last.step", "length")
        )
        == expected
    )


@few_examples
@given(
    st.lists(
        st.floats(-1e6, 1e6) | st.sampled_from([0.0, 1.0]), min_size=1, max_size=120
    )
)
def test_percentiles_are_exact(spark, values):
    ranked_df = compute_cumulative_weights(
        create_df(spark, "value double", [(value,) for value in values]), []
    )
    actual = ranked_df.agg(
        *map(percentile, (0.0, 0.05, 0.5, 1.0)),
        nearest_rank_percentile(50),
        nearest_rank_percentile(99),
    ).first()
    nearest_rank_values = [
        sorted(values)[-(-percent * len(values) // 100) - 1] for percent in (50, 99)
    ]
    assert list(actual) == pytest.approx(
        [*np.percentile(values, [0, 5, 50, 100]), *nearest_rank_values], abs=1e-6
    )


def test_session_gap_threshold_is_inclusive(spark):
    gap = timedelta(hours=12)
    epsilon = timedelta(microseconds=1)
    times = [NOON, NOON, NOON + gap, NOON + 2 * gap + epsilon]
    events_df = create_df(
        spark, "key string, time timestamp_ntz", [("a", time) for time in times]
    )
    sessions_df = merge_spans(
        aggregate_to_spans(events_df, ["key"], "time", gap), ["key"], gap
    )
    assert collect_sorted(sessions_df) == [
        ("a", NOON, times[2], 3),
        ("a", times[3], times[3], 1),
    ]


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1100)]
    components_df = connected_components(
        create_df(spark, "a int, b int", [*chain, *star, *star, (5000, 5000)])
    )
    groups = groupby(
        collect_sorted(components_df, "component", "node"), key=lambda row: row[0]
    )
    assert [[node for _, node in group] for _, group in groups] == [
        list(range(301)),
        list(range(1000, 1100)),
        [5000],
    ]


def test_offsets_match_closed_form_ridge_solution(spark):
    # Units overlap only with their neighbours in time, which is the worst case for convergence.
    rng = np.random.default_rng(0)
    rows = [
        (unit, day, unit / 3 + rng.normal())
        for unit in range(20)
        for day in range(3 * unit, 3 * unit + 25)
    ]
    design = np.zeros((len(rows), 20 + 82))
    for i, (unit, day, _) in enumerate(rows):
        design[i, [unit, 20 + day]] = 1
    values = np.array([value for _, _, value in rows])
    expected = (
        np.linalg.pinv(design.T @ design + np.diag([5] * 20 + [0] * 82))
        @ design.T
        @ values
    )[:20]

    observations_df = create_df(spark, "unit int, day int, value double", rows)
    offsets_df = fit_unit_offsets(
        observations_df, ["unit"], ["day"], penalty=5, tolerance=0.005
    )
    assert [
        offset for _, offset in collect_sorted(offsets_df, "unit", "offset")
    ] == pytest.approx(expected, abs=0.005)
