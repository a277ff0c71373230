from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, xxhash64

from tests.compare import assert_same_rows
from tests.conftest import configured
from tests.rows import NAN, NOON, create_df, reading, collect_sorted
from tests.work import measured_work
from tilth.operators.cleaning import clean_readings
from tilth.plans.layers.gold import current_status, daily_stats, daily_totals, run_gold
from tilth.plans.layers.refresh import Lake
from tilth.plans.layers.silver import INDIA, run_silver, silver_table, to_silver
from tilth.plans.upkeep.corrections import apply_fixes, restate_days
from tilth.plans.upkeep.incremental import (
    daily_table,
    merge_into_daily,
    merge_into_status,
)
from tilth.plans.upkeep.nightly import process_nightly_batch
from tilth.plans.upkeep.registry import InvalidFormError, apply_forms, coerce_forms
from tilth.plans.upkeep.versions import (
    read_all_versions,
    get_schema_history,
    compare_versions,
)
from tilth.sources.files import HadoopFolder
from tilth.sources.inputs import load
from tilth.sources.table import IdempotencyKey, Table, read_table


def make_fix(fix_id, reading_id, kind, **values):
    return {
        "fix_id": fix_id,
        "reading_id": reading_id,
        "fixed_at": NOON,
        "fix_kind": kind,
        **values,
    }


def test_out_of_order_and_replayed_batches_match_full_rebuild(
    spark, awkward_dir, tmp_path
):
    silver_df = clean_readings(load(spark, awkward_dir, "farm_readings"))
    daily = daily_table(spark, str(tmp_path / "daily"))
    status = Table(spark, str(tmp_path / "status"))
    for batch_id in (2, 0, 2, 1, 0):
        batch_df = silver_df.filter(col("reading_id") % 3 == batch_id)
        merge_into_daily(daily, batch_df, IdempotencyKey(f"batch {batch_id}"))
        merge_into_status(status, batch_df)
    assert len(daily.history()) == 3
    assert_same_rows(daily.read(), daily_totals(silver_df))
    assert_same_rows(status.read(), current_status(silver_df))


def test_late_reading_rewrites_only_affected_day(spark, tmp_path):
    daily = daily_table(spark, str(tmp_path))
    week_rows = [reading(day, ts=NOON + timedelta(days=day)) for day in range(7)]
    merge_into_daily(
        daily,
        clean_readings(create_df(spark, "farm_readings", week_rows)),
        IdempotencyKey("week"),
    )
    late_df = clean_readings(
        create_df(spark, "farm_readings", [reading(9, ts=NOON, temperature=27.0)])
    )
    assert merge_into_daily(daily, late_df, IdempotencyKey("late")).rows_written == 1
    assert collect_sorted(daily.read(only=[NOON.date()]), "readings", "avg_temp") == [
        (2, 26.0)
    ]


def test_fixes_restore_invalidate_and_delete_readings_idempotently(spark, tmp_path):
    bronze_df = create_df(
        spark, "farm_readings", [reading(1, ph=None), *map(reading, (2, 3, 4, 4, 5))]
    )
    fixes = [
        make_fix(1, 1, "update", ph=7.0),
        make_fix(2, 2, "update", ph=15.0),
        make_fix(3, 3, "delete"),
        make_fix(4, 4, "delete"),
        make_fix(5, 4, "update", n=1),
        make_fix(6, 5, "note", n=1),
        make_fix(7, 99, "update", n=1),
    ]
    silver = silver_table(spark, str(tmp_path))
    silver.overwrite(to_silver(bronze_df))
    for _ in range(2):
        apply_fixes(silver, bronze_df, create_df(spark, "reading_fixes", fixes))
        expected = [(1, 80, 7.0), (4, 1, 6.5), (4, 1, 6.5), (5, 80, 6.5)]
        assert collect_sorted(silver.read(), "reading_id", "n", "ph") == expected


@pytest.mark.parametrize(
    ("open_table", "summarise"), [(Table, daily_stats), (daily_table, daily_totals)]
)
def test_restated_table_matches_rebuild_without_deleted_readings(
    spark, tmp_path, open_table, summarise
):
    rows = [
        reading(1, lat=22.0),
        reading(1, lat=22.0),
        reading(2),
        reading(3, ts=None),
        reading(4, farm_id=None),
    ]
    silver_df = clean_readings(create_df(spark, "farm_readings", rows))
    daily = open_table(spark, str(tmp_path))
    daily.overwrite(summarise(silver_df))
    changes_df = restate_days(
        daily,
        silver_df,
        create_df(
            spark, "reading_fixes", [make_fix(1, 1, "delete"), make_fix(2, 3, "delete")]
        ),
    )
    assert collect_sorted(changes_df, "change", "old_readings", "new_readings") == [
        ("deleted", 1, 0),
        ("updated", 3, 1),
    ]
    assert_same_rows(daily.read(), summarise(silver_df.filter("reading_id IN (2, 4)")))


def test_small_changes_have_low_write_amplification(spark, medium_dir, tmp_path):
    bronze_df = load(spark, medium_dir, "farm_readings")
    lake = Lake(str(tmp_path))
    silver = silver_table(spark, lake.silver)
    daily = Table(spark, lake.daily)
    status = Table(spark, lake.status)
    assert silver.overwrite(to_silver(bronze_df).distinct()).rows_written > 10_000
    run_gold(spark, lake.silver, lake.gold)
    sample_df = silver.read().orderBy(xxhash64("reading_id")).limit(5)
    fixes_df = create_df(
        spark,
        "reading_fixes",
        [
            make_fix(row.reading_id, row.reading_id, "delete")
            for row in sample_df.collect()
        ],
    )
    restate_days(daily, silver.read(), fixes_df)
    versions = [
        daily.version(),
        apply_fixes(silver, bronze_df, fixes_df),
        merge_into_status(status, sample_df),
    ]
    assert all(
        0 < version.rows_written <= 6
        for version in [
            *versions,
            merge_into_daily(daily, sample_df, IdempotencyKey("more")),
        ]
    )


@pytest.mark.parametrize("area", [None, INDIA])
def test_nightly_batches_match_full_rebuild_despite_crash_after_each_commit(
    spark, tmp_path, monkeypatch, area
):
    lake = Lake(str(tmp_path))
    create_text = HadoopFolder.create_text
    initial_rows = [
        reading(1),
        reading(2, lat=22.0),
        reading(3, label="okra"),
        reading(4, farm_id=None, ph=None),
    ]
    Table(spark, lake.bronze).overwrite(create_df(spark, "farm_readings", initial_rows))
    run_silver(spark, lake.bronze, lake.silver, area)
    run_gold(spark, lake.silver, lake.gold)

    def run_batch(batch_id, readings, fixes):
        batch = create_df(spark, "farm_readings", readings), create_df(
            spark, "reading_fixes", fixes
        )
        return process_nightly_batch(
            lake, *batch, IdempotencyKey("nights", batch_id), area
        )

    def commit_then_fail(*args):
        create_text(*args)
        raise RuntimeError("made-up crash")

    run_batch(
        1,
        [],
        [
            make_fix(1, 3, "delete"),
            make_fix(2, 5, "update", ph=5.0),
            make_fix(3, 1, "update", n=1),
        ],
    )
    late_row = reading(5, label="maize")
    second_batch = (
        2,
        [late_row, late_row, initial_rows[0]],
        [
            make_fix(4, 2, "delete"),
            make_fix(5, 4, "update", ph=7.0),
            make_fix(6, 1, "update", p=2),
        ],
    )
    for _ in range(5 if area is None else 0):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="made-up crash"
        ):
            patch.setattr(HadoopFolder, "create_text", commit_then_fail)
            run_batch(*second_batch)
    assert run_batch(*second_batch) == run_batch(*second_batch)

    remaining_rows = [
        *[reading(1, p=2), late_row | {"ph": 5.0}] * 2,
        reading(4, farm_id=None, ph=7.0),
    ]
    rebuilt_df = to_silver(create_df(spark, "farm_readings", remaining_rows), area)
    assert_same_rows(read_table(spark, lake.silver), rebuilt_df)
    assert_same_rows(read_table(spark, lake.daily), daily_totals(rebuilt_df))
    assert_same_rows(read_table(spark, lake.status), current_status(rebuilt_df))


def published_lake(spark, root, readings):
    lake = Lake(str(root))
    Table(spark, lake.bronze).overwrite(create_df(spark, "farm_readings", readings))
    run_silver(spark, lake.bronze, lake.silver, None)
    run_gold(spark, lake.silver, lake.gold)
    return lake


def assert_matches_full_rebuild(spark, tables, readings):
    rebuilt_df = to_silver(create_df(spark, "farm_readings", readings))
    for table, expected in zip(
        tables,
        (rebuilt_df, daily_totals(rebuilt_df), current_status(rebuilt_df)),
        strict=True,
    ):
        assert_same_rows(table, expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_nightly_batch_and_subsequent_reads_do_not_shuffle_unchanged_rows(
    spark, tmp_path
):
    initial_rows = [reading(i, farm_id=f"FARM_{i // 2}") for i in range(4000)]
    lake = published_lake(spark, tmp_path, initial_rows)
    null_key_row = reading(5000, farm_id=None, ts=None)
    new_rows = [
        null_key_row,
        null_key_row,
        reading(5001, ph=None),
        reading(5002, farm_id="FARM_9"),
        initial_rows[8],
    ]
    fixes = [
        *(make_fix(i, i, "delete") for i in (0, 1, 3)),
        make_fix(4, 5, "update", ph=5.0),
    ]
    with measured_work(spark) as metrics:
        process_nightly_batch(
            lake,
            create_df(spark, "farm_readings", new_rows),
            create_df(spark, "reading_fixes", fixes),
            IdempotencyKey("night"),
        )
        tables = [
            read_table(spark, path).toArrow()
            for path in (lake.silver, lake.daily, lake.status)
        ]
    assert_matches_full_rebuild(
        spark,
        tables,
        [
            initial_rows[2],
            initial_rows[4],
            initial_rows[5] | {"ph": 5.0},
            *initial_rows[6:],
            *new_rows,
        ],
    )
    assert metrics["shuffled_rows"] < len(initial_rows) / 4


def test_nightly_batch_replay_after_rebuild_adds_no_duplicates(spark, tmp_path):
    lake = published_lake(spark, tmp_path, [reading(1)])
    new_rows = [reading(2), reading(2)]
    batch = (
        create_df(spark, "farm_readings", new_rows),
        create_df(spark, "reading_fixes", []),
        IdempotencyKey("night"),
    )
    process_nightly_batch(lake, *batch)
    run_silver(spark, lake.bronze, lake.silver, None)
    run_gold(spark, lake.silver, lake.gold)
    process_nightly_batch(lake, *batch)
    tables = [
        read_table(spark, path) for path in (lake.silver, lake.daily, lake.status)
    ]
    assert_matches_full_rebuild(spark, tables, [reading(1), *new_rows])


@pytest.mark.usefixtures("like_a_cluster")
def test_nightly_batch_evaluates_edge_case_readings_once(spark, tmp_path):
    null_keys = {"farm_id": None, "label": None, "region": None}
    initial_rows = [
        reading(1, **null_keys),
        reading(2, **null_keys),
        reading(3, label=""),
    ]
    new_rows = [
        initial_rows[2],
        *[reading(4, ts=None, region="")] * 2,
        reading(5, ph=NAN),
        reading(6, temperature=NAN),
    ]
    lake = published_lake(spark, tmp_path, initial_rows)
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(batch.num_rows)
            yield batch

    readings_df = create_df(spark, "farm_readings", new_rows)
    fixes_df = create_df(
        spark,
        "reading_fixes",
        [make_fix(1, 2, "delete"), make_fix(2, 1, "update", n=1)],
    )
    process_nightly_batch(
        lake,
        readings_df.mapInArrow(count_rows, readings_df.schema),
        fixes_df,
        IdempotencyKey("night"),
    )
    tables = [
        read_table(spark, path) for path in (lake.silver, lake.daily, lake.status)
    ]
    assert_matches_full_rebuild(
        spark, tables, [initial_rows[0] | {"n": 1}, initial_rows[2], *new_rows]
    )
    assert rows_evaluated.value == len(new_rows)


def test_recomputing_deleted_status_scans_silver_once_despite_many_unrelated_fixes(
    spark, tmp_path
):
    initial_rows = [reading(i, farm_id=f"FARM_{i // 100}") for i in range(4000)]
    lake = published_lake(spark, tmp_path, initial_rows)
    fixes = [
        *(make_fix(i, i, "update", n=1) for i in range(100)),
        make_fix(100, 3999, "delete"),
    ]
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    ), measured_work(spark) as metrics:
        process_nightly_batch(
            lake,
            create_df(spark, "farm_readings", []),
            create_df(spark, "reading_fixes", fixes),
            IdempotencyKey("night"),
        )
    tables = [
        read_table(spark, path) for path in (lake.silver, lake.daily, lake.status)
    ]
    assert_matches_full_rebuild(
        spark,
        tables,
        [*(row | {"n": 1} for row in initial_rows[:100]), *initial_rows[100:-1]],
    )
    # Expect four scans: bronze once for the corrected readings, silver twice for the affected days,
    # and silver once more for the plot whose latest reading was deleted.
    assert metrics["read_rows"] < 4.5 * len(initial_rows)


def test_new_id_lookup_skips_files_outside_id_range(spark, tmp_path):
    initial_rows = [reading(i) for i in range(4000)]
    lake = published_lake(spark, tmp_path, initial_rows)
    new_df = create_df(spark, "farm_readings", [reading(4000)])
    with measured_work(spark) as metrics:
        process_nightly_batch(
            lake, new_df, create_df(spark, "reading_fixes", []), IdempotencyKey("night")
        )
    # Silver is scanned only to fetch the other readings from the same day as the new one.
    assert metrics["read_rows"] < 1.5 * len(initial_rows)


def test_nightly_batch_replay_does_not_mistake_later_commit_for_its_own(
    spark, tmp_path
):
    lake = published_lake(spark, tmp_path, [reading(1)])
    empty_fixes_df = create_df(spark, "reading_fixes", [])
    batches = [
        (
            create_df(spark, "farm_readings", [reading(day)]),
            empty_fixes_df,
            IdempotencyKey("nights", day),
        )
        for day in (2, 3)
    ]
    for batch in batches:
        process_nightly_batch(lake, *batch)
    run_gold(spark, lake.silver, lake.gold)
    process_nightly_batch(lake, *batches[0])
    tables = [
        read_table(spark, path) for path in (lake.silver, lake.daily, lake.status)
    ]
    assert_matches_full_rebuild(spark, tables, [reading(1), reading(2), reading(3)])


def test_apply_forms_is_idempotent_and_quarantines_invalid_forms(spark, tmp_path):
    forms = [
        (1, "A", None, "2025-06-02", "1", "2", None),
        (2, "B", "South", "2025-06-02", "3", "4", None),
        (3, None, None, "2025-06-03", "1", "2", None),
        (4, "A", None, "2025-06-31", "1", "2", None),
        (5, "A", None, "2025-06-03", "91", None, None),
    ]
    registry = Table(spark, str(tmp_path / "farms"))
    quarantine = Table(spark, str(tmp_path / "quarantine"))
    registry.overwrite(
        create_df(spark, "farms", [("A", "North", 0.0, 0.0, date(2025, 6, 1))])
    )
    changes = [
        collect_sorted(
            apply_forms(registry, create_df(spark, "farm_forms", forms), quarantine),
            "change",
        )
        for _ in range(2)
    ]
    assert changes == [[("inserted",), ("updated",)], []]
    assert collect_sorted(registry.read(), "farm_id", "region", "lat") == [
        ("A", "North", 1.0),
        ("B", "South", 3.0),
    ]
    assert collect_sorted(quarantine.read(), "form_id", "reason") == [
        (3, "no_farm"),
        (4, "no_date"),
        (5, "no_position"),
    ]


def test_strict_coercion_rejects_malformed_values_but_allows_blanks(spark):
    blank_form = (1, "A", None, " ", "", None, None)
    malformed_form = (2, "A", None, None, "20,5", None, None)
    assert collect_sorted(
        coerce_forms(create_df(spark, "farm_forms", [blank_form]), strict=True),
        "bad_columns",
    ) == [("",)]
    with pytest.raises(InvalidFormError, match="form 2 has a faulty lat"):
        coerce_forms(
            create_df(spark, "farm_forms", [blank_form, malformed_form]), strict=True
        )


def test_version_diff_row_history_and_schema_history(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.overwrite(
        create_df(spark, "id int, x int", [(None, 1), (1, None), (2, None)])
    )
    table.overwrite(
        create_df(spark, "x int, id int", [(None, None), (None, 1), (None, 3)]),
        replace_schema=True,
    )
    expected_diff = [
        (None, "changed", 1, None),
        (2, "removed", None, None),
        (3, "added", None, None),
    ]
    assert collect_sorted(compare_versions(table, 0, 1, ["id"], ["x"])) == expected_diff
    assert collect_sorted(
        read_all_versions(table).filter("id > 1"), "id", "version", "is_current"
    ) == [(2, 0, False), (3, 1, True)]
    expected_columns = [
        (0, "id", 1, "int", 2),
        (0, "x", 2, "int", 1),
        (1, "id", 2, "int", 2),
        (1, "x", 1, "int", 0),
    ]
    assert collect_sorted(get_schema_history(table)) == expected_columns
