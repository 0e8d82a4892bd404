"""Test catalog fallback for failed downloads. All outages and corrupt files here are synthetic."""

from datetime import UTC, datetime

import pytest

from nearpass.cli import main
from nearpass.plans.catalog.outages import FallbackCatalog, OutageRules
from nearpass.plans.catalog.sql import FILE_VERDICTS_SQL
from tests.compare import assert_same_rows, run_sql
from tests.tables import (
    day,
    make_element_lines,
    collect_sorted_tuples,
    write_lines,
    write_tables,
)

# Object numbers in each delivered file, keyed by day offset.
FEED = {
    0: {"a.tle": range(8), "b.tle": [20, 21, 21]},
    1: {"a.tle": range(6), "c.tle": []},
    2: {"a.tle": [0, 1, 2, 3] * 2, "b.tle": []},
    7: {"a.tle": range(4), "c.tle": [30]},
    8: {"a.tle": range(2)},
    9: {"a.tle": range(2)},
}
# Hand-computed report rows: (day offset, file, verdict, object count, source day offset, stored row count).
EXPECTED = [
    (0, "a.tle", "accepted", 8, 0, 8),
    (0, "b.tle", "accepted", 2, 0, 3),
    (1, "a.tle", "accepted", 6, 1, 6),  # Exactly 75% of the baseline
    (1, "b.tle", "missing", 0, 0, 3),
    (1, "c.tle", "empty", 0, None, 0),
    (2, "a.tle", "short", 4, 1, 6),  # Duplicates do not increase the object count
    (2, "b.tle", "empty", 0, 0, 3),
    (2, "c.tle", "missing", 0, None, 0),
    (7, "a.tle", "short", 4, 1, 6),  # A short file does not become the baseline
    (7, "b.tle", "missing", 0, 0, 3),  # The fallback is exactly seven days old
    (7, "c.tle", "accepted", 1, 7, 1),
    (8, "a.tle", "short", 2, 1, 6),
    (
        8,
        "b.tle",
        "missing",
        0,
        None,
        0,
    ),  # Using a file as a fallback does not reset its age
    (8, "c.tle", "missing", 0, 7, 1),
    (9, "a.tle", "accepted", 2, 9, 2),  # The baseline has expired
    (9, "b.tle", "missing", 0, None, 0),
    (9, "c.tle", "missing", 0, 7, 1),
]


def make_tle_file_lines(satnums):
    return [
        line for satnum in satnums for line in ("SAT", *make_element_lines(satnum))
    ] or [""]


def write_feed(raw_dir, feed):
    for offset, files in feed.items():
        for name, satnums in files.items():
            write_lines(
                raw_dir / day(offset).isoformat() / name, make_tle_file_lines(satnums)
            )
    return str(raw_dir)


def with_dates(rows):
    return [
        (
            day(offset),
            *fields,
            None if source_offset is None else day(source_offset),
            count,
        )
        for offset, *fields, source_offset, count in rows
    ]


def test_verdicts_at_max_age_and_min_share_boundaries(spark, tmp_path, caplog):
    store = FallbackCatalog(spark, str(tmp_path / "store"))
    row_counts = store.run_all(write_feed(tmp_path / "raw", FEED), map(day, FEED))
    assert row_counts == dict(zip(map(day, FEED), [11, 9, 9, 10, 7, 3]))
    assert collect_sorted_tuples(store.report()) == with_dates(EXPECTED)
    for run_date, name, verdict, *_ in with_dates(EXPECTED):
        assert (f"{run_date}/{name} is {verdict}" in caplog.text) == (
            verdict != "accepted"
        )

    files = [
        (day(offset), name, satnums)
        for offset, files in FEED.items()
        for name, satnums in files.items()
    ]
    lines = [
        (file_date, name, *line)
        for file_date, name, satnums in files
        for line in enumerate(make_tle_file_lines(satnums), 1)
    ]
    assert_same_rows(
        store.report(),
        run_sql(FILE_VERDICTS_SQL, write_tables(tmp_path, tle_lines=lines)),
    )


def test_baselines_persist_across_restarts_and_rerun_overwrites_only_its_partition(
    spark, tmp_path, without_broadcasts
):
    raw_dir = write_feed(tmp_path / "raw", FEED)
    store_dir = tmp_path / "store"
    for offsets in ((0, 1, 2), (7, 8, 9)):
        FallbackCatalog(spark, str(store_dir)).run_all(raw_dir, map(day, offsets))

    def snapshot_other_partitions():
        return {
            path: path.read_bytes()
            for path in store_dir.glob("*/run_date=*/*")
            if str(day(2)) not in str(path)
        }

    store = FallbackCatalog(spark, str(store_dir))
    before = snapshot_other_partitions()
    assert store.run(raw_dir, day(2)) == 9
    assert (
        collect_sorted_tuples(store.report()) == with_dates(EXPECTED)
        and before
        and snapshot_other_partitions() == before
    )


def test_propagation_uses_fallback_catalog_when_date_directory_is_missing(
    spark, tmp_path
):
    raw_dir = write_feed(tmp_path / "raw", {0: {"a.tle": [1, 2]}})
    store = FallbackCatalog(spark, str(tmp_path / "store"))
    options = [
        "--input",
        raw_dir,
        "--store",
        str(tmp_path / "store"),
        "--max-age-days",
        "1",
    ]
    assert (
        main(
            [
                "bridge-catalog",
                *options,
                "--date",
                *(str(day(offset)) for offset in range(3)),
            ]
        )
        == 1
    )
    assert collect_sorted_tuples(
        store.catalog.read(day(1)), "satnum", "source_date"
    ) == [(1, day(0)), (2, day(0))]
    assert store.catalog.receipt(day(2)).rows == 0
    propagate_options = [
        "--start",
        str(day(1)),
        "--days",
        "0.01",
        "--model",
        "two-body",
    ]
    assert (
        main(
            [
                "propagate",
                "--input",
                store.catalog.path(day(1)),
                "--output",
                str(tmp_path / "states"),
                *propagate_options,
            ]
        )
        == 0
    )
    assert set(
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "states")), "satnum")
    ) == {(1,), (2,)}


def test_files_without_readable_lines_are_empty_and_run_date_defaults_to_today(
    spark, tmp_path
):
    today = datetime.now(UTC).date()
    store = FallbackCatalog(spark, str(tmp_path / "store"))
    write_lines(tmp_path / "raw" / str(today) / "a.tle", [])
    write_lines(tmp_path / "raw" / str(today) / "b.tle.gz", ["this is not compressed"])
    assert store.run(str(tmp_path / "raw")) == 0
    assert collect_sorted_tuples(store.report()) == [
        (today, name, "empty", 0, None, 0) for name in ("a.tle", "b.tle.gz")
    ]


@pytest.mark.parametrize("limits", [{"max_age_days": -1}, {"min_share": 75}])
def test_outage_rules_reject_invalid_limits(limits):
    with pytest.raises(ValueError):
        OutageRules(**limits)
