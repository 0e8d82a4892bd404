"""Tests for snapshots, versioned tables and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from nearpass.errors import IncompleteOutputError, NearpassError
from nearpass.plans.catalog.history import MasterCatalog
from nearpass.plans.forecasts.current import CurrentForecast
from nearpass.schemas import (
    CATALOG,
    EVENTS,
    LONG,
    TIMESTAMP,
    with_run_date_field,
    schema,
)
from nearpass.sources import parquet, versioned
from nearpass.sources.scratch import new_scratch_path, get_checkpoint_dir
from nearpass.sources.versioned import VersionedTable
from tests.tables import at, catalog_row, day, event, make_df, collect_sorted_tuples

ID_SCHEMA = schema(id=LONG)
TIMESTAMPED_SCHEMA = schema(id=LONG, time=TIMESTAMP)


def make_failing_df(spark):
    """Return a DataFrame that raises an error partway through evaluation."""
    return spark.range(100).select(
        when(col("id") == 90, raise_error("lost")).otherwise(col("id")).alias("id")
    )


@pytest.mark.parametrize("ids", [[], [None, None], [1, 1, None, 2]])
def test_write_verification_reads_only_parquet_footers(
    spark, tmp_path, monkeypatch, capsys, ids
):
    input_df = make_df(spark, ID_SCHEMA, [(row_id,) for row_id in ids])
    original_conf = spark.conf.getAll
    original_count = type(input_df).count

    def explain_and_count(df):
        df.groupBy().count().explain("formatted")
        return original_count(df)

    monkeypatch.setattr(type(input_df), "count", explain_and_count)
    assert parquet.overwrite_and_verify(
        input_df.repartition(3), str(tmp_path / "table")
    ) == {"rows": len(ids)}
    assert (
        "PushedAggregation: [COUNT(*)]" in capsys.readouterr().out
        and spark.conf.getAll == original_conf
    )


def test_write_raises_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet, "parquet_writer", lambda df: df.filter("id > 0").write)
    with pytest.raises(IncompleteOutputError, match="holds 4 rows instead of 5"):
        parquet.overwrite_and_verify(spark.range(5), str(tmp_path / "table"))


def test_appended_parts_are_compacted_in_tiers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "PARTS_PER_TIER", 2)
    table = VersionedTable(spark, str(tmp_path), TIMESTAMPED_SCHEMA, "time")
    table.append(make_df(spark, TIMESTAMPED_SCHEMA, [(-1, at(86400))]))
    (other_day_part,) = table.parts()
    for i in range(5):
        table.append(make_df(spark, TIMESTAMPED_SCHEMA, [(i, at(i))]), i)
    assert (
        sorted(part.tier for part in set(table.parts()) - {other_day_part}) == [0, 2]
        and other_day_part in table.parts()
    )
    assert (collect_sorted_tuples(table.read(days=[day(0)]), "id"), table.label) == (
        [(i,) for i in range(5)],
        4,
    )


def test_failed_replace_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ID_SCHEMA)
    table.replace(spark.range(2), "first")
    with pytest.raises(PySparkException, match="lost"):
        table.replace(make_failing_df(spark), "second")
    reopened = VersionedTable(spark, str(tmp_path), ID_SCHEMA)
    assert (
        collect_sorted_tuples(reopened.read()),
        reopened.label,
        len(reopened.superseded()),
    ) == ([(0,), (1,)], "first", 1)


def test_replace_since_date_preserves_earlier_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), TIMESTAMPED_SCHEMA, "time")
    table.replace(
        make_df(
            spark,
            TIMESTAMPED_SCHEMA,
            [(1, at(86399)), (2, at(86400)), (3, at(200_000))],
        )
    )
    table.replace(make_df(spark, TIMESTAMPED_SCHEMA, [(4, at(90_000))]), since=day(1))
    table.append(make_df(spark, TIMESTAMPED_SCHEMA, [(5, at(0)), (6, at(90_000))]))
    assert (
        collect_sorted_tuples(table.read(), "id"),
        collect_sorted_tuples(table.read(day(1)), "id"),
    ) == ([(1,), (4,), (5,), (6,)], [(4,), (6,)])
    with pytest.raises(ValueError, match="earlier days"):
        table.replace(make_df(spark, TIMESTAMPED_SCHEMA, [(7, at(0))]), since=day(1))


def test_master_catalog_merge_is_order_independent(spark, tmp_path):
    rows = [
        catalog_row(1, f"DAY {n}", run_date=day(n), epoch=f"2600{epoch_day}.00000000")
        for n, epoch_day in enumerate((1, 3, 3, 2))
    ]
    for name, ordered_rows in (("forward", rows), ("backward", rows[::-1] + rows[:2])):
        catalog = MasterCatalog(spark, str(tmp_path / name))
        for row in ordered_rows:
            catalog.merge(make_df(spark, with_run_date_field(CATALOG), [row]))
        assert collect_sorted_tuples(
            catalog.read(), "name", "first_seen", "last_seen"
        ) == [("DAY 2", day(0), day(3))]


def test_forecast_merge_is_idempotent_with_past_events_and_rejects_older_runs(
    spark, tmp_path
):
    forecast = CurrentForecast(spark, str(tmp_path))
    first_run_df = make_df(
        spark, with_run_date_field(EVENTS), [event(1, 2, 100), event(2, 3, 86400)]
    )
    second_run_df = make_df(
        spark,
        with_run_date_field(EVENTS),
        [event(3, 4, 50, run_date=day(1)), event(4, 5, 300_000, run_date=day(1))],
    )
    for run_df in (first_run_df, second_run_df, second_run_df):
        forecast.merge(run_df)
    assert collect_sorted_tuples(forecast.read(), "obj1") == [(1,), (3,), (4,)]
    with pytest.raises(ValueError, match="older"):
        forecast.merge(first_run_df)


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(NearpassError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
