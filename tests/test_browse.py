"""Test event file loading, filters and the dashboard. All malformed files are synthetic."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from nearpass.errors import MissingColumnsError, NoInputError
from nearpass.plans.browse.cleaning import normalise
from nearpass.plans.browse.dashboard import build_dashboard, filter_and_sort_events
from nearpass.plans.browse.files import (
    audit_exports,
    load_events,
    read_owner_reports,
    write_owner_reports,
)
from nearpass.plans.browse.filters import EventFilter
from nearpass.plans.browse.views import key_figures_by_view, rows_by_view
from nearpass.schemas import EVENT_EXPORTS, EVENTS, with_run_date_field
from nearpass.sources.event_files import REQUIRED_COLUMNS, read_event_files
from tests.tables import (
    make_arrow_table,
    at,
    day,
    event,
    make_df,
    records,
    collect_sorted_tuples,
    write_lines,
)

HEADER = "obj1_name,obj2_name,obj1_type,obj2_type,closest_approach_time,min_distance_km,max_relative_velocity_km_s"
HEADER += ",severity_rank,obj1_country,obj2_country"
FILES = {
    "good.csv": f"\r\n \r\nnote,{HEADER},obj1\r\n"
    '"a, b","A, ""B""", C , debris ,,2026-01-01T01:00:00+01:00,1.5,7,2.0, aa,,5\r\n\r\n'
    ",D,E,X,Y,2026-01-01 00:00:01.5,2,3\r\n,D,E,X,Y,tomorrow,2,3\r\n,D,E,X,Y,2026-01-01 00:00:01,n/a,3\r\n,D",
    "header only.CSV": HEADER,
    "lacking.csv": HEADER.replace("obj2_type", "OBJ2_TYPE").replace(
        ",severity_rank", ""
    )
    + "\nx\n",
    "empty.csv": "",
}


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        event(
            1,
            2,
            0,
            0.5,
            3.0,
            severity_rank=1,
            obj1_name="Alpha (1)",
            obj2_type=" debris",
        ),
        event(
            2, 3, 86400, 1.0, 9.0, severity_rank=2, obj1_name=None, obj2_country="bb\t"
        ),
        event(3, 4, 86401, 2.0, 6.0, severity_rank=3, obj1_type=None, obj2_type=None),
        event(4, 5, -1, 3.0, 1.0, severity_rank=9, obj1_country=None, obj2_country=" "),
        event(5, 6, 0, 4.0, 1.0, severity_rank=None),
    ]
    return make_df(spark, with_run_date_field(EVENTS), rows)


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path, caplog):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = [
        ("good.csv", None, "D", "X", None, "E", "Y", at(1.5), 2.0, 3.0, None, "", ""),
        (
            "good.csv",
            5,
            'A, "B"',
            "DEBRIS",
            None,
            " C ",
            "UNKNOWN",
            at(0),
            1.5,
            7.0,
            None,
            "AA",
            "",
        ),
    ]
    assert (
        collect_sorted_tuples(load_events(spark, str(tmp_path)))
        == collect_sorted_tuples(load_events(spark, str(tmp_path / "good.csv")))
        == expected
    )
    assert (
        "rejected lacking.csv: it lacks the columns obj2_type,severity_rank"
        in caplog.text
    )
    assert "rejected empty.csv" in caplog.text and "header only" not in caplog.text


def test_audit_counts_every_record(spark):
    assert collect_sorted_tuples(
        audit_exports(make_df(spark, EVENT_EXPORTS, FILES.items()))
    ) == [
        ("empty.csv", False, ",".join(REQUIRED_COLUMNS), 0, None, None, None),
        ("good.csv", True, "", 5, 2, 1, 2),
        ("header only.CSV", True, "", 0, 0, 0, 0),
        ("lacking.csv", False, "obj2_type,severity_rank", 1, None, None, None),
    ]


def test_reads_parquet_files_with_different_schemas(spark, events, tmp_path):
    events_dir = tmp_path / "some events"
    schema_drift_df = events.drop("obj1", "obj2").withColumn(
        "closest_approach_time", lit("2026-01-01T00:00:00Z")
    )
    for df in (
        events,
        schema_drift_df.withColumn("severity_rank", col("severity_rank").cast("long")),
        events.drop("obj1_type"),
    ):
        df.coalesce(1).write.mode("append").parquet(str(events_dir))
    (events_dir / "broken [1].parquet").write_text("not Parquet")
    result = read_event_files(spark, str(events_dir))
    assert (result.events.count(), result.events.drop("file_name").dtypes) == (
        10,
        events.drop("run_date").dtypes,
    )
    assert collect_sorted_tuples(result.rejected, "missing_columns") == [
        (",".join(REQUIRED_COLUMNS),),
        ("obj1_type",),
    ]
    assert (
        load_events(spark, str(events_dir / result.events.first().file_name)).count()
        == 5
    )


@pytest.mark.parametrize("name", ["", "missing.csv"])
def test_load_events_raises_without_input_files(spark, tmp_path, name):
    with pytest.raises(NoInputError):
        load_events(spark, str(tmp_path / name))


def test_missing_columns_are_reported_but_ids_are_optional(events):
    with pytest.raises(MissingColumnsError, match="obj2_name, severity_rank"):
        normalise(events.drop("severity_rank", "obj2_name", "obj1"))
    assert collect_sorted_tuples(
        normalise(events.drop("obj1", "obj2", "run_date")), "risk_score"
    ) == [(None,), (1,), (7,), (8,), (9,)]


FILTER_CASES = [
    (EventFilter(), [1, 2, 3, 4]),
    (EventFilter(require_country=True), [1, 2, 3]),
    (EventFilter(object_types=["DEBRIS", "UNKNOWN", None]), [1, 3]),
    (EventFilter(object_types=[]), []),
    (EventFilter(countries=["BB", "aa"]), [2]),
    (EventFilter(countries=[""]), [4]),
    (EventFilter(search_text=" ^ALPHA|t 5$ "), [1, 4]),
    (EventFilter(search_text="a (1"), []),
    (EventFilter(search_text="a (1", literal_search=True), [1]),
    (EventFilter(search_text="\t"), [1, 2, 3, 4]),
    (EventFilter(start_date=day(0), end_date=day(0)), [1]),
    (EventFilter(start_date=day(1), end_date=day(0)), []),
    (EventFilter(max_distance_km=2.0, max_speed_km_s=6.0), [1, 3]),
    (EventFilter(max_rank=2), [1, 2]),
    (EventFilter(start_date=day(1), top_n=1), [2]),
    (EventFilter(top_n=0), []),
    (EventFilter(top_n=5000), [1, 2, 3, 4]),
]


@pytest.mark.parametrize(("event_filter", "shown"), FILTER_CASES)
def test_filters_select_expected_events(events, event_filter, shown):
    assert collect_sorted_tuples(
        filter_and_sort_events(events, event_filter), "row_no", "obj1"
    ) == list(enumerate(shown, 1))


def test_batched_views_match_individual_filter_results(events):
    cases = dict(enumerate(FILTER_CASES * 3, 2**40))
    views = {view_id: event_filter for view_id, (event_filter, _) in cases.items()}
    expected = [
        (view_id, *row)
        for view_id, (_, expected_ids) in cases.items()
        for row in enumerate(expected_ids, 1)
    ]
    assert (
        collect_sorted_tuples(rows_by_view(events, views), "view_id", "row_no", "obj1")
        == expected
    )
    counts = collect_sorted_tuples(
        key_figures_by_view(events, views, at(0)), "view_id", "conjunctions"
    )
    assert counts == [
        (view_id, len(expected_ids)) for view_id, (_, expected_ids) in cases.items()
    ]


def test_dashboard_aggregates_filtered_rows_but_lists_all_filter_choices(
    spark, events, tmp_path
):
    build_dashboard(events, EventFilter(top_n=3), now=at(0)).save(str(tmp_path))
    panels = {path.name: spark.read.parquet(str(path)) for path in tmp_path.iterdir()}
    assert collect_sorted_tuples(panels["key_figures"]) == [
        (3, pytest.approx(3.5 / 3), 6.0, 0.5, 2, 2)
    ]
    assert collect_sorted_tuples(panels["filter_choices"]) == [
        (["DEBRIS", "SATELLITE", "UNKNOWN"], ["AA", "BB"], day(-1), day(1), 4.0, 9.0, 9)
    ]
    assert collect_sorted_tuples(panels["scatter"], "risk_score", "combined_type")[
        -1
    ] == (9, "DEBRIS & SATELLITE")
    assert collect_sorted_tuples(panels["most_involved"])[:2] == [
        (1, "OBJECT 3", 2),
        (2, "Alpha (1)", 1),
    ]
    assert collect_sorted_tuples(
        panels["histograms"].filter("measure = 'distance'"), "bin_no"
    ) == [(2,), (4,), (8,)]
    assert (
        "Min Distance (km)" in panels["report"].columns
        and "risk_score" not in panels["report"].columns
    )


def test_default_view_shows_all_events_from_handwritten_csv(spark, tmp_path):
    rows = [
        f"{90 - n},SAT {n},SATELLITE,{n},X DEB,DEBRIS,2026-01-01T0{n}:10:00+00:00,0.{n},7.5,{n},AA,BB"
        for n in range(1, 9)
    ]
    write_lines(tmp_path / "events.csv", [",".join(EVENTS.names), *rows])
    dashboard = build_dashboard(
        load_events(spark, str(tmp_path / "events.csv")), now=at(5 * 3600)
    )
    assert collect_sorted_tuples(dashboard.panels["key_figures"]) == [
        (8, pytest.approx(0.45), 7.5, 0.1, 4, 8)
    ]


def test_empty_view_has_zero_counts_and_null_means(events):
    key_figures_df = build_dashboard(events, EventFilter(countries=[])).panels[
        "key_figures"
    ]
    assert collect_sorted_tuples(key_figures_df) == [(0, None, None, None, 0, 0)]


def test_owner_reports_round_trip_and_overwrite_previous_output(spark, tmp_path):
    name = ' Ø, "q" \\ Ж '
    reports_dir = tmp_path / "reports"
    rows = [
        event(
            1,
            None,
            0.000001,
            0.1 + 0.2,
            obj1_name=name,
            obj1_country="ø/1",
            obj2_country="007",
        ),
        event(3, 4, km=math.nan),
    ]
    write_owner_reports(
        make_df(spark, with_run_date_field(EVENTS), [event(8, 9)]), str(reports_dir)
    )
    write_owner_reports(
        make_df(spark, with_run_date_field(EVENTS), rows), str(reports_dir)
    )
    actual = sorted(
        records(read_owner_reports(spark, str(reports_dir))),
        key=lambda row: row["country"],
    )
    assert actual == [
        rows[0] | {"obj1_country": "Ø/1", "country": country}
        for country in ("007", "Ø/1")
    ]
    assert collect_sorted_tuples(
        load_events(spark, str(reports_dir / "country=007")),
        "obj1_name",
        "closest_approach_time",
    ) == [(name, at(0.000001))]


def test_job_count_does_not_scale_with_parquet_file_count(spark, tmp_path):
    def count_load_jobs(num_files):
        input_dir = tmp_path / f"{num_files} files"
        input_dir.mkdir()
        for file_index in range(num_files):
            table = make_arrow_table(EVENTS, [event(file_index, 9999)])
            pq.write_table(
                table.drop(["severity_rank"] * (file_index == 1)),
                input_dir / f"{file_index}.parquet",
            )
        spark.sparkContext.setJobGroup(input_dir.name, "loading")
        try:
            assert load_events(spark, str(input_dir)).count() == num_files - 1
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(input_dir.name))

    assert count_load_jobs(500) <= count_load_jobs(20) + 2 < 15


def test_loader_reports_exported_name_with_line_break(spark, tmp_path, caplog):
    events_df = make_df(
        spark,
        with_run_date_field(EVENTS),
        [event(1, 2, obj1_name="TWO\nLINES"), event(3, 4, obj1_name='6" DISH, "A"')],
    )
    write_owner_reports(events_df, str(tmp_path))
    assert collect_sorted_tuples(load_events(spark, str(tmp_path)), "obj1_name") == [
        ('6" DISH, "A"',)
    ]
    assert "has 1 records that break off inside quotes" in caplog.text
