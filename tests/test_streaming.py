"""Tests for streaming jobs: late and duplicate input, restarts, and crashes between writes within a batch."""

import itertools
import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nearpass.functions.times import SECOND
from nearpass.operators.throttle import throttle
from nearpass.schemas import EVENTS, HIT_FEED, RAW_STATES, STATES, with_run_date_field
from nearpass.sources.filesystem import HadoopFileSystem
from nearpass.sources.versioned import VersionedTable
from nearpass.streaming import close_approaches
from nearpass.streaming.alerts import OwnerAlerts
from nearpass.streaming.close_approaches import StreamingScreening
from nearpass.streaming.element_sets import LatestElementSets
from nearpass.streaming.encounters import PAIR_BUCKETS, StreamingEncounters
from nearpass.streaming.hourly_hits import HourlyHits
from nearpass.streaming.key_figures import StreamingKeyMetrics
from tests.reads import with_read_counter
from tests.shuffles import measure_shuffle_bytes
from tests.tables import (
    make_arrow_table,
    to_raw_states,
    at,
    day,
    make_element_lines,
    event,
    make_df,
    make_hit,
    state,
    collect_sorted_tuples,
    write_lines,
)

SECONDS_PER_HOUR = 3600


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that lands rows and runs a new job on existing state, injecting a crash after each commit."""
    file_ids = itertools.count()
    original_write_text = HadoopFileSystem.write_text
    (tmp_path / "landing").mkdir()

    def write_and_crash(fs, path, text):
        is_new_commit = (
            fs.read_text(path) is None
            or text.partition(",")[0] != fs.read_text(path).partition(",")[0]
        )
        original_write_text(fs, path, text)
        if is_new_commit:
            raise OSError("power cut")

    def run_job(make_job, schema=None, rows=()):
        if schema:
            pq.write_table(
                make_arrow_table(schema, rows),
                tmp_path / "landing" / f"{next(file_ids)}.parquet",
            )
        for _ in range(5):
            job = make_job(spark, str(tmp_path / "job"))
            try:
                job.catch_up(str(tmp_path / "landing"))
                return job
            except StreamingQueryException as error:
                assert "power cut" in str(error)
        pytest.fail("the job kept redoing its work")

    monkeypatch.setattr(HadoopFileSystem, "write_text", write_and_crash)
    return run_job


def test_late_arriving_older_element_set_does_not_overwrite_newer(deliver, tmp_path):
    write_lines(
        tmp_path / "landing" / "2026-01-02" / "a.tle",
        ["NEW", *make_element_lines(1, "26002.00000000")] * 2,
    )
    deliver(LatestElementSets)
    write_lines(
        tmp_path / "landing" / "2026-01-03" / "a.tle",
        ["OLD", *make_element_lines(1), "OTHER", *make_element_lines(2)],
    )
    write_lines(
        tmp_path / "landing" / "2026-01-01" / "a.tle",
        ["EARLY COPY", *make_element_lines(1, "26002.00000000")],
    )
    actual = collect_sorted_tuples(
        deliver(LatestElementSets).read(), "satnum", "name", "record_count", "last_seen"
    )
    assert actual == [(1, "NEW", 4, day(2)), (2, "OTHER", 1, day(2))]


def test_multipart_file_preserves_records_split_across_batches(spark, tmp_path):
    lines = [
        line
        for satnum in (1, 2, 3)
        for line in (f"SAT {satnum}", *make_element_lines(satnum))
    ]
    write_lines(tmp_path / "landing" / "2026-01-01" / "a.tle" / "part-0", lines[:5])
    write_lines(tmp_path / "landing" / "2026-01-01" / "a.tle" / "part-1", lines[5:])
    job = LatestElementSets(spark, str(tmp_path / "job"))
    job.catch_up(str(tmp_path / "landing"), files_per_batch=1)
    assert collect_sorted_tuples(job.read(), "name", "record_count") == [
        ("SAT 1", 1),
        ("SAT 2", 1),
        ("SAT 3", 1),
    ]


def test_late_part_completes_multipart_file(deliver, tmp_path):
    landing_dir = tmp_path / "landing" / "2026-01-01"
    write_lines(landing_dir / "b.tle", ["SAT 2", *make_element_lines(2)])
    write_lines(
        landing_dir / "a.tle" / "part-1",
        [*make_element_lines(1), "SAT 2", *make_element_lines(2)],
    )
    assert collect_sorted_tuples(
        deliver(LatestElementSets).read(), "name", "record_count"
    ) == [("SAT 2", 2)]
    write_lines(landing_dir / "a.tle" / "part-0", ["SAT 1"])
    assert collect_sorted_tuples(
        deliver(LatestElementSets).read(), "name", "record_count"
    ) == [("SAT 1", 1), ("SAT 2", 2)]


@pytest.mark.parametrize(
    ("make_job", "schema", "row_at"),
    [
        (
            StreamingEncounters,
            HIT_FEED,
            lambda satnum, seconds: make_hit(0, satnum, seconds),
        ),
        (
            StreamingScreening,
            RAW_STATES,
            lambda satnum, seconds: to_raw_states(
                [state(satnum, seconds, (7000, satnum, 0), (satnum, 0, 0))]
            )[0],
        ),
    ],
    ids=["encounters", "screening"],
)
def test_late_row_does_not_scan_other_date_partitions(
    deliver, tmp_path, make_job, schema, row_at
):
    initial_count = (
        deliver(
            make_job,
            schema,
            [row_at(1, (24 * days + 12) * SECONDS_PER_HOUR) for days in range(4)],
        )
        .read()
        .count()
    )
    later_partition_files = {
        path: path.read_bytes()
        for path in (tmp_path / "job").glob("*/*/days=*-0[234]_*/*.parquet")
    }
    # Corrupt these files so that any attempt to read them while processing the late row fails.
    for path, content in later_partition_files.items():
        path.write_bytes(bytes(len(content)))
    job = deliver(make_job, schema, [row_at(2, 12 * SECONDS_PER_HOUR)])
    for path, content in later_partition_files.items():
        path.write_bytes(content)
    assert len(later_partition_files) == 3 and job.read().count() == initial_count + 1
    assert set((tmp_path / "job").glob("*/*/days=*-0[234]_*/*.parquet")) == set(
        later_partition_files
    )


def test_late_hit_rewrites_one_bucket_of_its_date_partition(spark, deliver, tmp_path):
    def get_first_day_files(job):
        return {path for path in job.read().inputFiles() if f"days={day(0)}" in path}

    initial_files = get_first_day_files(
        deliver(
            StreamingEncounters,
            HIT_FEED,
            [make_hit(0, n, 12 * SECONDS_PER_HOUR, 2.0) for n in range(1, 200)],
        )
    )
    second_batch = [
        make_hit(0, 7, 12.5 * SECONDS_PER_HOUR, 1.0),
        *(make_hit(0, n, 60 * SECONDS_PER_HOUR) for n in range(1, 200)),
    ]
    # The existing table's bucket count takes precedence over pair_buckets.
    job = deliver(partial(StreamingEncounters, pair_buckets=3), HIT_FEED, second_batch)
    assert (
        len(initial_files) == PAIR_BUCKETS
        and len(initial_files - get_first_day_files(job)) == 1
    )
    assert job.read().count() == 2 * 199
    assert collect_sorted_tuples(
        job.read().filter("sat2 = 7"), "last_time", "min_distance_km"
    )[0] == (at(12.5 * SECONDS_PER_HOUR), 1.0)


def test_states_join_across_batches_regardless_of_lateness(deliver):
    first_batch = [
        state(1, 0, (7000, 0, 0)),
        state(1, 900_000, (7000, 0, 0)),
        state(2, 900_000, (7000, 3, 0), (1, 0, 0)),
    ]
    assert (
        deliver(StreamingScreening, RAW_STATES, to_raw_states(first_batch))
        .read()
        .count()
        == 1
    )
    late_batch = [
        state(0, 0, (7000, 1, 0), (2, 0, 0)),
        state(2, 900_000, (7000, 4, 0), (5, 0, 0)),
        first_batch[0],
    ]
    assert collect_sorted_tuples(
        deliver(StreamingScreening, RAW_STATES, to_raw_states(late_batch)).read()
    ) == [
        (0, 1, at(0), 1, 2),
        (1, 2, at(900_000), 3, 5),
    ]


def test_batch_does_not_shuffle_stored_states(spark, tmp_path, without_broadcasts):
    job = StreamingScreening(spark, str(tmp_path))
    stored_states = [
        state(satnum, 0, (7000 + 17.3 * satnum, 100, 100))
        for satnum in range(1, 50_000)
    ]
    job.process(make_df(spark, STATES, stored_states).drop("name"), 0)
    late_df = make_df(
        spark, STATES, [state(0, 0, (7000 + 17.3 * 7, 101, 100), (2, 0, 0))]
    ).drop("name")
    _, shuffle_bytes = measure_shuffle_bytes(spark, lambda: job.process(late_df, 1))
    assert collect_sorted_tuples(job.read()) == [
        (0, 7, at(0), 1, 2)
    ] and 0 < shuffle_bytes < len(stored_states)


def test_batch_reads_stored_states_once(spark, tmp_path, monkeypatch):
    job = StreamingScreening(spark, str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)
    original_read = VersionedTable.read
    stored_states = [
        state(satnum, 0, (7000 + 20 * satnum, 0, 0), object_type=None)
        for satnum in range(1, 100)
    ]
    stored_states += [stored_states[6], stored_states[6] | {"satnum": None}]
    job.process(make_df(spark, STATES, stored_states).drop("name"), 0)
    late_state = state(0, 0, (7140, 1, 0), (2, 0, 0))
    batch_df = make_df(
        spark,
        STATES,
        [
            late_state,
            late_state,
            late_state | {"satnum": None},
            late_state | {"x_km": None},
        ],
    ).drop("name")
    with monkeypatch.context() as patch:
        patch.setattr(
            VersionedTable,
            "read",
            lambda table, **kwargs: with_read_counter(
                rows_read, original_read(table, **kwargs)
            ),
        )
        job.process(batch_df.limit(0), 1)
        job.process(batch_df, 2)
    assert collect_sorted_tuples(job.read()) == [(0, 7, at(0), 1, 2)]
    assert rows_read.value == len(stored_states)


def test_first_batch_of_day_skips_stored_state_lookup(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        close_approaches,
        "possibly_among",
        lambda *_: pytest.fail("there is nothing to filter"),
    )
    job = StreamingScreening(spark, str(tmp_path))
    for batch_id, seconds in enumerate((0, 24 * SECONDS_PER_HOUR)):
        rows = [
            state(1, seconds, (7000, 0, 0)),
            state(2, seconds, (7000, 3, 0), (1, 0, 0)),
        ]
        job.process(make_df(spark, STATES, rows).drop("name"), batch_id)
    assert collect_sorted_tuples(job.read()) == [
        (1, 2, at(0), 3, 1),
        (1, 2, at(24 * SECONDS_PER_HOUR), 3, 1),
    ]


def test_late_hit_merges_encounters_across_midnight(deliver):
    first_batch = [
        make_hit(1, 2, 23.5 * SECONDS_PER_HOUR, 2.0),
        make_hit(1, 2, 25.5 * SECONDS_PER_HOUR, 1.0),
        make_hit(3, 4, -30 * SECONDS_PER_HOUR),
    ]
    assert deliver(StreamingEncounters, HIT_FEED, first_batch).read().count() == 3
    job = deliver(
        StreamingEncounters,
        HIT_FEED,
        [
            make_hit(
                1, 2, 24.5 * SECONDS_PER_HOUR, 3.0, 9.0, received=90 * SECONDS_PER_HOUR
            )
        ],
    )
    assert collect_sorted_tuples(job.read()) == [
        (
            1,
            2,
            at(23.5 * SECONDS_PER_HOUR),
            at(25.5 * SECONDS_PER_HOUR),
            at(25.5 * SECONDS_PER_HOUR),
            1.0,
            9.0,
        ),
        (3, 4, *[at(-30 * SECONDS_PER_HOUR)] * 3, 1.0, 7.0),
    ]


def test_hourly_counts_deduplicate_hits_and_track_late_rows_separately(deliver):
    deliver(
        HourlyHits,
        HIT_FEED,
        [make_hit(1, 2, 10, 3.0), make_hit(1, 2, 10, 3.0), make_hit(1, 3, 10, 4.0)],
    )
    delayed_hits = [
        make_hit(1, 2, 10, 2.0, received=10 + 2 * SECONDS_PER_HOUR),
        make_hit(1, 2, 10, 0.1, received=11 + 2 * SECONDS_PER_HOUR),
    ]
    job = deliver(
        HourlyHits,
        HIT_FEED,
        [
            *delayed_hits,
            make_hit(5, 6, SECONDS_PER_HOUR, received=9 * SECONDS_PER_HOUR),
        ],
    )
    assert collect_sorted_tuples(job.read()) == [
        (at(0), 2, 2, 1, 2.0),
        (at(SECONDS_PER_HOUR), 0, 0, 1, None),
    ]
    assert collect_sorted_tuples(job.late_rows(), "sat1", "distance_km") == [
        (1, 0.1),
        (5, 1.0),
    ]


def test_alert_cooldown_survives_restarts_and_is_not_extended(spark, deliver):
    def make_alerts_job(session, job_dir):
        return OwnerAlerts(
            session,
            job_dir,
            make_df(
                spark, "satnum long, owner string", [(1, " aa"), (2, "AA"), (2, " ")]
            ),
        )

    deliver(
        make_alerts_job,
        HIT_FEED,
        [
            make_hit(1, 2, 20 * SECONDS_PER_HOUR, 0.9),
            make_hit(1, 3, 21 * SECONDS_PER_HOUR, 1.0),
            make_hit(1, 3, 22 * SECONDS_PER_HOUR, 0.8),
        ],
    )
    second_batch = [
        make_hit(1, 3, 22 * SECONDS_PER_HOUR, 0.7),
        make_hit(1, 2, 25 * SECONDS_PER_HOUR, 0.1),
        make_hit(1, 2, 26 * SECONDS_PER_HOUR, 0.5),
        make_hit(1, 2, 31 * SECONDS_PER_HOUR, 0.2),
    ]
    assert collect_sorted_tuples(
        deliver(make_alerts_job, HIT_FEED, second_batch).read(),
        "sat2",
        "received_at",
        "country",
        "distance_km",
    ) == [
        (2, at(20 * SECONDS_PER_HOUR), "AA", 0.9),
        (2, at(26 * SECONDS_PER_HOUR), "AA", 0.5),
        (3, at(22 * SECONDS_PER_HOUR), "", 0.7),
        (3, at(22 * SECONDS_PER_HOUR), "AA", 0.7),
    ]


def test_same_arrival_time_across_batches_stores_one_alert(spark, tmp_path):
    job = OwnerAlerts(
        spark, str(tmp_path), make_df(spark, "satnum long, owner string", [])
    )
    alert_distances = []
    for batch_id, row in enumerate(
        [
            make_hit(1, 2, 0, 0.9, received=5),
            make_hit(1, 2, 1, 0.2, received=5),
            make_hit(3, 4, 6, 4.0),
        ]
    ):
        job.process(make_df(spark, HIT_FEED, [row]), batch_id)
        alert_distances += collect_sorted_tuples(job.read(), "distance_km")
    stored_df = spark.read.parquet(str(tmp_path / "alerts"), recursiveFileLookup=True)
    assert alert_distances == [(0.9,), (0.2,), (0.2,)] and collect_sorted_tuples(
        stored_df, "sat1", "distance_km"
    ) == [(1, 0.2)]


def test_key_metrics_count_distinct_satellites_across_batches(deliver):
    deliver(
        StreamingKeyMetrics,
        with_run_date_field(EVENTS),
        [event(1, 2, 0, 1.0), event(1, 3, 86401, 2.0, obj2_type="DEBRIS")],
    )
    job = deliver(
        StreamingKeyMetrics,
        with_run_date_field(EVENTS),
        [event(2, 4, 86400, 6.0, 1.0), event(1, 2, run_date=day(1), obj1_name=None)],
    )
    assert collect_sorted_tuples(job.read()) == [
        (day(0), 3, 3.0, 5.0, 1.0, 2, 3),
        (day(1), 1, 1.0, 7.0, 1.0, 0, 1),
    ]


@pytest.mark.parametrize("per_pass", [990, 25])
def test_throttle_matches_sequential_reference(spark, per_pass):
    rng = random.Random(8)
    rows = [
        (rng.choice([0, rng.randrange(30)]), at(rng.randrange(500)), rng.random())
        for _ in range(900)
    ]
    expected = []
    for row in sorted(rows):
        if (
            not expected
            or expected[-1][0] != row[0]
            or (row[1] - expected[-1][1]).total_seconds() >= 100
        ):
            expected.append(row)
    throttled_df = throttle(
        make_df(spark, "key long, time timestamp, km double", rows),
        ["key"],
        "time",
        ["km"],
        100 * SECOND,
        per_pass,
    )
    assert collect_sorted_tuples(throttled_df) == expected
