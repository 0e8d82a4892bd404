"""Plain SQL equivalent of the publishing job. See :mod:`nearpass.plans.sql`."""

from nearpass.plans.sql import ARCHIVE, PUBLISHED_RUNS

PUBLISH_SNAPSHOTS_SQL = f"""
SELECT * FROM {ARCHIVE} WHERE run_date = (SELECT max(run_date) FROM conjunction_archive
    WHERE run_date IN {PUBLISHED_RUNS})"""
