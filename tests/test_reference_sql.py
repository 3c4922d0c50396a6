"""Every job that has a reference query agrees with it, run in DuckDB over
the same landed tables (including the copy with odd rows)."""

import glob
import os

import duckdb
import pytest

from helpers import AS_OF, same_rows
from skytrack import jobs
from skytrack.plans import reference_sql, reference_sql_names

# Reference queries whose name differs from the job they state.
ALIASES = {"ingested_store": ["ingest_flight_stream", "ingest_restart_replay"]}
ORDERED = {
    "ongoing_by_airline", "regional_by_airline", "ongoing_by_duration", "continent_mean_duration",
    "longest_route_distance", "hourly_active_flights", "regional_leaders",
}
CASES = [(job, sql) for sql in reference_sql_names() for job in ALIASES.get(sql, [sql])]


def duck(root: str):
    con = duckdb.connect()
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_dir):
    root = f"{data_dir}/{request.param}"
    if not os.path.isdir(root):
        pytest.skip(f"{root} is absent")
    return root, duck(root)


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_reference(spark, dataset, job, sql):
    root, con = dataset
    got = getattr(jobs, job)(spark, root).collect()
    expected = con.execute(reference_sql(sql, AS_OF)).fetchall()
    assert same_rows(got, expected)
    if job in ORDERED:
        from helpers import normalise

        assert normalise(got) == normalise(expected)
