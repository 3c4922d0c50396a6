"""Physical plans: pruning, pushdown, broadcast lookups, no Python in reports."""

import pytest

from helpers import AS_OF
from skytrack import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_recent_days_filter_reaches_the_scan(spark, root):
    text = plan_text(jobs.recent_days_slice(spark, root, AS_OF))
    assert "PushedFilters" in text and "ingest_date" in text.split("PushedFilters")[1][:400]


def test_lookups_are_broadcast(spark, root):
    for job in (jobs.ongoing_by_airline, jobs.continent_mean_duration, jobs.regional_leaders):
        df = job(spark, root, AS_OF)
        df.collect()
        assert "BroadcastHashJoin" in plan_text(df)


def test_reports_run_without_python(spark, root):
    for name in ("ongoing_by_airline", "regional_by_airline", "ongoing_by_duration", "continent_mean_duration",
                 "busiest_airline", "regional_leaders", "longest_flight"):
        text = plan_text(getattr(jobs, name)(spark, root, AS_OF))
        assert "Python" not in text and "ArrowEval" not in text


def test_column_pruning_on_store_scan(spark, root):
    text = plan_text(jobs.busiest_airline(spark, root, AS_OF))
    schema = text.split("ReadSchema: struct<")[1].split(">")[0]
    assert "utc_offset_label" not in schema and "ingest_s" not in schema


def test_top_k_is_not_a_full_sort(spark, root):
    assert "TakeOrderedAndProject" in plan_text(jobs.longest_flight(spark, root, AS_OF))


def test_command_line_runs_a_job(spark, root, capsys):
    from skytrack.__main__ import main

    main(["longest_flight", root, "--as-of", str(AS_OF), "--show", "5"])
    assert "duration_hours" in capsys.readouterr().out


def test_lookups_fall_back_to_shuffle_joins_when_too_large(spark, root):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = jobs.regional_leaders(spark, root, AS_OF).collect()
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = jobs.regional_leaders(spark, root, AS_OF)
        after = df.collect()
        text = plan_text(df)
        assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert after == before


def test_command_line_passes_the_hub(spark, root, capsys):
    from skytrack.__main__ import main

    main(["hops_from_hub", root, "--hub", "EHB1", "--show", "3"])
    assert "hops" in capsys.readouterr().out


def test_readme_lists_every_job():
    import inspect
    import pathlib
    import re

    readme = (pathlib.Path(__file__).resolve().parent.parent / "README.md").read_text()
    listed = set(re.findall(r"^\| `([a-z_]+)` \|", readme, re.M))
    runners = {
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }
    assert listed == runners
    assert all(getattr(jobs, name).__doc__ for name in runners)
