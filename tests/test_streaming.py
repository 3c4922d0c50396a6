"""Stream ingest and monitors agree with the same logic over the whole table."""

import pytest
from skytrack import jobs
from skytrack.sources import landed, topic


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def file_topic(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("topic"))
    return topic.land(landed.flight_messages(spark, small), folder, 200)


def test_a_folder_of_part_files_streams_like_one_file(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    table = spark.read.parquet(f"{data_dir}/sf0.001/flight_messages.parquet")
    table.repartition(3).write.parquet(f"{folder}/flight_messages.parquet")
    for job in (jobs.stream_flights_per_hour, jobs.ingest_flight_stream):
        one, parts = (job(spark, root).collect() for root in (f"{data_dir}/sf0.001", folder))
        assert one and sorted(map(str, one)) == sorted(map(str, parts))
