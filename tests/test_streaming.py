"""Streaming jobs: the final tables equal the batch answer, whether all lines arrive at
once, file by file, or as an export that grows between runs, and a restart neither loses
nor repeats a line."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from bazaarflow.jobs import streams
from bazaarflow.sources.parts import ChangeLog
from bazaarflow.sources.tables import TableStore
from bazaarflow.streaming import order_updates
from tests.sqlcheck import differences


@pytest.fixture(scope="module")
def arrival_folder(tmp_path_factory, small_dir):
    """The update lines split into one file per arrival week, written in arrival order."""
    folder = tmp_path_factory.mktemp("landing")
    table = pq.read_table(os.path.join(small_dir, "raw_order_updates.parquet"))
    days = pc.cast(pc.floor(pc.divide(pc.cast(table["received_at"], "int64"), 7 * 86_400_000_000)), "int64")
    for i, day in enumerate(sorted(set(days.to_pylist()))):
        part = table.filter(pc.equal(days, day))
        path = folder / f"lines_{day}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(folder)


@pytest.mark.parametrize(
    "job", [streams.streaming_order_ingest, streams.streaming_order_state, streams.streaming_daily_status_counts],
    ids=lambda f: f.__name__,
)
def test_stream_jobs_match_reference_sql_and_rerun(spark, small_dir, job):
    first = job(spark, small_dir)
    assert differences(first, small_dir, job.__name__) is None
    assert differences(job(spark, small_dir), small_dir, job.__name__) is None


def test_file_by_file_arrival(spark, small_dir, arrival_folder, tmp_path):
    store = TableStore(spark, "arrivals", str(tmp_path / "wh"))
    ck = str(tmp_path / "ck")

    def stream():
        return order_updates.read_update_stream(spark, arrival_folder, max_files_per_trigger=1)

    sink = str(tmp_path / "changes")
    order_updates.start_ingest(stream(), sink, ck + "/ingest").awaitTermination()
    assert differences(order_updates.read_change_table(spark, sink), small_dir, "streaming_order_ingest") is None
    order_updates.start_order_state(stream(), store, "state", ck + "/state").awaitTermination()
    assert differences(order_updates.order_state(store, "state").read(), small_dir, "streaming_order_state") is None
    for q in order_updates.start_daily_status_counts(stream(), store, "counts", ck + "/counts"):
        q.awaitTermination()
    assert differences(order_updates.daily_status_counts(store, "counts"), small_dir, "streaming_daily_status_counts") is None


def test_restart_neither_loses_nor_repeats(spark, small_dir, arrival_folder, tmp_path):
    files = sorted(os.listdir(arrival_folder))
    partial = tmp_path / "landing"
    partial.mkdir()
    half = len(files) // 2
    for name in files[:half]:
        os.link(os.path.join(arrival_folder, name), partial / name)
    sink, ck = str(tmp_path / "changes"), str(tmp_path / "ck")
    order_updates.start_ingest(order_updates.read_update_stream(spark, str(partial)), sink, ck).awaitTermination()
    for name in files[half:]:
        os.link(os.path.join(arrival_folder, name), partial / name)
    order_updates.start_ingest(order_updates.read_update_stream(spark, str(partial)), sink, ck).awaitTermination()
    assert differences(order_updates.read_change_table(spark, sink), small_dir, "streaming_order_ingest") is None


@pytest.mark.parametrize("by_arrival, shares", [(True, (0.4, 0.7, 1.0)), (False, (0.5, 1.0))])
def test_an_export_that_grows_is_followed(spark, small_dir, tmp_path, monkeypatch, by_arrival, shares):
    monkeypatch.setattr(ChangeLog, "FOLD_AFTER", 2)
    lines = pq.read_table(os.path.join(small_dir, "raw_order_updates.parquet"))
    if by_arrival:
        lines = lines.sort_by("received_at")
    jobs = [streams.streaming_order_ingest, streams.streaming_order_state, streams.streaming_daily_status_counts]
    for share in shares:
        part = lines.slice(0, int(share * len(lines))) if by_arrival else lines.slice(int((1 - share) * len(lines)))
        pq.write_table(part, tmp_path / "raw_order_updates.parquet")
        spark.catalog.refreshByPath(str(tmp_path / "raw_order_updates.parquet"))
        results = [job(spark, str(tmp_path)) for job in jobs]
        assert results[0].count() == results[0].select("file_name", "line_no").distinct().count()
    for job, result in zip(jobs, results):
        assert differences(result, small_dir, job.__name__) is None
