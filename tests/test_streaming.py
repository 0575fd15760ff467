"""Streams fed in several batches, stopped and restarted, equal the batch jobs."""

import os

import pyarrow.parquet as pq
import pytest

from compare import rows_of_spark, same_rows
from rxshortage.sources.tables import read_table
from rxshortage.streaming import refresh


def _split(table, folder, parts, start=0):
    """Writes rows of ``table`` into ``parts`` Parquet files of a stream source folder."""
    os.makedirs(folder, exist_ok=True)
    step = max(1, -(-table.num_rows // parts))
    for i, off in enumerate(range(0, table.num_rows, step)):
        pq.write_table(table.slice(off, step), f"{folder}/part-{start + i:04d}.parquet")


@pytest.fixture(scope="module")
def pages_table(data_root):
    return pq.read_table(f"{data_root}/sf0.01/report_pages.parquet")


def test_monthly_counts_stream_equals_batch(spark, data_root, pages_table, tmp_path):
    source, folder = str(tmp_path / "src"), str(tmp_path / "out")
    # Later pages first, so late records and revisions arrive after their months were counted.
    _split(pages_table.slice(pages_table.num_rows // 2), source, 2)
    refresh.stream_monthly_counts(spark, source, folder, max_files_per_trigger=1)
    _split(pages_table.slice(0, pages_table.num_rows // 2), source, 3, start=10)
    streamed = refresh.stream_monthly_counts(spark, source, folder, max_files_per_trigger=1)
    from compare import duck, rows_of_duck
    want = rows_of_duck(duck(f"{data_root}/sf0.01"), refresh.STREAM_MONTHLY_COUNTS_SQL)
    ok, msg = same_rows(rows_of_spark(streamed), want)
    assert ok, msg


def test_monthly_counts_stream_starts_no_python_per_report(spark, data_root):
    from rxshortage import schemas
    from rxshortage.streaming import month_counts, sinks
    stream = sinks.read_stream(spark, f"{data_root}/sf0.001/report_pages.parquet", schemas.REPORT_PAGES)
    plan = month_counts.latest_entries(stream)._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Python" not in plan


def test_first_report_alerts_restart(spark, data_root, tmp_path):
    table = pq.read_table(f"{data_root}/sf0.001/shortage_reports.parquet")
    source, folder = str(tmp_path / "src"), str(tmp_path / "out")
    _split(table.slice(table.num_rows // 2), source, 2)
    refresh.stream_first_report_alerts(spark, source, folder, max_files_per_trigger=1)
    _split(table.slice(0, table.num_rows // 2), source, 2, start=10)
    streamed = refresh.stream_first_report_alerts(spark, source, folder, max_files_per_trigger=1)
    from compare import duck, rows_of_duck
    want = rows_of_duck(duck(f"{data_root}/sf0.001"), refresh.STREAM_FIRST_REPORT_ALERTS_SQL)
    ok, msg = same_rows(rows_of_spark(streamed), want)
    assert ok, msg
    alerts = spark.read.schema("din long, id long").parquet(f"{folder}/alerts")
    assert alerts.count() == alerts.select("din").distinct().count()


def test_first_report_alerts_parse_one_report_per_drug(spark, data_root, tmp_path):
    out = refresh.stream_first_report_alerts(spark, f"{data_root}/sf0.001/shortage_reports.parquet", str(tmp_path))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    # The cells are read above the last grouping, the one per drug, and nowhere below it.
    top, *below = plan.split("Aggregate [")
    assert "regexp_extract" in top and not any("regexp_extract" in part for part in below)
