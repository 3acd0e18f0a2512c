"""Stored tables: live loading with quarantine, delimited export round trip, recent-month refresh, nightly resume."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import rows_equal
from fieldscope import jobs
from fieldscope.plans import finance, nightly
from fieldscope.plans.capacity import territory_capacity_monthly
from fieldscope.sources import loader, schemas, sinks, stored
from fieldscope.sources.tables import Tables


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_load_counts_add_up_and_outputs_hold_the_counted_rows(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables beside the size folders")
    t = Tables(spark, odd)
    out = str(tmp_path / "loaded")
    counts = {r["table_name"]: r for r in loader.load_replicated_tables(spark, t, out).collect()}
    assert set(counts) == set(schemas.TABLE_SCHEMAS)
    folder = loader.loaded_folder(spark, out)
    for name, r in counts.items():
        assert r["rows_read"] == r["rows_deleted"] + r["rows_duplicate"] + r["rows_quarantined"] + r["rows_live"]
        live = spark.read.parquet(f"{folder}/live/{name}.parquet")
        assert live.count() == r["rows_live"]
        assert spark.read.parquet(f"{folder}/quarantine/{name}.parquet").count() == r["rows_quarantined"]
        if name in schemas.KEYED_TABLES:
            key = live.columns[0]
            assert live.groupBy(key).count().filter("count > 1").count() == 0
            assert live.filter(F.col(key).isNull()).count() == 0
    again = {r["table_name"]: tuple(r) for r in loader.load_replicated_tables(spark, t, out).collect()}
    assert again == {k: tuple(v) for k, v in counts.items()}


def test_load_quarantines_clashing_keys(spark, tmp_path):
    # Made-up rows: a repeated copy, a clashing id, a null id and a deleted row.
    rows = [("r1", "Standard", "Opportunity"), ("r1", "Standard", "Opportunity"), ("r2", "X", "A"), ("r2", "Y", "A"), (None, "Z", "A")]
    rt = spark.createDataFrame(rows, schemas.RECORD_TYPES)
    t = Tables(spark, str(tmp_path)).with_tables(record_types=rt, **{
        n: spark.createDataFrame([], s) for n, s in schemas.TABLE_SCHEMAS.items() if n != "record_types"})
    counts = {r["table_name"]: r for r in loader.load_replicated_tables(spark, t, str(tmp_path / "out")).collect()}
    r = counts["record_types"]
    assert (r["rows_read"], r["rows_deleted"], r["rows_duplicate"], r["rows_quarantined"], r["rows_live"]) == (5, 0, 1, 3, 1)
    reasons = sorted(x["reason"] for x in spark.read.parquet(
        loader.loaded_folder(spark, str(tmp_path / "out")) + "/quarantine/record_types.parquet").collect())
    assert reasons == ["null key", "repeated key", "repeated key"]


def test_export_round_trip(spark, sf_tiny, tmp_path):
    t = Tables(spark, sf_tiny)
    back = nightly.export_completed_value(t, str(tmp_path / "export"), sep="\t")
    want = finance.completed_value_daily(t)
    ok, msg = rows_equal(_rows(back), _rows(want.select(*back.columns)), digits=9)
    assert ok, msg
    assert any(p.startswith("country=") for p in os.listdir(tmp_path / "export"))


def test_refresh_recent_months_twice_equals_fresh_table(spark, sf_tiny, tmp_path):
    t = Tables(spark, sf_tiny)
    path = str(tmp_path / "stored")
    first_rows = nightly.refresh_recent_months(t, path, stamp=dt.datetime(2026, 10, 14, 2, 0)).count()
    second = nightly.refresh_recent_months(t, path, stamp=dt.datetime(2026, 10, 15, 2, 0))
    want = territory_capacity_monthly(t)
    ok, msg = rows_equal(_rows(second.drop("built_at")), _rows(want.select(*[c for c in second.columns if c != "built_at"])))
    assert ok, msg
    stamps = {(r["month"], r["built_at"]) for r in second.select("month", "built_at").distinct().collect()}
    hot = {dt.date(2026, 10, 1), dt.date(2026, 9, 1), dt.date(2026, 8, 1)}
    assert all(s == dt.datetime(2026, 10, 15, 2, 0) for m, s in stamps if m in hot)
    assert all(s == dt.datetime(2026, 10, 14, 2, 0) for m, s in stamps if m not in hot)
    assert first_rows == second.count()


def test_nightly_build_resumes_after_a_stop(spark, sf_tiny, tmp_path):
    t = Tables(spark, sf_tiny)
    root = str(tmp_path / "nightly")
    as_of = dt.date(2026, 10, 15)
    full = {r["table_name"]: r["rows_written"] for r in nightly.nightly_build(spark, t, root, as_of).collect()}
    assert len(full) == 12 + 6
    # Simulate a stop after the first steps: forget the markers of the later ones, then rerun.
    marker_root = tmp_path / "nightly" / "_steps" / as_of.isoformat()
    kept = {"load_replicated_tables", "contract_master"}
    for step in nightly.NIGHTLY_STEPS:
        if step not in kept:
            (marker_root / step).rename(tmp_path / f"old-{step}")
    resumed = {r["table_name"]: r["rows_written"] for r in nightly.nightly_build(spark, t, root, as_of).collect()}
    assert resumed == full


class Stopped(Exception):
    """Stands for a run that ends between writing data and committing it."""


@pytest.fixture
def stop_before_commit(monkeypatch):
    def arm():
        def stopped(*_):
            raise Stopped
        monkeypatch.setattr(stored, "_commit", stopped)
    yield arm, monkeypatch.undo


def test_stopped_writes_leave_the_table_as_it_was(spark, tmp_path, stop_before_commit):
    stop, resume = stop_before_commit
    table = str(tmp_path / "table")
    frame = lambda *rows: spark.createDataFrame(rows, "part string, v int")
    read = lambda: sorted(map(tuple, stored.read_table(spark, table, frame().schema).collect()), key=str)
    steps = [
        (lambda: stored.replace_partitions(frame(("a", 1), ("b", 2), (None, 3)), table, F.col("part")),
         [("a", 1), ("b", 2), (None, 3)]),
        (lambda: stored.replace_partitions(frame(("a", 4), ("c", 5)), table, F.col("part")),
         [("a", 4), ("b", 2), ("c", 5), (None, 3)]),
        # A replaced partition without rows goes.
        (lambda: stored.replace_partitions(frame(("a", 6), ("c", 7)), table, F.col("part"), ["a", "b"]),
         [("a", 6), ("c", 5), (None, 3)]),
        (lambda: stored.replace_table(frame(("z", 9)), table), [("z", 9)]),
    ]
    before = []
    for write, after in steps:
        stop()
        with pytest.raises(Stopped):
            write()
        assert read() == before
        resume()
        write()
        assert read() == sorted(after, key=str)
        before = sorted(after, key=str)


def test_stopped_first_refresh_still_fills_every_month(spark, sf_tiny, tmp_path, stop_before_commit):
    stop, resume = stop_before_commit
    t, path = Tables(spark, sf_tiny), str(tmp_path / "stored")
    stop()
    with pytest.raises(Stopped):
        nightly.refresh_recent_months(t, path)
    resume()
    assert nightly.refresh_recent_months(t, path).count() == territory_capacity_monthly(t).count()


def test_published_jobs_are_read_by_name(spark, sf_tiny):
    for _ in range(2):
        for job in (jobs.contract_master, jobs.country_budget, jobs.branch_capacity_targets, jobs.contract_date_anomalies):
            n = job(spark, sf_tiny).count()
            assert spark.table(job.__name__).count() == n
    found = {r["contract_id"] for r in spark.table("contract_date_anomalies").collect()}
    assert {r["id"] for r in spark.table("contracts_to_clean").collect()} == found


def test_exported_text_keeps_its_spaces(spark, tmp_path):
    rows = spark.createDataFrame([(" Ann ", "x"), ('a "b", c', "x")], "name string, country string")
    sinks.export_delimited(rows, str(tmp_path / "out"))
    assert {r[0] for r in sinks.read_delimited(spark, str(tmp_path / "out"), rows.schema).collect()} == {" Ann ", 'a "b", c'}
