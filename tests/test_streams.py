"""Streaming jobs: several micro-batches, late and repeated rows, resume after a stop, equal to one batch."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import rows_equal
from fieldscope.sources import schemas
from fieldscope.sources.tables import Tables
from fieldscope.streaming import cash_stream, change_merge, pay_stream


def _write_feed(df, folder, name, pieces):
    """Write a table as a feed of several files in sync order, one append per piece."""
    ordered = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy("_fivetran_synced", "id")))
    for i in range(1, pieces + 1):
        ordered.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_pay_stream_equals_batch_and_resumes(spark, sf_tiny, tmp_path):
    t = Tables(spark, sf_tiny)
    feed = str(tmp_path / "feed")
    first, rest = t.timesheets.randomSplit([0.6, 0.4], seed=7)
    _write_feed(first, feed, "timesheets", 3)
    root = str(tmp_path / "state")
    pay_stream.mason_weekly_pay_stream(spark, feed, root, max_files_per_batch=1)
    # Late and repeated lines arrive after a stop; the run resumes from its checkpoint.
    _write_feed(rest.unionByName(first.limit(50)), feed, "timesheets", 2)
    got = pay_stream.mason_weekly_pay_stream(spark, feed, root, max_files_per_batch=1)
    want = pay_stream.mason_weekly_pay_batch(t.timesheets)
    ok, msg = rows_equal(_rows(got), _rows(want.select(*got.columns)))
    assert ok, msg
    again = pay_stream.mason_weekly_pay_stream(spark, feed, root, max_files_per_batch=1)
    ok, msg = rows_equal(_rows(again), _rows(got))
    assert ok, msg


def test_cash_stream_equals_batch(spark, sf_tiny, tmp_path):
    t = Tables(spark, sf_tiny)
    feed = str(tmp_path / "feed")
    _write_feed(t.instalments, feed, "instalments", 4)
    for name in ("payment_plans", "contracts", "locations", "record_types"):
        t.table(name).write.parquet(f"{feed}/{name}.parquet")
    got = cash_stream.unit_cash_daily_stream(spark, feed, str(tmp_path / "state"), max_files_per_batch=1)
    want = cash_stream.unit_cash_daily_batch(t)
    ok, msg = rows_equal(_rows(got), _rows(want.select(*got.columns)))
    assert ok, msg


def _contract(spark, rows):
    names = schemas.CONTRACTS.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schemas.CONTRACTS)


def test_change_merge_order_deletes_and_conflicts(spark, tmp_path):
    # Made-up change rows for the test.
    t0, t1, t2 = (dt.datetime(2026, 1, d) for d in (1, 2, 3))
    early = _contract(spark, [
        {"id": "A", "name": "a v1", "_fivetran_synced": t1, "_fivetran_deleted": False},
        {"id": "B", "name": "b deleted", "_fivetran_synced": t2, "_fivetran_deleted": True},
        {"id": "C", "name": "c v0", "_fivetran_synced": t0, "_fivetran_deleted": False},
        {"id": "D", "name": "d null flag", "_fivetran_synced": t0, "_fivetran_deleted": None},
    ])
    late = _contract(spark, [
        {"id": "A", "name": "a v0 late", "_fivetran_synced": t0, "_fivetran_deleted": False},
        {"id": "A", "name": "a v2", "_fivetran_synced": t2, "_fivetran_deleted": False},
        {"id": "B", "name": "b older", "_fivetran_synced": t1, "_fivetran_deleted": False},
        {"id": "C", "name": "c clash 1", "_fivetran_synced": t1, "_fivetran_deleted": False},
        {"id": "C", "name": "c clash 2", "_fivetran_synced": t1, "_fivetran_deleted": False},
    ])
    feed = str(tmp_path / "feed")
    early.coalesce(1).write.parquet(f"{feed}/contracts.parquet")
    root = str(tmp_path / "state")
    change_merge.contracts_change_merge(spark, feed, root, max_files_per_batch=1)
    late.coalesce(1).write.mode("append").parquet(f"{feed}/contracts.parquet")
    got = {r["id"]: r["name"] for r in change_merge.contracts_change_merge(spark, feed, root, max_files_per_batch=1).collect()}
    assert got == {"A": "a v2", "C": "c v0", "D": "d null flag"}
    quarantined = change_merge.quarantined_changes(spark, root).collect()
    assert sorted(r["name"] for r in quarantined) == ["c clash 1", "c clash 2"]
    replay = {r["id"]: r["name"] for r in change_merge.contracts_change_merge(spark, feed, root).collect()}
    assert replay == got


def test_change_merge_does_not_depend_on_batches(spark, tmp_path):
    # Made-up change rows for the test: A's newest versions clash, B's older ones do.
    day = lambda d: dt.datetime(2026, 1, d)
    rows = [{"id": i, "name": n, "_fivetran_synced": day(d), "_fivetran_deleted": False} for i, n, d in [
        ("A", "a1", 1), ("A", "a2", 2), ("A", "a2 clash", 2), ("B", "b1", 1), ("B", "b1 clash", 1), ("B", "b2", 2), ("C", "c1", 3)]]
    seen = []
    for k, batches in enumerate(([rows], [rows[:2], rows[2:]], [[r] for r in reversed(rows)], [rows[3:], rows[:4]])):
        root = str(tmp_path / str(k))
        for batch in batches:
            change_merge.merge_changes(_contract(spark, batch), change_merge.versions_table(root), buckets=4)
        seen.append((sorted(r["name"] for r in change_merge.current_contracts(spark, root).collect()),
                     sorted(r["name"] for r in change_merge.quarantined_changes(spark, root).collect())))
    assert seen == [(["a1", "b2", "c1"], ["a2", "a2 clash", "b1", "b1 clash"])] * 4


def test_change_merge_whole_feed_keeps_live_rows(spark, sf_tiny, tmp_path):
    t = Tables(spark, sf_tiny)
    feed = str(tmp_path / "feed")
    _write_feed(t.contracts, feed, "contracts", 3)
    got = change_merge.contracts_change_merge(spark, feed, str(tmp_path / "state"), max_files_per_batch=1)
    want = t.contracts.filter(~F.coalesce(F.col("_fivetran_deleted"), F.lit(False)))
    ok, msg = rows_equal(_rows(got), _rows(want.select(*got.columns)))
    assert ok, msg
