"""Streamed staging: arrival order, replayed batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest

from compare import normalize
from tallyhouse import schemas
from tallyhouse.plans import staging
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import by_day, derived, upserts


def _payments(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_PAYMENTS)


def _row(pid, amount, day, status="paid"):
    t = dt.datetime(2026, 6, day, 2)
    return (pid, "O" + (pid or "x"), t, "card", status, None if amount is None else Decimal(amount), "EUR", t,
            "payments_api")


LOADS = [
    [_row("P1", "10.00", 1), _row("P2", "5.00", 1), _row(None, "1.00", 1)],
    [_row("P1", "-10.00", 2, "refunded"), _row("P3", None, 2), _row(None, "2.00", 2)],
    [_row("P1", "10.00", 3), _row("P2", "0.00", 3), _row("P2", "0.00", 3)],
]


def _land(spark, root, loads):
    for i, rows in enumerate(loads):
        _payments(spark, rows).coalesce(1).write.parquet(os.path.join(root, f"load{i}"))


def test_merge_is_order_free_and_idempotent(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir + "/wh", prefix=f"m{uuid.uuid4().hex[:6]}_")
    want = staging.clean_payments(_payments(spark, [r for load in LOADS for r in load]))
    # Batches in reverse order, one replayed, with a compaction after the second.
    for batch_id, rows in enumerate([LOADS[2], LOADS[1], LOADS[0], LOADS[1]]):
        upserts.apply_batch(wh, schemas.PAYMENTS, _payments(spark, rows), batch_id, compact_every=2)
        if batch_id == 1:
            assert wh.table("staging", upserts.log_table(schemas.PAYMENTS)).count() == 0
    got = upserts.staged_view(wh, schemas.PAYMENTS)
    assert normalize(got.collect()) == normalize(want.collect())
    assert {r.payment_id for r in got.collect()} == {"P1", "P2", None}
    # A compaction interrupted after the base switch (log not yet moved) changes nothing.
    wh.reload(upserts.versions(wh, schemas.PAYMENTS), "staging", upserts.base_table(schemas.PAYMENTS))
    assert normalize(upserts.staged_view(wh, schemas.PAYMENTS).collect()) == normalize(want.collect())


def test_restart_from_checkpoint(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    wh = Warehouse(spark, scratch_dir + "/wh", prefix=f"r{uuid.uuid4().hex[:6]}_")
    ckpt = os.path.join(scratch_dir, "ckpt")
    for i, rows in enumerate(LOADS[:2]):
        _payments(spark, rows).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
    # Files land in sub-folders per load; the stream reads the folder of loaded files.
    flat = os.path.join(scratch_dir, "flat")
    os.makedirs(flat)

    def publish(i):
        src = os.path.join(landing, f"part{i}")
        name = [n for n in os.listdir(src) if n.endswith(".parquet")][0]
        os.link(os.path.join(src, name), os.path.join(flat, f"load{i}.parquet"))

    publish(0)
    publish(1)
    first = upserts.run_until_caught_up(wh, schemas.PAYMENTS, flat, ckpt, files_per_batch=1)
    assert {r.payment_id for r in first.collect()} == {"P2", None}
    _payments(spark, LOADS[2]).coalesce(1).write.parquet(os.path.join(landing, "part2"))
    publish(2)
    again = upserts.run_until_caught_up(wh, schemas.PAYMENTS, flat, ckpt, files_per_batch=1)
    want = staging.clean_payments(_payments(spark, [r for load in LOADS for r in load]))
    assert normalize(again.collect()) == normalize(want.collect())


def test_a_backlog_is_folded_once(spark, scratch_dir, monkeypatch):
    wh = Warehouse(spark, scratch_dir + "/wh", prefix=f"b{uuid.uuid4().hex[:6]}_")
    rows, landing, folds = [r for load in LOADS for r in load], scratch_dir + "/landing", []
    _payments(spark, rows).repartition(len(rows)).write.parquet(landing)
    monkeypatch.setattr(upserts, "compact", lambda *args, fold=upserts.compact: (folds.append(1), fold(*args)))
    got = upserts.run_until_caught_up(wh, schemas.PAYMENTS, landing, scratch_dir + "/ckpt", files_per_batch=1, compact_every=2)
    assert folds == [1] and wh.loads("staging", upserts.log_table(schemas.PAYMENTS)) == set()
    assert normalize(got.collect()) == normalize(staging.clean_payments(_payments(spark, rows)).collect())


def test_hourly_counts(spark):
    t = dt.datetime(2026, 6, 1, 10, 15)
    rows = [("E1", "C1", "S1", "page_view", "P1", t, "/p", "mobile", "google", t, "f"),
            ("E2", None, "S1", "page_view", "P1", t, "/p", "mobile", "google", t, "f"),
            (None, "C2", "S2", "purchase", "P1", t, "/p", "mobile", "google", t, "f"),
            ("E3", "C1", "S3", "page_view", "P1", None, "/p", "mobile", "google", t, "f")]
    df = spark.createDataFrame(rows, schemas.RAW_WEB_EVENTS)
    got = {(r.window_start, r.event_type): (r.events, r.sessions, r.customers)
           for r in derived.hourly_event_counts(df).collect()}
    assert got == {(dt.datetime(2026, 6, 1, 10), "page_view"): (2, 1, 1),
                   (dt.datetime(2026, 6, 1, 10), "purchase"): (1, 1, 1)}


def test_hourly_revision_moves_a_resent_event(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir + "/wh", prefix=f"h{uuid.uuid4().hex[:6]}_")
    t1, t2 = dt.datetime(2026, 6, 1, 10, 5), dt.datetime(2026, 6, 1, 13, 30)
    load1, load2 = dt.datetime(2026, 6, 2, 2), dt.datetime(2026, 6, 3, 2)

    def ev(eid, ts, load, etype="page_view"):
        return (eid, "C1", "S" + eid, etype, "P1", ts, "/p", "mobile", "google", load, "w.jsonl")

    first = spark.createDataFrame([ev("E1", t1, load1), ev("E2", t1, load1)], schemas.RAW_WEB_EVENTS)
    second = spark.createDataFrame([ev("E1", t2, load2, "purchase")], schemas.RAW_WEB_EVENTS)
    for batch in (first, second):
        derived.revise_hourly_counts(wh, batch)
    got = {(r.window_start, r.event_type): r.events for r in wh.table("mart", derived.HOURLY_TABLE).collect()}
    assert got == {(dt.datetime(2026, 6, 1, 10), "page_view"): 1, (dt.datetime(2026, 6, 1, 13), "purchase"): 1}
    # The same batch applied again changes nothing.
    derived.revise_hourly_counts(wh, second)
    again = {(r.window_start, r.event_type): r.events for r in wh.table("mart", derived.HOURLY_TABLE).collect()}
    assert again == got


def test_daily_revision_follows_the_first_order_version(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir + "/wh", prefix=f"d{uuid.uuid4().hex[:6]}_")

    def order(oid, day, qty, written):
        t = dt.datetime(2026, 6, day, 9)
        return (oid, "C1", "P1", t, qty, Decimal("5.00"), Decimal("1.00"), None, None, "email", "placed",
                dt.datetime(2026, 6, written, 3))

    late_first = [order("O1", 2, 1, 5), order("O2", 2, 2, 5)]
    earlier = [order("O1", 1, 3, 1)]  # an earlier version of O1 arrives late, on another day
    for rows in (late_first, earlier):
        batch = spark.createDataFrame(rows, schemas.SOURCE_ORDERS)
        derived.revise_daily_sales(wh, batch)
    got = [(r.order_date, r.total_orders, r.total_revenue) for r in wh.table("mart", derived.DAILY_SALES_TABLE).collect()]
    assert got == [(dt.date(2026, 6, 1), 1, Decimal("14.00")), (dt.date(2026, 6, 2), 1, Decimal("9.00"))]


def test_history_revision_is_order_free(spark, scratch_dir, sf001):
    from pyspark.sql import functions as F

    from tallyhouse.plans import history as batch_history
    from tallyhouse.sources.tables import load_inputs
    from tallyhouse.streaming import history

    raw = load_inputs(spark, sf001).raw_customers
    wh = Warehouse(spark, scratch_dir + "/wh", prefix=f"c{uuid.uuid4().hex[:6]}_")
    late = F.col("ingestion_ts") >= F.lit(dt.datetime(2026, 7, 15))
    for batch in (raw.where(late), raw.where(~late), raw.where(late)):
        history.apply_loads(wh, batch)
    # A batch of one customer reads and writes one part.
    before = [table.folders() for table in history.stored_history(wh)]
    assert len(history.apply_loads(wh, raw.where("customer_id is not null").limit(1))) == 1
    for old, table in zip(before, history.stored_history(wh)):
        assert sum(old[part] != folder for part, folder in table.folders().items()) == 1 < len(old)
    got = wh.table("mart", history.HISTORY_TABLE)
    want = batch_history.customer_history(raw)
    assert normalize(got.collect()) == normalize(want.select(*got.columns).collect())


def _event(eid: str | None, day: int, load: int, hour: int = 9) -> tuple:
    """A made-up click event of a day in August."""
    row = dict.fromkeys(schemas.WEB_EVENTS.schema.names)
    row.update(event_id=eid, event_type="page_view", event_timestamp=dt.datetime(2026, 8, day, hour),
               ingestion_ts=dt.datetime(2026, 8, load, 2), source_file=f"web_events_202608{load:02d}.jsonl")
    return tuple(row.values())


def test_a_batch_reads_and_writes_only_the_days_it_changes(spark, scratch_dir, monkeypatch):
    wh = Warehouse(spark, f"{scratch_dir}/days", prefix=f"y{uuid.uuid4().hex[:6]}_")
    rows = [_event(f"E{n}", 1 + n % 9, 10) for n in range(90)] + [_event(None, 3, 10)]
    derived.revise_hourly_counts(wh, spark.createDataFrame(rows, schemas.WEB_EVENTS.schema))
    state = by_day.RowsByDay(wh, schemas.WEB_EVENTS, "event_timestamp")
    before, opened = state.rows.folders(), []
    monkeypatch.setattr(by_day.PartedTable, "read", lambda self, parts=None, read=by_day.PartedTable.read: (
        opened.extend(parts) if self.table == state.rows.table else None, read(self, parts))[1])
    moved = spark.createDataFrame([_event("E0", 5, 11), _event(None, 3, 11, 4), _event("E1", 2, 9)], schemas.WEB_EVENTS.schema)
    assert sorted(derived.revise_hourly_counts(wh, moved)) == ["2026-08-01", "2026-08-03", "2026-08-05"]  # E1 is older than what is there
    assert set(opened) == {"2026-08-01", "2026-08-03", "2026-08-05"}
    after = state.rows.folders()
    assert {day for day in after if after[day] != before[day]} == set(opened)
    assert derived.revise_hourly_counts(wh, moved) == []
    counts = {(r.window_start.day, r.window_start.hour): r.events for r in wh.table("mart", derived.HOURLY_TABLE).collect()}
    assert counts == {(d, 9): 10 + (d == 5) - (d == 1) for d in range(1, 10)} | {(3, 4): 1}


def test_versions_are_chosen_and_looked_up_in_one_shuffle(spark, scratch_dir):
    """NULL keys, empty ones and repeated rows meet their entries in the index, and rows aren't shuffled again for it."""
    wh = Warehouse(spark, scratch_dir + "/wh", prefix=f"t{uuid.uuid4().hex[:8]}_")
    state = by_day.RowsByDay(wh, schemas.WEB_EVENTS, "event_timestamp")
    rows = [_event(None, 2, 13), _event(None, 3, 12), _event("", 2, 11), _event("new", 4, 11), _event("new", 4, 11), _event("old", 5, 11)]
    batch = spark.createDataFrame([*rows, (*_event("no time", 1, 11)[:5], None, *_event("no time", 1, 11)[6:])], schemas.WEB_EVENTS.schema)
    arrival = schemas.WEB_EVENTS.schema.names.index("ingestion_ts")
    known = spark.createDataFrame([(None, "2026-08-01", _event(None, 1, 10)[arrival]), ("old", "2026-08-01", _event("old", 1, 12)[arrival])], by_day.INDEX_SCHEMA)
    changes = state.changes(batch, known)
    assert sorted((str(r.event_id), r.day, str(r.day_before)) for r in changes.collect()) == [
        ("", "2026-08-02", "None"), ("None", "2026-08-02", "2026-08-01"), ("new", "2026-08-04", "None"), ("no time", "none", "None")]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = state.changes(batch, known)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2  # the batch and the index


def test_a_stop_inside_a_batch_is_made_good(spark, scratch_dir, monkeypatch):
    """Stopped after its rows are stored and before the index is, a batch gives the same figures when applied again."""
    wh = Warehouse(spark, f"{scratch_dir}/stops", prefix=f"z{uuid.uuid4().hex[:6]}_")
    derived.revise_hourly_counts(wh, spark.createDataFrame([_event("E1", 1, 10), _event("E2", 1, 10)], schemas.WEB_EVENTS.schema))
    moved = spark.createDataFrame([_event("E1", 2, 11), _event("E3", 2, 11)], schemas.WEB_EVENTS.schema)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(derived, "_replace_days", stop)
        derived.revise_hourly_counts(wh, moved)
    derived.revise_hourly_counts(wh, moved)
    assert [(r.window_start.day, r.events) for r in wh.table("mart", derived.HOURLY_TABLE).collect()] == [(1, 1), (2, 2)]


def test_history_takes_in_a_backlog_together(spark, scratch_dir, sf0001, monkeypatch):
    """Nine batches rewrite the history three times, and a stop before the last time loses no load."""
    from tallyhouse.plans import history as batch_history
    from tallyhouse.sources.tables import load_inputs
    from tallyhouse.streaming import history

    raw, taken = load_inputs(spark, sf0001).raw_customers, []
    wh = Warehouse(spark, scratch_dir + "/wh", prefix=f"l{uuid.uuid4().hex[:6]}_")
    raw.repartition(9).write.parquet(scratch_dir + "/landing")

    def apply(wh, loads, apply=history.apply_loads):
        taken.append(loads.count())
        if len(taken) == 3:
            raise KeyboardInterrupt
        return apply(wh, loads)

    monkeypatch.setattr(history, "apply_loads", apply)
    with pytest.raises(KeyboardInterrupt):
        history.stream_customer_history(wh, scratch_dir + "/landing", scratch_dir + "/ckpt", files_per_batch=1)
    got = history.stream_customer_history(wh, scratch_dir + "/landing", scratch_dir + "/ckpt", files_per_batch=1)
    assert len(taken) == 4 and sum(taken[:3]) == raw.count() and taken[2] == taken[3]
    assert normalize(got.collect()) == normalize(batch_history.customer_history(raw).select(*got.columns).collect())


def test_sales_take_in_a_backlog_together(spark, scratch_dir, sf0001, monkeypatch):
    from tallyhouse.plans import marts
    from tallyhouse.sources.tables import load_inputs

    inputs, taken = load_inputs(spark, sf0001), []
    wh = Warehouse(spark, scratch_dir + "/wh", prefix=f"g{uuid.uuid4().hex[:6]}_")
    landed = {feed.table: f"{scratch_dir}/{feed.table}" for feed in (schemas.ORDERS, schemas.PAYMENTS, schemas.SHIPPING)}
    for table, path in landed.items():
        inputs.by_table()[table].repartition(9 if table == schemas.ORDERS.table else 1).write.parquet(path)
    monkeypatch.setattr(derived, "revise_daily_sales", lambda wh, orders, revise=derived.revise_daily_sales: (
        taken.append(orders.count()), revise(wh, orders)))
    got = derived.stream_daily_sales(wh, landed, scratch_dir + "/ckpt", files_per_batch=1)
    assert len(taken) == 3 and sum(taken) == inputs.source_orders.count()
    want = marts.daily_sales(marts.fact_from(spark, sf0001))
    assert normalize(got.collect()) == normalize(want.select(*got.columns).collect())
