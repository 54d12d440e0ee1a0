"""Landing: every file is reported, and gets into raw history once, wherever a run stops."""

from __future__ import annotations

import os
import uuid

import pytest

from tallyhouse.plans import landing
from tallyhouse.sources.warehouse import Warehouse, setup_warehouse

HEAD = "shipping_id,order_id,shipped_date,delivered_date,carrier,shipping_status,warehouse_location\n"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


@pytest.fixture()
def folder(scratch_dir):
    """Made-up landed files: equal names in two folders, a bad date, an empty file, a header without rows, a name with signs."""
    place = os.path.join(scratch_dir, "landing")
    write(f"{place}/shipping/a/shipping_1.csv", HEAD + "S1,O1,2026-06-01,,DHL,shipped,Berlin\nS1,O1,2026-06-01,,DHL,shipped,Berlin\n")
    write(f"{place}/shipping/b/shipping_1.csv", HEAD + "S2,O2,abc,,DHL,shipped,Berlin\n")
    write(f"{place}/shipping/empty.csv", "")
    write(f"{place}/shipping/header.csv", HEAD)
    write(f"{place}/web_events/day 1 %41.jsonl", '{"event_id": "E1"}\n{"event_id": "E2"}\n')
    return place


def outcomes(report):
    return {r.path: (r.outcome, r.rows_added) for r in report.collect()}


@pytest.fixture()
def wh(spark, scratch_dir):
    made = Warehouse(spark, scratch_dir + "/wh", prefix=f"l{uuid.uuid4().hex[:8]}_")
    setup_warehouse(made)
    return made


def rows(wh):
    return sorted(r.shipping_id for r in wh.table("raw", "shipping").collect()), sorted(r.event_id for r in wh.snapshot("raw", "web_events").collect())


def test_a_rerun_adds_what_was_missing(wh, folder):
    first = outcomes(landing.land_files(wh, folder))
    assert first == {
        "shipping/a/shipping_1.csv": ("loaded", 2), "shipping/b/shipping_1.csv": ("failed", 0), "shipping/empty.csv": ("failed", 0),
        "shipping/header.csv": ("loaded", 0), "web_events/day 1 %41.jsonl": ("loaded", 2)}
    assert rows(wh) == (["S1", "S1"], ["E1", "E2"])
    write(f"{folder}/shipping/b/shipping_1.csv", HEAD + "S2,O2,2026-06-02,,DHL,shipped,Berlin\n")
    second = outcomes(landing.land_files(wh, folder))
    assert second == {path: ("failed", 0) if "empty" in path else ("loaded", 1) if "/b/" in path else ("skipped", 0) for path in first}
    assert rows(wh) == (["S1", "S1", "S2"], ["E1", "E2"])


@pytest.mark.parametrize("step", ["enter", "commit", "note"])
def test_a_stop_at_any_point_neither_loses_nor_doubles_a_file(wh, folder, monkeypatch, step):
    """The run stops before the manifest is written, before the rows are shown, or right after."""
    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        if step == "commit":
            patch.setattr(landing.Manifest, "enter", lambda self, *entry, enter=landing.Manifest.enter: (enter(self, *entry), stop()))
        else:
            patch.setattr(landing.Manifest, step, stop)
        landing.land_files(wh, folder)
    assert rows(wh)[0] in ([], ["S1", "S1"])
    landing.land_files(wh, folder)
    # History rewritten under a new version still counts as loaded.
    wh.reload(wh.snapshot("raw", "shipping"), "raw", "shipping")
    assert {outcome for outcome, _ in outcomes(landing.land_files(wh, folder)).values()} == {"skipped", "failed"}
    assert rows(wh) == (["S1", "S1"], ["E1", "E2"])
