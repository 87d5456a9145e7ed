"""Batches of a largest row count and their register, also when a load is interrupted or repeated."""

from datetime import datetime, timedelta

import pytest

from tidemark.plans import registered_loads as loads

CUTOFF = datetime(2024, 1, 15)
SCHEMA = "id long, payload string, updated_at timestamp_ntz"


def source(spark, changed=()):
    """Made-up rows for the test: a heavy instant, one row a day, and rows without a time."""
    rows = [(k, "mass", datetime(2023, 10, 1, 2)) for k in range(25)] + [(100 + k, "day", datetime(2024, 1, 1) + timedelta(k)) for k in range(14)]
    rows += [(200, "never", None), (201, "late", datetime(2024, 1, 15, 9))]
    new = {row[0]: row for row in changed}
    return spark.createDataFrame([new.get(row[0], row) for row in rows], SCHEMA)


def entries(spark, target):
    return [(r.batch, r.load, r.first_id, r.last_id, r.rows) for r in loads.register(spark, target).orderBy("batch").collect()]


def load_all(rows, target):
    for batch in loads.missing_batches(rows, target, CUTOFF, 10):
        loads.load_initial_batch(rows, target, CUTOFF, 10, batch)


def test_heavy_instants_are_cut_and_every_row_is_loaded_once(spark, scratch):
    load_all(source(spark), scratch)
    loads.load_registered_delta(source(spark), scratch, datetime(2024, 1, 16))
    assert entries(spark, scratch) == [(0, "initial", 0, 9, 10), (1, "initial", 10, 19, 10), (2, "initial", 20, 104, 10),
                                       (3, "initial", 105, 113, 9), (4, "delta", 201, 201, 1)]
    assert sorted(r.id for r in loads.registered_rows(spark, scratch).collect()) == [*range(25), *range(100, 114), 201]
    loads.load_registered_delta(source(spark), scratch, datetime(2024, 1, 16))
    assert len(entries(spark, scratch)) == 5


def test_load_interrupted_before_registration_goes_on_with_that_batch(spark, scratch, monkeypatch):
    rows, register = source(spark), loads.register
    loads.load_initial_batch(rows, scratch, CUTOFF, 10, 0)

    def interrupted(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:  # the rows are written by then, the entry is not
        patched.setattr(loads, "register", interrupted)
        with pytest.raises(KeyboardInterrupt):
            loads.load_initial_batch(rows, scratch, CUTOFF, 10, 1)
    assert loads.register is register and loads.registered_rows(spark, scratch).count() == 10
    assert loads.missing_batches(rows, scratch, CUTOFF, 10) == [1, 2, 3]
    load_all(rows, scratch)
    assert loads.registered_rows(spark, scratch).count() == 39


def test_rerun_replaces_rows_and_entry(spark, scratch):
    load_all(source(spark), scratch)
    moved = source(spark, [(3, "changed", datetime(2024, 1, 15, 12))])
    loads.load_initial_batch(moved, scratch, CUTOFF, 10, 0)
    assert entries(spark, scratch)[0] == (0, "initial", 0, 9, 9)
    loads.load_registered_delta(moved, scratch, datetime(2024, 1, 16))
    found = {r.id: r.payload for r in loads.registered_rows(spark, scratch).collect()}
    assert found[3] == "changed" and len(found) == 40 and loads.registered_rows(spark, scratch).count() == 40


def test_mark_is_read_without_the_history(spark, scratch):
    rows = source(spark)
    load_all(rows, scratch)
    assert all("/_register/" in file for file in loads.register(spark, scratch).inputFiles())


def test_empty_source(spark, scratch):
    load_all(source(spark).limit(0), scratch)
    loads.load_registered_delta(source(spark).limit(0), scratch, datetime(2024, 1, 16))
    assert entries(spark, scratch) == [] and loads.registered_rows(spark, scratch) is None
