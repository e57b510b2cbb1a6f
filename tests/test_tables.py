"""Committed versions and batches: readers see whole tables only."""

import os
import tempfile

from churnwise.plans import validation
from churnwise.sources import tables

from actions import log_of


def small(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v long")


def test_newest_complete_version_wins_and_interrupted_ones_are_ignored(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    tables.write_version(small(spark, [1, 2]), root)
    tables.write_version(small(spark, [3]), root)
    # An interrupted attempt: a newer folder without the commit marker.
    os.makedirs(os.path.join(root, "version=999999999999999-broken"))
    assert sorted(r["v"] for r in tables.read_latest(spark, root).collect()) == [3]


def test_a_batch_id_is_written_once(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    assert tables.append_batch(small(spark, [1]), root, "7")
    assert not tables.append_batch(small(spark, [1]), root, "7")
    assert tables.append_batch(small(spark, [2]), root, "8")
    got = sorted(r["v"] for r in tables.read_batches(spark, root, small(spark, []).schema).collect())
    assert got == [1, 2]


def test_staging_removes_only_its_own_stage_folders(spark):
    outside = tables.materialize(small(spark, [1]), "kept")
    with tables.staging():
        inside = tables.materialize(small(spark, [2]), "dropped")
        inside_path = inside.inputFiles()[0]
        assert inside.count() == 1
    assert not os.path.exists(inside_path.replace("file:", ""))
    assert outside.count() == 1


def test_fingerprint_changes_with_the_input(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    small(spark, [1]).write.parquet(f"{root}/t")
    before = tables.fingerprint(spark, [f"{root}/t"])
    assert before == tables.fingerprint(spark, [f"{root}/t"])
    small(spark, [2]).write.mode("append").parquet(f"{root}/t")
    assert before != tables.fingerprint(spark, [f"{root}/t"])


def test_log_parts_are_written_without_a_sort(spark, monkeypatch):
    name, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], validation.write_version
    monkeypatch.setattr(validation, "write_version", lambda *a, **k: seen.append(int(spark.conf.get(name))) or write(*a, **k))
    before, root = spark.conf.get(name), tempfile.mkdtemp(prefix="tables-")
    log = log_of(spark, [{"userId": "a", "ts": None if i % 2 else i} for i in range(10)]).coalesce(1)
    assert validation.validate_log(log, root).count() == 10
    assert seen[0] > validation.PARTS and spark.conf.get(name) == before
    assert validation.quarantine(spark, root).where("reason = 'null_ts'").count() == 5
