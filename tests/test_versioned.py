"""The versioned Parquet table: commits, appends, replays and unfinished writes."""

from __future__ import annotations

import os
import tempfile

from rarecatch.sources import versioned

SCHEMA = "k long, v string"


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_versions_append_and_rewrite(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    schema = _df(spark, []).schema
    assert versioned.latest_version(spark, root) == 0
    assert versioned.read_version(spark, root, schema).count() == 0
    versioned.write_version(_df(spark, [(1, "a")]), root, 1)
    versioned.write_version(_df(spark, [(2, "b")]), root, 2, keep=versioned.segments(spark, root, 1))
    assert sorted(tuple(r) for r in versioned.read_version(spark, root, schema).collect()) == [(1, "a"), (2, "b")]
    versioned.write_version(_df(spark, [(3, "c")]), root, 3)
    assert [tuple(r) for r in versioned.read_version(spark, root, schema).collect()] == [(3, "c")]
    assert [tuple(r) for r in versioned.read_version(spark, root, schema, 1).collect()] == [(1, "a")]


def test_unfinished_write_is_invisible_and_replay_adds_an_attempt(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    schema = _df(spark, []).schema
    versioned.write_version(_df(spark, [(1, "a")]), root, 1)
    # A writer that stopped after its data but before its commit marker.
    _df(spark, [(9, "lost")]).write.parquet(os.path.join(root, "v0000000002-unfinished"))
    assert versioned.latest_version(spark, root) == 1
    assert [tuple(r) for r in versioned.read_version(spark, root, schema).collect()] == [(1, "a")]
    keep = versioned.segments(spark, root, 1)
    versioned.write_version(_df(spark, [(2, "b")]), root, 2, keep=keep)
    versioned.write_version(_df(spark, [(2, "b")]), root, 2, keep=keep)
    assert versioned.latest_version(spark, root) == 2
    assert sorted(tuple(r) for r in versioned.read_version(spark, root, schema).collect()) == [(1, "a"), (2, "b")]
