"""The streamed enriched layer counts every file once.  All rows are made up."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from quayline.context import RunContext
from quayline.operators import quality
from quayline.streaming import enriched, jobs

COLUMNS = ["id", "source_file", "load_id"]


def test_redelivered_files_and_a_stop_midway(spark, scratch):
    schema = "id string, source_file string, load_id string"

    def deliver(name, *rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in/{name}")

    def run(rules=None):
        stream = jobs.file_stream(spark, f"{scratch}/in/*", spark.createDataFrame([], schema).schema)
        jobs.run_until_caught_up(enriched.enriched_layer_stream(
            stream, f"{scratch}/out", f"{scratch}/checkpoint", rules or [quality.matches("digits", "id", "^[0-9]+$")],
            ["id"], RunContext(job_name="test")))

    def layers():
        return [sorted(r.id or "" for r in enriched.layer(spark, f"{scratch}/out", side, COLUMNS).collect())
                for side in (enriched.ENRICHED, enriched.QUARANTINE)]

    a = [("1", "a", "L1"), ("1", "a", "L1"), ("x", "a", "L1"), (None, "a", "L1")]
    assert layers() == [[], []]
    deliver("first", *a)
    deliver("twice", *a)  # comes twice in one batch
    run()
    assert layers() == [["1", "1"], ["", "x"]]
    deliver("again", *a)  # comes again in a later batch
    deliver("second", ("2", "b", "L1"), ("3", "b", "L2"))
    with pytest.raises(Exception, match="stopped"):
        run([quality.Rule("digits", F.raise_error(F.lit("stopped")).cast("boolean"))])
    run()
    run()
    assert layers() == [["1", "1", "2", "3"], ["", "x"]]
    files = {(r.source_file, r.load_id): (r.enriched, r.quarantined)
             for r in enriched.counted_files(spark, f"{scratch}/out").collect()}
    assert files == {("a", "L1"): (2, 2), ("b", "L1"): (1, 0), ("b", "L2"): (1, 0)}
    ids = [r.sys_record_id for r in enriched.layer(spark, f"{scratch}/out", "enriched", ["sys_record_id"]).collect()]
    assert len(set(ids)) == 4
    bad = enriched.layer(spark, f"{scratch}/out", enriched.QUARANTINE, COLUMNS).collect()
    assert all(r.failed_rules == ["digits"] for r in bad)


def test_small_loads_are_written_by_several_tasks(spark, scratch):
    rows = [(str(i), f"file-{i}", f"L{i}") for i in range(100)]
    spark.createDataFrame(rows, "id string, source_file string, load_id string").coalesce(1).write.parquet(f"{scratch}/in/a")
    stream = jobs.file_stream(spark, f"{scratch}/in/*", spark.read.parquet(f"{scratch}/in/a").schema)
    jobs.run_until_caught_up(enriched.enriched_layer_stream(
        stream, f"{scratch}/out", f"{scratch}/checkpoint", [quality.matches("digits", "id", "^[0-9]+$")], ["id"],
        RunContext(job_name="test")))
    files = glob.glob(f"{scratch}/out/rows/*/*/*/part-*.parquet")
    assert len(files) == 100 and len({path.rsplit("/part-", 1)[1][:5] for path in files}) > 1
