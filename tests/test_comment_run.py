"""A run over all loads goes on past broken ones.  All rows are made up."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from quayline.context import RunContext
from quayline.operators import quality
from quayline.plans import comment_lake, comment_run


def test_faults_are_found_among_many_loads():
    runs = []

    def work(loads):
        runs.append(loads)
        if bad := {"03", "77"} & set(loads):
            raise ValueError(f"cannot read {min(bad)}\ndetails")

    loads = [f"{i:02}" for i in range(100)]
    assert comment_run.isolate_faults(loads, work) == {"03": "cannot read 03", "77": "cannot read 77"}
    done = [load for run in runs if not {"03", "77"} & set(run) for load in run]
    assert sorted(done) == sorted(set(loads) - {"03", "77"}) and len(runs) < 30


def test_broken_loads_leave_no_rows_and_the_others_finish(spark, scratch):
    def land(load, *comments, columns=None):
        rows = [(str(i), text) for i, text in enumerate(comments)]
        df = spark.createDataFrame(rows, "id string, comment string").select(
            *(F.col(c) if c in ("id", "comment") else F.lit("2024-01-01 00:00:00" if c.endswith("_at") else "1").alias(c)
              for c in columns or comment_lake.COMMENT_COLUMNS), F.lit(f"in/{load}/f.csv").alias("file_path"))
        df.write.mode("overwrite").parquet(f"{scratch}/landing/load_id={load}")

    def run():
        log = comment_run.run_comment_loads(
            spark, f"{scratch}/landing", scratch, RunContext(job_name="test"),
            [quality.Rule("comment_set", F.when(F.col("comment") == "poison", F.raise_error(F.lit("poisoned")))
                          .otherwise(F.col("comment").isNotNull()).cast("boolean"))])
        return {(r.load_id[-1], r.layer): (r.status, r.rows_in, r.rows_out, bool(r.error)) for r in log.collect()}

    land("20240101000001", "a", "b", None)
    land("20240101000002", "a", columns=comment_lake.COMMENT_COLUMNS[:-1])  # arrives without its last column
    land("20240101000003", "poison", "b")
    land("20240101000004", None)
    land("20240101000005", "newest")
    expected = {
        ("1", "raw"): ("succeeded", 3, 3, False), ("1", "enriched"): ("succeeded", 3, 2, False),
        ("1", "model"): ("succeeded", 2, 2, False),
        ("2", "raw"): ("failed", 1, 0, True), ("2", "enriched"): ("skipped", 0, 0, False),
        ("2", "model"): ("skipped", 0, 0, False),
        ("3", "raw"): ("succeeded", 2, 2, False), ("3", "enriched"): ("failed", 2, 0, True),
        ("3", "model"): ("skipped", 0, 0, False),
        ("4", "raw"): ("succeeded", 1, 1, False), ("4", "enriched"): ("succeeded", 1, 0, False),
        ("4", "model"): ("skipped", 0, 0, False),
        ("5", "raw"): ("succeeded", 1, 1, False), ("5", "enriched"): ("succeeded", 1, 1, False),
        ("5", "model"): ("succeeded", 1, 1, False)}

    def model():
        return sorted((r.id, r.comment) for r in comment_lake.model_table(spark, f"{scratch}/model").rows().collect())

    assert run() == expected and model() == [("0", "newest"), ("1", "b")]
    assert run() == expected and model() == [("0", "newest"), ("1", "b")]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 2
    assert spark.read.parquet(f"{scratch}/log").count() == 2 * len(expected)
    land("20240101000005", "late", columns=comment_lake.COMMENT_COLUMNS[:3])  # delivered again, now broken
    assert run()["5", "raw"] == ("failed", 1, 0, True)
    assert not spark.read.parquet(f"{scratch}/enriched").where("load_id = 20240101000005").count()
