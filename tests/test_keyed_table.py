"""Bucketed tables rewrite only what a batch touches.  All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quayline.operators import dedup
from quayline.plans import comment_lake
from quayline.sinks.keyed_table import KeyedTable


def upserted(current, new):
    return dedup.upsert(current, new, ["id"])


def test_a_small_batch_rewrites_its_bucket(spark, scratch):
    rows = spark.range(2000).select("id", F.lit("old").alias("v"))
    table = KeyedTable(spark, f"{scratch}/t", rows.schema, ["id"], buckets=16)
    assert table.rows().count() == 0
    assert table.merge(rows, upserted) == list(range(16))
    one = spark.createDataFrame([("new", 7)], "v string, id long")
    assert len(table.merge(one, upserted)) == 1
    assert table.merge(one.limit(0), upserted) == []
    again = KeyedTable(spark, f"{scratch}/t", rows.schema, ["id"])  # the manifest knows the number of buckets
    assert len(again.merge(one, upserted)) == 1
    assert again.rows().count() == 2000 and again.rows().where("v = 'new'").collect() == [(7, "new")]
    files = {f.split("_commit=")[1].split("/")[0] for f in again.rows().inputFiles()}
    assert len(files) == 2


def test_a_failed_merge_changes_nothing(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (None, "b"), (None, "b")], "id int, v string")
    table = KeyedTable(spark, f"{scratch}/t", rows.schema, ["id"], buckets=4)
    table.merge(rows, upserted)
    with pytest.raises(Exception, match="broken"):
        table.merge(rows, lambda current, new: new.withColumn("v", F.raise_error(F.lit("broken")).cast("string")))
    assert sorted(map(str, table.rows().collect())) == sorted(map(str, rows.collect()))
    table.merge(rows.where("id = 1"), lambda current, new: current.limit(0))  # a bucket may lose all its rows
    assert table.rows().where("id = 1").isEmpty()


def test_applying_a_load_again_changes_no_row(spark, scratch, small_dir):
    from quayline.context import RunContext

    staged = comment_lake.model_rows(comment_lake.landed_with_load(spark, small_dir), RunContext(job_name="test"))
    model = comment_lake.model_table(spark, scratch)
    comment_lake.apply_loads_to_model(model, staged)
    before = sorted(map(str, model.rows().collect()))
    load = staged.agg(F.min("load_id")).first()[0]
    comment_lake.apply_loads_to_model(model, staged.where(F.col("load_id") == load))
    assert sorted(map(str, model.rows().collect())) == before
