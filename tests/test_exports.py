"""Export jobs: written files read back equal their sources."""

from __future__ import annotations

import glob
import gzip
import json
import os
import zlib

import pytest

from quayline.plans import comment_lake


def test_profiled_table_has_the_declared_types(spark, small_dir):
    spark.sql("DROP TABLE IF EXISTS profiled_check")
    profile = comment_lake.profiled_warehouse_load(spark, small_dir, table="profiled_check")
    declared = {r.column_name: r.declared_type.replace("varchar(max)", "string") for r in profile.collect()}
    assert {r.col_name: r.data_type for r in spark.sql("DESCRIBE profiled_check").collect()} == declared
    assert spark.table("profiled_check").count() == comment_lake.landed_with_load(spark, small_dir).count()
    spark.sql("DROP TABLE profiled_check")
