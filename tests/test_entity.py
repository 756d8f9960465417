"""The configuration-driven entity run over small landed files built here."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quayline.context import RunContext
from quayline.operators import quality
from quayline.plans import entity

COLS = ("id", "name", "updated")


def _land(root: str, load_id: str, rows: list[str], banner: int = 1) -> None:
    folder = os.path.join(root, "shop", load_id, "orders")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "orders.csv"), "w", encoding="utf-8") as fh:
        fh.write("".join(f"banner {i}\n" for i in range(banner)))
        fh.write("|".join(COLS) + "\n")
        fh.write("\n".join(rows) + "\n")


def test_entity_run_layers_and_rerun(spark, scratch):
    landing = os.path.join(scratch, "landing")
    # Made-up rows, including a bad id, a quoted empty name and a NULL name.
    _land(landing, "20240101000000", ['1|"a"|2024-01-01', 'x|"b"|2024-01-02', '2|""|2024-01-03'])
    _land(landing, "20240102000000", ["1||2024-01-05", '3|"c|d"|2024-01-06'])
    spec = entity.EntitySpec(domain="shop", entity="orders", ori_cols_sequence=COLS,
                             standard_columns=("order_id", "order_name", "updated_at"),
                             primary_keys=("order_id",), delimiter="|", skip_row=1,
                             merge_order_cols=("updated_at",))
    rules = [quality.matches("id_digits", "order_id", r"^[0-9]+$")]
    ctx = RunContext(job_name="orders")
    lake = f"file://{scratch}/lake"
    out = entity.run_landing_to_enriched(spark, spec, landing, lake, ctx, rules)
    enriched = spark.read.parquet(out["enriched"])
    got = sorted((r.order_id, r.order_name) for r in enriched.collect())
    # Order 1 keeps its newest version; 'x' is quarantined; '' and NULL stay apart.
    assert got == [("1", None), ("2", ""), ("3", "c|d")]
    quarantine = spark.read.parquet(f"{lake}/shop/orders/quarantine")
    assert [r.failed_rules for r in quarantine.collect()] == [["id_digits"]]
    entity.run_landing_to_enriched(spark, spec, landing, lake, ctx, rules)
    assert spark.read.parquet(out["enriched"]).count() == 3
    assert spark.read.parquet(out["raw"]).count() == 5
    audit = spark.read.parquet(f"{lake}/shop/orders/audit")
    assert audit.where(F.col("layer") == "raw").count() == 4
