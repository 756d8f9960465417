"""The typed comment model against a plain-Python statement of its rules."""

from __future__ import annotations

import datetime as dt
import decimal
import re

import pytest

from quayline.plans import comment_lake
from tests.oracle import duck

TOKENS = {"", "None", "nan", "NULL", "null"}
INTS = {"content_id": 2**31, "type": 2**31, "zan": 2**31, "status": 2**31,
        "approver_id": 2**31, "user_id": 2**63}


def parse_int(v, limit):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+([.][0-9]*)?", v.strip()):
        return None
    n = int(decimal.Decimal(v.strip()))
    return n if -limit <= n < limit else None


def parse_ts(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S").isoformat(sep=" ")
    except ValueError:
        return None


def model_row(r):
    v = {k: (None if (x is None or x in TOKENS) else x) for k, x in r.items()}
    out = []
    for c in comment_lake.COMMENT_COLUMNS:
        if c in INTS:
            out.append(parse_int(v[c], INTS[c]))
        elif c in ("approver_time", "created_at", "updated_at"):
            out.append(parse_ts(v[c]))
        else:
            out.append(v[c])
    return tuple(out) + (r["load_id"],)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_rows(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    cur = duck(tables).execute(
        "SELECT *, regexp_extract(file_path, '(?:/|load_id=)([0-9]{14})/', 1) AS load_id "
        "FROM landed_comments")
    names = [d[0] for d in cur.description]
    rows = [dict(zip(names, x)) for x in cur.fetchall()]
    latest = {}
    for r in rows:
        latest[r["id"]] = max(latest.get(r["id"], ""), r["load_id"])
    want = sorted((model_row(r) for r in rows if r["load_id"] == latest[r["id"]]), key=repr)
    got = []
    for r in comment_lake.model_state(spark, tables).collect():
        vals = [getattr(r, c) for c in comment_lake.COMMENT_COLUMNS]
        vals = [x.isoformat(sep=" ") if isinstance(x, dt.datetime) else x for x in vals]
        got.append(tuple(vals) + (r.load_id,))
    assert sorted(got, key=repr) == want


def test_enriched_keys_and_columns(spark, data_root):
    import hashlib

    tables = f"{data_root}/odd"
    out = comment_lake.raw_to_enriched(spark, tables).collect()
    assert out
    for r in out:
        assert r.sys_primary_key == hashlib.sha256(r.id.encode("utf-8")).hexdigest()
        assert (r.sys_created_dt, r.sys_created_by, r.sys_created_id, r.sys_data_source,
                r.sys_tenant, r.sys_delete_flag, r.sys_src_modified_dt) == (
            "2025-01-01 00:00:00", "raw_to_enriched", "run-1", "mysql_CN", "CN", "0",
            "2025-01-01 00:00:00")
        assert re.fullmatch(r"[0-9]+", r.id)
        assert r.status.strip() in ("0", "1", "2")
        assert parse_ts(r.created_at) is not None
