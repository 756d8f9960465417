"""Spec-compiled normalization on small made-up records."""

from __future__ import annotations
from quayline.plans import record_specs as rs

FIELD = ("struct<id:bigint,fieldCode:string,fieldName:string,contentType:string,content:string,"
         "optionList:array<struct<key:string,value:string,"
         "subOptionList:array<struct<key:string,value:string>>>>>")


def test_spec_kinds(spark):
    # Made-up records for the test.
    rows = [("r1", [(1, "X1", "x", "droplist", "007", [("7", "Seven", None)])],
             [("a", "2024-01-01"), ("b", "2024-01-02")], [("t1",), (None,)],
             "https://m.example.invalid/article/1?utm=2")]
    df = spark.createDataFrame(rows, f"id string, f array<{FIELD}>, "
                               "lst array<struct<name:string,at:string>>, "
                               "tags array<struct<tagName:string>>, url string")
    spec = [rs.path("id"), rs.custom("x", "f", "X1"), rs.custom_label("x_label", "f", "X1"),
            rs.custom_labels("x_labels", "f", "X1"), rs.custom("missing", "f", "X9"),
            rs.last("last_name", "lst", "name"), rs.pluck("tags", "tags", "tagName"),
            rs.feed_url("feed", "url"), rs.feed_type("feed_type", "url", ("/article/", "/video/")),
            rs.constant("source", "crm"), rs.run_time("etl_time"), rs.constant("source", "api")]
    r = rs.normalize_records(df, spec).first()
    assert r.x == "7" and r.x_label == "Seven" and r.x_labels == ["Seven"]
    assert r.missing == "" and r.last_name == "b" and r.tags == ["t1", ""]
    assert r.feed == "https://m.example.invalid/article/1" and r.feed_type == 1
    assert r.source == "api" and r.etl_time == "2025-01-01 08:00:00"
    assert list(r.asDict())[-1] == "source"


def test_equipment(spark):
    # Made-up records with padded keys, an unknown key, a null token and no fields at all.
    labels = [("1", "Model A", None), ("02", "Model B", None)]
    fields = [(1, "C107", "x", "checkbox", "[2,1]", labels), (2, "C102", "x", "checkbox", '["9","1"]', labels),
              (3, "C108", "x", "text", " 04", None), (4, "C105", "x", "text", "None", None)]
    rows = spark.createDataFrame([("e1", fields, "1"), ("e2", None, "1")],
                                 f"id string, bizField array<{FIELD}>, load_id string")
    full, bare = rs.normalize_records(rows, rs.EQUIPMENT).orderBy("id").collect()
    assert (full.injector_model, full.host_model, full.devices_num, full.host_brand_2) == \
        ("ModelB", ["ModelA"], "4", None)
    assert (bare.injector_model, bare.host_model, bare.devices_num, bare.host_brand_1) == (None, None, "", None)


def test_browsing_and_chat_customer(spark):
    # Made-up records shaped like the browsing and chat-customer endpoints.
    browsing = spark.createDataFrame(
        [("b1", "d", ([("c1", 1, "T1", "pdf", 10, "Y", "N"), ("c2", 2, "T2", "video", 20, "N",
                                                             "Y")],)),
         ("b2", "d", ([],))],
        "id string, desc string, dataRadarResponse struct<material4DataRadarResponseList:"
        "array<struct<customerName:string,count:int,materialTitle:string,materialType:string,"
        "duration:int,bottomFlag:string,submitFlag:string>>>")
    out = {r.id: r for r in rs.normalize_records(browsing, rs.BROWSING).collect()}
    assert out["b1"].customer_name == "c2" and out["b1"].view_count == 2
    assert out["b2"].customer_name is None
    chats = spark.createDataFrame(
        [("u1", "1", [("e1", "r1", "m1", "c1", "2024-01-01"), ("e2", "r2", "m2", "c2", "2024-02-01")])],
        "externalUserId string, type string, followUser array<struct<extId:string,remark:string,"
        "remarkMobiles:string,remarkCorpName:string,createTime:string>>")
    c = rs.normalize_records(chats, rs.CHAT_CUSTOMER).first()
    assert (c.ext_id, c.remark_corp_name) == ("e2", "c2")
