"""Small column helpers, attachment fetching, inbound copies and stream restarts."""

from __future__ import annotations

import os
import uuid

from pyarrow import fs

from quayline.functions import text
from quayline.sources import attachments, inbound


def test_text_helpers(spark):
    df = spark.createDataFrame([("['a', \"b\"] ", ["1", "2"], "", 1999, "https://x/a?b=1")],
                               "t string, l array<string>, e string, ms long, u string")
    r = df.select(text.flatten_to_text("t"), text.list_to_text("l"), text.list_to_json("l"),
                  text.default_if_empty("e"), text.millis_to_seconds("ms"), text.feed_url("u"),
                  text.feed_type("u", ("/a", "/b"))).first()
    assert tuple(r) == ("a, b", "1, 2", '["1","2"]', "0", 1, "https://x/a", 1)
    z = spark.createDataFrame([(0,), (999,), (None,)], "ms long")
    assert [x[0] for x in z.select(text.millis_to_seconds("ms")).collect()] == [None, 0, None]


def test_load_id_from_path(spark):
    df = spark.createDataFrame([("landing/x/20240101010101/c/part-1.parquet",),
                                ("landing/x/c/load_id=20240101010102/part-1.parquet",),
                                ("landing/x/c/part-1.parquet",)], "p string")
    assert [r[0] for r in df.select(text.load_id_from_path("p")).collect()] == \
        ["20240101010101", "20240101010102", None]


class _Recordings:
    """A made-up store that notes each request."""

    def __init__(self, log):
        self.log = log

    def fetch(self, url):
        with open(os.path.join(self.log, f"{url}-{uuid.uuid4().hex}"), "w"):
            pass
        if url == "gone":
            raise FileNotFoundError(url)
        if url == "broken":
            raise ValueError("connection closed")
        return url.encode() * 3


def test_each_url_is_fetched_once_for_all_its_keys(spark, scratch):
    pairs = [("a/1.mp3", "one"), ("b/1.mp3", "one"), ("a/2.mp3", "two"), ("a/1.mp3", "one"), ("a/3.mp3", "gone"),
             ("a/4.mp3", "broken")]
    manifest = spark.createDataFrame(pairs, "key string, url string")
    os.mkdir(f"{scratch}/log")
    for run in (1, 2):
        got = attachments.fetch_attachments(manifest, _Recordings(f"{scratch}/log"), f"file://{scratch}/store",
                                            f"{scratch}/status-{run}")
        assert sorted((r.key, r.url, r.status, r.bytes) for r in got.collect()) == [
            ("a/1.mp3", "one", "fetched", 9), ("a/2.mp3", "two", "fetched", 9), ("a/3.mp3", "gone", "missing", None),
            ("a/4.mp3", "broken", "failed", None), ("b/1.mp3", "one", "fetched", 9)]
    asked = [name.split("-")[0] for name in os.listdir(f"{scratch}/log")]
    assert asked.count("one") == asked.count("two") == 1
    for key in ("a/1.mp3", "b/1.mp3"):
        with open(f"{scratch}/store/{key}", "rb") as stream:
            assert stream.read() == b"oneoneone"


def test_a_fetched_object_is_not_read_back(scratch):
    class Store:
        def __init__(self):
            self.files, self.reads = fs.LocalFileSystem(), 0

        def __getattr__(self, name):
            self.reads += name == "open_input_file"
            return getattr(self.files, name)

    store = Store()
    os.mkdir(f"{scratch}/log")
    fetched = attachments._fetched(store, f"{scratch}/store", _Recordings(f"{scratch}/log"), "one", ["a/1.mp3", "b/1.mp3"])
    assert fetched == os.path.getsize(f"{scratch}/store/b/1.mp3") == 9 and store.reads == 0


def test_copy_files_byte_exact_and_idempotent(spark, scratch):
    os.makedirs(os.path.join(scratch, "in", "in"))
    with open(os.path.join(scratch, "in", "in", "comments_00001_20240101.csv"), "wb") as fh:
        fh.write("id\n1\n中文\n".encode())
    listing = spark.createDataFrame([("in/comments_00001_20240101.csv",),
                                     ("in/comments_00001_20240101.ok",),
                                     ("in/comments_20240101.csv.bak",)], "key string")
    admitted = inbound.admit(listing, "in/", "comments", "20240101")
    manifest = inbound.landing_manifest(admitted, "20240101120000", "community", ["a", "b"])
    root = f"file://{scratch}"
    first = inbound.copy_files(manifest, f"{root}/in", f"{root}/lake").collect()
    again = inbound.copy_files(manifest, f"{root}/in", f"{root}/lake").collect()
    # Two landing copies (one per entity name) and one shared dated archive copy.
    assert sum(r.copies_made for r in first) == 3 and sum(r.copies_made for r in again) == 0
    for r in first:
        with open(os.path.join(scratch, "lake", r.landing_key), "rb") as fh:
            assert fh.read() == "id\n1\n中文\n".encode()
    assert os.path.exists(os.path.join(scratch, "in", "in", "comments_00001_20240101.csv"))


def test_parse_datetime_is_zone_free(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",), ("2023-02-30 00:00:00",),
                                    ("2023-13-01 00:00:00",), ("2024-03-10 2:30:00",),
                                    ("2024/03/10 02:30:00",)], "t string")
        got = [str(r[0]) if r[0] else None for r in
               df.select(text.parse_datetime("t")).collect()]
        slash = [str(r[0]) if r[0] else None for r in
                 df.select(text.parse_datetime("t", "yyyy/MM/dd HH:mm:ss")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2024-03-10 02:30:00", None, None, None, None]
    assert slash[-1] == "2024-03-10 02:30:00"


def test_recording_stamps_ignore_session_zone(spark):
    from quayline.plans import crm

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:04:57",), ("2024-02-30 01:00:00",)], "t string")
        got = [r[0] for r in df.select(crm._stamp(df["t"])).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["20240310-020457", None]
