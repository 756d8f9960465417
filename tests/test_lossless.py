"""Cases in which rows could be lost, repeated or altered without an error.

All records here are made up for the tests.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayline.context import RunContext
from quayline.functions.text import parse_truncated
from quayline.operators import dedup, quality
from quayline.plans import comment_lake
from quayline.sources import files, inbound, rest

RECORD = T.StructType([T.StructField("n", T.LongType())])


class PagedEndpoint:
    """Serves 30 records a key, at most ``cap`` a page, with or without a total."""

    def __init__(self, cap: int, total: bool):
        self.cap, self.total = cap, total

    def get(self, request: dict) -> dict:
        size = min(self.cap, request["size"])
        start = (request["page"] - 1) * size
        page = {"data": [{"n": n} for n in range(start, min(30, start + size))]}
        return page | ({"paging": {"total": 30}} if self.total else {})


@pytest.mark.parametrize("cap", [4, 10, 100])
@pytest.mark.parametrize("total", [True, False])
def test_every_page_is_fetched(spark, cap, total):
    got = rest.paged_scan(spark, PagedEndpoint(cap, total), RECORD, rest.PagingSpec(page_size=10))
    assert sorted(r.n for r in got.collect()) == list(range(30))


class UnevenEndpoint:
    """Serves the records of each user in pages of uneven sizes, and notes each request."""

    def __init__(self, sizes: list[int], users: dict, log: str):
        self.sizes, self.users, self.log = sizes, users, log

    def get(self, request: dict) -> dict:
        with open(f"{self.log}/{request['user']}-{request['page']}-{uuid.uuid4().hex}", "w"):
            pass
        count, page = self.users[request["user"]], request["page"] - 1
        bounds = [0, *accumulate(self.sizes[i % len(self.sizes)] for i in range(page + 1))]
        return {"data": [{"n": n} for n in range(bounds[page], min(count, bounds[page + 1]))], "paging": {"total": count}}


@pytest.mark.parametrize("sizes", [[10, 5], [10, 5, 5, 5], [3, 10], [7]])
def test_uneven_pages_lose_nothing(spark, scratch, sizes):
    users = {"busy": 900, "calm": 3, None: 41, "none": 0, "None": 12}
    keys = spark.createDataFrame([(u,) for u in users], "user string")
    got = rest.keyed_paged_scan(spark, keys, UnevenEndpoint(sizes, users, scratch), RECORD)
    for _ in range(2):  # a second look doesn't fetch again
        assert Counter((r.user, r.n) for r in got.collect()) == Counter((u, n) for u in users for n in range(users[u]))
    requests = [name.rsplit("-", 1)[0] for name in os.listdir(scratch)]
    assert requests.count("busy-1") == requests.count("busy-2") == 1


def test_backfill_windows_can_be_fetched(spark):
    windows = rest.backfill_requests(spark, "2024-01-01", "2024-01-14")
    got = rest.keyed_paged_scan(spark, windows, PagedEndpoint(10, False), RECORD)
    assert Counter(r.window_no for r in got.collect()) == {1: 30, 2: 30, 3: 30}
    assert dict(got.dtypes)["window_start"] == "date"


def test_rejected_signatures_end():
    class Signer:
        def sign(self, request):
            return request

        def renew(self):
            pass

    class Endpoint:
        def get(self, request):
            raise rest.SignatureExpired

    with pytest.raises(rest.SignatureExpired):
        rest.fetch_page(Endpoint(), Signer(), {}, rest.PagingSpec(max_attempts=3))


def test_a_failed_run_is_logged(spark, scratch):
    raw = spark.createDataFrame([("1", "x", "f", "1")], "id string, comment string, source_file string, load_id string")
    rules = [quality.Rule("broken", F.raise_error(F.lit("broken rule")).cast("boolean"))]
    with pytest.raises(Exception, match="broken rule"):
        comment_lake.run_raw_to_enriched(spark, raw, f"{scratch}/e", f"{scratch}/q", f"{scratch}/a", ["id"],
                                         RunContext(job_name="test"), rules)
    assert [r.status for r in spark.read.parquet(f"{scratch}/a").collect()] == ["failed"]


def test_rows_without_a_key(spark):
    load = spark.createDataFrame([(None, "1", "a"), (None, "1", "a"), (7, "1", "b")], "id int, load_id string, v string")
    once = dedup.upsert_latest(load.limit(0), load, "id")
    twice = dedup.upsert_latest(once, load, "id")
    assert Counter(once.collect()) == Counter(twice.collect()) == Counter(load.collect())
    assert Counter(dedup.rows_of_latest_load(load, "id").collect()) == Counter(load.collect())


def test_fractions_are_cut_not_rounded(spark):
    texts = ["2.9999999", "-2.9999999", "3.", "007", "99999999999", "x", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_truncated("t", "int")).collect()
    assert [r[0] for r in rows] == [2, -2, 3, 7, None, None, None]


def test_blank_records_are_rows(spark, scratch):
    with open(f"{scratch}/one.csv", "w") as f:
        f.write('name\na\n\n"b\nc \\" d"\n')
    got = files.read_delimited(spark, f"{scratch}/one.csv", ["name"]).select("name").collect()
    assert [r.name for r in got] == ["a", None, 'b\nc " d']


@pytest.mark.parametrize("escape", ["\\", '"', None])
def test_records_may_be_cut_anywhere(escape):
    text = 'a,"b\r\nc"\r\n\n"",d\n"e ""f"" \n",g\nlast "one'
    for size in range(1, len(text) + 1):
        pieces = [text[i:i + size] for i in range(0, len(text), size)]
        assert list(files.stream_records(pieces, escape=escape)) == \
            ['a,"b\r\nc"', "", '"",d', '"e ""f"" \n",g', 'last "one']


def test_a_redelivered_file_of_equal_length_is_copied(spark, scratch):
    manifest = spark.createDataFrame([("in.txt", "e", "land/in.txt", "archive/in.txt")],
                                     "source_key string, entity string, landing_key string, archive_key string")
    for text, copies in (("one", 2), ("two", 2), ("two", 0)):
        with open(f"{scratch}/in.txt", "w") as f:
            f.write(text)
        assert inbound.copy_files(manifest, f"file://{scratch}", f"file://{scratch}").first().copies_made == copies
        assert open(f"{scratch}/land/in.txt").read() == text
