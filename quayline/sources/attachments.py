"""Downloading attachments (such as call recordings) listed in a manifest.

The manifest pairs storage keys with URLs; a URL may be listed under several keys and
a key with several URLs.  Each URL is fetched by one task through a caller-supplied
picklable *fetcher* and kept under ``<store_root>/fetched/<hash of the URL>``; from
there it is copied to each of its keys.  What is kept there is the ledger: a URL is
not fetched again by a retried task or a later run.  Objects are written under a
temporary name and moved into place, so none is ever partial.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from typing import Protocol

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATUS_SCHEMA = "url string, keys array<string>, status string, bytes long, error string"


class Fetcher(Protocol):
    def fetch(self, url: str) -> bytes:
        """The attachment at ``url``; raises FileNotFoundError if there is none."""


def _put(store: fs.FileSystem, path: str, data: bytes) -> None:
    part = f"{path}.part-{uuid.uuid4().hex}"
    try:
        out = store.open_output_stream(part)
    except FileNotFoundError:  # the first object of its folder
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        out = store.open_output_stream(part)
    with out:
        out.write(data)
    store.move(part, path)


def _fetched(store: fs.FileSystem, base: str, fetcher: Fetcher, url: str, keys: list[str]) -> int:
    """Fetch ``url`` unless that was done before, put it under ``keys``; its size."""
    kept = f"{base}/fetched/{hashlib.sha256(url.encode()).hexdigest()}"
    if store.get_file_info(kept).type == fs.FileType.NotFound:
        data = fetcher.fetch(url)
        _put(store, kept, data)
    else:
        with store.open_input_file(kept) as stream:
            data = stream.read()
    for key in keys:
        _put(store, f"{base}/{key}", data)
    return len(data)


def _fetch_all(fetcher: Fetcher, store_root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(store_root)
        for pdf in batches:
            rows = []
            for url, keys in zip(pdf["url"], pdf["keys"]):
                try:
                    rows.append((url, keys, "fetched", _fetched(store, base, fetcher, url, list(keys)), None))
                except FileNotFoundError:
                    rows.append((url, keys, "missing", None, None))
                except Exception as error:  # one bad attachment must not stop the others
                    rows.append((url, keys, "failed", None, str(error)))
            yield pd.DataFrame(rows, columns=["url", "keys", "status", "bytes", "error"])
    return run


def fetch_attachments(manifest: DataFrame, fetcher: Fetcher, store_root: str, status_path: str,
                      key_col: str = "key", url_col: str = "url", partitions: int | None = None) -> DataFrame:
    """Fetch every URL of the manifest into the store and save each pair's outcome.

    Returns the rows written to ``status_path``: the key and URL columns, ``status``
    (``fetched``, ``missing`` or ``failed``), ``bytes`` and ``error``.
    """
    spark = manifest.sparkSession
    urls = manifest.groupBy(F.col(url_col).alias("url")).agg(F.sort_array(F.collect_set(key_col)).alias("keys"))
    done = urls.repartition(partitions or spark.sparkContext.defaultParallelism, "url") \
        .mapInPandas(_fetch_all(fetcher, store_root), STATUS_SCHEMA)
    done.select(F.explode("keys").alias(key_col), F.col("url").alias(url_col), "status", "bytes", "error") \
        .write.parquet(status_path)
    return spark.read.parquet(status_path)
