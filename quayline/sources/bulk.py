"""Bulk-query extracts delivered as chunked CSV results.

A CRM bulk job splits its result into chunks; the *client* (supplied by
the caller, picklable) lists the chunk locators of a job and fetches one
chunk's CSV text, whole or in pieces.  One task fetches each chunk and Spark's CSV
parser reads the records, so the extract is as parallel as the job's chunking.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quayline.session import work_dir
from quayline.sources.files import in_frames, parse_records, stream_records


def _fetch_chunks(client, header: bool, escape: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for locator in pdf["locator"]:
                text = client.fetch_chunk(locator)
                records = stream_records([text] if isinstance(text, str) else text, escape=escape)
                yield from in_frames(((r,) for r in islice(records, int(header), None)), ["record"])
    return run


def bulk_extract(spark: SparkSession, client, job_id: str, schema: T.StructType, path: str | None = None,
                 header: bool = True, escape: str = '"') -> DataFrame:
    """Land the rows of every result chunk of bulk job ``job_id``, typed by ``schema``.

    Each chunk is fetched once and written as Parquet to ``path`` (a fresh shared
    folder by default); the landed rows are returned.  Only the chunk locators (a
    short list of names) pass through the driver.
    """
    path = path or work_dir(spark, "bulk_extract")
    locators = [(locator,) for locator in client.result_locators(job_id)]
    records = spark.createDataFrame(locators, "locator string").repartition(max(1, len(locators))) \
        .mapInPandas(_fetch_chunks(client, header, escape), "record string")
    records.select(*parse_records(records, "record", schema, escape=escape)).write.parquet(path)
    return spark.read.schema(schema).parquet(path)
