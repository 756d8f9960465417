"""Inbound files: admission by name pattern and signal file, and copying to landing.

Listing and matching are DataFrame work (``binaryFile`` lists objects
without reading them; ``rlike`` and a semi join check names and signals).
Copying runs in ``mapInPandas`` tasks through ``pyarrow.fs``, so it works
against any file system pyarrow knows (local, HDFS, S3) and never moves
bytes through the driver.  Inbound files are never removed by these jobs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_keys(spark: SparkSession, root: str) -> DataFrame:
    """Object keys under ``root`` (paths relative to it), without reading content."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load(root).select("path"))
    base = root.rstrip("/").split(":", 1)[-1] + "/"
    return files.select(F.expr(f"substring(path, instr(path, '{base}') + {len(base)})")
                        .alias("key"))


def admission_pattern(prefix: str, entity: str, date: str, suffix: str) -> str:
    """Full-match pattern of a data file: ``<prefix><entity>_(<digits>_)?<date>.<suffix>``."""
    return f"^{re.escape(prefix)}{re.escape(entity)}_([0-9]+_)?{re.escape(date)}[.]{re.escape(suffix)}$"


def admit(listing: DataFrame, prefix: str, entity: str, date: str, suffix: str = "csv",
          signal_suffix: str | None = "ok") -> DataFrame:
    """Data keys that fully match the entity pattern for ``date``.

    With ``signal_suffix`` a key is admitted only when its own signal file
    (the same name with the signal suffix) is listed; the check is a semi
    join, so it scales with the listing.
    """
    data = listing.where(F.col("key").rlike(admission_pattern(prefix, entity, date, suffix)))
    if signal_suffix is None:
        return data.select("key").distinct()
    signal_of = F.concat(F.regexp_replace("key", f"[.]{re.escape(suffix)}$", ""),
                         F.lit(f".{signal_suffix}"))
    signals = listing.select(F.col("key").alias("signal"))
    return (data.withColumn("signal", signal_of).join(signals, "signal", "left_semi")
            .select("key").distinct())


def landing_manifest(admitted: DataFrame, load_id: str, domain: str, entities: Sequence[str],
                     archive_prefix: str = "archive", date: str | None = None) -> DataFrame:
    """One copy instruction per admitted key and entity name.

    ``landing_key`` is ``<domain>/<load_id>/<entity>/<file name>``;
    ``archive_key`` is ``<archive_prefix>/<domain>/<yyyy>/<MM>/<dd>/<load_id>/<file name>``
    for the business ``date`` (default: the load stamp's date).
    """
    d = date or load_id[:8]
    return (admitted.select(F.col("key").alias("source_key"),
                            F.explode(F.array(*[F.lit(e) for e in entities])).alias("entity"))
            .select("source_key", "entity",
                    F.concat_ws("/", F.lit(domain), F.lit(load_id), F.col("entity"),
                                F.substring_index("source_key", "/", -1)).alias("landing_key"),
                    F.concat_ws("/", F.lit(archive_prefix), F.lit(domain), F.lit(d[:4]),
                                F.lit(d[4:6]), F.lit(d[6:8]), F.lit(load_id),
                                F.substring_index("source_key", "/", -1)).alias("archive_key"))
            .select("source_key", "entity", "landing_key", "archive_key"))


def _same_content(src_fs, src: str, dst_fs, dst: str) -> bool:
    with src_fs.open_input_stream(src) as a, dst_fs.open_input_stream(dst) as b:
        while True:
            one, other = a.read(1 << 20), b.read(1 << 20)
            if one != other:
                return False
            if not one:
                return True


def _copier(src_root: str, dst_root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import uuid

        from pyarrow import fs

        src_fs, src_base = fs.FileSystem.from_uri(src_root)
        dst_fs, dst_base = fs.FileSystem.from_uri(dst_root)
        for pdf in batches:
            status = []
            for src_key, landing_key, archive_key in zip(pdf["source_key"], pdf["landing_key"],
                                                         pdf["archive_key"]):
                src = f"{src_base}/{src_key}"
                size = src_fs.get_file_info(src).size
                copied = 0
                for key in (landing_key, archive_key):
                    dst = f"{dst_base}/{key}"
                    info = dst_fs.get_file_info(dst)
                    if info.type == fs.FileType.File and info.size == size \
                            and _same_content(src_fs, src, dst_fs, dst):
                        continue  # already copied by an earlier attempt
                    dst_fs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
                    tmp = f"{dst}.tmp-{uuid.uuid4().hex}"
                    with src_fs.open_input_stream(src) as i, dst_fs.open_output_stream(tmp) as o:
                        while True:
                            chunk = i.read(1 << 20)
                            if not chunk:
                                break
                            o.write(chunk)
                    dst_fs.move(tmp, dst)
                    copied += 1
                status.append(copied)
            out = pdf.copy()
            out["copies_made"] = status
            yield out
    return run


def copy_files(manifest: DataFrame, src_root: str, dst_root: str) -> DataFrame:
    """Copy every manifest row's source to its landing and archive keys, bytes unchanged.

    A destination that already holds the source's very bytes is skipped,
    and files are written under a temporary name and then moved, so a retried
    task never leaves a partial copy or copies twice.  Sources are left in
    place; clearing the inbound area belongs to its retention policy.
    """
    return manifest.mapInPandas(_copier(src_root, dst_root),
                                "source_key string, entity string, landing_key string, "
                                "archive_key string, copies_made int")
