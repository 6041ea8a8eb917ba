"""Artifact stores: tables that later runs reuse only when complete and current.

A stored table lives under ``<root>/<name>/``. Its rows are written to a
fresh ``data-<token>`` folder; only after that write has committed is a small
commit marker written, in a fresh ``_commit-<seq>`` folder, naming the data
folder, the fingerprint of what built it and its row count. The marker with
the highest sequence is the current version. A reader accepts the table only
when that marker exists, the fingerprint matches and the row count agrees,
so a run stopped mid-write leaves nothing that a later run accepts as
complete, and repeated runs never append duplicates. Nothing is ever
overwritten or deleted: every write goes to a new folder. All I/O goes
through Spark's readers and writers, so the root may be any file system the
cluster can reach.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_commit"


def _sequence() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def artifact_root(spark: SparkSession, subdir: str = "peerlens") -> str:
    """The shared folder for stored artifacts: ``spark.checkpoint.dir`` of the session.

    Falls back to the SparkContext's checkpoint directory; raises when neither
    is set, because a machine-local folder is not visible to a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{root.rstrip('/')}/{subdir}"


def digest(*parts: object) -> str:
    """A stable short hash of ``parts`` (strings, numbers, tuples)."""
    h = hashlib.sha256()
    for part in parts:
        h.update(repr(part).encode())
        h.update(b"\x00")
    return h.hexdigest()[:24]


def written(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder under the shared root and read back, so that nothing computes it again."""
    path = f"{artifact_root(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Fingerprint of input files from their paths, sizes and modification times.

    Lists the files with Spark's ``binaryFile`` source, selecting metadata
    columns only (file contents are never read), and folds them into one
    order-independent hash on the executors.
    """
    listing = spark.read.format("binaryFile").load(paths).select("path", "modificationTime", "length")
    row = listing.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "modificationTime", "length") % F.lit(1 << 40)).alias("h"),
    ).first()
    return digest("files", row["n"], row["h"])


def rows_fingerprint(tables: dict[str, DataFrame]) -> str:
    """Fingerprint of tables from the number and the hashes of their rows, whatever their order and wherever they are stored."""
    sums = [
        df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")).alias("h")).select(F.lit(name).alias("name"), "n", "h")
        for name, df in tables.items()
    ]
    return digest("rows", *sorted((r["name"], r["n"], str(r["h"])) for r in reduce(DataFrame.union, sums).collect()))


def newest_marker(spark: SparkSession, folder: str) -> dict | None:
    """The newest committed marker under ``folder``, or None.

    Names sort by age, so only the newest marker is opened however many there
    are; older ones are tried only if a write was stopped before it committed.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{MARKER}-*")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.globStatus(pattern)
    for k in reversed(range(len(found or []))):
        for line in spark.read.text(found[k].getPath().toString()).collect():
            try:
                meta = json.loads(line["value"])
            except ValueError:
                continue
            if isinstance(meta, dict) and "seq" in meta:
                return meta
    return None


class TableStore:
    """Named, fingerprinted tables under one root folder.

    Tables loaded or saved with a fingerprint are remembered for the life of
    the SparkContext: a stored version is never rewritten in place, so a
    later load of the same name and fingerprint can reuse the DataFrame
    without re-reading the marker or recounting the rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _memo(self) -> dict:
        sc = self.spark.sparkContext
        if not hasattr(sc, "_peerlens_tables"):
            sc._peerlens_tables = {}
        return sc._peerlens_tables

    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def marker(self, name: str) -> dict | None:
        """The newest committed marker of ``name`` (markers are small one-line JSON files)."""
        return newest_marker(self.spark, self._dir(name))

    def load(self, name: str, fingerprint: str | None = None) -> DataFrame | None:
        """The stored table, or None when absent, stale (other fingerprint) or incomplete."""
        if fingerprint is not None and (self.root, name, fingerprint) in self._memo():
            return self._memo()[(self.root, name, fingerprint)]
        meta = self.marker(name)
        if meta is None or (fingerprint is not None and meta.get("fingerprint") != fingerprint):
            return None
        try:
            df = self.spark.read.parquet(f"{self._dir(name)}/{meta['data']}")
        except AnalysisException:
            return None
        if df.count() != meta.get("rows"):
            return None
        if fingerprint is not None:
            self._memo()[(self.root, name, fingerprint)] = df
        return df

    def save(self, name: str, df: DataFrame, fingerprint: str, extra: dict | None = None) -> DataFrame:
        """Write ``df`` as a new version and commit it; returns the rows read back."""
        data = f"data-{fingerprint[:12]}-{uuid.uuid4().hex[:12]}"
        path = f"{self._dir(name)}/{data}"
        df.write.mode("errorifexists").parquet(path)
        stored = self.spark.read.parquet(path)
        seq = _sequence()
        meta = {"data": data, "fingerprint": fingerprint, "rows": stored.count(), "seq": seq, **(extra or {})}
        self.spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode(
            "errorifexists"
        ).text(f"{self._dir(name)}/{MARKER}-{seq}")
        memo = self._memo()
        for key in [k for k in memo if k[0] == self.root and k[1] == name]:
            del memo[key]
        memo[(self.root, name, fingerprint)] = stored
        return stored

    def get_or_build(
        self, name: str, fingerprint: str, build: Callable[[], DataFrame], refresh: bool = False
    ) -> DataFrame:
        """Reuse the stored table when complete and current, else build and store it."""
        if not refresh:
            stored = self.load(name, fingerprint)
            if stored is not None:
                return stored
        return self.save(name, build(), fingerprint)
