"""Versioned view tables with atomic switch-over.

A views root holds immutable version folders and a ``_commits`` folder of
small marker files, one per committed version, named by a sequence number
and holding the version's folder name. Writers write a whole new version,
then add its marker; readers take the version named by the highest marker.
A reader therefore never sees half a batch, and a writer that dies before
its marker leaves only an unreferenced folder.

Markers go through Hadoop's FileSystem API, so the root may be any shared
file system the cluster mounts.

:class:`IncrementalTables` is for streams. Their tables lie in buckets, and a
marker lists the folder that holds each bucket now, so that a micro-batch reads
and writes only the buckets it changes.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def write_marker(spark: SparkSession, path: str, content: str) -> None:
    """Create ``path`` holding ``content``, written to a side file and renamed."""
    fs, p, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(content.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        raise RuntimeError(f"could not commit {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p, _ = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def committed_sequence(spark: SparkSession, root: str) -> list[int]:
    """Sequence numbers of committed versions under ``root``, ascending."""
    names = list_names(spark, f"{root}/_commits")
    return sorted(int(n) for n in names if n.isdigit())


def current_version(spark: SparkSession, root: str) -> str | None:
    seqs = committed_sequence(spark, root)
    if not seqs:
        return None
    return read_text(spark, f"{root}/_commits/{seqs[-1]:020d}")


def publish_version(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                    seq: int | None = None) -> str:
    """Write ``tables`` as one new version under ``root`` and commit it.

    ``seq`` defaults to one past the last commit. Returns the version path.
    """
    if seq is None:
        seqs = committed_sequence(spark, root)
        seq = (seqs[-1] + 1) if seqs else 0
    name = f"v{seq:020d}-{uuid.uuid4().hex[:8]}"
    version = f"{root}/{name}"
    for table_name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{version}/{table_name}")
    write_marker(spark, f"{root}/_commits/{seq:020d}", name)
    return version


def read_table(spark: SparkSession, root: str, table_name: str) -> DataFrame | None:
    name = current_version(spark, root)
    if name is None:
        return None
    return spark.read.parquet(f"{root}/{name}/{table_name}")


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    """No rows, which Spark knows when it plans, so that joins with them cost nothing."""
    return spark.range(1).select(F.lit(None).cast(StructType.fromDDL(schema)).alias("row")).select("row.*").limit(0)


class IncrementalTables:
    """Tables under ``root`` that one stream changes, a micro-batch at a time.

    A commit names the stream and its batch, so a batch that is delivered again is
    known. Another stream starts anew: its first commit replaces all tables.
    """

    def __init__(self, root: str):
        self.root = root
        self.made: set[str] = set()
        self.replaced: list[str] = []

    def last(self, spark: SparkSession) -> dict:
        """The last commit: ``seq, stream, batch, since, folders``."""
        version = current_version(spark, self.root)
        return json.loads(version) if version else {"seq": -1, "stream": None, "batch": -1, "since": 0, "folders": {}}

    def read(self, spark: SparkSession, last: dict, name: str, schema: str, buckets: list[str] | None = None) -> DataFrame:
        """A table as of the commit ``last``; with ``buckets``, only the rows in these."""
        folders = last["folders"].get(name, {})
        paths = [f"{self.root}/{f}/{name}/bucket={b}" for b, f in folders.items() if buckets is None or b in buckets]
        return spark.read.schema(schema).parquet(*paths) if paths else _empty(spark, schema)

    def read_added(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """All rows that the commits of the present stream have added to a table."""
        since = self.last(spark)["since"]
        commits = [json.loads(read_text(spark, f"{self.root}/_commits/{seq:020d}"))
                   for seq in committed_sequence(spark, self.root) if seq >= since]
        paths = [f"{self.root}/{c['version']}/{name}" for c in commits if name in c["added"]]
        return spark.read.schema(schema).parquet(*paths) if paths else _empty(spark, schema)

    def commit(self, spark: SparkSession, last: dict, stream: str | None, batch: int, changed: dict[str, DataFrame],
               added: dict[str, DataFrame]) -> None:
        """Publish whole new buckets of ``changed`` tables (by their column ``bucket``) and rows ``added`` to others."""
        seq = last["seq"] + 1
        version = f"v{seq:020d}-{uuid.uuid4().hex[:8]}"
        folders = {name: dict(places) for name, places in last["folders"].items()}
        replaced = []
        for name, df in changed.items():
            df.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.root}/{version}/{name}")
            places = folders.setdefault(name, {})
            for folder in list_names(spark, f"{self.root}/{version}/{name}"):
                if folder.startswith("bucket="):
                    bucket = folder.removeprefix("bucket=")
                    replaced += [f"{self.root}/{places[bucket]}/{name}/{folder}"] if bucket in places else []
                    places[bucket] = version
                    self.made.add(f"{self.root}/{version}/{name}/{folder}")
        for name, df in added.items():
            df.write.parquet(f"{self.root}/{version}/{name}")
        write_marker(spark, f"{self.root}/_commits/{seq:020d}", json.dumps({
            "seq": seq, "version": version, "stream": stream, "batch": batch, "folders": folders, "added": list(added),
            "since": last["since"] if stream == last["stream"] and last["seq"] >= 0 else seq}))
        self._remove(spark, replaced)

    def _remove(self, spark: SparkSession, replaced: list[str]) -> None:
        """Remove buckets replaced one commit ago, which readers have left by now; only those this object has written."""
        for path in self.replaced:
            if path in self.made:
                fs, p, _ = _fs(spark, path)
                fs.delete(p, True)
                self.made.discard(path)
        self.replaced = replaced
