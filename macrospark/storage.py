"""Shared working folders and snapshot folders.

Jobs that write (loads, extracts, streams) put their files under the session's
``spark.checkpoint.dir``, which on a cluster names shared storage. Only when a
session has none (a local test run) is a fresh temporary folder created and set.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder. A local session without one gets a fresh
    temporary folder; on a cluster that would lie on another disk for each
    executor, so there a missing setting is an error."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="macrospark-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/macrospark/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether the folder holds anything besides markers and unfinished writes."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and any(s.getPath().getName()[0] not in "_." for s in fs.listStatus(hpath))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Gives a folder its final name in one step; an existing target is an error."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(new) or not fs.rename(old, new):
        raise OSError(f"could not rename {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Removes a folder that ``new_folder`` named in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def list_names(spark: SparkSession, path: str, folders_only: bool = False) -> list[str]:
    """Names of what ``path`` holds (nothing if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory() or not folders_only]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    return list_names(spark, path, folders_only=True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small file that is there as a whole or not at all; an existing one is an error."""
    folder, _, name = path.rpartition("/")
    unfinished = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_{name}-{uuid.uuid4().hex}")
    out = unfinished.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(unfinished)
    out.write(bytearray(text.encode()))
    out.close()
    rename(spark, unfinished.toString(), path)


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


@dataclass
class Manifest:
    """One version of a ``ManifestTable``: the folders that count, and notes kept with them."""
    version: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class ManifestTable:
    """A table whose versions share files.

    Rows lie in ``files/write=<id>/<column>=<value>``, and a numbered manifest names the folders
    that make up a version. A write adds folders, then the next manifest in one step. So a
    stopped write changes nothing, a write costs only the folders it replaces, and readers of
    an older version keep it. Of two writers that start from one version, the later one fails.
    Files that no wanted version names are left to the owner of the location.
    """

    def __init__(self, spark: SparkSession, path: str, schema, partition: str):
        self.spark, self.path, self.schema, self.partition = spark, path.rstrip("/"), schema, partition

    def latest(self) -> Manifest:
        """The last version; one without folders and number 0 if there is none."""
        numbers = [int(n[2:]) for n in list_names(self.spark, self.path) if n.startswith("v=") and n[2:].isdigit()]
        return self.version(max(numbers)) if numbers else Manifest()

    def version(self, number: int) -> Manifest:
        return Manifest(number, **json.loads(read_text(self.spark, f"{self.path}/v={number}")))

    def read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = (self.spark.read.schema(self.schema).option("basePath", f"{self.path}/files")
                .parquet(*[f"{self.path}/files/{f}" for f in folders]))
        return rows.select(*self.schema.fieldNames())

    def holding(self, manifest: Manifest, values: list) -> list[str]:
        """The folders of a version that hold the given values of the partition column."""
        names = {f"{self.partition}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in values}
        return [f for f in manifest.folders if f.rpartition("/")[2] in names]

    def write(self, rows: DataFrame, start: Manifest, replaced: list[str], notes: dict | None = None) -> None:
        """Makes the version after ``start``, with ``rows`` in place of the ``replaced`` folders."""
        folder = f"write={uuid.uuid4().hex[:12]}"
        target = f"{self.path}/files/{folder}"
        rows.repartition(self.partition).write.partitionBy(self.partition).parquet(target)
        added = [f"{folder}/{name}" for name in list_dirs(self.spark, target) if name.startswith(self.partition + "=")]
        gone = set(replaced)
        self.name([f for f in start.folders if f not in gone] + added, start, notes)

    def name(self, folders: list[str], start: Manifest, notes: dict | None = None) -> None:
        """Makes the version after ``start`` of the given folders."""
        write_text(self.spark, f"{self.path}/v={start.version + 1}",
                   json.dumps({"folders": folders, "notes": start.notes | (notes or {})}))


class SnapshotTable:
    """A table kept as numbered snapshot folders ``v=<n>`` under one path.

    Each write goes to a new (or, when a step is retried, the same) numbered
    folder and is visible only once Spark's commit marker ``_SUCCESS`` exists,
    so a reader never sees a half-written snapshot and a stopped writer is
    recovered by rerunning the same step. Old snapshots are kept; pruning them
    is an operational choice left to the owner of the folder.
    """

    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        found = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith("v=") and name[2:].isdigit():
                if path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                    found.append(int(name[2:]))
        return sorted(found)

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={version}")

    def read_or_empty(self) -> DataFrame:
        df = self.read()
        return df if df is not None else self.spark.createDataFrame([], self.schema)

    def read_before(self, version: int) -> DataFrame | None:
        """The latest complete snapshot older than ``version``: the state a
        retried step ``version`` must start from."""
        older = [v for v in self.versions() if v < version]
        return self.read(older[-1]) if older else None

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as snapshot ``version`` (overwriting a retried one) and
        return it read back, which also cuts the lineage."""
        target = f"{self.path}/v={version}"
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(target)
        return self.read(version)
