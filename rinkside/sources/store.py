"""A versioned table store on any Hadoop-compatible file system.

Each table lives under ``<root>/<name>/`` as numbered versions
``v00000001``, ``v00000002``, ... A version counts once its ``_SUCCESS``
marker is written, after all of its rows, so readers never see a half-written
table: a job stopped mid-write leaves an uncommitted folder that is
skipped, and the rerun writes the next number instead of reusing it.
Nothing is ever deleted; retention is left to the operator of the store.

The root belongs on shared storage. :func:`shared_work_dir` takes it from
the session's ``spark.checkpoint.dir`` so that every executor sees it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SUCCESS = "_SUCCESS"
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Tables of more rows than this are built in portions, up to so many.
PORTION_ROWS = 1_000_000
MOST_PORTIONS = 8


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each table written inside, once it is complete.

    Otherwise they stay until the garbage collector of the driver finds them unused.
    """
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


def portions(rows: int, keys: Sequence[str]) -> list[Column]:
    """Conditions that cut a table of ``rows`` rows into portions; equal ``keys`` share a portion.

    A table built and written portion by portion needs room for the shuffle files of one portion only.
    """
    count = min(MOST_PORTIONS, 1 + rows // PORTION_ROWS)
    return [F.pmod(F.xxhash64(*keys), F.lit(count)) == i for i in range(count)] if count > 1 else [F.lit(True)]


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files below ``paths``: names, sizes and modification times.

    Any rewrite of an input changes it, so tables derived from the inputs can
    be stored under it and reused while the inputs are unchanged.
    """
    digest = hashlib.sha256()
    for path in sorted(paths):
        fs, jpath = _hadoop_fs(spark, path)
        files = fs.listFiles(jpath, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
        digest.update("\n".join([path, *sorted(entries)]).encode("utf-8"))
    return digest.hexdigest()[:20]


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must exist. In local mode, where every task
    runs on this machine, a fresh private folder is created and installed as
    the checkpoint folder when none is set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder on shared "
            "storage that every executor can read and write"
        )
    folder = tempfile.mkdtemp(prefix="rinkside-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder, unique to this call, below the shared work folder."""
    return f"{shared_work_dir(spark)}/rinkside/{purpose}-{uuid.uuid4().hex[:12]}"


class LatestStep:
    """The state of a computation in steps, as a compressed table below the shared work folder.

    Keeping a new state removes the one before, so the steps take the room of two.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.purpose = purpose
        self._kept: str | None = None

    def keep(self, state: DataFrame) -> DataFrame:
        """Store ``state``, remove what the last call stored, and return the stored rows."""
        path = new_run_dir(self.spark, self.purpose)
        with shuffles_dropped(self.spark):
            state.write.option("compression", "zstd").parquet(path)
        if self._kept is not None:
            fs, folder = _hadoop_fs(self.spark, self._kept)
            fs.delete(folder, True)
        self._kept = path
        return self.spark.read.schema(state.schema).parquet(path)


class TableStore:
    """Numbered, append-only versions of named tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _version_numbers(self, name: str) -> list[int]:
        numbers = []
        for entry in list_dirs(self.spark, self.table_dir(name)):
            if entry.startswith("v") and entry[1:].isdigit():
                numbers.append(int(entry[1:]))
        return sorted(numbers)

    def committed_versions(self, name: str) -> list[int]:
        return [
            n
            for n in self._version_numbers(name)
            if path_exists(self.spark, f"{self.version_dir(name, n)}/{_SUCCESS}")
        ]

    def version_dir(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/v{version:08d}"

    def latest_version(self, name: str) -> int | None:
        versions = self.committed_versions(name)
        return versions[-1] if versions else None

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """The given or latest committed version, or ``None`` if there is none."""
        version = self.latest_version(name) if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.version_dir(name, version))

    def write(self, name: str, df: DataFrame | Iterable[DataFrame], partition_by: list[str] | None = None,
              check: Callable[[DataFrame], None] | None = None) -> int:
        """Write ``df`` as the next version of ``name`` and return its number.

        Several tables of one schema are written one after the other into the same version.
        ``check`` gets the written rows before readers see them; if it raises,
        the version stays uncommitted and the one before remains the latest.
        """
        existing = self._version_numbers(name)
        version = (existing[-1] + 1) if existing else 1
        path = self.version_dir(name, version)
        mode = "errorifexists"
        with shuffles_dropped(self.spark):
            for part in [df] if isinstance(df, DataFrame) else df:
                writer = part.write.mode(mode).option("compression", "zstd")
                if partition_by:
                    writer = writer.partitionBy(*partition_by)
                writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
                mode = "append"
            if check is not None:
                check(self.spark.read.schema(part.schema).parquet(path))
        fs, marker = _hadoop_fs(self.spark, f"{path}/{_SUCCESS}")
        fs.create(marker).close()
        return version
