"""Stored tables: Parquet folders with snapshot versions.

A stored table lives under a root folder.  Each full rewrite goes to a new
snapshot folder ``v000001``, ``v000002``, ...; Spark's job commit writes its
``_SUCCESS`` marker last, so a reader that picks the newest committed
snapshot sees either the old table or the new one, never a half-written
mix.  Older snapshots are kept.  Insert-ignore appends into the current
snapshot.  A root without snapshot folders is read as a plain Parquet
table, which is how tables loaded by other tools are read.

Writes run on the executors through ``DataFrameWriter``; nothing passes
through the driver, and write errors are raised, never swallowed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paytally.session import run_dir, shared_dir

_SNAPSHOT = re.compile(r"^v(\d{6})$")
# The list of input files that a snapshot added, stored beside it under the same number.
_FILE_LIST = re.compile(r"^f(\d{6})$")
MOVES_AT_ONCE = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared folder and read it back.

    Every later use sees the same rows, and the planner knows their size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_files(spark: SparkSession, root: str, columns: Sequence[str]) -> list[tuple[str, ...]]:
    """The data files of a partitioned folder, each as its path and the values of its partition ``columns``."""
    fs, hpath = _fs(spark, "/".join([root.rstrip("/"), *[f"{c}=*" for c in columns], "part-*"]))
    paths = [str(status.getPath()) for status in fs.globStatus(hpath) or []]
    return [(p, *[part.partition("=")[2] for part in p.split("/")[-1 - len(columns):-1]]) for p in paths]


def move_files(spark: SparkSession, moves: Sequence[tuple[str, str]]) -> None:
    """Move files, given as ``(source, target)``: each in one step, in place of any file of its new name."""
    if not moves:
        return
    jvm = spark.sparkContext._jvm
    hadoop, path = jvm.org.apache.hadoop.fs, jvm.org.apache.hadoop.fs.Path
    context = hadoop.FileContext.getFileContext(path(moves[0][0]).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    for folder in sorted({target.rpartition("/")[0] for _, target in moves}):
        context.mkdir(path(folder), hadoop.permission.FsPermission.getDirDefault(), True)
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    # A move is mostly waiting for the file system.
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(lambda move: context.rename(path(move[0]), path(move[1]), replace), moves))


def _snapshots(spark: SparkSession, root: str, committed: bool = True, folder: re.Pattern = _SNAPSHOT) -> list[int]:
    """Snapshot versions under a root, without those whose write never finished unless asked for."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath) or fs.getFileStatus(hpath).isFile():
        return []
    versions = []
    for status in fs.listStatus(hpath):
        m = folder.match(status.getPath().getName())
        if m and status.isDirectory() and (not committed or fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS"))):
            versions.append(int(m.group(1)))
    return sorted(versions)


def _last_number(spark: SparkSession, root: str) -> int:
    """The highest number that any write under a root has taken, finished or not; 0 if none has."""
    return max((v for folder in (_SNAPSHOT, _FILE_LIST) for v in _snapshots(spark, root, committed=False, folder=folder)), default=0)


def _snapshot_path(root: str, version: int, kind: str = "v") -> str:
    return f"{root.rstrip('/')}/{kind}{version:06d}"


def current_path(spark: SparkSession, root: str) -> str:
    """Folder holding the current content of a stored table."""
    versions = _snapshots(spark, root)
    return _snapshot_path(root, versions[-1]) if versions else root


def table_exists(spark: SparkSession, root: str) -> bool:
    """Whether there is a finished snapshot, or a plain Parquet table."""
    return bool(_snapshots(spark, root)) or path_exists(spark, root) and not _last_number(spark, root)


def read_table(spark: SparkSession, root: str, schema: StructType | str | None = None) -> DataFrame:
    """Current content of a stored table (or a plain Parquet table)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(current_path(spark, root))


def read_count_table(spark: SparkSession, root: str) -> DataFrame:
    """A count table, with a legacy ``count`` column read as ``txn_count BIGINT``."""
    df = read_table(spark, root)
    if "count" in df.columns and "txn_count" not in df.columns:
        df = df.withColumnRenamed("count", "txn_count")
    return df.withColumn("txn_count", F.col("txn_count").cast("bigint"))


def write_snapshot(df: DataFrame, root: str, partition_by: Sequence[str] = (), files: DataFrame | None = None) -> str:
    """Write ``df`` as the next snapshot of the table at ``root``; returns its folder.

    ``files (file_path)`` lists the input files whose rows the snapshot adds, for
    :func:`added_files`.  The list is written first and counts once the snapshot is finished.
    """
    spark = df.sparkSession
    # The folders of a write that failed keep their number; the next write takes a new one.
    version = _last_number(spark, root) + 1
    if files is not None:
        files.select("file_path").write.mode("errorifexists").parquet(_snapshot_path(root, version, "f"))
    target = _snapshot_path(root, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def added_files(spark: SparkSession, root: str) -> DataFrame:
    """``(file_path)`` of all input files that the table's finished snapshots have added."""
    listed = sorted({*_snapshots(spark, root)} & {*_snapshots(spark, root, folder=_FILE_LIST)})
    if not listed:
        return spark.createDataFrame([], "file_path STRING")
    return spark.read.schema("file_path STRING").parquet(*[_snapshot_path(root, v, "f") for v in listed])


def ensure_table(spark: SparkSession, root: str, schema: StructType | str,
                 partition_by: Sequence[str] = ()) -> bool:
    """Create an empty table unless one exists.  Returns True when it was created."""
    if table_exists(spark, root):
        return False
    write_snapshot(spark.createDataFrame([], schema), root, partition_by)
    return True


def insert_ignore(df: DataFrame, root: str, keys: Sequence[str],
                  partition_by: Sequence[str] = (), schema: StructType | str | None = None,
                  among: Column | None = None) -> dict[str, int]:
    """Append the rows of ``df`` whose key is not stored yet; stored keys keep their values.

    Keys of ``df`` must not repeat.  If all of them lie in one part of the
    table, pass the condition ``among`` that selects it, and only that part is
    read.

    The new rows are checkpointed (materialized in the shared folder) before
    they are appended, so the append never reads the table it writes.
    Returns how many rows were offered and how many were inserted.
    """
    spark = df.sparkSession
    shared_dir(spark)
    offered, inserted = Observation("offered"), Observation("inserted")
    stored = read_table(spark, root, schema)
    stored = (stored if among is None else stored.where(among)).select(*keys)
    fresh = df.observe(offered, F.count(F.lit(1)).alias("rows"))
    new_rows = fresh.join(stored, list(keys), "left_anti").checkpoint(eager=True)
    writer = new_rows.observe(inserted, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(current_path(spark, root))
    return {"offered": int(offered.get.get("rows", 0)), "inserted": int(inserted.get.get("rows", 0))}


def upsert(df: DataFrame, root: str, keys: Sequence[str],
           partition_by: Sequence[str] = (), schema: StructType | str | None = None) -> str:
    """Replace the table with ``df`` plus the stored rows whose key ``df`` lacks.

    Written as a new snapshot, so readers switch from the old table to the
    new one in a single step.
    """
    spark = df.sparkSession
    stored = read_table(spark, root, schema)
    kept = stored.join(df.select(*keys), list(keys), "left_anti")
    return write_snapshot(df.unionByName(kept.select(*df.columns)), root, partition_by)
