"""Reading the desk's tables with their declared schemas, and writing results.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of parts). It is
read with its declared schema after checking that it holds every declared column. The
snapshot load checks every part, so a part missing a column is rejected instead of
silently reading as nulls.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetdesk.sources import schemas


class SchemaMismatch(ValueError):
    """A table's file lacks a declared column or stores it with another type."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(found, (T.TimestampNTZType, T.TimestampType))
    if isinstance(declared, T.ArrayType):
        return isinstance(found, T.ArrayType) and _compatible(found.elementType, declared.elementType)
    if isinstance(declared, T.StructType):
        if not isinstance(found, T.StructType):
            return False
        inner = {f.name: f.dataType for f in found.fields}
        return all(f.name in inner and _compatible(inner[f.name], f.dataType) for f in declared.fields)
    if isinstance(declared, T.DecimalType):
        return isinstance(found, T.DecimalType) and found.scale == declared.scale
    if isinstance(declared, T.LongType):
        return isinstance(found, (T.LongType, T.IntegerType))
    return type(found) is type(declared)


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch when ``found`` lacks or mistypes a declared column."""
    present = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{what} lacks column(s) {missing}")
    wrong = [
        f"{f.name}: {present[f.name].simpleString()} (declared {f.dataType.simpleString()})"
        for f in declared.fields
        if not _compatible(present[f.name], f.dataType)
    ]
    if wrong:
        raise SchemaMismatch(f"{what} has mistyped column(s) {wrong}")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _check_parts(spark: SparkSession, parts: list[str], names: list[str], what: str) -> None:
    """Raise SchemaMismatch when any part lacks a column. Tasks read the parts' footers."""

    def incomplete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column(0).to_pylist():
                store, path = fs.FileSystem.from_uri(part)
                with store.open_input_file(path) as file:
                    present = set(pq.read_schema(file).names)
                missing = [name for name in names if name not in present]
                if missing:
                    yield pa.RecordBatch.from_pydict({"part": [part], "missing": [", ".join(missing)]})

    paths = spark.createDataFrame([(part,) for part in parts], "part string")
    found = paths.mapInArrow(incomplete, "part string, missing string").first()
    if found:
        raise SchemaMismatch(f"{what} lacks column(s) {found.missing} in {found.part}")


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, what: str, every_part: bool = False
) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking that its columns are there.

    Spark reads one part's footer for the check. A load of files from elsewhere checks
    ``every_part``; tables that this library wrote need no more. The scan itself stays lazy,
    so column pruning and filter pushdown still reach the Parquet reader.
    """
    found = spark.read.parquet(path)
    check_schema(found.schema, schema, what)
    if every_part:
        _check_parts(spark, found.inputFiles(), schema.names, what)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str, distinct: bool = True) -> DataFrame:
    """Read one desk table. With ``distinct``, repeated identical rows count once.

    Repeated rows of a fact table share their key, so deduplicating on the key
    alone is exact. It hashes only the key for the shuffle, and column pruning
    still drops unread columns before it.
    """
    schema, key = schemas.TABLES[name]
    df = read_declared(spark, table_path(root, name), schema, name)
    if distinct and name in schemas.REPEATING_TABLES:
        df = df.dropDuplicates([key])
    return df


class Tables:
    """Lazy access to the desk tables under one root folder.

    Raw exports may repeat identical rows, so by default the fact tables are
    deduplicated by key. A folder holding clean snapshots (as written by the
    snapshot and update jobs) can be opened with ``distinct=False``, which
    skips that shuffle.
    """

    def __init__(self, spark: SparkSession, root: str, distinct: bool = True):
        self.spark = spark
        self.root = root
        self.distinct = distinct
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, distinct=self.distinct)
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        """The table as delivered, repeated rows included."""
        return read_table(self.spark, self.root, name, distinct=False)

    def distinct_where(self, name: str, condition) -> DataFrame:
        """Rows matching ``condition``, repeated rows once. Repeated rows are
        identical, so filtering before deduplicating gives the same rows while
        letting the filter reach the Parquet scan and shrink the shuffle."""
        df = self.raw(name).filter(condition)
        if self.distinct and name in schemas.REPEATING_TABLES:
            df = df.dropDuplicates([schemas.TABLES[name][1]])
        return df


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs write their tables and cut lineage there"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder, unique to this run, under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/fleetdesk-runs/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write ``df`` as Parquet to a path this run created; never overwrites."""
    if partitions is not None:
        df = df.repartition(partitions)
    df.write.mode("errorifexists").parquet(path)


def stager(folder: str):
    """A ``stage(df, name)`` that writes ``df`` under ``folder`` and returns it
    read back: a written table cuts lineage, so later outputs reuse it."""

    def stage(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{name}"
        write_table(df, path)
        return df.sparkSession.read.parquet(path)

    return stage


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the shared folder if only the setting names it."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_folder(spark)}/fleetdesk-checkpoints")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system holds it."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (fails if it already exists)."""
    hpath, fs = _hadoop_path(spark, path)
    fs.create(hpath, False).close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    return spark.read.text(path, wholetext=True).first()[0]


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Put a small text file at ``path``, visible only once it is whole. False, and no change, if
    a file is there already: of several runs that try, one succeeds."""
    hpath, fs = _hadoop_path(spark, path)
    fs.mkdirs(hpath.getParent())
    draft, _ = _hadoop_path(spark, f"{hpath.getParent()}/_{uuid.uuid4().hex}")
    if fs.getUri().getScheme() == "file":
        # The local file system's rename would replace the file; a link doesn't.
        source, target = draft.toUri().getPath(), hpath.toUri().getPath()
        with open(source, "w") as file:
            file.write(text)
        try:
            os.link(source, target)
            return True
        except FileExistsError:
            return False
        finally:
            os.unlink(source)
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.exists(hpath) and fs.rename(draft, hpath):
        return True
    fs.delete(draft, False)
    return False


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A desk table read as a file stream with its declared schema.

    A table stored as one Parquet file is streamed from its folder with a file
    name filter; a table stored as a folder of parts streams that folder, and
    new part files become new micro-batches."""
    schema, _ = schemas.TABLES[name]
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(root)
