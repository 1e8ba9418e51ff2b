"""Tables that streams change by key: Parquet cut into buckets by a hash of the key.

A batch reads only the buckets its keys fall into, writes those anew under a version of its
own, and then publishes one small file that says which version of every bucket counts. So a
few changes cost a few buckets, however large the tables are, and a batch that fails halfway
has changed nothing. Earlier versions stay until the folder's retention removes them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetdesk.sources.tables import list_folder, publish, read_text

#: Suits some gigabytes. A bucket should hold about 100 MB; more of them make a small change
#: cheaper and a batch that touches all of them dearer.
BUCKETS = 16

#: Holds the rows without a key; changes by key never touch it.
KEYLESS = -1


@dataclass
class Commit:
    """What counts after a batch: the version of each table's buckets, other values, and the
    version under which the batch itself added rows to tables that only grow."""

    batch_id: int
    versions: dict[str, dict[int, str]]
    values: dict[str, int | None] = field(default_factory=dict)
    appended: dict[str, str] = field(default_factory=dict)


def _new_version(commit: Commit) -> str:
    return f"v{commit.batch_id:012d}-{uuid.uuid4().hex[:12]}"


class KeyedTables:
    """``tables`` maps each table's name to its bucketing key and its schema. The number of
    ``buckets`` is settled by the first commit."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, tuple[str, T.StructType]], buckets: int = BUCKETS):
        self.spark, self.root, self.tables, self.buckets = spark, root.rstrip("/"), tables, buckets

    def latest(self) -> Commit | None:
        names = [n for n in list_folder(self.spark, f"{self.root}/commits") if n.endswith(".json") and n[0] != "_"]
        if not names:
            return None
        found = json.loads(read_text(self.spark, f"{self.root}/commits/{max(names)}"))
        self.buckets = found["buckets"]
        versions = {name: {int(b): v for b, v in of.items()} for name, of in found["versions"].items()}
        return Commit(found["batch_id"], versions, found["values"])

    def bucket(self, key: Column) -> Column:
        return F.when(key.isNull(), KEYLESS).otherwise(F.pmod(F.xxhash64(key.cast("long")), F.lit(self.buckets))).cast("int")

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """The buckets that hold the keys of a one-column table; at most ``buckets`` numbers."""
        found = keys.select(self.bucket(F.col(keys.columns[0])).alias("bucket")).distinct().collect()
        return sorted(r.bucket for r in found if r.bucket != KEYLESS)

    def read(self, commit: Commit, name: str, buckets: list[int] | None = None) -> DataFrame:
        """A table as of a commit, or only some of its buckets."""
        schema, versions = self.tables[name][1], commit.versions.get(name, {})
        chosen = versions if buckets is None else [b for b in buckets if b in versions]
        paths = [f"{self.root}/{name}/{versions[b]}/bucket={b}" for b in chosen]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, commit: Commit, name: str, rows: DataFrame, buckets: list[int] | None = None) -> None:
        """Write the new rows of some buckets (or all), and note their version in ``commit``."""
        key, schema = self.tables[name]
        version = _new_version(commit)
        path = f"{self.root}/{name}/{version}"
        bucketed = rows.select(*schema.names).withColumn("bucket", self.bucket(F.col(key)))
        # Rebalancing gathers each bucket in one file and splits those that are too large.
        bucketed.hint("rebalance", "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(path)
        written = {int(n.split("=")[1]) for n in list_folder(self.spark, path) if n.startswith("bucket=")}
        kept = {} if buckets is None else {b: v for b, v in commit.versions.get(name, {}).items() if b not in buckets}
        commit.versions[name] = kept | dict.fromkeys(written, version)

    def append(self, commit: Commit, name: str, rows: DataFrame) -> None:
        """Add rows to a table that only grows. They count once ``commit`` is published."""
        version = _new_version(commit)
        rows.select(*self.tables[name][1].names).write.mode("errorifexists").parquet(f"{self.root}/{name}/version={version}")
        commit.appended[name] = version

    def read_appended(self, name: str) -> DataFrame:
        """The rows that all published batches have added to a table."""
        schema = self.tables[name][1]
        if not list_folder(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], schema)
        with_version = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
        commits = self.spark.read.schema("appended map<string, string>").json(f"{self.root}/commits")
        # One short row per batch.
        counted = F.broadcast(commits.select(F.col("appended")[name].alias("version")))
        rows = self.spark.read.schema(with_version).parquet(f"{self.root}/{name}")
        return rows.join(counted, "version", "left_semi").select(*schema.names)

    def publish(self, commit: Commit) -> None:
        text = json.dumps({"buckets": self.buckets} | asdict(commit))
        if not publish(self.spark, f"{self.root}/commits/{commit.batch_id:012d}.json", text):
            raise RuntimeError(f"another run has committed batch {commit.batch_id} under {self.root}")
