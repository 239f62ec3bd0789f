"""Keyed Parquet tables that are updated in part.

Rows lie in buckets by a hash of their keys. A merge reads and rewrites only the buckets that its
updates fall into, in a new folder, and then commits a manifest that names the folder of every
bucket. Readers go by the newest complete manifest, so a merge that stops halfway changes nothing.
The manifest also keeps notes of the job, such as the last micro-batch merged: they change together
with the rows, so a job that starts again knows exactly what the table holds.

One job at a time may write to a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tvlens.sinks.tables import list_names, path_exists, remove_folder, write_version

#: Buckets of a new table. A bucket is rewritten whole, so a large table takes more of them.
BUCKETS = 32

#: Folders that this process wrote and a later merge replaced, by table; the next merge removes them.
_replaced: dict[str, list[str]] = {}
_written: set[str] = set()


@dataclass
class Manifest:
    """What a table consists of: the folder of each bucket that has rows, the columns, and the job's notes."""

    n_buckets: int
    columns: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    last_merge: str = ""
    notes: dict[str, str] = field(default_factory=dict)


def read_manifest(spark: SparkSession, table: str) -> Manifest | None:
    """The newest complete manifest; None if the table doesn't exist yet."""
    path = f"{table}/manifest"
    for name in sorted(list_names(spark, path), reverse=True):
        if path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return Manifest(**json.loads(spark.read.schema("manifest string").parquet(f"{path}/{name}").first()[0]))
    return None


def _read(spark: SparkSession, table: str, manifest: Manifest, folders: Sequence[str]) -> DataFrame:
    schema = T.StructType.fromJson(manifest.columns)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/{f}" for f in folders])


def read_buckets(spark: SparkSession, table: str, last_merge: bool = False) -> DataFrame:
    """All rows of a table, or only the buckets that the last merge with updates rewrote."""
    manifest = read_manifest(spark, table)
    if manifest is None:
        raise FileNotFoundError(f"no table in {table}")
    return _read(spark, table, manifest, [f for f in manifest.folders.values()
                                          if not last_merge or f.startswith(f"{manifest.last_merge}/")])


def merge_buckets(spark: SparkSession, table: str, keys: Sequence[str], updates: DataFrame,
                  merge: Callable[[DataFrame], DataFrame], notes: Mapping[str, str] | None = None,
                  n_buckets: int = BUCKETS) -> int:
    """Merge ``updates`` into the table, add ``notes`` to its manifest and return the number of buckets rewritten.

    ``merge`` receives the stored rows of the buckets concerned and the updates, with the columns of
    ``updates`` and ``is_update`` (false for stored rows), and returns the rows to store, one per key. A key
    that it leaves out is deleted. ``updates`` are read twice, so they should be stored rows themselves;
    without any, only the notes change. ``n_buckets`` counts for a new table only.
    """
    now = read_manifest(spark, table) or Manifest(n_buckets)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(now.n_buckets)).cast("int")
    # At most one small number for each bucket.
    touched = [str(r[0]) for r in updates.select(bucket).distinct().collect()]
    old = [now.folders[b] for b in touched if b in now.folders]
    rows = updates.withColumn("is_update", F.lit(True))
    if old:
        rows = rows.unionByName(_read(spark, table, now, old).select(*updates.columns, F.lit(False).alias("is_update")))
    merged = merge(rows)
    now.columns = now.columns or T.StructType([T.StructField(f.name, f.dataType) for f in merged.schema]).jsonValue()
    if touched:
        now.last_merge = f"rows-{uuid.uuid4().hex[:12]}"
        # A fixed number of tasks, as opening the files of many small buckets in one task takes long.
        (merged.withColumn("bucket", bucket).repartition(len(touched), "bucket").write.partitionBy("bucket")
         .parquet(f"{table}/{now.last_merge}"))
        kept = {n.partition("=")[2] for n in list_names(spark, f"{table}/{now.last_merge}") if n.startswith("bucket=")}
        now.folders = ({b: f for b, f in now.folders.items() if b not in touched}
                       | {b: f"{now.last_merge}/bucket={b}" for b in kept})
        _written.update(f"{table}/{f}" for f in now.folders.values() if f.startswith(now.last_merge))
    now.notes = now.notes | dict(notes or {})
    write_version(spark.range(0, 1, 1, 1).select(F.lit(json.dumps(asdict(now))).alias("manifest")), f"{table}/manifest")
    # Readers of the manifest before this one may still be at work, so its folders stay until the next merge.
    for path in _replaced.pop(table, []):
        remove_folder(spark, path)
    _replaced[table] = [f"{table}/{f}" for f in old if f"{table}/{f}" in _written]
    _written.difference_update(_replaced[table])
    return len(touched)
