"""Tables that change in one step, so that a stopped write never shows.

A table's folder holds complete copies of its rows (``data/version=...``) and a
log of one small row per finished write (``log``). A write first completes new
copies and then adds its row to the log, which says which copies make up the
table from then on. Readers follow the latest row. Whenever a write is stopped,
the table is therefore either as it was before or as it is after, and doing the
write again is safe.

A table may be partitioned. An update then copies only the partitions that it
changes and keeps pointing to the earlier copies of the others.

Copies are never changed, so a job may read a table that it writes, and readers
that are under way finish on the copies they started with. Superseded copies
stay until somebody removes them; :func:`superseded` lists them. A table has one
writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = "number long, layout string, columns string, partitioned_by array<string>, parts array<struct<version: string, part: string>>"


def _writes(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG).json(f"{path.rstrip('/')}/log")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def latest_write(spark: SparkSession, path: str) -> Row | None:
    """The log's latest row: what the table consists of; ``None`` for a table that was never written."""
    writes = _writes(spark, path)
    return None if writes is None else writes.orderBy(F.desc("number")).first()


def _folder(path: str, version: str) -> str:
    return f"{path.rstrip('/')}/data/version={version}"


def _part(columns: Sequence[str]):
    return F.concat_ws("/", *(F.col(c).cast("string") for c in columns))


def write(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    layout: str = "",
    keep_others: bool = False,
    order: Sequence[str] = (),
) -> None:
    """Replaces the table at ``path`` with ``df``; with ``keep_others``, only the partitions that ``df`` has rows in.

    An empty ``df`` leaves an empty table with its schema (or, with
    ``keep_others``, changes nothing). The columns of ``partition_by`` must not
    be null, and together have few enough values to be listed. ``layout`` is a
    note on how rows are laid out; an update with another one is an error.
    The rows of each partition are sorted by ``order``; neighbours that are alike
    take less room. A large partition is written by several tasks.
    """
    spark, before = df.sparkSession, latest_write(df.sparkSession, path)
    if keep_others and before is not None and (before.layout, before.partitioned_by) != (layout, list(partition_by)):
        raise ValueError(f"{path} was written with {before.layout or before.partitioned_by}, not {layout or list(partition_by)}")
    number = 1 if before is None else before.number + 1
    version = f"v{number:08d}-{uuid.uuid4().hex[:12]}"
    folder = _folder(path, version)
    if partition_by:
        dealt = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *order)
        dealt.write.partitionBy(*partition_by).parquet(folder)
        written = spark.read.schema(df.schema).parquet(folder).select(_part(partition_by).alias("part")).distinct().collect()
        parts = [(version, r.part) for r in written]
    else:
        df.write.parquet(folder)
        parts = [(version, "")]
    if keep_others and before is not None:
        new = {part for _, part in parts}
        parts += [(p.version, p.part) for p in before.parts if p.part not in new]
    row = (number, layout, df.schema.json(), list(partition_by), parts)
    spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").json(f"{path.rstrip('/')}/log")


def read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path`` as its last finished write left it, or ``None`` when there was none."""
    latest = latest_write(spark, path)
    if latest is None:
        return None
    schema = schema or T.StructType.fromJson(json.loads(latest.columns))
    if not latest.parts:
        return spark.createDataFrame([], schema)
    by_version: dict[str, list[str]] = {}
    for p in latest.parts:
        by_version.setdefault(p.version, []).append(p.part)
    if not latest.partitioned_by:
        return spark.read.schema(schema).parquet(_folder(path, latest.parts[0].version))
    rows = spark.read.schema(T.StructType([*schema, T.StructField("version", T.StringType())]))
    rows = rows.option("basePath", f"{path.rstrip('/')}/data").parquet(*(_folder(path, v) for v in by_version))
    in_use = F.lit(False)
    for version, parts in by_version.items():
        in_use = in_use | ((F.col("version") == version) & _part(latest.partitioned_by).isin(parts))
    return rows.where(in_use).select(*schema.names)


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders of copies that the table no longer uses, for a clean-up job to remove once no reader needs them."""
    latest = latest_write(spark, path)
    if latest is None:
        return []
    ever = _writes(spark, path).select(F.explode("parts.version").alias("version")).distinct().collect()
    return sorted(_folder(path, v) for v in {r.version for r in ever} - {p.version for p in latest.parts})
