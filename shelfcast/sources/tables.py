"""Result tables: replace whole, read by name, fall back to a CSV export, bulk load.

A result table is the folder ``<root>/<name>`` in the form that
:mod:`shelfcast.sources.versions` describes: a replacement shows only once it is
complete. Read it with :func:`read_table` or :func:`read_result`.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.numbers import text_number
from shelfcast.schemas import RESULT_TEXT_COLUMNS, RESULTS
from shelfcast.session import run_dir
from shelfcast.sources import csv_io, versions


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def replace_table(df: DataFrame, path: str) -> None:
    """Replaces every row at ``path`` with ``df``; an empty ``df`` leaves an empty table with its schema."""
    versions.write(df, path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The table at ``path``; one that was never written is an error."""
    table = versions.read(spark, path, schema)
    if table is None:
        raise FileNotFoundError(path)
    return table


def read_result(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads result table ``name`` with its declared schema; a missing table gives no rows."""
    schema = schema or RESULTS[name]
    table = versions.read(spark, table_path(root, name), schema)
    return spark.createDataFrame([], schema) if table is None else table


def read_with_fallback(
    spark: SparkSession,
    primary: str,
    fallback_csv: str,
    schema: T.StructType,
    on_empty: bool = False,
) -> DataFrame:
    """The published table at ``primary``, else its CSV export.

    The export is read only when the table is missing, or, with ``on_empty``,
    when it has no rows. Both are read with the same declared schema.
    """
    table = versions.read(spark, primary, schema)
    if table is not None and not (on_empty and table.isEmpty()):
        return table
    return csv_io.read_csv(spark, fallback_csv, schema, multi_line=True)


def replace_and_read(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Replaces result table ``name`` under ``root`` (a fresh run folder by default) and reads it back."""
    root = root or run_dir(spark, "results")
    replace_table(df, table_path(root, name))
    return read_table(spark, table_path(root, name), RESULTS.get(name))


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to a fresh folder under the shared folder and reads it back.

    This cuts the lineage before repeated passes (model fitting, numbering)
    and, unlike a cache, survives lost executors.
    """
    path = f"{run_dir(spark, name)}/data"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def staged(spark: SparkSession, df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written to the shared folder for the length of a ``with`` block, for steps that read it several times.

    The copy is removed at the end of the block, so nothing lazy may outlive it.
    """
    folder = run_dir(spark, name)
    try:
        df.write.parquet(f"{folder}/data")
        yield spark.read.schema(df.schema).parquet(f"{folder}/data")
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def typed_export(spark: SparkSession, csv_path: str, schema: T.StructType) -> DataFrame:
    """A result CSV export typed cell by cell.

    Identifier and label columns stay text; every other cell is read as a
    number (trimmed, empty to null, unparseable to null). Columns absent
    from the file, as in an empty file, come back as nulls.
    """
    raw = csv_io.read_csv(spark, csv_path, multi_line=True)
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.name in RESULT_TEXT_COLUMNS or isinstance(field.dataType, T.StringType):
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(text_number(field.name).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def bulk_load(spark: SparkSession, exports: Mapping[str, str], root: str) -> DataFrame:
    """Loads each exported result CSV into the table of the same name and reports row counts.

    ``exports`` maps table names (keys of the declared result schemas) to CSV
    paths. Each typed export replaces its table; the counts are read back from
    the written tables, one row per table.
    """
    counts = None
    for name, path in exports.items():
        typed = typed_export(spark, path, RESULTS[name])
        replace_table(typed, table_path(root, name))
        n = read_table(spark, table_path(root, name)).agg(F.count(F.lit(1)).alias("rows"))
        part = n.select(F.lit(name).alias("table_name"), F.col("rows").cast("long").alias("rows"))
        counts = part if counts is None else counts.unionByName(part)
    if counts is None:
        return spark.createDataFrame([], "table_name string, rows bigint")
    return counts
