"""Header CSV exchange files, written and read with declared schemas.

Settings make the round trip exact: nulls are written as empty fields and
empty text as a quoted empty field, surrounding spaces are kept, and
timestamps carry microseconds and their offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.dates import iso_date

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    # Quotes within a field are doubled, as other programs write them.
    "escape": '"',
    "escapeQuotes": "true",
}

READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # An unquoted empty field is already read as null; a marker that never
    # occurs keeps a quoted empty field as empty text.
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}

# A file whose fields may hold line breaks is read whole by one task, so large exports are cut into files of at most so many rows.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, single_file: bool = True, compressed: bool = False) -> None:
    """Replaces ``path`` with the rows of ``df`` as header CSV.

    With ``single_file`` the folder holds exactly one data file; the rows are
    gathered by a final one-partition exchange, so upstream stages keep their
    parallelism. Use it for result tables, not for the raw feeds. Otherwise
    no file has more than ROWS_PER_FILE rows. ``compressed`` files are gzipped,
    which takes several times less disk; they are read like plain ones.
    """
    out = df.repartition(1).write if single_file else df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
    out.mode("overwrite").options(**WRITE_OPTIONS).csv(path, compression="gzip" if compressed else None)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Reads header CSV; with ``schema`` no inference pass runs, without it every column is text."""
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def read_by_name(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads header CSV whose columns may stand in any order, fields with line breaks included.

    With a ``schema``, its columns are looked up by their names in the header
    and cast; a missing column or a cell of another type is an error. Without
    one, the types are inferred from all cells (see :func:`infer_types`).
    """
    text = read_csv(spark, path, multi_line=True)
    if schema is None:
        schema = infer_types(text)
    missing = [name for name in schema.names if name not in text.columns]
    if missing:
        raise ValueError(f"{path} has no columns {missing}")
    return text.select(*(_typed(F.col(f"`{field.name}`"), field.dataType).alias(field.name) for field in schema))


def _typed(cell: Column, kind: T.DataType) -> Column:
    return cell if isinstance(kind, T.StringType) else F.when(cell.rlike(r"\S"), F.trim(cell)).cast(kind)


#: The types that a column can be inferred to have, narrowest first, and how a cell of each looks.
CELL_TYPES = {
    "bigint": lambda c: F.trim(c).rlike(r"^[+-]?[0-9]+$") & F.trim(c).try_cast("bigint").isNotNull(),
    "double": lambda c: F.trim(c).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"),
    "date": lambda c: iso_date(c).isNotNull(),
    "timestamp": lambda c: c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
    & c.try_cast("timestamp").isNotNull(),
}


def infer_types(text: DataFrame) -> T.StructType:
    """The narrowest type of each text column that all of its cells fit, found in one pass over the rows.

    Types are tried in the order of CELL_TYPES; a column that fits none is
    text. Null, empty and blank cells fit every type, and a column of nothing
    else is text. Spaces around a number don't matter; around a date or a
    timestamp they make it text.
    """
    checks = []
    for k, name in enumerate(text.columns):
        cell = F.when(F.col(f"`{name}`").rlike(r"\S"), F.col(f"`{name}`"))
        checks += [F.bool_and(F.when(cell.isNotNull(), F.coalesce(fits(cell), F.lit(False)))).alias(f"{kind}_{k}") for kind, fits in CELL_TYPES.items()]
    found = text.agg(*checks).first() if checks else None
    kinds = [next((kind for kind in CELL_TYPES if found[f"{kind}_{k}"]), "string") for k in range(len(text.columns))]
    return T.StructType([T.StructField(name, T._parse_datatype_string(kind)) for name, kind in zip(text.columns, kinds)])
