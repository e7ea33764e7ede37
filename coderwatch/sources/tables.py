"""Reading the landed export and lookup tables.

Each table is one Parquet dataset ``{root}/{name}.parquet`` read with its declared
schema, so a drifting file cannot change column types. Only the current export of
every file counts: ``current_rows`` keeps, per path, the rows of its latest
``exported_at`` and collapses exact repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import ddl


LANDED_MARKER = "_landed_current"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_landed(spark: SparkSession, root: str, name: str) -> bool:
    """Whether table ``name`` under ``root`` was written by landing and holds current rows only.

    Both the folder's landing marker and the table's own commit marker must exist,
    so a table whose rewrite stopped part way is read with the current-row rule.
    """
    root = root.rstrip("/")
    return _fs_exists(spark, f"{root}/{LANDED_MARKER}") and _fs_exists(spark, f"{table_path(root, name)}/_SUCCESS")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table with its declared schema."""
    return spark.read.schema(ddl(name)).parquet(table_path(root, name))


def latest_export(df: DataFrame, file_col: str = "path", version_col: str = "exported_at") -> DataFrame:
    """Rows of each file's latest export, repeats still included.

    Only files that were exported again have rows to leave out. Their latest times, one row
    per such file, are broadcast, so the rows themselves are not shuffled.
    """
    files = df.groupBy(F.col(file_col).alias("_file")).agg(F.min(version_col).alias("_first"), F.max(version_col).alias("_latest"))
    again = F.broadcast(files.where("_first < _latest").select("_file", "_latest"))
    replaced = (df[file_col] == again["_file"]) & (df[version_col] < again["_latest"])
    return df.where(df[file_col].isNotNull() & df[version_col].isNotNull()).join(again, replaced, "left_anti")


def current_rows(df: DataFrame, file_col: str = "path", version_col: str = "exported_at") -> DataFrame:
    """Rows of each file's latest export, each (file, row_no, version) once.

    Rows equal in (file, row_no, version) are copies, so a distinct over all columns
    equals a de-duplication on those keys; it runs as a hash aggregate with map-side
    combining, partitioned by the whole row rather than by file, so one huge file
    never lands in a single task.
    """
    return latest_export(df, file_col, version_col).distinct()


def read_current(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """The current rows of one export table, optionally only some columns.

    Selecting the needed columns first keeps the scan narrow: the columns still
    include the row key, so the de-duplication stays exact.
    """
    df = read_table(spark, root, name)
    if columns is not None:
        keep = [c for c in ("path", "row_no", "hub", "period", "exported_at") if c not in columns] + list(columns)
        df = df.select(*keep)
    if is_landed(spark, root, name):
        return df
    return current_rows(df)


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of each file's latest export (repeats may remain) of one export table."""
    df = read_table(spark, root, name)
    return df if is_landed(spark, root, name) else latest_export(df)
