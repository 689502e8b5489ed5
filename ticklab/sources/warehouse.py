"""Writing warehouse tables on plain Parquet.

* ``append``: a distributed append guarded against NULLs in required columns. A
  NULL raises inside the write job, so the job aborts and commits no file
  (all-or-nothing). The written count comes from ``DataFrame.observe``, so the
  rows are counted while they are written, not by a second pass.
* ``overwrite_partitions``: dynamic partition overwrite, replacing only the
  partitions present in the new data (reruns give the same table).
* Versioned tables: a rewrite (merge, dedup) writes a complete new
  ``version=<n>`` folder and readers take the highest committed version, so a
  reader sees the old table or the new one, never a mix. Folders whose write job
  did not commit hold no data files and are ignored by Parquet readers. One
  writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from ticklab.functions.ticks import TICKS_CTE
from ticklab.schemas import REQUIRED_COLUMNS
from ticklab.schemas import TABLES as SCHEMAS
from ticklab.session import run_dir
from ticklab.sources.tables import check_identifier, table_path

VERSION = "version"


def null_guard(df: DataFrame, table: str) -> DataFrame:
    """``df`` unchanged, except that a NULL in a required column raises an error.

    The check is a projection over the finished rows (not a filter), so it sees
    exactly the rows being written whatever order Spark evaluates filters in.
    """
    required = set(REQUIRED_COLUMNS.get(table, []))
    if not required:
        return df
    message = F.lit(f"NULL in a required column of {table}")
    return df.select(
        *[
            F.when(F.col(c).isNull(), F.raise_error(message)).otherwise(F.col(c)).alias(c)
            if c in required
            else F.col(c)
            for c in df.columns
        ]
    )


def append(
    df: DataFrame, path: str, table: str | None = None, partition_by: list[str] | None = None
) -> int:
    """Append ``df`` to the Parquet table at ``path``; returns the rows written.

    With ``table`` named, required columns are guarded (see module doc). Without rows,
    nothing is written. Looking for a first row runs part of ``df``'s plan, so rows that
    took a shuffle to compute are best ``staged`` before.
    """
    if df.isEmpty():
        return 0
    guarded = null_guard(df, table) if table else df
    seen = Observation("append")
    observed = guarded.observe(seen, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(seen.get.get("rows", 0))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once: written to a folder of its own under the shared folder."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table at ``path`` if none is there; existing data is kept."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The table at ``path``. With a schema, a table nothing was written to yet is empty."""
    if schema is None:
        return spark.read.parquet(path)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not holds_nothing(error):
            raise
        return spark.createDataFrame([], schema)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], table: str | None = None) -> int:
    """Replace the partitions of ``path`` that ``df`` holds rows for; returns rows written."""
    guarded = null_guard(df, table) if table else df
    seen = Observation("overwrite")
    observed = guarded.observe(seen, F.count(F.lit(1)).alias("rows"))
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return int(seen.get.get("rows", 0))


# --- versioned tables -----------------------------------------------------------------


def holds_nothing(error: AnalysisException) -> bool:
    """Whether a read failed because there is no such folder, or no data file in it."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def committed(spark: SparkSession, path: str, column: str = VERSION) -> set[int]:
    """Numbers n for which ``<column>=<n>`` under ``path`` holds data.

    Read from the listed data files (no job runs); folders of uncommitted writes
    hold no data files and so never count.
    """
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException as error:
        if not holds_nothing(error):
            raise
        return set()
    marker = f"/{column}="
    return {int(f.split(marker, 1)[1].split("/", 1)[0]) for f in files if marker in f}


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Highest committed version of the table at ``path``, or None if there is none."""
    return max(committed(spark, path), default=None)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of a versioned table (without the version column)."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(f"{path}/{VERSION}={version}")


def write_version(df: DataFrame, path: str, table: str | None = None) -> int:
    """Write ``df`` as the next version of the table at ``path``; returns the version.

    Numbers that an earlier, failed write has left a folder for are passed over.
    """
    spark = df.sparkSession
    current = latest_version(spark, path)
    version = 0 if current is None else current + 1
    guarded = null_guard(df, table) if table else df
    while True:
        try:
            guarded.write.mode("errorifexists").parquet(f"{path}/{VERSION}={version}")
            return version
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            version += 1


# --- catalog tables --------------------------------------------------------------------


def create_tables(
    spark: SparkSession,
    database: str,
    root: str,
    names: tuple[str, ...] = ("raw_prices", "trend_metrics", "dq_check_results"),
) -> list[str]:
    """Register warehouse tables as external Parquet tables in ``database``.

    Each table lives at ``<root>/<name>.parquet``; an empty one is written only where
    none exists, and ``CREATE ... IF NOT EXISTS`` leaves registered tables alone, so
    repeating the call keeps existing data. Returns the qualified table names.
    """
    db = check_identifier(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    created = []
    for name in names:
        schema = SCHEMAS[name]
        path = table_path(root, name)
        ensure_table(spark, path, schema)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {db}.{check_identifier(name)} ({columns}) "
            f"USING parquet LOCATION '{location}'"
        )
        created.append(f"{db}.{name}")
    return created


# Reference SQL (DuckDB): row counts of the registered tables.
WAREHOUSE_CREATE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("raw_prices", "trend_metrics", "dq_check_results")
)


# Reference SQL (DuckDB): rows appended by the tick append of the complete ticks.
TICK_APPEND_SQL = f"""
WITH {TICKS_CTE}
SELECT CAST(count(*) AS BIGINT) AS appended FROM ticks
WHERE asset IS NOT NULL AND price_usd IS NOT NULL AND observed_at IS NOT NULL"""
