"""Source readers: Parquet tables, the dated snapshot loader and SQL over JDBC."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campaign_analytics.sources.schemas import SCHEMAS

EMBEDDING_COLUMN = re.compile(r"product_doc2vec_index_.*_value$")


def table_path(data_dir: str, name: str) -> str:
    """Location of one source table below ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


_STORED: dict[tuple[str, str], StructType] = {}


def stored_schema(spark: SparkSession, path: str) -> StructType:
    """The schema of a table's files, read once per application and path."""
    key = (spark.sparkContext.applicationId, path)
    if key not in _STORED:
        _STORED[key] = spark.read.parquet(path).schema
    return _STORED[key]


def table_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    """The declared schema of a source table, checked against its files.

    Raises ``ValueError`` naming the declared columns that the files lack. Product
    snapshots keep all columns of the files, in their order, since the number of
    embedding columns varies.
    """
    stored = stored_schema(spark, table_path(data_dir, name))
    declared = SCHEMAS.get(name, stored)
    missing = [c for c in declared.names if c not in stored.names and not EMBEDDING_COLUMN.match(c)]
    if missing:
        raise ValueError(f"{table_path(data_dir, name)} lacks the columns {', '.join(missing)}")
    if name != "product_snapshots":
        return declared
    return StructType([declared[f.name] if f.name in declared.names else f for f in stored])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its checked schema (see ``table_schema``)."""
    return spark.read.schema(table_schema(spark, data_dir, name)).parquet(table_path(data_dir, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(hpath))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a source table as a stream of arriving files, with its checked schema (see ``table_schema``).

    A table stored as one file is streamed from its folder with a file-name
    filter, since a file stream watches folders.
    """
    reader = spark.readStream.schema(table_schema(spark, data_dir, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(data_dir.rstrip("/"))
    return reader.parquet(path)


def utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def default_as_of() -> dt.date:
    """Yesterday in UTC: the newest snapshot date a daily run may use."""
    return utc_today() - dt.timedelta(days=1)


def check_as_of(as_of) -> dt.date:
    """Parse ``as_of`` and reject a date that is not strictly before today in UTC.

    A snapshot of today may still be filling, so a run for it would read a partial day.
    """
    if as_of is None:
        as_of = default_as_of()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    if not as_of < utc_today():
        raise ValueError(f"as_of must be before today (UTC), got {as_of.isoformat()}")
    return as_of


def read_snapshot(
    spark: SparkSession,
    path: str,
    as_of=None,
    date_col: str = "snapshot_date",
    fmt: str = "parquet",
    schema=None,
) -> DataFrame:
    """All rows of a dated table for exactly one date, repeats kept.

    The date is compared with a literal, so a table partitioned by ``date_col``
    reads only that partition and an unpartitioned Parquet table pushes the
    predicate into the scan. ``as_of`` defaults to yesterday in UTC and must be
    before today.
    """
    day = check_as_of(as_of)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path).where(F.col(date_col) == F.lit(day))


def read_query(spark: SparkSession, url: str, query: str | None = None, **options) -> DataFrame:
    """Run SQL in an external database over JDBC and load the result.

    A ``query`` option is read by one task. For a parallel read pass
    ``dbtable="(<query>) q"`` together with ``partitionColumn``, ``lowerBound``,
    ``upperBound`` and ``numPartitions`` instead.
    """
    reader = spark.read.format("jdbc").option("url", url)
    if query is not None:
        reader = reader.option("query", query)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def latest_snapshot_date(spark: SparkSession, data_dir: str, name: str = "product_snapshots",
                         date_col: str = "snapshot_date"):
    """Newest date present in a dated table that a run may use (before today in UTC), or None.

    Reads only the date column; used as the run date when none is given.
    """
    today = utc_today()
    row = (
        read_table(spark, data_dir, name)
        .where(F.col(date_col) < F.lit(today))
        .agg(F.max(date_col).alias("d"))
        .first()
    )
    return row["d"]
