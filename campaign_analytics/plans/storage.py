"""Where jobs write, and how: dated partitions replaced one date at a time,
tables merged batch by batch in buckets of keys, and fresh run folders on the shared file system."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``, else from the SparkContext's checkpoint
    folder. Only a local master, whose executors share the machine's disk, may
    fall back to a fresh temporary folder; on a cluster an unset folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="campaign-analytics-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of ``name`` under the shared root; never reused."""
    return f"{shared_root(spark)}/campaign_analytics/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of this run and read again, so that later steps do not compute it anew."""
    path = new_run_dir(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_dated(df: DataFrame, path: str, as_of, date_col: str = "as_of") -> None:
    """Write ``df`` as the ``date_col = as_of`` partition of ``path``, replacing only that date."""
    write_dates(df.withColumn(date_col, F.lit(as_of).cast("date")), path, [as_of], date_col)


def write_dates(df: DataFrame, path: str, dates, date_col: str = "as_of") -> None:
    """Write ``df``, which has rows for all of ``dates`` or none at all, as those partitions of ``path``.

    Dynamic partition overwrite stages the files and swaps each partition at
    commit, so a rerun after a failure leaves the same table. It leaves a partition
    alone that gets no rows, so an empty result is written there by itself: the date
    then has none, and the table keeps its columns.
    """
    written = Observation()
    (
        df.observe(written, F.count(F.lit(1)).alias("n"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )
    for day in () if written.get["n"] else dates:
        df.sparkSession.createDataFrame([], df.drop(date_col).schema).write.mode("overwrite").parquet(f"{path}/{date_col}={day}")


def read_dated(spark: SparkSession, path: str, as_of=None, date_col: str = "as_of") -> DataFrame:
    """A dated table, or one of its dates; the date filter prunes partitions."""
    df = spark.read.parquet(path)
    if as_of is not None:
        df = df.where(F.col(date_col) == F.lit(as_of).cast("date"))
    return df


def written_dates(spark: SparkSession, path: str, date_col: str = "as_of") -> set:
    """Dates already committed under ``path``; empty when nothing was written yet."""
    try:
        rows = spark.read.parquet(path).select(date_col).distinct().collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return set()
        raise
    return {r[0] for r in rows}


#: Parts of a merged table, by a hash of the key. A table keeps the number it was made with.
BUCKETS = 64


def all_slots(spark: SparkSession, path: str) -> DataFrame:
    """Every row in either slot of a merged table's buckets; none while no batch was committed."""
    columns = spark.read.parquet(f"{path}/columns").schema
    return spark.read.schema(columns.add("bucket", "integer").add("slot", "string")).parquet(f"{path}/rows")


def bucket_slots(spark: SparkSession, path: str, before: int | None = None) -> dict[int, str]:
    """Per bucket of a merged table, the slot with its newest rows, or its newest ones older than batch ``before``.

    Raises ``ValueError`` if the table has rows of a batch later than ``before``.
    """
    if not exists(spark, f"{path}/rows"):
        return {}
    # The batch is constant within a file, so its column takes next to no room.
    found = all_slots(spark, path).groupBy("bucket", "slot").agg(F.max("batch_id").alias("batch")).collect()
    last = max((r.batch for r in found), default=-1)
    if before is not None and last > before:
        raise ValueError(f"{path} holds batch {last} already; batch {before} comes from another checkpoint")
    return {r.bucket: r.slot for r in sorted(found, key=lambda r: r.batch) if before is None or r.batch < before}


def rows_in(spark: SparkSession, path: str, slots: dict[int, str]) -> DataFrame:
    """The rows of the given slots; the condition prunes all other folders."""
    chosen = [(F.col("slot") == s) & F.col("bucket").isin([b for b, held in slots.items() if held == s]) for s in ("a", "b")]
    return all_slots(spark, path).where(chosen[0] | chosen[1]).drop("bucket", "slot")


def merge_batch(batch: DataFrame, path: str, batch_id: int, keys, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Merge one micro-batch into the table at ``path``, which holds one row per key.

    ``combine`` reduces rows of the table and of the batch, told apart by
    ``batch_id``, to one per key. The table lies in buckets of keys, and a batch
    rewrites only those that it has rows for. Each bucket has two slots: the rows
    before the batch are read from one and the merged ones written to the other. So a
    stopped merge leaves what it read, and a replayed batch gives the same table.
    """
    spark = batch.sparkSession
    rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
    if not exists(spark, f"{path}/columns/_SUCCESS"):
        write_table(spark.createDataFrame([], rows.schema), f"{path}/columns")
    slots, bucket = bucket_slots(spark, path, batch_id), F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")
    # Computing the batch for its buckets alone is wasted while the table holds nothing.
    touched = {r[0] for r in batch.select(bucket).distinct().collect()} if slots else set()
    held = {b: s for b, s in slots.items() if b in touched}
    if held:
        rows = rows_in(spark, path, held).unionByName(rows)
    slot = F.when(F.col("bucket").isin([b for b, s in held.items() if s == "a"]), "b").otherwise("a")
    merged = combine(rows).withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("bucket", bucket).withColumn("slot", slot)
    by_bucket(merged, keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("bucket", "slot").parquet(f"{path}/rows")


def by_bucket(rows: DataFrame, keys) -> DataFrame:
    """``rows`` dealt by ``bucket``, so that each bucket is written as few files; with more tasks than buckets, several share one.

    Streams run without adaptive execution, where a rebalance hint does nothing and every task would write every bucket.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.hash(*keys), F.lit(max(1, tasks // BUCKETS)))
    return rows.repartitionById(tasks, F.col("bucket") + BUCKETS * share)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The newest rows of a merged table. Later batches write over them in turn."""
    slots = bucket_slots(spark, path)
    return (rows_in(spark, path, slots) if slots else spark.read.parquet(f"{path}/columns")).drop("batch_id")


def latest_per_key(rows: DataFrame, keys) -> DataFrame:
    """Per key, the row of the newest batch."""
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*values), F.col("batch_id"))
    return rows.groupBy(*keys).agg(newest.alias("_v")).select(*keys, "_v.*")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the current run created itself under the shared root."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def write_json(spark: SparkSession, obj, path: str) -> None:
    """A small JSON report written as one text file beside a table."""
    spark.createDataFrame([(json.dumps(obj, default=str),)], "report string").coalesce(1) \
        .write.mode("overwrite").text(path)


def read_json(spark: SparkSession, path: str):
    return json.loads(spark.read.text(path).first()[0])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the shared file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def read_as(spark: SparkSession, path: str, schema) -> DataFrame:
    """A written table with the columns, order and types of ``schema``; partition
    columns, which Spark appends and infers, are put back in place."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
