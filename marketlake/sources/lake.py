"""Silver and Gold Parquet layers and the serving-table sinks.

Silver is partitioned by the bar's date (`date=YYYY-MM-DD`), so a rerun rewrites
exactly the bar dates it touches. Gold is partitioned by ticker, so an incremental
refresh rewrites or appends only the tickers it touches. Both are always read with
their explicit schema: partition values are never re-typed (a numeric-looking ticker
stays text) and columns come back in the layer's own order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.schemas import GOLD_COLUMNS, GOLD_SCHEMA, SERVING_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from marketlake.sources.folders import add_folders, is_new, mounted_path, replace_folders


@dataclass(frozen=True)
class Lake:
    """Storage roots of the three layers and the Parquet serving copy.

    Any Hadoop file-system URI works (`s3a://bucket/prefix`, `hdfs://...`, a path).
    """
    bronze: str
    silver: str
    gold: str
    serving: str | None = None

    @staticmethod
    def under(root: str) -> "Lake":
        r = root.rstrip("/")
        return Lake(f"{r}/bronze", f"{r}/silver", f"{r}/gold", f"{r}/serving")


def _listed(spark: SparkSession, root: str, schema) -> DataFrame:
    """The Parquet table under `root`. Its folders are listed by a few tasks per core: a task for
    each folder, as Spark would start by default, takes longer than the listing itself."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, 4 * spark.sparkContext.defaultParallelism)
    try:
        return spark.read.schema(schema).parquet(root)
    finally:
        spark.conf.set(key, before)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def write_silver(silver: DataFrame, root: str) -> None:
    """Write Silver bars, replacing only the bar-date partitions present in `silver`.

    Rows are range-partitioned on date first: each task writes a contiguous run of dates, and
    a date, which has one row per ticker, gets one file. The task count is the session's
    shuffle partition count, given explicitly so that adaptive execution does not merge the
    write into a few tasks. `silver` must not be read from `root`.
    """
    tasks = int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = silver.select(*SILVER_COLUMNS).repartitionByRange(tasks, "date").sortWithinPartitions("date", "ticker")
    mounted = mounted_path(silver.sparkSession, root)
    if mounted is not None and is_new(mounted):
        add_folders(rows, mounted, ["date"], "parquet")
        return
    if mounted is not None:
        rows = replace_folders(rows, mounted, ["date"], "parquet")
        if rows is None:
            return
    (rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(root))


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """The full Silver history with its schema; empty if nothing was written yet."""
    if not exists(spark, root):
        return spark.createDataFrame([], SILVER_SCHEMA)
    return _listed(spark, root, SILVER_SCHEMA).select(*SILVER_COLUMNS)


def by_ticker(rows: DataFrame) -> DataFrame:
    """Rows dealt out by ticker to as many tasks as the session's shuffles have."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "ticker")


def write_gold(gold: DataFrame, root: str, mode: str = "replace", rows_per_file: int | None = None,
               in_series: bool = False) -> None:
    """Write Gold partitioned by ticker, one file per ticker sorted by date.

    mode "replace" replaces the whole table; "tickers" replaces only the ticker
    partitions present in `gold`; "append" adds files to existing ticker partitions.
    With `rows_per_file`, a ticker's rows are cut into files of so many. `in_series` says that all
    rows of a ticker lie in one partition already, so that they are not shuffled again.
    """
    rows = gold.select(*GOLD_COLUMNS)
    rows = (rows if in_series else by_ticker(rows)).sortWithinPartitions("ticker", "date")
    mounted = mounted_path(gold.sparkSession, root)
    if mounted is not None and (mode == "append" or mode == "replace" and is_new(mounted)):
        add_folders(rows, mounted, ["ticker"], "parquet", rows_per_file)
        return
    if mounted is not None and mode == "tickers" and not rows_per_file:
        rows = replace_folders(rows, mounted, ["ticker"], "parquet")
        if rows is None:
            return
    out = rows.write.partitionBy("ticker").option("maxRecordsPerFile", rows_per_file or 0)
    if mode == "replace":
        out.mode("overwrite").option("partitionOverwriteMode", "static").parquet(root)
    elif mode == "tickers":
        out.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root)
    elif mode == "append":
        out.mode("append").parquet(root)
    else:
        raise ValueError(f"unknown Gold write mode {mode!r}")


def read_gold(spark: SparkSession, root: str, with_file: bool = False) -> DataFrame:
    """Gold with its schema, columns in Gold's order; empty if nothing was written.

    The folder of the empty ticker has the name that otherwise stands for null. Gold has no null
    tickers, so what is read as null there is the empty text. `with_file` adds each row's file.
    """
    if not exists(spark, root):
        return spark.createDataFrame([], GOLD_SCHEMA).select("*", *[F.lit("").alias("file")] * with_file)
    stored = _listed(spark, root, GOLD_SCHEMA)
    ticker = F.coalesce("ticker", F.lit("")).alias("ticker")
    return stored.select(*[ticker if c == "ticker" else c for c in GOLD_COLUMNS],
                         *[F.col("_metadata.file_path").alias("file")] * with_file)


def register_gold(gold: DataFrame, name: str = "gold_kpis") -> None:
    """Expose Gold to SQL dashboards as a temporary view."""
    gold.createOrReplaceTempView(name)


def read_kpis(spark: SparkSession, gold_root: str | None = None, jdbc: dict | None = None,
              view: str | None = "gold_kpis") -> DataFrame:
    """The KPI table dashboards read: stored Gold (Parquet) or the serving table over
    JDBC (keys url, table, properties); registered as a temporary view if `view`."""
    if jdbc:
        from marketlake.sources.jdbc import read_jdbc
        kpis = read_jdbc(spark, jdbc["url"], jdbc["table"], jdbc.get("properties"))
    elif gold_root:
        kpis = read_gold(spark, gold_root)
    else:
        raise ValueError("give gold_root or jdbc")
    if view:
        kpis.createOrReplaceTempView(view)
    return kpis


def write_serving_parquet(rows: DataFrame, root: str) -> None:
    """Replace a Parquet copy of the serving table."""
    rows.select(*SERVING_COLUMNS).write.mode("overwrite").parquet(root)


def read_serving_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The Parquet copy of the serving table with the serving schema."""
    from marketlake.schemas import SERVING_SCHEMA
    return spark.read.schema(SERVING_SCHEMA).parquet(root).select(*SERVING_COLUMNS)


def silver_dates(silver: DataFrame) -> DataFrame:
    """Distinct bar dates of a set of bars (small: one row per calendar day)."""
    return silver.select("date").distinct()
