"""Folders that tasks write themselves are those of Spark's own partitioned writer."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from marketlake.schemas import BRONZE_SCHEMA, GOLD_COLUMNS, SILVER_COLUMNS
from marketlake.sources import lake
from marketlake.sources.folders import add_folders
from tests.helpers import rows_of, same_bag

TICKERS = ["AAA", "", "1", "b/c", "x=y", "p%q", "BRK.B", " sp ", "q'\"t", "{a}[b]^?*:#\\", "a b,c"]


def folders(root: str) -> set[str]:
    return {os.path.relpath(folder, root) for folder, _, names in os.walk(root)
            if any(name.endswith((".parquet", ".csv")) for name in names)}


def bars(spark, day: str, price: str, tickers):
    return spark.createDataFrame([(day, price, price, price, price, None, "7", t, day, *day.split("-"))
                                  for t in tickers], BRONZE_SCHEMA)


def test_folders_and_rows_equal_those_of_spark(spark):
    rows = spark.createDataFrame([(t, dt.date(2024, 1, d), d) for t in TICKERS for d in (1, 2, 3)],
                                 "ticker string, date date, n int").repartition(3, "date").sortWithinPartitions("ticker", "date")
    own, sparks = tempfile.mkdtemp(), tempfile.mkdtemp()
    add_folders(rows, own, ["ticker", "date"], "parquet")
    rows.write.mode("overwrite").partitionBy("ticker", "date").parquet(sparks)
    assert folders(own) == folders(sparks) and len(folders(own)) == 3 * len(TICKERS)
    schema = "n int, ticker string, date date"
    assert same_bag(rows_of(spark.read.schema(schema).parquet(own)), rows_of(spark.read.schema(schema).parquet(sparks)))


def test_stored_folders_are_replaced_in_place(spark):
    # Spark's writer, which starts processes, would give new names and add checksum files.
    silver, gold = f"{tempfile.mkdtemp()}/silver", f"{tempfile.mkdtemp()}/gold"
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]

    def typed(price: float, dates, columns):
        rows = spark.createDataFrame([(d, t, price, 7) for d in dates for t in TICKERS], "date date, ticker string, close double, volume long")
        return rows.select(*[c if c in rows.columns else F.lit(None).alias(c) for c in columns])

    lake.write_silver(typed(1.0, days, SILVER_COLUMNS), silver)
    lake.write_gold(typed(1.0, days, GOLD_COLUMNS), gold)
    before = [{f for _, _, names in os.walk(root) for f in names} for root in (silver, gold)]
    lake.write_silver(typed(2.0, days[:1], SILVER_COLUMNS), silver)
    lake.write_gold(typed(2.0, days[:1], GOLD_COLUMNS).where("ticker <> '1'"), gold, mode="tickers")
    assert [{f for _, _, names in os.walk(root) for f in names} for root in (silver, gold)] == before
    assert same_bag(rows_of(lake.read_silver(spark, silver).select("date", "ticker", "close")),
                    [(d, t, 2.0 if d == days[0] else 1.0) for d in days for t in TICKERS])
    assert same_bag(rows_of(lake.read_gold(spark, gold).select("date", "ticker", "close")),
                    [(days[0], t, 2.0) for t in TICKERS if t != "1"] + [(d, "1", 1.0) for d in days])

    # A ticker with several files gets one again, and the others keep theirs.
    lake.write_gold(typed(3.0, days[1:2], GOLD_COLUMNS).where("ticker = 'AAA'"), gold, mode="append")
    lake.write_gold(typed(4.0, days[:1], GOLD_COLUMNS).where("ticker in ('AAA', '')"), gold, mode="tickers")
    assert same_bag(rows_of(lake.read_gold(spark, gold).select("date", "ticker", "close")),
                    [(days[0], t, 4.0 if t in ("AAA", "") else 2.0) for t in TICKERS if t != "1"] + [(d, "1", 1.0) for d in days])
