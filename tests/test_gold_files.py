"""How many files a Gold write leaves per ticker, and what it shuffles."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from marketlake.sources import lake as lake_io


def test_rows_per_file(spark):
    gold = spark.createDataFrame([(dt.date(2024, 1, d), "A") for d in range(1, 6)], "date date, ticker string")
    gold = gold.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in lake_io.GOLD_SCHEMA if f.name not in gold.columns])
    root = f"{tempfile.mkdtemp()}/gold"
    lake_io.write_gold(gold, root, mode="append", rows_per_file=2)
    assert len(os.listdir(f"{root}/ticker=A")) == 3
    assert lake_io.read_gold(spark, root).count() == 5
