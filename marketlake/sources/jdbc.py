"""Publishing the serving table over JDBC and reading it back.

The serving table is replaced on every full load. With `truncate=True` the table is
emptied instead of dropped, so its primary key, indexes and grants survive the load.
Writes go out in batches from every task in parallel, one connection each; where the
database can't take that many, `connections` says how many it can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import SERVING_COLUMNS, SERVING_SCHEMA


def publish_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                 truncate: bool = True, connections: int | None = None, batch_size: int = 10000) -> None:
    """Replace the serving table's content with `rows` (serving columns)."""
    props = dict(properties or {})
    served = rows.select(*SERVING_COLUMNS)
    if connections:
        served = served.coalesce(connections)
    (served.write.mode("overwrite")
        .option("truncate", str(truncate).lower())
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=props))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """The serving table read back with the serving schema's column types."""
    df = spark.read.jdbc(url, table, properties=dict(properties or {}))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SERVING_SCHEMA.fields])
