"""Reference SQL (DuckDB dialect) stating what the main jobs return.

Used by the tests as an independent check of the Spark jobs: the same tables are
registered in DuckDB as views under their names and each statement below must give
the same rows as its job. The statements use DuckDB's own arithmetic (HUGEINT sums for
exact means, text round trips for shortest-decimal rounding), not the Spark plan.
"""

from __future__ import annotations

# Typed landed rows: date from the first ten characters, prices from numeric text,
# volume truncated toward zero; NaN/Infinity spellings kept as doubles.
TYPED_BARS_SQL = r"""
typed AS (
  SELECT
    CASE WHEN regexp_matches("date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(substr("date", 1, 10) AS DATE) END AS "date",
    CASE WHEN regexp_matches("open", '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
           OR regexp_matches(lower("open"), '^\s*([+-]?(inf|infinity)|nan)\s*$')
         THEN TRY_CAST(trim("open") AS DOUBLE) END AS "open",
    CASE WHEN regexp_matches("high", '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
           OR regexp_matches(lower("high"), '^\s*([+-]?(inf|infinity)|nan)\s*$')
         THEN TRY_CAST(trim("high") AS DOUBLE) END AS "high",
    CASE WHEN regexp_matches("low", '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
           OR regexp_matches(lower("low"), '^\s*([+-]?(inf|infinity)|nan)\s*$')
         THEN TRY_CAST(trim("low") AS DOUBLE) END AS "low",
    CASE WHEN regexp_matches("close", '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
           OR regexp_matches(lower("close"), '^\s*([+-]?(inf|infinity)|nan)\s*$')
         THEN TRY_CAST(trim("close") AS DOUBLE) END AS "close",
    TRY_CAST(trunc(TRY_CAST(trim(volume) AS DECIMAL(38,18))) AS BIGINT) AS volume,
    ticker,
    ingest_ts,
    "year", "month", "day"
  FROM bar_feed
)"""

# The same typed columns over a numbered copy of the landed rows.
TYPED_WITH_ID_SQL = ("raw AS (SELECT row_number() OVER () AS rid, * FROM bar_feed),\n"
                     + TYPED_BARS_SQL.replace("    ingest_ts,\n", "    ingest_ts, rid,\n")
                     .replace("FROM bar_feed", "FROM raw"))

VALID_RULE_SQL = """("date" IS NOT NULL AND ticker IS NOT NULL AND "close" IS NOT NULL
   AND volume IS NOT NULL AND NOT isnan("close") AND "close" > 0 AND volume >= 0)"""

SILVER_SQL = TYPED_BARS_SQL + f""",
valid AS (SELECT * FROM typed WHERE {VALID_RULE_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY "date", ticker
      ORDER BY TRY_CAST(ingest_ts AS TIMESTAMP) DESC NULLS LAST, "close" DESC NULLS LAST,
               volume DESC NULLS LAST, "open" DESC NULLS LAST, "high" DESC NULLS LAST,
               "low" DESC NULLS LAST, ingest_ts DESC NULLS LAST) AS rn
  FROM valid
),
silver AS (
  SELECT "date", ticker, "open", "high", "low", "close", volume, ingest_ts
  FROM ranked WHERE rn = 1
)"""


def _rounded_pct(expr: str) -> str:
    """Percent value rounded half away from zero on its shortest decimal text."""
    return (f"CASE WHEN isfinite({expr}) THEN CAST(round(CAST(CAST({expr} AS VARCHAR) "
            f"AS DECIMAL(38,18)), 4) AS DOUBLE) END")


# Gold indicators from Silver: exact integer sums of closes in 1e-18 units.
GOLD_SQL = SILVER_SQL + f""",
units AS (
  SELECT *,
    TRY_CAST(CAST("close" AS VARCHAR) AS DECIMAL(28,18)) AS dclose
  FROM silver
),
units2 AS (
  SELECT *,
    CAST(trunc(dclose) AS HUGEINT) * CAST(1000000000000000000 AS HUGEINT)
      + CAST(CAST(dclose - trunc(dclose) AS DECIMAL(19,18)) * CAST(1000000000000000000 AS DECIMAL(19,0)) AS HUGEINT)
      AS u,
    CASE WHEN dclose IS NULL AND isfinite("close") THEN "close" END AS large
  FROM units
),
win AS (
  SELECT *,
    lag("close", 1) OVER w AS p1,
    lag("close", 30) OVER w AS p30,
    sum(u) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50,
    count(u) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n50,
    sum(u) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS s200,
    count(u) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS n200,
    avg(large) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS large50,
    count(large) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS m50,
    avg(large) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS large200,
    count(large) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS m200,
    sum(CAST(volume AS HUGEINT)) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sv,
    count(*) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS nv
  FROM units2
  WINDOW w AS (PARTITION BY ticker ORDER BY "date")
),
kp AS (
  SELECT "date", ticker, "open", "high", "low", "close", volume,
    {_rounded_pct('("close" - p1) / NULLIF(p1, 0) * 100')} AS daily_return_pct,
    {_rounded_pct('("close" - p30) / NULLIF(p30, 0) * 100')} AS monthly_return_pct,
    CASE WHEN m50 > 0 THEN round(coalesce(s50, 0) / 1e18 / (n50 + m50)
           + large50 * (m50 / (n50 + m50)), 2)
         WHEN n50 > 0 THEN CAST((200 * s50 + n50 * CAST(1000000000000000000 AS HUGEINT))
         // (2 * n50 * CAST(1000000000000000000 AS HUGEINT)) AS DOUBLE) / 100 END AS ma_50,
    CASE WHEN m200 > 0 THEN round(coalesce(s200, 0) / 1e18 / (n200 + m200)
           + large200 * (m200 / (n200 + m200)), 2)
         WHEN n200 > 0 THEN CAST((200 * s200 + n200 * CAST(1000000000000000000 AS HUGEINT))
         // (2 * n200 * CAST(1000000000000000000 AS HUGEINT)) AS DOUBLE) / 100 END AS ma_200,
    CAST((2 * sv + nv) // (2 * nv) AS BIGINT) AS avg_volume_30d,
    {_rounded_pct('("high" - "low") / NULLIF("low", 0) * 100')} AS high_low_range_pct
  FROM win
),
gold AS (
  SELECT "date", ticker, "open", "high", "low", "close", volume,
    daily_return_pct, monthly_return_pct, ma_50, ma_200,
    CASE WHEN ma_50 > ma_200 THEN 'bullish' WHEN ma_50 < ma_200 THEN 'bearish' ELSE 'neutral' END AS ma_signal,
    avg_volume_30d,
    COALESCE(volume > 2 * avg_volume_30d, false) AS volume_spike,
    high_low_range_pct
  FROM kp
),
latest AS (SELECT * FROM gold WHERE "date" = (SELECT max("date") FROM gold))"""

CAST_BARS_SQL = "WITH " + TYPED_BARS_SQL + """
SELECT "date", "open", "high", "low", "close", volume, ticker, ingest_ts FROM typed"""

DQ_REQUIRED_SQL = "WITH " + TYPED_BARS_SQL + """
SELECT "date", "open", "high", "low", "close", volume, ticker, ingest_ts FROM typed
WHERE "date" IS NOT NULL AND ticker IS NOT NULL AND "close" IS NOT NULL
  AND volume IS NOT NULL AND NOT isnan("close")"""

DQ_RANGES_SQL = "WITH " + TYPED_BARS_SQL + f"""
SELECT "date", "open", "high", "low", "close", volume, ticker, ingest_ts FROM typed
WHERE {VALID_RULE_SQL}"""

REFINE_SILVER_SQL = "WITH " + SILVER_SQL + "\nSELECT * FROM silver"

BUILD_GOLD_SQL = "WITH " + GOLD_SQL + "\nSELECT * FROM gold"

LATEST_SNAPSHOT_SQL = "WITH " + GOLD_SQL + "\nSELECT * FROM latest"

LATEST_PRICES_SQL = "WITH " + GOLD_SQL + """
SELECT ticker, "close" AS latest_close, daily_return_pct AS day_change_pct, ma_signal
FROM latest ORDER BY ticker"""

MONTHLY_RANKING_SQL = "WITH " + GOLD_SQL + """
SELECT ticker, monthly_return_pct FROM latest
ORDER BY monthly_return_pct DESC NULLS FIRST, ticker"""

SIGNAL_SUMMARY_SQL = "WITH " + GOLD_SQL + """
SELECT ticker, ma_signal, "close", ma_50, ma_200 FROM latest ORDER BY ticker"""

SIGNAL_SPLIT_SQL = "WITH " + GOLD_SQL + """
SELECT ma_signal, count(*) AS tickers FROM latest GROUP BY ma_signal"""

SIGNAL_SPLIT_HISTORY_SQL = "WITH " + GOLD_SQL + """
SELECT "date", ma_signal, count(*) AS tickers FROM gold GROUP BY "date", ma_signal"""

SIGNAL_SPLIT_BY_SECTOR_SQL = "WITH " + GOLD_SQL + """
SELECT s.sector, l.ma_signal, count(*) AS tickers
FROM latest l LEFT JOIN symbols s ON l.ticker = s.ticker
GROUP BY s.sector, l.ma_signal"""

UNIVERSE_LATEST_PRICES_SQL = "WITH " + GOLD_SQL + """,
uni AS (SELECT ticker, name, sector FROM symbols WHERE in_universe),
tracked AS (SELECT g.* FROM gold g WHERE g.ticker IN (SELECT ticker FROM uni))
SELECT t.ticker, u.name, u.sector, t."close" AS latest_close,
       t.daily_return_pct AS day_change_pct, t.ma_signal
FROM tracked t JOIN uni u ON t.ticker = u.ticker
WHERE t."date" = (SELECT max("date") FROM tracked)
ORDER BY t.ticker"""

PRICE_HISTORY_SQL = "WITH " + GOLD_SQL + """
SELECT "date", ticker, "close", ma_50, ma_200 FROM gold
WHERE "date" >= CAST(DATE '2025-12-31' - INTERVAL 1 YEAR AS DATE)
ORDER BY ticker, "date" """

PRICE_HISTORY_FILTERED_SQL = "WITH " + GOLD_SQL + """
SELECT "date", ticker, "close", ma_50, ma_200 FROM gold
WHERE ticker IN ('ZQZV') AND "date" BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
ORDER BY ticker, "date" """

RETURN_HEATMAP_SQL = "WITH " + GOLD_SQL + """
SELECT "date", ticker, daily_return_pct FROM gold
WHERE "date" >= CAST(DATE '2025-12-31' - INTERVAL 30 DAY AS DATE)
ORDER BY "date", ticker"""

RANGE_HISTORY_SQL = "WITH " + GOLD_SQL + """
SELECT "date", ticker, high_low_range_pct FROM gold
WHERE "date" >= CAST(DATE '2025-12-31' - INTERVAL 90 DAY AS DATE)
ORDER BY ticker, "date" """

TRAILING_PERIOD_SQL = "WITH " + GOLD_SQL + """
SELECT * FROM gold WHERE "date" >= CAST(DATE '2025-12-31' - INTERVAL 7 DAY AS DATE)"""

_RATIO = """CASE WHEN avg_volume_30d <> 0 THEN
    CAST((200 * CAST(volume AS HUGEINT) + avg_volume_30d) // (2 * CAST(avg_volume_30d AS HUGEINT)) AS DOUBLE) / 100
  END"""

VOLUME_RATIO_SQL = "WITH " + GOLD_SQL + f"""
SELECT "date", ticker, volume, avg_volume_30d, {_RATIO} AS volume_ratio, volume_spike FROM gold"""

SPIKE_ALERTS_SQL = "WITH " + GOLD_SQL + f"""
SELECT "date", ticker, volume, avg_volume_30d, {_RATIO} AS volume_ratio, volume_spike FROM gold
WHERE "date" >= CAST(DATE '2025-12-31' - INTERVAL 30 DAY AS DATE) AND volume_spike
ORDER BY "date" DESC, volume_ratio DESC NULLS FIRST, ticker"""

GOLD_AS_OF_SQL = ("WITH " + GOLD_SQL.replace(
    "FROM ranked WHERE rn = 1", "FROM ranked WHERE rn = 1 AND \"date\" <= DATE '2023-12-29'")
    + "\nSELECT * FROM gold")

REJECTED_ROWS_SQL = "WITH " + TYPED_WITH_ID_SQL + """,
typed_ids AS (SELECT * FROM typed)
SELECT r."date", r."open", r."high", r."low", r."close", r.adj_close, r.volume, r.ticker,
       r.ingest_ts, r."year", r."month", r."day",
       CASE WHEN t."date" IS NULL OR t.ticker IS NULL OR t."close" IS NULL OR t.volume IS NULL
                 OR isnan(t."close") THEN 'missing_field'
            WHEN NOT (t."close" > 0) THEN 'close_not_positive'
            ELSE 'volume_negative' END AS reason
FROM raw r JOIN typed_ids t USING (rid)
WHERE NOT COALESCE(t."date" IS NOT NULL AND t.ticker IS NOT NULL AND t."close" IS NOT NULL
       AND t.volume IS NOT NULL AND NOT isnan(t."close") AND t."close" > 0 AND t.volume >= 0, false)"""

_RUN_DATE = """CAST(("year" || '-' || "month" || '-' || "day") AS DATE)"""

DQ_REPORT_SQL = "WITH " + TYPED_BARS_SQL + f""",
t AS (SELECT {_RUN_DATE} AS run_date, *, COALESCE({VALID_RULE_SQL}, false) AS ok FROM typed)
SELECT run_date, count(*) AS rows_in, count(*) FILTER (WHERE ok) AS rows_valid,
       count(DISTINCT CASE WHEN ok THEN ("date", ticker) END) AS rows_out,
       count(*) - count(DISTINCT CASE WHEN ok THEN ("date", ticker) END) AS rows_dropped
FROM t GROUP BY run_date"""

DUPLICATE_REPORT_SQL = "WITH " + SILVER_SQL + f""",
t AS (SELECT *, COALESCE({VALID_RULE_SQL}, false) AS ok FROM typed
      WHERE "date" IS NOT NULL AND ticker IS NOT NULL),
agg AS (
  SELECT "date", ticker, count(*) AS copies, count(*) FILTER (WHERE ok) AS valid_copies,
         count(DISTINCT CASE WHEN ok THEN ("open", "high", "low", "close", volume, ingest_ts) END) AS versions
  FROM t GROUP BY "date", ticker HAVING count(*) > 1)
SELECT a."date", a.ticker, a.copies, a.valid_copies, a.versions,
       s.ingest_ts AS winner_ingest_ts, s."close" AS winner_close
FROM agg a LEFT JOIN silver s ON a."date" = s."date" AND a.ticker = s.ticker"""

LATE_BAR_REPORT_SQL = "WITH " + TYPED_BARS_SQL + f""",
t AS (SELECT {_RUN_DATE} AS run_date, * FROM typed WHERE {VALID_RULE_SQL})
SELECT run_date, count(*) AS late_rows, count(DISTINCT ticker) AS tickers,
       CAST(max(run_date - "date") AS INTEGER) AS max_days_late, min("date") AS earliest_bar_date
FROM t WHERE "date" < run_date GROUP BY run_date"""

INGEST_REPORT_SQL = """
WITH uni AS (SELECT ticker FROM symbols WHERE in_universe),
days AS (SELECT day FROM market_days WHERE session <> 'closed'
         AND day BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'),
got AS (SELECT CAST(bar_time AS DATE) AS day, count(DISTINCT symbol) AS landed
        FROM vendor_bars WHERE symbol IN (SELECT ticker FROM uni) GROUP BY 1)
SELECT d.day AS "date", COALESCE(g.landed, 0) AS tickers_landed,
       (SELECT count(*) FROM uni) - COALESCE(g.landed, 0) AS tickers_missing
FROM days d LEFT JOIN got g ON d.day = g.day"""

MISSING_BARS_SQL = "WITH " + SILVER_SQL + """,
span AS (SELECT ticker, min("date") AS lo, max("date") AS hi FROM silver GROUP BY ticker)
SELECT s.ticker, m.day AS "date"
FROM span s JOIN market_days m ON m.day BETWEEN s.lo AND s.hi AND m.session <> 'closed'
WHERE NOT EXISTS (SELECT 1 FROM silver b WHERE b.ticker = s.ticker AND b."date" = m.day)"""


def _to_decimal(expr: str, target: str) -> str:
    return (f"CASE WHEN isfinite({expr}) THEN TRY_CAST(round(TRY_CAST(CAST({expr} AS VARCHAR) "
            f"AS DECIMAL(38,18)), 4) AS {target}) END")


SERVING_SQL = GOLD_SQL + f""",
conformed AS (
  SELECT "date", ticker,
    {_to_decimal('"close"', 'DECIMAL(10,4)')} AS "close",
    {_to_decimal('daily_return_pct', 'DECIMAL(8,4)')} AS daily_return_pct,
    {_to_decimal('monthly_return_pct', 'DECIMAL(8,4)')} AS monthly_return_pct,
    {_to_decimal('ma_50', 'DECIMAL(10,4)')} AS ma_50,
    {_to_decimal('ma_200', 'DECIMAL(10,4)')} AS ma_200,
    ma_signal, avg_volume_30d, volume_spike,
    {_to_decimal('high_low_range_pct', 'DECIMAL(8,4)')} AS high_low_range_pct,
    CAST(NULL AS TIMESTAMP) AS ingest_ts
  FROM gold
),
fresh AS (SELECT * FROM conformed WHERE "close" IS NOT NULL AND length(ticker) <= 10)"""

SERVING_SCHEMA_SQL = "WITH " + SERVING_SQL + "\nSELECT * FROM conformed"

CONSTRAINT_REPORT_SQL = "WITH " + SERVING_SQL + """,
j AS (SELECT c.*, g."close" AS g_close, g.daily_return_pct AS g_d, g.monthly_return_pct AS g_m,
             g.ma_50 AS g_50, g.ma_200 AS g_200, g.high_low_range_pct AS g_r
      FROM conformed c JOIN gold g USING ("date", ticker)),
k AS (SELECT "date", ticker, count(*) AS n FROM conformed GROUP BY ALL)
SELECT * FROM (
  SELECT 'duplicate_key' AS rule, (SELECT COALESCE(sum(n), 0) FROM k WHERE n > 1) AS violations
  UNION ALL SELECT 'null_date', (SELECT count(*) FROM conformed WHERE "date" IS NULL)
  UNION ALL SELECT 'null_ticker', (SELECT count(*) FROM conformed WHERE ticker IS NULL)
  UNION ALL SELECT 'null_close', (SELECT count(*) FROM conformed WHERE "close" IS NULL)
  UNION ALL SELECT 'ticker_too_long', (SELECT count(*) FROM conformed WHERE length(ticker) > 10)
  UNION ALL SELECT 'decimal_overflow', (SELECT count(*) FROM j WHERE
      ("close" IS NULL AND g_close IS NOT NULL) OR (daily_return_pct IS NULL AND g_d IS NOT NULL)
      OR (monthly_return_pct IS NULL AND g_m IS NOT NULL) OR (ma_50 IS NULL AND g_50 IS NOT NULL)
      OR (ma_200 IS NULL AND g_200 IS NOT NULL) OR (high_low_range_pct IS NULL AND g_r IS NOT NULL))
)"""

SERVING_INSERT_MISSING_SQL = "WITH " + SERVING_SQL + """
SELECT * FROM kpi_snapshot
UNION ALL
SELECT f.* FROM fresh f WHERE NOT EXISTS
  (SELECT 1 FROM kpi_snapshot k WHERE k."date" = f."date" AND k.ticker = f.ticker)"""

SERVING_UPSERT_SQL = "WITH " + SERVING_SQL + """
SELECT * FROM fresh
UNION ALL
SELECT k.* FROM kpi_snapshot k WHERE NOT EXISTS
  (SELECT 1 FROM fresh f WHERE k."date" = f."date" AND k.ticker = f.ticker)"""

_SERVED = ["close", "daily_return_pct", "monthly_return_pct", "ma_50", "ma_200",
           "ma_signal", "avg_volume_30d", "volume_spike", "high_low_range_pct"]

SERVING_RECONCILE_SQL = "WITH " + SERVING_SQL + """,
j AS (
  SELECT COALESCE(k."date", f."date") AS "date", COALESCE(k.ticker, f.ticker) AS ticker,
         k."date" IS NOT NULL AS in_s, f."date" IS NOT NULL AS in_f,
         """ + " + ".join(f'CAST(k."{c}" IS DISTINCT FROM f."{c}" AS INTEGER)' for c in _SERVED) + """ AS d
  FROM kpi_snapshot k FULL OUTER JOIN fresh f ON k."date" = f."date" AND k.ticker = f.ticker)
SELECT "date", ticker,
  CASE WHEN NOT in_s THEN 'missing' WHEN NOT in_f THEN 'extra' WHEN d > 0 THEN 'stale' ELSE 'current' END AS status,
  CAST(CASE WHEN in_s AND in_f THEN d ELSE 0 END AS INTEGER) AS differing
FROM j"""

EXTRACT_BARS_SQL = """
SELECT * FROM vendor_bars
WHERE bar_time >= TIMESTAMP '2025-12-01 00:00:00' AND bar_time < TIMESTAMP '2026-01-01 00:00:00'
  AND symbol IN (SELECT ticker FROM symbols WHERE in_universe)"""

NORMALIZE_STAMP_SQL = """
SELECT CAST(bar_time AS DATE) AS "date", "open", "high", "low", "close", volume,
       symbol AS ticker, '2026-01-01T18:00:00' AS ingest_ts
FROM vendor_bars"""

READ_BRONZE_DAY_SQL = """
SELECT * FROM bar_feed WHERE "year" = '2024' AND "month" = '03' AND "day" = '15'"""

RETURN_PCT_SQL = "WITH " + SILVER_SQL + f"""
SELECT "date", ticker,
  {_rounded_pct('("close" - lag("close", 5) OVER w) / NULLIF(lag("close", 5) OVER w, 0) * 100')} AS return_pct
FROM silver WINDOW w AS (PARTITION BY ticker ORDER BY "date")"""


def _trailing_mean_sql(rows: int, alias: str) -> str:
    frame = f"OVER (w ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW)"
    return f"""CASE WHEN count(large) {frame} > 0 THEN
      round(coalesce(sum(u) {frame}, 0) / 1e18 / (count(u) {frame} + count(large) {frame})
            + avg(large) {frame} * (count(large) {frame} / (count(u) {frame} + count(large) {frame})), 2)
    WHEN count(u) {frame} > 0 THEN
      CAST((200 * sum(u) {frame} + count(u) {frame} * CAST(1000000000000000000 AS HUGEINT))
        // (2 * count(u) {frame} * CAST(1000000000000000000 AS HUGEINT)) AS DOUBLE) / 100 END AS {alias}"""


MOVING_AVERAGE_SQL = "WITH " + GOLD_SQL + f"""
SELECT "date", ticker, {_trailing_mean_sql(20, 'ma')}
FROM units2 WINDOW w AS (PARTITION BY ticker ORDER BY "date")"""

TREND_SIGNAL_SQL = "WITH " + GOLD_SQL + f""",
m AS (SELECT "date", ticker, {_trailing_mean_sql(20, 'ma_fast')}, {_trailing_mean_sql(100, 'ma_slow')}
      FROM units2 WINDOW w AS (PARTITION BY ticker ORDER BY "date"))
SELECT *, CASE WHEN ma_fast > ma_slow THEN 'bullish' WHEN ma_fast < ma_slow THEN 'bearish'
               ELSE 'neutral' END AS signal FROM m"""

VOLUME_SPIKE_FLAG_SQL = "WITH " + GOLD_SQL + """
SELECT "date", ticker, volume, avg_volume_30d, COALESCE(volume > 3 * avg_volume_30d, false) AS spike
FROM gold"""


def gold_sql_over(feed: str, extra_typed: str | None = None, max_date: str | None = None) -> str:
    """The Gold CTE chain over landed rows taken from the query `feed` instead of the
    whole bar_feed table, optionally with extra typed rows and a bar-date cutoff."""
    chain = GOLD_SQL.replace("  FROM bar_feed\n)", "  FROM (" + feed + ")\n)", 1)
    if extra_typed:
        chain = chain.replace("typed AS (", "typed0 AS (", 1).replace(
            ",\nvalid AS (SELECT * FROM typed", ",\ntyped AS (SELECT * FROM typed0 UNION ALL " + extra_typed
            + "),\nvalid AS (SELECT * FROM typed", 1)
    if max_date:
        chain = chain.replace("FROM ranked WHERE rn = 1", f"FROM ranked WHERE rn = 1 AND \"date\" <= DATE '{max_date}'", 1)
    return chain


def silver_sql_over(feed: str) -> str:
    """The Silver CTE chain over landed rows taken from the query `feed`."""
    return SILVER_SQL.replace("  FROM bar_feed\n)", "  FROM (" + feed + ")\n)", 1)


_RUN_DATE_OF_FEED = """CAST(("year" || '-' || "month" || '-' || "day") AS DATE)"""

BRONZE_ROUNDTRIP_SQL = """
SELECT NULLIF("date", '') AS "date", NULLIF("open", '') AS "open", NULLIF("high", '') AS "high",
       NULLIF("low", '') AS "low", NULLIF("close", '') AS "close", NULLIF(adj_close, '') AS adj_close,
       NULLIF(volume, '') AS volume, NULLIF(ticker, '') AS ticker, NULLIF(ingest_ts, '') AS ingest_ts,
       "year", "month", "day"
FROM bar_feed"""

SILVER_ROUNDTRIP_SQL = REFINE_SILVER_SQL
SILVER_DAY_RERUN_SQL = REFINE_SILVER_SQL
EMPTY_DAY_SKIP_SQL = REFINE_SILVER_SQL
GOLD_ROUNDTRIP_SQL = BUILD_GOLD_SQL
PUBLISH_SERVING_SQL = "WITH " + SERVING_SQL + "\nSELECT * FROM fresh"

GOLD_INCREMENTAL_SQL = ("WITH " + gold_sql_over(
    f"SELECT * FROM bar_feed WHERE {_RUN_DATE_OF_FEED} <= DATE '2025-06-30'") + "\nSELECT * FROM gold")

BACKFILL_RANGE_SQL = ("WITH " + gold_sql_over(
    f"SELECT * FROM bar_feed WHERE {_RUN_DATE_OF_FEED} BETWEEN DATE '2016-01-01' AND DATE '2025-12-31'")
    + "\nSELECT * FROM gold")
BACKFILL_RESTART_SQL = BACKFILL_RANGE_SQL

LATE_BAR_CORRECTION_SQL = (
    "WITH " + gold_sql_over(f"SELECT * FROM bar_feed WHERE {_RUN_DATE_OF_FEED} <= DATE '2025-06-30'")
    + ",\nnew_gold AS (SELECT * FROM gold)\nSELECT * FROM new_gold EXCEPT SELECT * FROM ("
    + "WITH " + gold_sql_over(f"SELECT * FROM bar_feed WHERE {_RUN_DATE_OF_FEED} < DATE '2025-06-30'")
    + "\nSELECT * FROM gold)")

# Daily run for 2025-12-31: the vendor's latest fetch per tracked symbol and day lands
# under that run date and replaces the landed rows of the same ticker and run date.
_DAILY_LANDED = """
vend AS (
  SELECT v.* FROM vendor_bars v
  WHERE v.bar_time >= TIMESTAMP '2025-12-31 00:00:00' AND v.bar_time < TIMESTAMP '2026-01-01 00:00:00'
    AND v.symbol IN (SELECT ticker FROM symbols WHERE in_universe)
    AND v.fetched_at = (SELECT max(w.fetched_at) FROM vendor_bars w
                        WHERE w.symbol = v.symbol AND CAST(w.bar_time AS DATE) = CAST(v.bar_time AS DATE))
)"""

DAILY_RUN_SQL = ("WITH " + _DAILY_LANDED + ",\n" + gold_sql_over(
    f"SELECT * FROM bar_feed WHERE {_RUN_DATE_OF_FEED} < DATE '2025-12-31' OR "
    f"({_RUN_DATE_OF_FEED} = DATE '2025-12-31' AND (ticker IS NULL OR ticker NOT IN (SELECT symbol FROM vend)))",
    extra_typed="""SELECT CAST(bar_time AS DATE), CASE WHEN isnan("open") THEN NULL ELSE "open" END,
        CASE WHEN isnan("high") THEN NULL ELSE "high" END, CASE WHEN isnan("low") THEN NULL ELSE "low" END,
        CASE WHEN isnan("close") THEN NULL ELSE "close" END, volume, symbol, '2025-12-31T18:00:00',
        '2025', '12', '31' FROM vend""",
    max_date="2025-12-31") + "\nSELECT * FROM gold")

LAND_BRONZE_SQL = """
WITH vend AS (
  SELECT v.* FROM vendor_bars v
  WHERE v.bar_time >= TIMESTAMP '2025-12-01 00:00:00' AND v.bar_time < TIMESTAMP '2026-01-01 00:00:00'
    AND v.symbol IN (SELECT ticker FROM symbols WHERE in_universe)
    AND v.fetched_at = (SELECT max(w.fetched_at) FROM vendor_bars w
                        WHERE w.symbol = v.symbol AND CAST(w.bar_time AS DATE) = CAST(v.bar_time AS DATE))
)
SELECT CAST(bar_time AS DATE) AS "date",
       CASE WHEN isnan("open") THEN NULL ELSE "open" END AS "open",
       CASE WHEN isnan("high") THEN NULL ELSE "high" END AS "high",
       CASE WHEN isnan("low") THEN NULL ELSE "low" END AS "low",
       CASE WHEN isnan("close") THEN NULL ELSE "close" END AS "close",
       volume, symbol AS ticker, '2026-01-01T18:00:00' AS ingest_ts,
       strftime(bar_time, '%Y') AS "year", strftime(bar_time, '%m') AS "month", strftime(bar_time, '%d') AS "day"
FROM vend"""

# Streaming landing over all time; the landing stamp is the landing time, so it is
# left out of the comparison.
LAND_BRONZE_STREAM_SQL = (LAND_BRONZE_SQL
    .replace("WHERE v.bar_time >= TIMESTAMP '2025-12-01 00:00:00' AND v.bar_time < TIMESTAMP '2026-01-01 00:00:00'\n    AND ", "WHERE ")
    .replace(" '2026-01-01T18:00:00' AS ingest_ts,", " NULL AS ingest_ts,"))

SILVER_STREAM_REFINE_SQL = REFINE_SILVER_SQL
GOLD_STREAM_REFRESH_SQL = BUILD_GOLD_SQL
VOLUME_SPIKE_STREAM_SQL = "WITH " + GOLD_SQL + f"""
SELECT "date", ticker, volume, avg_volume_30d, {_RATIO} AS volume_ratio FROM gold WHERE volume_spike"""

SILVER_FROM_FEED_SQL = REFINE_SILVER_SQL
GOLD_FROM_FEED_SQL = BUILD_GOLD_SQL

SECTOR_RETURNS_SQL = "WITH " + GOLD_SQL + """,
r AS (
  SELECT g."date", s.sector, CAST(round(g.daily_return_pct * 10000) AS HUGEINT) AS u
  FROM gold g JOIN symbols s ON g.ticker = s.ticker AND s.in_universe
  WHERE g."date" >= CAST(DATE '2025-12-31' - INTERVAL 30 DAY AS DATE) AND g.daily_return_pct IS NOT NULL
),
a AS (SELECT "date", sector, sum(u) AS t, count(*) AS n FROM r GROUP BY "date", sector)
SELECT "date", sector,
  CAST(CASE WHEN t >= 0 THEN (2 * t + n) // (2 * n) ELSE -((2 * (-t) + n) // (2 * n)) END AS DOUBLE) / 10000
    AS mean_return_pct,
  n AS tickers
FROM a"""

SIGNAL_CROSSINGS_SQL = "WITH " + GOLD_SQL + """,
p AS (SELECT *, lag(ma_signal) OVER (PARTITION BY ticker ORDER BY "date") AS previous_signal FROM gold)
SELECT "date", ticker, previous_signal, ma_signal, "close", ma_50, ma_200 FROM p
WHERE previous_signal IS NOT NULL AND previous_signal <> ma_signal"""
