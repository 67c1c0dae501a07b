"""Reference SQL (DuckDB dialect) for the analysis, audit and repair jobs, used by their tests.

Like the statements in `reference_sql`, each states its result independently of the Spark plan.
"""

from __future__ import annotations

from marketlake.operators.reference_sql import GOLD_SQL, SILVER_SQL, _rounded_pct, gold_sql_over

_FINITE = 'g AS (SELECT * FROM gold WHERE isfinite("close"))'

RISK_REPORT_SQL = "WITH " + GOLD_SQL + f""",
{_FINITE},
p AS (SELECT *, max("close") OVER (PARTITION BY ticker ORDER BY "date") AS peak FROM g),
d AS (SELECT *, {_rounded_pct('("close" - peak) / peak * 100')} AS fall FROM p),
t AS (SELECT DISTINCT ON (ticker) ticker, "date" AS trough, peak, fall FROM d WHERE fall < 0 ORDER BY ticker, fall, "date"),
s AS (SELECT ticker, count(*) AS bars, stddev_samp(daily_return_pct) AS volatility_pct FROM g GROUP BY ticker)
SELECT s.ticker, s.bars, s.volatility_pct, coalesce(t.fall, 0) AS max_drawdown_pct,
  (SELECT min(g."date") FROM g WHERE g.ticker = t.ticker AND g."close" = t.peak) AS peak_date,
  t.trough AS trough_date,
  (SELECT min(g."date") FROM g WHERE g.ticker = t.ticker AND g."date" > t.trough AND g."close" >= t.peak) AS recovered_on
FROM s LEFT JOIN t ON s.ticker = t.ticker"""

SIGNAL_BACKTEST_SQL = "WITH " + GOLD_SQL + f""",
{_FINITE},
s AS (SELECT ticker, "date", "close", lag("close") OVER w AS bought, lag(ma_signal) OVER w = 'bullish' AS held
      FROM g WINDOW w AS (PARTITION BY ticker ORDER BY "date")),
e AS (SELECT *, coalesce(held, false) AND NOT coalesce(lag(held) OVER (PARTITION BY ticker ORDER BY "date"), false) AS enters FROM s)
SELECT ticker, count(bought) AS steps, count(*) FILTER (held) AS steps_held, count(*) FILTER (enters) AS entries,
  coalesce(product("close" / bought) FILTER (held), 1) AS signal_growth, arg_max("close", "date") / arg_min("close", "date") AS hold_growth
FROM e GROUP BY ticker"""

SECTOR_CORRELATION_SQL = "WITH " + GOLD_SQL + """,
m AS (SELECT s.sector, g."date", CAST(sum(CAST(g.daily_return_pct AS DECIMAL(28, 4))) AS DOUBLE) / count(*) AS r
      FROM gold g JOIN symbols s ON g.ticker = s.ticker
      WHERE s.in_universe AND s.sector IS NOT NULL AND g.daily_return_pct IS NOT NULL GROUP BY s.sector, g."date")
SELECT a.sector AS sector_a, b.sector AS sector_b, count(*) AS days,
  CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM m a JOIN m b ON a."date" = b."date" AND a.sector < b.sector GROUP BY a.sector, b.sector"""

PERIOD_BARS_SQL = "WITH " + SILVER_SQL + f""",
p AS (SELECT ticker, CAST(date_trunc('week', "date") AS DATE) AS period_start,
  arg_min_null("open", "date") AS "open", max("high") FILTER (NOT isnan("high")) AS "high",
  min("low") FILTER (NOT isnan("low")) AS "low", arg_max("close", "date") AS "close",
  CAST(sum(volume) AS DECIMAL(38, 0)) AS volume, count(*) AS bars
  FROM silver GROUP BY ticker, date_trunc('week', "date")),
l AS (SELECT *, lag("close") OVER (PARTITION BY ticker ORDER BY period_start) AS c FROM p)
SELECT ticker, period_start, "open", "high", "low", "close", volume, bars,
  {_rounded_pct('("close" - c) / c * 100')} AS return_pct FROM l"""

_SERVED = ["close", "daily_return_pct", "monthly_return_pct", "ma_50", "ma_200", "ma_signal", "avg_volume_30d",
           "volume_spike", "high_low_range_pct"]

SERVING_SNAPSHOT_DIFF_SQL = f"""
WITH loads AS (SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS before
               FROM (SELECT DISTINCT load_date FROM serving_loads)),
now AS (SELECT s.*, l.before FROM serving_loads s JOIN loads l ON s.load_date = l.load_date WHERE l.before IS NOT NULL),
old AS (SELECT s.*, l.load_date AS after FROM serving_loads s JOIN loads l ON s.load_date = l.before),
d AS (SELECT coalesce(n.load_date, o.after) AS load_date, coalesce(n."date", o."date") AS "date",
  coalesce(n.ticker, o.ticker) AS ticker,
  CASE WHEN o.ticker IS NULL THEN 'added' WHEN n.ticker IS NULL THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN o.ticker IS NULL OR n.ticker IS NULL THEN [] ELSE list_filter([{", ".join(
      f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _SERVED)}], lambda c: c IS NOT NULL) END AS changed_columns
  FROM now n FULL JOIN old o ON n.load_date = o.after AND n."date" = o."date" AND n.ticker = o.ticker)
SELECT * FROM d WHERE change <> 'changed' OR len(changed_columns) > 0"""

_NUMBER = lambda c: f'CASE WHEN isnan(v."{c}") THEN NULL ELSE v."{c}" END AS "{c}"'

#: The latest fetch of every tracked ticker and day.
_FETCHED = """
SELECT v.*, CAST(v.bar_time AS DATE) AS day FROM vendor_bars v
WHERE v.symbol IN (SELECT ticker FROM symbols WHERE in_universe)
  AND v.fetched_at = (SELECT max(w.fetched_at) FROM vendor_bars w
                      WHERE w.symbol = v.symbol AND CAST(w.bar_time AS DATE) = CAST(v.bar_time AS DATE))"""

_RESTATED = f""",
fetched AS ({_FETCHED}),
current_bars AS (
  SELECT DISTINCT ON (v.symbol, v.day) v.symbol, v.day, {_NUMBER("open")}, {_NUMBER("high")}, {_NUMBER("low")}, v."close"
  FROM fetched v WHERE v."close" > 0 AND NOT isnan(v."close") AND v.volume >= 0
  ORDER BY v.symbol, v.day, v."close" DESC, v.volume DESC, 3 DESC NULLS LAST, 4 DESC NULLS LAST, 5 DESC NULLS LAST),
both_bars AS (
  SELECT s.*, v.symbol IS NOT NULL AS common, v."open" AS o, v."high" AS h, v."low" AS l, v."close" AS c,
    v."close" / s."close" AS ratio
  FROM silver s LEFT JOIN current_bars v ON s.ticker = v.symbol AND s."date" = v.day
    AND isfinite(s."close") AND isfinite(v."close")),
later AS (SELECT *, coalesce(first_value(ratio IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY "date"
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS f FROM both_bars),
restated AS (SELECT "date", ticker, CASE WHEN common THEN o ELSE "open" * f END AS "open",
  CASE WHEN common THEN h ELSE "high" * f END AS "high", CASE WHEN common THEN l ELSE "low" * f END AS "low",
  CASE WHEN common THEN c ELSE "close" * f END AS "close", volume, ingest_ts FROM later)"""

RESTATE_PRICES_SQL = ("WITH " + SILVER_SQL + _RESTATED
                      + GOLD_SQL[len(SILVER_SQL):].replace("FROM silver", "FROM restated") + "\nSELECT * FROM gold")

#: Gaps are found against Silver; the landed rows then join the feed.
GAP_BACKFILL_SQL = ("WITH stored AS (WITH " + SILVER_SQL + f' SELECT "date", ticker FROM silver),\nfetched AS ({_FETCHED}),\n'
                    + gold_sql_over("SELECT * FROM bar_feed", extra_typed=f"""
    SELECT v.day, {_NUMBER("open")}, {_NUMBER("high")}, {_NUMBER("low")}, {_NUMBER("close")}, v.volume, v.symbol,
      '2026-01-31T18:00:00', strftime(v.day, '%Y'), strftime(v.day, '%m'), strftime(v.day, '%d')
    FROM fetched v WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.ticker = v.symbol AND s."date" = v.day)""")
                    + "\nSELECT * FROM gold")

BENCHMARK_REPORT_SQL = "WITH " + GOLD_SQL + """,
r AS (SELECT ticker, "date", "close" AS c, daily_return_pct AS p FROM gold WHERE daily_return_pct IS NOT NULL),
both_returns AS (SELECT r.*, m.c AS mc, m.p AS mp FROM r JOIN r m ON r."date" = m."date" AND m.ticker = 'ZQZV'
                 WHERE r.ticker <> 'ZQZV')
SELECT ticker, count(*) AS days,
  CASE WHEN min(mp) < max(mp) THEN CASE WHEN min(p) < max(p) THEN covar_pop(p, mp) / var_pop(mp) ELSE 0 END END AS beta,
  CASE WHEN min(mp) < max(mp) AND min(p) < max(p) THEN corr(p, mp) END AS correlation,
  (arg_max(c, "date") / arg_min(c, "date")) / (arg_max(mc, "date") / arg_min(mc, "date")) AS relative_growth
FROM both_returns GROUP BY ticker"""

ROTATION_BACKTEST_SQL = "WITH " + GOLD_SQL + """,
t AS (SELECT *, date_trunc('month', "date")::DATE AS m FROM gold
      WHERE isfinite("close") AND ticker IN (SELECT ticker FROM symbols WHERE in_universe)),
months AS (SELECT a.m, (SELECT max("date") FROM t WHERE "date" < a.m) AS ranked_on FROM (SELECT DISTINCT m FROM t) a),
c AS (SELECT months.m, t.ticker, t.monthly_return_pct AS pct, coalesce((SELECT arg_max(u."close", u."date") FROM t u
        WHERE u.ticker = t.ticker AND u.m = months.m) / t."close", 1) AS growth
      FROM months JOIN t ON t."date" = ranked_on WHERE t.monthly_return_pct IS NOT NULL),
placed AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY pct DESC, ticker) AS place FROM c)
SELECT months.m AS "month", count(ticker) AS candidates,
  coalesce(list(ticker ORDER BY place) FILTER (WHERE place <= 3), []) AS held,
  avg(growth) FILTER (WHERE place <= 3) AS held_growth, avg(growth) AS all_growth
FROM months LEFT JOIN placed USING (m) WHERE ranked_on IS NOT NULL GROUP BY months.m"""

#: The bar that stands after each run date, as the best of all copies landed until then.
BAR_VERSIONS_SQL = "WITH " + SILVER_SQL + """,
numbered AS (SELECT *, TRY_CAST("year" || '-' || "month" || '-' || "day" AS DATE) AS run, row_number() OVER (
    PARTITION BY "date", ticker ORDER BY rn) AS place FROM ranked),
runs AS (SELECT "date", ticker, run, min(min(place)) OVER (PARTITION BY "date", ticker ORDER BY run) AS place
         FROM numbered WHERE run IS NOT NULL GROUP BY "date", ticker, run),
standing AS (SELECT r.run, n."date", n.ticker, {'o': n."open", 'h': n."high", 'l': n."low", 'c': n."close", 'v': n.volume} AS bar
             FROM runs r JOIN numbered n USING ("date", ticker, place)),
starts AS (SELECT *, lag(bar) OVER (PARTITION BY "date", ticker ORDER BY run) AS old FROM standing
           QUALIFY old IS DISTINCT FROM bar)
SELECT "date", ticker, bar.o AS "open", bar.h AS "high", bar.l AS "low", bar.c AS "close", bar.v AS volume,
  run AS valid_from, lead(run) OVER (PARTITION BY "date", ticker ORDER BY run) AS valid_to FROM starts"""

UNIVERSE_COVERAGE_SQL = "WITH " + SILVER_SQL + """,
tracked AS (SELECT ticker, listed_on, least(coalesce(delisted_on, DATE '2025-12-31'), DATE '2025-12-31') AS until
            FROM symbols WHERE in_universe),
due AS (SELECT t.ticker, m."day" FROM tracked t JOIN market_days m
        ON m.session <> 'closed' AND m."day" BETWEEN t.listed_on AND t.until),
bars AS (SELECT ticker, "date" FROM silver WHERE "date" <= DATE '2025-12-31'),
lasts AS (SELECT ticker, max("date") AS last_bar FROM bars GROUP BY ticker)
SELECT t.ticker, count(d."day") AS due_days, count(b."date") AS covered_days, l.last_bar,
  count(d."day") FILTER (WHERE l.last_bar IS NULL OR d."day" > l.last_bar) AS days_behind
FROM tracked t LEFT JOIN due d USING (ticker) LEFT JOIN lasts l USING (ticker)
LEFT JOIN bars b ON b.ticker = t.ticker AND b."date" = d."day" GROUP BY t.ticker, l.last_bar"""
