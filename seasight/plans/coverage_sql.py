"""Reference SQL (DuckDB dialect) for the coverage jobs, used to test the Spark plans."""

COLLECTION_COVERAGE_SQL = """
SELECT lower(source_platform) AS platform, checkin_date,
       COUNT(DISTINCT (snapshot_datetime AT TIME ZONE 'UTC')::DATE)::BIGINT AS collect_days,
       MIN((snapshot_datetime AT TIME ZONE 'UTC')::DATE) AS first_collected,
       MAX((snapshot_datetime AT TIME ZONE 'UTC')::DATE) AS last_collected,
       COUNT(*)::BIGINT AS snapshot_count
FROM price_snapshots WHERE scrape_status = 'success'
GROUP BY ALL
"""

SNAPSHOT_STATUS_SUMMARY_SQL = """
WITH s AS (SELECT scrape_status, COUNT(*) AS status_count FROM price_snapshots GROUP BY ALL),
t AS (SELECT SUM(status_count) AS total_count,
             COALESCE(SUM(status_count) FILTER (WHERE scrape_status = 'success'), 0) AS success_count FROM s)
SELECT s.scrape_status, s.status_count::BIGINT AS status_count, t.total_count::BIGINT AS total_count,
       t.success_count::BIGINT AS success_count, (t.total_count - t.success_count)::BIGINT AS warning_count,
       CASE WHEN t.total_count - t.success_count = 0 THEN 'ok' ELSE 'warning' END AS overall_status
FROM s, t
"""

SEARCH_GRID_SQL = """
WITH p AS (SELECT * FROM (VALUES ('booking', 1), ('Tripviet.example', 1), ('Tripviet.example', 2)) v(platform, search_los)),
d AS (SELECT g::DATE AS checkin_date FROM generate_series(DATE '2026-06-01', DATE '2026-08-31', INTERVAL 1 DAY) t(g)),
o AS (SELECT lower(source_platform) AS lp, checkin_date, search_los,
             COUNT(DISTINCT (snapshot_datetime AT TIME ZONE 'UTC')::DATE) AS observed_days
      FROM price_snapshots WHERE scrape_status = 'success' GROUP BY ALL)
SELECT p.platform, d.checkin_date, p.search_los::INT AS search_los, (d.checkin_date + p.search_los)::DATE AS checkout_date,
       COALESCE(o.observed_days, 0)::BIGINT AS observed_days
FROM p CROSS JOIN d
LEFT JOIN o ON o.lp = lower(p.platform) AND o.checkin_date = d.checkin_date AND o.search_los = p.search_los
"""

COLLECTED_DATES_SQL = """
SELECT DISTINCT p.platform, s.checkin_date
FROM price_snapshots s
JOIN (VALUES ('booking'), ('Tripviet.example')) p(platform) ON lower(s.source_platform) = lower(p.platform)
WHERE s.scrape_status = 'success' AND (s.snapshot_datetime AT TIME ZONE 'UTC')::DATE = DATE '2026-05-20'
"""

PENDING_SEARCHES_SQL = f"""
WITH g AS ({SEARCH_GRID_SQL}), done AS ({COLLECTED_DATES_SQL})
SELECT g.platform, g.checkin_date, g.search_los, g.checkout_date
FROM g WHERE NOT EXISTS (SELECT 1 FROM done WHERE done.platform = g.platform AND done.checkin_date = g.checkin_date)
"""
