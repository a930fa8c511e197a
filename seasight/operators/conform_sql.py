"""Reference SQL (DuckDB dialect) for typing snapshots, room classes, calendar and hotel lookup."""

CONFORM_SCHEMA_SQL = """
WITH t AS (
  SELECT *,
         CASE WHEN isnan(listed_price_vnd) THEN NULL ELSE TRY_CAST(listed_price_vnd AS DECIMAL(15,2)) END AS lp,
         CASE WHEN isnan(discounted_price_vnd) THEN NULL ELSE TRY_CAST(discounted_price_vnd AS DECIMAL(15,2)) END AS dp,
         lower(trim(is_sold_out, ' ' || chr(9) || chr(10) || chr(13))) AS so,
         TRY_CAST(TRY_CAST(replace(rating_score, ',', '.') AS DECIMAL(18,6)) AS DECIMAL(3,1)) AS rs
  FROM price_snapshots)
SELECT snapshot_id, snapshot_datetime, checkin_date, checkin_date_key, checkout_date, search_los, source_platform,
       hotel_id, competitor_hotel_name, hotel_link, location_area, room_type_raw, mapped_room_type_id,
       lp AS listed_price_vnd, dp AS discounted_price_vnd,
       CASE WHEN so IN ('true', '1') THEN TRUE WHEN so IN ('false', '0') THEN FALSE END AS is_sold_out,
       rs AS rating_score, scrape_status,
       list_filter([
         CASE WHEN discounted_price_vnd IS NOT NULL AND dp IS NULL THEN 'discounted_price_vnd' END,
         CASE WHEN so IS NOT NULL AND so <> '' AND so NOT IN ('true', '1', 'false', '0') THEN 'is_sold_out' END,
         CASE WHEN listed_price_vnd IS NOT NULL AND lp IS NULL THEN 'listed_price_vnd' END,
         CASE WHEN rating_score IS NOT NULL AND trim(rating_score) <> '' AND rs IS NULL THEN 'rating_score' END
       ], lambda x: x IS NOT NULL) AS cast_failures
FROM t
"""

NORMALIZE_FLAGS_SQL = """
SELECT snapshot_id,
       CASE WHEN lower(trim(is_sold_out, ' ' || chr(9) || chr(10) || chr(13))) IN ('true', '1') THEN TRUE
            WHEN lower(trim(is_sold_out, ' ' || chr(9) || chr(10) || chr(13))) IN ('false', '0') THEN FALSE END AS is_sold_out
FROM price_snapshots
"""

CLASSIFY_ROOM_TYPE_SQL = """
SELECT snapshot_id, room_type_raw,
       CASE WHEN room_type_raw IS NULL OR room_type_raw = '' THEN NULL
            WHEN contains(lower(room_type_raw), 'penthouse') THEN 'RT09'
            WHEN contains(lower(room_type_raw), 'suite') THEN 'RT08'
            WHEN contains(lower(room_type_raw), 'villa') THEN 'RT07'
            WHEN contains(lower(room_type_raw), 'family') THEN 'RT06'
            WHEN contains(lower(room_type_raw), 'connecting') THEN 'RT05'
            WHEN contains(lower(room_type_raw), 'deluxe') THEN 'RT04'
            WHEN contains(lower(room_type_raw), 'superior') THEN 'RT03'
            WHEN contains(lower(room_type_raw), 'oasis') THEN 'RT02'
            ELSE 'RT01' END AS room_class
FROM price_snapshots
"""

BATCH_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id
                               ORDER BY snapshot_datetime DESC NULLS LAST, hotel_link DESC NULLS LAST,
                                        competitor_hotel_name DESC NULLS LAST) AS rn
  FROM price_snapshots) WHERE rn = 1
"""

CALENDAR_SQL = """
WITH keys AS (
  SELECT date_key FROM room_revenue_daily UNION ALL SELECT date_key FROM room_inventory_daily
  UNION ALL SELECT date_key FROM room_cost_daily),
dates AS (
  SELECT TRY_STRPTIME(lpad(date_key::VARCHAR, 8, '0'), '%Y%m%d')::DATE AS d FROM keys WHERE date_key IS NOT NULL
  UNION ALL SELECT checkin_date FROM price_snapshots),
span AS (SELECT MIN(d) AS lo, MAX(d) AS hi FROM dates),
days AS (SELECT g::DATE AS d FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) t(g))
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_key, d AS full_date, isodow(d)::INT AS day_of_week,
       dayname(d) AS day_name, day(d)::INT AS day_of_month, weekofyear(d)::INT AS week_number, month(d)::INT AS month_number,
       monthname(d) AS month_name, quarter(d)::INT AS quarter, year(d)::INT AS year,
       CASE WHEN month(d) IN (6, 7, 8) THEN 'Peak Summer' ELSE 'Non-peak' END AS season_name,
       month(d) IN (6, 7, 8) AS is_peak_month, isodow(d) >= 6 AS is_weekend,
       h IS NOT NULL AS is_holiday, h AS holiday_name
FROM (SELECT d, CASE WHEN d BETWEEN DATE '2025-01-29' AND DATE '2025-02-04' THEN 'Tet'
                     WHEN d BETWEEN DATE '2026-02-16' AND DATE '2026-02-22' THEN 'Tet'
                     WHEN strftime(d, '%m-%d') = '01-01' THEN 'New Year'
                     WHEN strftime(d, '%m-%d') = '04-30' THEN 'Reunification Day'
                     WHEN strftime(d, '%m-%d') = '05-01' THEN 'Labour Day'
                     WHEN strftime(d, '%m-%d') = '09-02' THEN 'National Day' END AS h
      FROM days)
"""
