"""Reference SQL (DuckDB dialect) stating what each mart returns, used to test the Spark plans.

Tables are visible under their own names.  Ratios round half away from zero
on exact integers (money in cents), never on doubles.
"""

DAILY_TOTALS_SQL = """
-- Per date key, each fact table summed on its own.
WITH r AS (
  SELECT date_key, SUM(rooms_sold)::BIGINT AS rooms_sold,
         SUM(net_room_revenue::DECIMAL(15,2))::DECIMAL(25,2) AS net_revenue,
         SUM(gross_room_revenue::DECIMAL(15,2))::DECIMAL(25,2) AS gross_revenue
  FROM room_revenue_daily GROUP BY date_key),
c AS (SELECT date_key, SUM(cost_amount::DECIMAL(15,2))::DECIMAL(25,2) AS cost FROM room_cost_daily GROUP BY date_key),
i AS (SELECT date_key, SUM(sellable_rooms)::BIGINT AS sellable_rooms FROM room_inventory_daily GROUP BY date_key),
k AS (SELECT date_key FROM r UNION SELECT date_key FROM c UNION SELECT date_key FROM i)
SELECT k.date_key, r.rooms_sold, r.net_revenue, r.gross_revenue, c.cost, i.sellable_rooms
FROM k
LEFT JOIN r ON k.date_key IS NOT DISTINCT FROM r.date_key
LEFT JOIN c ON k.date_key IS NOT DISTINCT FROM c.date_key
LEFT JOIN i ON k.date_key IS NOT DISTINCT FROM i.date_key
"""

MART_PROFITPAR_DAILY_SQL = """
-- Daily profit KPIs; ratios rounded half away from zero on exact integers (cents).
WITH cal AS (
  SELECT d::DATE AS full_date, (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_key
  FROM generate_series(DATE '2025-06-01', DATE '2026-08-31', INTERVAL 1 DAY) g(d)),
r AS (SELECT date_key, SUM(rooms_sold) AS sold, SUM(net_room_revenue::DECIMAL(15,2)) AS net,
             SUM(gross_room_revenue::DECIMAL(15,2)) AS gross FROM room_revenue_daily GROUP BY date_key),
c AS (SELECT date_key, SUM(cost_amount::DECIMAL(15,2)) AS cost FROM room_cost_daily GROUP BY date_key),
i AS (SELECT date_key, SUM(sellable_rooms) AS avail FROM room_inventory_daily GROUP BY date_key),
b AS (
  SELECT cal.full_date AS stay_date,
         COALESCE(i.avail, 0)::HUGEINT AS avail, COALESCE(r.sold, 0)::HUGEINT AS sold,
         (COALESCE(r.net, 0) * 100)::HUGEINT AS net_c, (COALESCE(r.gross, 0) * 100)::HUGEINT AS gross_c,
         (COALESCE(c.cost, 0) * 100)::HUGEINT AS cost_c
  FROM cal LEFT JOIN r USING (date_key) LEFT JOIN c USING (date_key) LEFT JOIN i USING (date_key)
  WHERE i.avail IS NOT NULL OR r.net IS NOT NULL)
SELECT stay_date, avail::BIGINT AS total_available_rooms, sold::BIGINT AS total_rooms_sold,
       (net_c / 100)::DECIMAL(25,2) AS total_net_revenue, (gross_c / 100)::DECIMAL(25,2) AS total_gross_revenue,
       (cost_c / 100)::DECIMAL(25,2) AS total_cost, ((net_c - cost_c) / 100)::DECIMAL(26,2) AS net_profit,
       CASE WHEN net_c > 0 THEN sign(net_c - cost_c) * ((2 * abs(net_c - cost_c) * 10000 + net_c) // (2 * net_c)) / 100.0 ELSE 0 END::DOUBLE AS profit_margin_pct,
       CASE WHEN avail > 0 THEN sign(net_c - cost_c) * ((2 * abs(net_c - cost_c) + avail) // (2 * avail)) / 100.0 ELSE 0 END::DOUBLE AS profitpar,
       CASE WHEN avail > 0 THEN sign(net_c) * ((2 * abs(net_c) + avail) // (2 * avail)) / 100.0 ELSE 0 END::DOUBLE AS revpar,
       CASE WHEN sold > 0 THEN sign(net_c) * ((2 * abs(net_c) + sold) // (2 * sold)) / 100.0 ELSE 0 END::DOUBLE AS adr
FROM b
"""

MART_COST_ANALYSIS_DAILY_SQL = """
-- Cost facts labelled by calendar date and category, one row per fact row.
SELECT cal.d::DATE AS stay_date, k.cost_name AS category_name, k.department,
       (k.is_fixed_cost = 1) AS is_fixed_cost, f.cost_amount::DECIMAL(15,2) AS amount
FROM room_cost_daily f
JOIN generate_series(DATE '2025-06-01', DATE '2026-08-31', INTERVAL 1 DAY) cal(d)
  ON f.date_key = year(cal.d) * 10000 + month(cal.d) * 100 + day(cal.d)
JOIN dim_cost_category k ON f.cost_category_id = k.cost_category_id
"""

LATEST_SNAPSHOTS_SQL = """
-- Newest conformed snapshot per check-in date, hotel name, platform and raw room text.
WITH typed AS (
  SELECT snapshot_id, snapshot_datetime, checkin_date, checkin_date_key, checkout_date, search_los,
         source_platform, hotel_id, competitor_hotel_name, hotel_link, location_area, room_type_raw,
         mapped_room_type_id,
         CASE WHEN isnan(listed_price_vnd) THEN NULL ELSE TRY_CAST(listed_price_vnd AS DECIMAL(15,2)) END AS listed_price_vnd,
         CASE WHEN isnan(discounted_price_vnd) THEN NULL ELSE TRY_CAST(discounted_price_vnd AS DECIMAL(15,2)) END AS discounted_price_vnd,
         CASE WHEN lower(trim(is_sold_out)) IN ('true', '1') THEN TRUE
              WHEN lower(trim(is_sold_out)) IN ('false', '0') THEN FALSE END AS is_sold_out,
         TRY_CAST(TRY_CAST(replace(rating_score, ',', '.') AS DECIMAL(18,6)) AS DECIMAL(3,1)) AS rating_score,
         scrape_status
  FROM price_snapshots),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY checkin_date_key, competitor_hotel_name, source_platform, room_type_raw
                               ORDER BY snapshot_datetime DESC, snapshot_id DESC) AS rn
  FROM typed)
SELECT r.* EXCLUDE (rn), h.star_rating
FROM ranked r LEFT JOIN dim_hotel h ON r.hotel_id = h.hotel_id
WHERE rn = 1
"""

MART_COMPETITOR_PRICING_SUMMARY_SQL = f"""
-- Price statistics per check-in date, platform, hotel and room class over the newest snapshots.
WITH latest AS ({LATEST_SNAPSHOTS_SQL}),
g AS (
  SELECT checkin_date, source_platform, hotel_id, competitor_hotel_name, star_rating, mapped_room_type_id,
         (SUM(discounted_price_vnd) * 100)::HUGEINT AS p_sum, COUNT(discounted_price_vnd) AS p_n,
         MIN(discounted_price_vnd) AS min_price_vnd, MAX(discounted_price_vnd) AS max_price_vnd,
         COUNT(*) FILTER (WHERE is_sold_out)::BIGINT AS sold_out_count,
         (SUM(rating_score) * 10)::HUGEINT AS r_sum, COUNT(rating_score) AS r_n
  FROM latest
  GROUP BY ALL)
SELECT checkin_date, source_platform, hotel_id, competitor_hotel_name, star_rating, mapped_room_type_id,
       CASE WHEN p_n > 0 THEN sign(p_sum) * ((2 * abs(p_sum) + 100 * p_n) // (200 * p_n)) END::DECIMAL(15,0) AS avg_discounted_price_vnd,
       min_price_vnd, max_price_vnd, sold_out_count,
       CASE WHEN r_n > 0 THEN (sign(r_sum) * ((2 * abs(r_sum) + r_n) // (2 * r_n)) / 10)::DECIMAL(3,1) END AS avg_rating
FROM g
"""

MARKET_AVERAGE_PRICE_SQL = f"""
-- Per check-in date, the mean of the groups' rounded average prices.
WITH s AS ({MART_COMPETITOR_PRICING_SUMMARY_SQL}),
g AS (SELECT checkin_date, SUM(avg_discounted_price_vnd)::HUGEINT AS p_sum, COUNT(avg_discounted_price_vnd) AS p_n
      FROM s GROUP BY checkin_date)
SELECT checkin_date AS date,
       CASE WHEN p_n > 0 THEN sign(p_sum) * ((2 * abs(p_sum) + p_n) // (2 * p_n)) END::DECIMAL(15,0) AS market_avg_price_vnd
FROM g
"""

MARKET_AVERAGE_PRICE_EXCL_OWN_SQL = f"""
-- As the market average price, leaving out the own hotel (id 1).
WITH s AS ({MART_COMPETITOR_PRICING_SUMMARY_SQL}),
g AS (SELECT checkin_date, SUM(avg_discounted_price_vnd)::HUGEINT AS p_sum, COUNT(avg_discounted_price_vnd) AS p_n
      FROM s WHERE hotel_id IS NULL OR hotel_id <> 1 GROUP BY checkin_date)
SELECT checkin_date AS date,
       CASE WHEN p_n > 0 THEN sign(p_sum) * ((2 * abs(p_sum) + p_n) // (2 * p_n)) END::DECIMAL(15,0) AS market_avg_price_vnd
FROM g
"""

MART_OWN_VS_MARKET_PRICE_SQL = f"""
-- Own ADR as a percentage of the market price, one row per market date.
WITH m AS ({MARKET_AVERAGE_PRICE_SQL}),
p AS ({MART_PROFITPAR_DAILY_SQL}),
j AS (SELECT m.date, p.adr AS own_adr, m.market_avg_price_vnd,
             round(p.adr * 100)::HUGEINT AS adr_c, m.market_avg_price_vnd::HUGEINT AS mk
      FROM m LEFT JOIN p ON m.date = p.stay_date)
SELECT date, own_adr, market_avg_price_vnd,
       CASE WHEN mk > 0 AND adr_c IS NOT NULL
            THEN (sign(adr_c) * ((2 * abs(adr_c) * 100 + mk) // (2 * mk)) / 100.0)::DOUBLE END AS price_index
FROM j
"""

COMPETITOR_PRICE_CHANGES_SQL = """
-- Price moves between consecutive priced observations of one search series.
WITH t AS (
  SELECT DISTINCT ON (snapshot_id) snapshot_id, snapshot_datetime, checkin_date, checkin_date_key, search_los, source_platform,
         hotel_id, competitor_hotel_name, room_type_raw,
         CASE WHEN isnan(discounted_price_vnd) THEN NULL ELSE TRY_CAST(discounted_price_vnd AS DECIMAL(15,2)) END AS p
  FROM price_snapshots),
s AS (
  SELECT *, lag(snapshot_datetime) OVER w AS prev_t, lag(p) OVER w AS prev_p
  FROM t WHERE p > 0
  WINDOW w AS (PARTITION BY checkin_date_key, competitor_hotel_name, source_platform, room_type_raw, search_los
               ORDER BY snapshot_datetime, snapshot_id))
SELECT checkin_date, competitor_hotel_name, source_platform, room_type_raw, search_los, hotel_id, snapshot_id,
       snapshot_datetime AS observed_at, prev_t AS previous_observed_at, prev_p AS previous_price_vnd, p AS price_vnd,
       (p - prev_p)::DECIMAL(16,2) AS change_vnd,
       (CASE WHEN prev_p > 0 THEN sign((p - prev_p) * 100) * ((2 * abs(((p - prev_p) * 100)::HUGEINT) * 10000 + (prev_p * 100)::HUGEINT)
                                   // (2 * (prev_p * 100)::HUGEINT)) / 100.0 ELSE 0 END)::DOUBLE AS change_pct
FROM s WHERE prev_p IS NOT NULL AND p <> prev_p
"""
