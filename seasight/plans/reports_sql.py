"""Reference SQL (DuckDB dialect) stating what each revenue management report returns, used to test the Spark plans."""

from seasight.functions.text import ROOM_KEYWORDS
from seasight.operators.hotels_sql import _NORM
from seasight.plans.marts_sql import LATEST_SNAPSHOTS_SQL
from seasight.plans.stays_sql import _NIGHT_TERMS, ROOM_NIGHTS_SQL, SELLABLE_INVENTORY_SQL, STAYED, _cents2, _ratio

# Hides the stored table: stayed bookings, copies once, none that also has a cancelled row.
_SETTLED = f"""bookings AS (
  SELECT DISTINCT * FROM main.bookings WHERE {STAYED}
  AND booking_id NOT IN (SELECT booking_id FROM main.bookings WHERE upper(trim(booking_status)) = 'CANCELLED'))"""


def _class(text: str) -> str:
    whens = " ".join(f"WHEN contains(lower({text}), '{word}') THEN '{code}'" for word, code in ROOM_KEYWORDS)
    return f"CASE WHEN {text} IS NULL OR {text} = '' THEN NULL {whens} ELSE 'RT01' END"


REVENUE_BY_SEGMENT_MONTHLY_SQL = f"""
WITH p AS (
  SELECT try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS d, segment_id, rooms_sold, gross_room_revenue::DECIMAL(15,2) AS g
  FROM room_revenue_daily),
s AS (SELECT strftime(d, '%Y-%m') AS month, segment_id, COALESCE(SUM(rooms_sold), 0)::HUGEINT AS n, (COALESCE(SUM(g), 0) * 100)::HUGEINT AS c
      FROM p WHERE d BETWEEN DATE '2025-06-01' AND DATE '2026-08-31' GROUP BY ALL)
SELECT month, s.segment_id, segment_name, segment_group, n::BIGINT AS room_nights, (c / 100)::DECIMAL(25,2) AS gross_room_revenue,
       {_ratio("c", "n", 0)} AS adr
FROM s LEFT JOIN dim_guest_segment g ON s.segment_id = g.segment_id
"""

PROMOTION_RESULTS_SQL = f"""
WITH {_SETTLED},
s AS (
  SELECT p.promotion_id, COUNT(b.booking_id) AS stays, COALESCE(SUM(datediff('day', checkin_date, checkout_date)), 0) AS room_nights,
         (COALESCE(SUM(gross_room_revenue::DECIMAL(15,2)), 0) * 100)::HUGEINT AS g, (COALESCE(SUM(promotion_cost::DECIMAL(15,2)), 0) * 100)::HUGEINT AS c,
         COUNT(*) FILTER (WHERE checkin_date < start_date OR checkin_date > end_date) AS outside_dates,
         COUNT(*) FILTER (WHERE target_channel_type <> 'All' AND channel_type <> target_channel_type) AS wrong_channel
  FROM dim_promotion p LEFT JOIN bookings b ON b.promotion_id = p.promotion_id LEFT JOIN dim_channel ch ON ch.channel_id = b.channel_id
  GROUP BY p.promotion_id)
SELECT promotion_id, promotion_name, stays, room_nights::BIGINT AS room_nights, (g / 100)::DECIMAL(25,2) AS gross_room_revenue,
       (c / 100)::DECIMAL(25,2) AS promotion_cost, {_ratio("c", "g", 2, 100, True)} AS cost_share_pct, outside_dates, wrong_channel
FROM s JOIN dim_promotion USING (promotion_id)
"""

GUEST_RETURN_COHORTS_SQL = f"""
WITH {_SETTLED},
m AS (SELECT DISTINCT customer_id, year(checkin_date) * 12 + month(checkin_date) AS m, strftime(checkin_date, '%Y-%m') AS name
      FROM bookings WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, MIN(m) AS first, MIN(name) AS cohort_month FROM m GROUP BY customer_id),
n AS (SELECT cohort_month, COUNT(*)::HUGEINT AS cohort_guests FROM c GROUP BY ALL),
a AS (SELECT cohort_month, (m - first)::INT AS months_later, COUNT(DISTINCT customer_id)::HUGEINT AS active_guests
      FROM m JOIN c USING (customer_id) GROUP BY ALL)
SELECT cohort_month, months_later, cohort_guests::BIGINT AS cohort_guests, active_guests::BIGINT AS active_guests,
       {_ratio("active_guests", "cohort_guests", 2, 100, True)} AS active_pct
FROM a JOIN n USING (cohort_month)
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH {_SETTLED},
t AS ({_NIGHT_TERMS}),
b AS (SELECT stay_date, room_type_id, COUNT(*) AS rooms, {_cents2("SUM(g_share)")} AS gross FROM t GROUP BY ALL),
once AS (SELECT DISTINCT ON (room_revenue_id) * FROM room_revenue_daily),
p AS (SELECT try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS stay_date, room_type_id, SUM(rooms_sold) AS rooms,
             SUM(gross_room_revenue::DECIMAL(15,2)) AS gross FROM once GROUP BY ALL),
u AS (SELECT stay_date, room_type_id, rooms AS pr, 0 AS br, gross AS pg, 0 AS bg FROM p
      UNION ALL SELECT stay_date, room_type_id, 0, rooms, 0, gross FROM b),
s AS (SELECT stay_date, room_type_id, COALESCE(SUM(pr), 0)::BIGINT AS posted_rooms, COALESCE(SUM(br), 0)::BIGINT AS booked_rooms,
             COALESCE(SUM(pg), 0)::DECIMAL(25,2) AS posted_gross, COALESCE(SUM(bg), 0)::DECIMAL(25,2) AS booked_gross FROM u GROUP BY ALL)
SELECT stay_date, room_type_id, posted_rooms, booked_rooms, posted_rooms - booked_rooms AS rooms_difference,
       posted_gross, booked_gross, (posted_gross - booked_gross)::DECIMAL(26,2) AS gross_difference
FROM s
"""

RATE_PARITY_SQL = f"""
WITH n AS (
  SELECT {_NORM.format(c="nfc_normalize(competitor_hotel_name)")} AS hotel_name, lower(source_platform) AS platform, checkin_date, search_los,
         CASE WHEN isnan(discounted_price_vnd) THEN NULL ELSE TRY_CAST(discounted_price_vnd AS DECIMAL(15,2)) END AS price,
         row_number() OVER (PARTITION BY hotel_name, platform, checkin_date, search_los, room_type_raw
                            ORDER BY snapshot_datetime DESC, snapshot_id DESC) AS age
  FROM price_snapshots),
p AS (SELECT checkin_date, search_los, hotel_name, platform, MIN(price) AS price FROM n
      WHERE age = 1 AND price > 0 AND hotel_name <> 'unknown' GROUP BY ALL),
s AS (SELECT checkin_date, search_los, hotel_name, COUNT(*) AS platform_count, arg_min(platform, (price, platform)) AS cheapest_platform,
             MIN(price) AS lowest_price_vnd, MAX(price) AS highest_price_vnd,
             (lowest_price_vnd * 100)::HUGEINT AS lo, (highest_price_vnd * 100)::HUGEINT AS hi FROM p GROUP BY checkin_date, search_los, hotel_name)
SELECT * EXCLUDE (lo, hi), {_ratio("hi - lo", "lo", 2, 100, True)} AS gap_pct FROM s WHERE platform_count > 1
"""

OWN_PRICE_POSITION_BY_ROOM_CLASS_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOTS_SQL}),
nights AS ({ROOM_NIGHTS_SQL}),
m AS (SELECT checkin_date, {_class("room_type_raw")} AS room_class, COUNT(*) AS market_offers, (SUM(discounted_price_vnd) * 100)::HUGEINT AS c
      FROM latest WHERE discounted_price_vnd > 0 AND (hotel_id IS NULL OR hotel_id <> 1) GROUP BY ALL),
b AS (SELECT stay_date, room_type_id, (SUM(gross_room_revenue) * 100)::HUGEINT AS g, SUM(rooms_sold) AS n FROM nights GROUP BY ALL),
j AS (
  SELECT m.checkin_date, r.room_type_id, room_type_name, m.room_class, rack_rate_vnd::DECIMAL(15,2) AS rack_rate_vnd,
         CASE WHEN g IS NOT NULL THEN {_ratio("g", "n", 2)} END AS booked_adr, market_offers,
         ((2 * c + 100 * market_offers) // (200 * market_offers))::DECIMAL(15,0) AS market_avg_price_vnd
  FROM m JOIN dim_room_type r ON {_class("r.room_type_name")} = m.room_class
  LEFT JOIN b ON b.stay_date = m.checkin_date AND b.room_type_id = r.room_type_id),
k AS (SELECT *, (rack_rate_vnd * 100)::HUGEINT AS r_c, round(booked_adr * 100)::HUGEINT AS b_c, market_avg_price_vnd::HUGEINT AS mk FROM j)
SELECT * EXCLUDE (r_c, b_c, mk), CASE WHEN mk > 0 AND r_c IS NOT NULL THEN {_ratio("r_c", "mk", 2, 100)} END AS rack_index,
       CASE WHEN mk > 0 AND b_c IS NOT NULL THEN {_ratio("b_c", "mk", 2, 100)} END AS adr_index
FROM k
"""

CANCELLATION_LEAD_TIME_SQL = """
WITH c AS (SELECT DISTINCT booking_id, channel_id, checkin_date FROM bookings WHERE upper(trim(booking_status)) = 'CANCELLED'),
n AS (SELECT booking_id, MIN(cancellation_date) AS d FROM booking_cancellations GROUP BY ALL),
x AS (SELECT strftime(checkin_date, '%Y-%m') AS month, channel_id, datediff('day', d, checkin_date) AS days FROM c LEFT JOIN n USING (booking_id)),
s AS (SELECT month, channel_id, COUNT(*) AS cancelled_bookings, COUNT(*) - COUNT(days) AS undated, AVG(days) AS avg_days_before,
             quantile_disc(days, 0.25)::INT AS p25_days_before, quantile_disc(days, 0.5)::INT AS median_days_before,
             quantile_disc(days, 0.75)::INT AS p75_days_before FROM x GROUP BY ALL)
SELECT month, s.channel_id, channel_name, cancelled_bookings, undated, avg_days_before, p25_days_before, median_days_before, p75_days_before
FROM s LEFT JOIN dim_channel d ON s.channel_id = d.channel_id
"""

BREAK_EVEN_MONTHLY_SQL = f"""
WITH m AS (SELECT DISTINCT strftime(d, '%Y-%m') AS month FROM generate_series(DATE '2025-06-01', DATE '2026-08-31', INTERVAL 1 DAY) g(d)),
r AS (SELECT strftime(d, '%Y-%m') AS month, SUM(rooms_sold)::HUGEINT AS n, (SUM(net_room_revenue::DECIMAL(15,2)) * 100)::HUGEINT AS net
      FROM (SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS d FROM room_revenue_daily)
      WHERE d BETWEEN DATE '2025-06-01' AND DATE '2026-08-31' GROUP BY ALL),
c AS (SELECT strftime(d, '%Y-%m') AS month, (SUM(cost_amount::DECIMAL(15,2)) FILTER (WHERE is_fixed_cost = 1) * 100)::HUGEINT AS fixed,
             (SUM(cost_amount::DECIMAL(15,2)) FILTER (WHERE is_fixed_cost <> 1) * 100)::HUGEINT AS variable
      FROM (SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS d FROM room_cost_daily) JOIN dim_cost_category USING (cost_category_id)
      WHERE d BETWEEN DATE '2025-06-01' AND DATE '2026-08-31' GROUP BY ALL),
s AS (SELECT month, COALESCE(n, 0) AS n, COALESCE(net, 0) AS net, COALESCE(fixed, 0) AS fixed, COALESCE(variable, 0) AS variable,
             COALESCE(net, 0) - COALESCE(variable, 0) AS margin
      FROM m LEFT JOIN r USING (month) LEFT JOIN c USING (month)),
b AS (SELECT *, CASE WHEN n > 0 AND margin > 0 THEN (greatest(fixed, 0) * n + margin - 1) // margin END AS needed FROM s)
SELECT month, n::BIGINT AS room_nights_sold, (net / 100)::DECIMAL(25,2) AS net_room_revenue, (fixed / 100)::DECIMAL(25,2) AS fixed_cost,
       (variable / 100)::DECIMAL(25,2) AS variable_cost, CASE WHEN n > 0 THEN {_ratio("margin", "n", 0)} END AS margin_per_room_night,
       needed::BIGINT AS break_even_room_nights, (n - needed)::BIGINT AS room_nights_above
FROM b
"""

MARKET_SOLD_OUT_DATES_SQL = f"""
WITH {_SETTLED},
r AS (
  SELECT {_NORM.format(c="nfc_normalize(competitor_hotel_name)")} AS hotel_name, checkin_date,
         COALESCE(CASE WHEN isnan(discounted_price_vnd) THEN NULL ELSE TRY_CAST(discounted_price_vnd AS DECIMAL(15,2)) END > 0, FALSE) AS offered,
         row_number() OVER (PARTITION BY hotel_name, lower(source_platform), checkin_date, search_los, room_type_raw
                            ORDER BY snapshot_datetime DESC, snapshot_id DESC) AS age
  FROM price_snapshots WHERE hotel_id IS DISTINCT FROM 1),
s AS (SELECT checkin_date, COUNT(DISTINCT hotel_name) AS hotels_seen, COUNT(*)::HUGEINT AS rooms_seen, COUNT(*) FILTER (WHERE NOT offered)::HUGEINT AS o
      FROM r WHERE age = 1 AND hotel_name <> 'unknown' GROUP BY ALL),
n AS (SELECT unnest(generate_series(checkin_date, checkout_date - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS checkin_date FROM bookings),
b AS (SELECT checkin_date, COUNT(*) AS booked FROM n GROUP BY ALL),
i AS (SELECT strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS checkin_date, SUM(sellable_rooms) AS sellable FROM ({SELLABLE_INVENTORY_SQL}) GROUP BY ALL)
SELECT checkin_date, hotels_seen, rooms_seen::BIGINT AS rooms_seen, o::BIGINT AS rooms_sold_out, {_ratio("o", "rooms_seen", 2, 100, True)} AS sold_out_pct,
       COALESCE(booked, 0)::BIGINT AS own_rooms_booked, (sellable - COALESCE(booked, 0))::BIGINT AS own_rooms_left
FROM s LEFT JOIN b USING (checkin_date) LEFT JOIN i USING (checkin_date)
"""
