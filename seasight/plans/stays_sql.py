"""Reference SQL (DuckDB dialect) for the stay-level jobs, used to test the Spark plans.

Per-night money is summed as exact fractions: a group's gross is the sum over
its nights of gross / nights, in cents over a common denominator, then rounded
half away from zero.  Counting rows: status present and not cancelled, checkout after check-in.
"""

import math

STAYED = "booking_status IS NOT NULL AND upper(trim(booking_status)) <> 'CANCELLED' AND checkout_date > checkin_date"

NIGHTS_SQL = f"""
SELECT unnest(generate_series(checkin_date, checkout_date - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS stay_date,
       room_type_id, channel_id, segment_id, promotion_id,
       datediff('day', checkin_date, checkout_date) AS n,
       gross_room_revenue::DECIMAL(15,2) AS g, commission_amount::DECIMAL(15,2) AS c, promotion_cost::DECIMAL(15,2) AS p
FROM bookings WHERE {STAYED}
"""

BOOKING_MEASURES_SQL = """
SELECT booking_id,
       datediff('day', checkin_date, checkout_date)::INT AS stay_nights,
       datediff('day', booking_date, checkin_date)::INT AS lead_time_days,
       (gross_room_revenue::DECIMAL(15,2) - commission_amount::DECIMAL(15,2) - promotion_cost::DECIMAL(15,2))::DECIMAL(15,2) AS contribution_profit
FROM bookings
"""

SELLABLE_INVENTORY_SQL = """
WITH cal AS (SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_key
             FROM generate_series(DATE '2025-06-01', DATE '2026-08-31', INTERVAL 1 DAY) g(d)),
grid AS (SELECT cal.date_key, r.room_type_id, r.total_rooms FROM cal CROSS JOIN dim_room_type r),
held AS (SELECT date_key, room_type_id, SUM(out_of_order_rooms) AS ooo FROM room_inventory_daily GROUP BY ALL)
SELECT grid.date_key, grid.room_type_id, grid.total_rooms::INT AS total_rooms,
       COALESCE(held.ooo, 0)::BIGINT AS out_of_order_rooms, (grid.total_rooms - COALESCE(held.ooo, 0))::BIGINT AS sellable_rooms
FROM grid LEFT JOIN held USING (date_key, room_type_id)
"""

OVERBOOKED_NIGHTS_SQL = f"""
WITH n AS ({NIGHTS_SQL}),
b AS (SELECT stay_date, room_type_id, COUNT(*) AS rooms_booked FROM n WHERE room_type_id IS NOT NULL GROUP BY ALL)
SELECT b.stay_date, b.room_type_id, b.rooms_booked::BIGINT AS rooms_booked, r.total_rooms::INT AS rooms_available,
       (b.rooms_booked - r.total_rooms)::BIGINT AS excess
FROM b JOIN dim_room_type r USING (room_type_id)
WHERE b.rooms_booked > r.total_rooms
"""

REVIEW_SCORE_BY_MONTH_SQL = """
WITH k AS (SELECT DISTINCT booking_id FROM bookings),
r AS (SELECT strftime(review_date, '%Y-%m') AS month, score, k.booking_id IS NOT NULL AS known
      FROM guest_reviews LEFT JOIN k USING (booking_id)),
g AS (SELECT month, COUNT(*) AS review_count,
             COUNT(*) FILTER (WHERE score BETWEEN 1 AND 10) AS scored_count,
             (SUM(score) FILTER (WHERE score BETWEEN 1 AND 10) * 10000)::HUGEINT AS s,
             COUNT(*) FILTER (WHERE known) AS matched_count
      FROM r GROUP BY month)
SELECT month, review_count::BIGINT AS review_count, scored_count::BIGINT AS scored_count,
       CASE WHEN scored_count > 0 THEN (sign(s) * ((2 * abs(s) + 100 * scored_count) // (200 * scored_count)) / 100.0)::DOUBLE END AS avg_score,
       matched_count::BIGINT AS matched_count
FROM g
"""

# Per-night amounts in cents over a common denominator that every stay of up to 30 nights divides, so that sums are exact.
COMMON = math.lcm(*range(1, 31))

_NIGHT_TERMS = f"""
SELECT stay_date, room_type_id, channel_id, segment_id, promotion_id,
       (g * 100)::HUGEINT * ({COMMON} // n) AS g_share, (c * 100)::HUGEINT * ({COMMON} // n) AS c_share, (p * 100)::HUGEINT * ({COMMON} // n) AS p_share
FROM ({NIGHTS_SQL})
"""


def _cents2(expr: str) -> str:
    """A sum of such shares rounded half away from zero to whole cents, as DECIMAL(25,2)."""
    return f"(sign({expr}) * ((2 * abs({expr}) + {COMMON}) // {2 * COMMON}) / 100)::DECIMAL(25,2)"


ROOM_NIGHTS_SQL = f"""
WITH t AS ({_NIGHT_TERMS}),
s AS (SELECT stay_date, room_type_id, channel_id, segment_id, promotion_id, COUNT(*) AS rooms_sold,
             SUM(g_share) AS g, SUM(c_share) AS c FROM t GROUP BY ALL)
SELECT stay_date, room_type_id, channel_id, segment_id, promotion_id, rooms_sold::BIGINT AS rooms_sold,
       {_cents2("g")} AS gross_room_revenue,
       CASE WHEN g IS NULL AND c IS NULL THEN NULL ELSE {_cents2("(COALESCE(g, 0) - COALESCE(c, 0))")} END AS net_room_revenue
FROM s
"""

DISTRIBUTION_COST_DAILY_SQL = f"""
WITH t AS ({_NIGHT_TERMS}),
s AS (SELECT stay_date, channel_id, COUNT(*) AS rooms, SUM(g_share) AS g, SUM(c_share) AS c, SUM(p_share) AS p
      FROM t WHERE channel_id IN (SELECT channel_id FROM dim_channel) GROUP BY ALL),
r AS (SELECT stay_date, channel_id, rooms, {_cents2("g")} AS g, {_cents2("c")} AS c, {_cents2("p")} AS p FROM s)
SELECT ((year(stay_date) * 10000 + month(stay_date) * 100 + day(stay_date))::VARCHAR || '-' || channel_id::VARCHAR) AS distribution_cost_id,
       (year(stay_date) * 10000 + month(stay_date) * 100 + day(stay_date))::INT AS date_key, stay_date, channel_id,
       rooms::BIGINT AS rooms_sold_via_channel, g AS gross_revenue_via_channel, c AS commission_amount, p AS promotion_cost,
       NULL::DECIMAL(25,2) AS marketing_spend, (COALESCE(c, 0) + COALESCE(p, 0))::DECIMAL(25,2) AS total_distribution_cost
FROM r
"""


def _ratio(num_cents: str, den: str, scale: int, factor: int = 1, den_cents: bool = False) -> str:
    """num / den * factor rounded half away from zero to ``scale`` places on integers; 0 when den <= 0."""
    d = den if den_cents else f"(100 * ({den}))"
    n = f"(({num_cents}) * {factor} * {10 ** scale})"
    return (
        f"(CASE WHEN ({den}) > 0 THEN sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) / {10 ** scale}.0 ELSE 0 END)::DOUBLE"
    )


DAILY_KPIS_VS_TARGET_SQL = f"""
WITH cal AS (SELECT g::DATE AS d, (year(g) * 10000 + month(g) * 100 + day(g))::INT AS date_key
             FROM generate_series(DATE '2025-06-01', DATE '2026-08-31', INTERVAL 1 DAY) t(g)),
inv AS (SELECT date_key, SUM(sellable_rooms) AS avail FROM room_inventory_daily GROUP BY date_key),
rev AS (SELECT date_key, SUM(rooms_sold) AS sold, (SUM(gross_room_revenue::DECIMAL(15,2)) * 100)::HUGEINT AS gross,
               (SUM(CASE WHEN gross_room_revenue IS NOT NULL AND net_room_revenue IS NOT NULL
                         THEN gross_room_revenue::DECIMAL(15,2) - net_room_revenue::DECIMAL(15,2) END) * 100)::HUGEINT AS comm
        FROM room_revenue_daily GROUP BY date_key),
dist AS (SELECT date_key, (SUM(promotion_cost) * 100)::HUGEINT AS promo FROM ({DISTRIBUTION_COST_DAILY_SQL}) GROUP BY date_key),
cost AS (SELECT f.date_key,
                (SUM(CASE WHEN k.department = 'Sales & Marketing' THEN f.cost_amount::DECIMAL(15,2) END) * 100)::HUGEINT AS mkt,
                (SUM(CASE WHEN k.department <> 'Sales & Marketing' THEN f.cost_amount::DECIMAL(15,2) END) * 100)::HUGEINT AS ops
         FROM room_cost_daily f JOIN dim_cost_category k USING (cost_category_id) GROUP BY f.date_key),
b AS (SELECT cal.date_key, cal.d, COALESCE(inv.avail, 0)::HUGEINT AS avail, COALESCE(rev.sold, 0)::HUGEINT AS sold,
             COALESCE(rev.gross, 0) AS gross, COALESCE(rev.comm, 0) AS comm, COALESCE(dist.promo, 0) AS promo,
             COALESCE(cost.mkt, 0) AS mkt, COALESCE(cost.ops, 0) AS ops
      FROM cal JOIN inv USING (date_key) LEFT JOIN rev USING (date_key) LEFT JOIN dist USING (date_key)
      LEFT JOIN cost USING (date_key)),
p AS (SELECT *, gross - comm AS net, gross - comm - promo - ops - mkt AS profit FROM b)
SELECT date_key, d AS stay_date, month(d)::INT AS month_number, weekofyear(d)::INT AS week_number, dayname(d) AS day_name,
       isodow(d) >= 6 AS is_weekend, avail::BIGINT AS rooms_available, sold::BIGINT AS rooms_sold,
       {_ratio("sold", "avail", 2, 100).replace("(100 * (avail))", "(avail)")} AS occupancy_rate_pct,
       (gross / 100)::DECIMAL(25,2) AS gross_room_revenue, (comm / 100)::DECIMAL(25,2) AS commission_amount,
       (promo / 100)::DECIMAL(25,2) AS promotion_cost, (net / 100)::DECIMAL(25,2) AS net_room_revenue,
       (ops / 100)::DECIMAL(25,2) AS total_operating_labor_cost, (mkt / 100)::DECIMAL(25,2) AS marketing_spend,
       (profit / 100)::DECIMAL(25,2) AS profit_after_distribution,
       {_ratio("gross", "sold", 2)} AS adr, {_ratio("gross", "avail", 2)} AS revpar, {_ratio("profit", "avail", 2)} AS profitpar,
       765000::DECIMAL(15,2) AS target_profitpar_2026,
       (765000 - {_ratio("profit", "avail", 2)}::DECIMAL(20,2))::DOUBLE AS gap_to_target_profitpar
FROM p
"""

MONTHLY_KPIS_SQL = f"""
WITH d AS ({DAILY_KPIS_VS_TARGET_SQL}),
m AS (SELECT strftime(stay_date, '%Y-%m') AS month_number, SUM(rooms_available)::HUGEINT AS a, SUM(rooms_sold)::HUGEINT AS s,
             (SUM(gross_room_revenue) * 100)::HUGEINT AS g, (SUM(profit_after_distribution) * 100)::HUGEINT AS p
      FROM d GROUP BY ROLLUP (strftime(stay_date, '%Y-%m')))
SELECT COALESCE(month_number, 'TOTAL') AS month_number, COALESCE(a, 0)::BIGINT AS room_nights_available,
       COALESCE(s, 0)::BIGINT AS room_nights_sold,
       {_ratio("s", "a", 2, 100).replace("(100 * (a))", "(a)")} AS avg_occupancy_rate_pct,
       {_ratio("g", "s", 0)} AS avg_adr, {_ratio("g", "a", 0)} AS avg_revpar, {_ratio("p", "a", 0)} AS avg_profitpar,
       (g / 100)::DECIMAL(25,2) AS gross_room_revenue, (p / 100)::DECIMAL(25,2) AS profit_after_distribution
FROM m
"""

CHANNEL_CONTRIBUTION_MONTHLY_SQL = f"""
WITH d AS ({DISTRIBUTION_COST_DAILY_SQL}),
m AS (SELECT strftime(stay_date, '%Y-%m') AS month, channel_id, SUM(rooms_sold_via_channel) AS room_nights,
             SUM(gross_revenue_via_channel)::DECIMAL(25,2) AS gross_revenue, SUM(commission_amount)::DECIMAL(25,2) AS commission_amount,
             SUM(promotion_cost)::DECIMAL(25,2) AS promotion_cost
      FROM d GROUP BY ALL),
t AS (SELECT *, SUM(room_nights) OVER (PARTITION BY month) AS month_nights FROM m)
SELECT month, channel_id, c.channel_name, room_nights::BIGINT AS room_nights, gross_revenue, commission_amount, promotion_cost,
       (COALESCE(gross_revenue, 0) - COALESCE(commission_amount, 0) - COALESCE(promotion_cost, 0))::DECIMAL(26,2) AS contribution,
       {_ratio("room_nights", "month_nights", 2, 100).replace("(100 * (month_nights))", "(month_nights)")} AS room_night_share_pct
FROM t LEFT JOIN dim_channel c USING (channel_id)
"""

MONTHLY_KPIS_FROM_BOOKINGS_SQL = f"""
WITH inv AS ({SELLABLE_INVENTORY_SQL}),
rn AS ({ROOM_NIGHTS_SQL}),
parts AS (
  SELECT strftime(TRY_STRPTIME(date_key::VARCHAR, '%Y%m%d')::DATE, '%Y-%m') AS month, sellable_rooms AS a, NULL::BIGINT AS s, NULL::DECIMAL(25,2) AS g FROM inv
  UNION ALL
  SELECT strftime(stay_date, '%Y-%m'), NULL, rooms_sold, gross_room_revenue FROM rn
  WHERE stay_date BETWEEN DATE '2025-06-01' AND DATE '2026-08-31'),
m AS (SELECT month, SUM(a)::HUGEINT AS a, SUM(s)::HUGEINT AS s, (SUM(g) * 100)::HUGEINT AS g FROM parts GROUP BY ROLLUP (month))
SELECT COALESCE(month, 'TOTAL') AS month_number, COALESCE(a, 0)::BIGINT AS room_nights_available, COALESCE(s, 0)::BIGINT AS room_nights_sold,
       (COALESCE(g, 0) / 100)::DECIMAL(25,2) AS gross_room_revenue,
       {_ratio("COALESCE(s, 0)", "COALESCE(a, 0)", 2, 100).replace("(100 * (COALESCE(a, 0)))", "(COALESCE(a, 0))")} AS occupancy_rate_pct,
       {_ratio("COALESCE(g, 0)", "COALESCE(s, 0)", 0)} AS adr, {_ratio("COALESCE(g, 0)", "COALESCE(a, 0)", 0)} AS revpar
FROM m
"""

QA_CHECKS_SQL = f"""
WITH o AS ({OVERBOOKED_NIGHTS_SQL}),
m AS ({MONTHLY_KPIS_SQL}),
b AS (SELECT
        COUNT(*) FILTER (WHERE booking_status IS NOT NULL AND upper(trim(booking_status)) <> 'CANCELLED'
                         AND (checkout_date IS NULL OR checkout_date <= checkin_date)) AS checkout_bad,
        COUNT(*) FILTER (WHERE gross_room_revenue < 0) AS neg_gross,
        COUNT(*) FILTER (WHERE checkin_date < DATE '2025-06-01' OR checkout_date > DATE '2026-09-01') AS out_of_season,
        COUNT(*) FILTER (WHERE upper(trim(booking_status)) = 'CANCELLED') AS cancelled, COUNT(*) AS n
      FROM bookings),
d AS (SELECT COUNT(*) AS dup FROM (SELECT booking_id FROM bookings GROUP BY booking_id HAVING COUNT(*) > 1)),
r AS (SELECT (SUM(score) FILTER (WHERE score BETWEEN 1 AND 10) * 10000)::HUGEINT AS s,
             COUNT(*) FILTER (WHERE score BETWEEN 1 AND 10) AS k FROM guest_reviews),
checks AS (
  SELECT 'no_overbooking' AS check_name, (SELECT COUNT(*) FROM o) AS failed,
         'stay dates and room types with more stayed nights than rooms' AS details
  UNION ALL SELECT 'unique_booking_id', (SELECT dup FROM d), 'booking ids that occur more than once'
  UNION ALL SELECT 'checkout_after_checkin', (SELECT checkout_bad FROM b), 'stayed bookings whose checkout is missing or not after check-in'
  UNION ALL SELECT 'non_negative_gross', (SELECT neg_gross FROM b), 'bookings with negative gross room revenue'
  UNION ALL SELECT 'stay_dates_within_season', (SELECT out_of_season FROM b), 'bookings starting before or ending after the season')
SELECT check_name, CASE WHEN failed = 0 THEN 'PASS' ELSE 'FAIL' END AS status, failed::BIGINT AS failed_rows,
       NULL::DOUBLE AS metric_value, details FROM checks
UNION ALL
SELECT 'cancellation_rate_pct', 'INFO', NULL,
       (CASE WHEN n > 0 THEN sign(cancelled) * ((2 * abs(cancelled) * 10000 + n) // (2 * n)) / 100.0 ELSE 0 END)::DOUBLE,
       'cancelled bookings over all bookings' FROM b
UNION ALL
SELECT 'avg_review_score', 'INFO', NULL,
       (CASE WHEN k > 0 THEN sign(s) * ((2 * abs(s) + 100 * k) // (200 * k)) / 100.0 END)::DOUBLE,
       'mean review score on the 1 to 10 scale' FROM r
UNION ALL
SELECT 'profitpar_vs_target', 'INFO', NULL, (avg_profitpar - 765000)::DOUBLE,
       'ProfitPAR over the whole span less the target' FROM m WHERE month_number = 'TOTAL'
"""

BOOKING_PACE_SQL = f"""
WITH b AS (
  SELECT DISTINCT * FROM bookings AS x
  WHERE NOT EXISTS (SELECT 1 FROM bookings AS c WHERE c.booking_id = x.booking_id AND upper(trim(c.booking_status)) = 'CANCELLED')),
n AS (
  SELECT unnest(generate_series(checkin_date, checkout_date - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS stay_date, booking_date,
         datediff('day', checkin_date, checkout_date) AS n, gross_room_revenue::DECIMAL(15,2) AS g
  FROM b WHERE {STAYED}),
t AS (
  SELECT strftime(stay_date, '%Y-%m') AS stay_month,
         CASE WHEN booking_date IS NULL THEN 'unknown'
              WHEN datediff('day', booking_date, stay_date) < 0 THEN 'late'
              WHEN datediff('day', booking_date, stay_date) <= 7 THEN '0-7'
              WHEN datediff('day', booking_date, stay_date) <= 30 THEN '8-30'
              WHEN datediff('day', booking_date, stay_date) <= 90 THEN '31-90'
              ELSE '91+' END AS booked_ahead,
         (g * 100)::HUGEINT * ({COMMON} // n) AS g_share
  FROM n)
SELECT stay_month, booked_ahead, COUNT(*)::BIGINT AS room_nights, {_cents2("SUM(g_share)")} AS gross_room_revenue
FROM t GROUP BY ALL
"""
