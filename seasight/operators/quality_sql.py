"""Reference SQL (DuckDB dialect) for the quality rules and key checks, used to test the Spark plans."""

_CAL_KEYS = """
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INT AS k
FROM generate_series(DATE '2025-06-01', DATE '2026-08-31', INTERVAL 1 DAY) g(d)
"""

DROP_BLANK_ROWS_SQL = """
SELECT * FROM room_inventory_daily
WHERE NOT (date_key IS NULL AND room_type_id IS NULL AND total_rooms_available IS NULL
           AND out_of_order_rooms IS NULL AND sellable_rooms IS NULL)
"""

CLAMP_NEGATIVE_MONEY_SQL = """
SELECT room_revenue_id, date_key, room_type_id, channel_id, segment_id, promotion_id, rooms_sold,
       CASE WHEN gross_room_revenue < 0 THEN 0 ELSE gross_room_revenue END::DECIMAL(15,2) AS gross_room_revenue,
       CASE WHEN listed_room_revenue < 0 THEN 0 ELSE listed_room_revenue END::DECIMAL(15,2) AS listed_room_revenue,
       CASE WHEN net_room_revenue < 0 THEN 0 ELSE net_room_revenue END::DECIMAL(15,2) AS net_room_revenue
FROM room_revenue_daily
"""

RULE_REVENUE_WITHOUT_SALES_SQL = """
SELECT room_revenue_id, 'gross_room_revenue' AS column_name, gross_room_revenue::DECIMAL(15,2) AS value
FROM room_revenue_daily WHERE rooms_sold = 0 AND gross_room_revenue > 0
UNION ALL
SELECT room_revenue_id, 'listed_room_revenue', listed_room_revenue::DECIMAL(15,2)
FROM room_revenue_daily WHERE rooms_sold = 0 AND listed_room_revenue > 0
UNION ALL
SELECT room_revenue_id, 'net_room_revenue', net_room_revenue::DECIMAL(15,2)
FROM room_revenue_daily WHERE rooms_sold = 0 AND net_room_revenue > 0
"""

RULE_OVER_CAPACITY_SQL = """
SELECT date_key, room_type_id, sellable_rooms FROM room_inventory_daily WHERE sellable_rooms > 212
"""

QUARANTINE_SPLIT_SQL = """
WITH c AS (
  SELECT room_revenue_id, rooms_sold,
         CASE WHEN gross_room_revenue < 0 THEN 0 ELSE gross_room_revenue END AS g,
         CASE WHEN listed_room_revenue < 0 THEN 0 ELSE listed_room_revenue END AS l,
         CASE WHEN net_room_revenue < 0 THEN 0 ELSE net_room_revenue END AS n
  FROM room_revenue_daily),
t AS (
  SELECT room_revenue_id,
         list_filter([CASE WHEN rooms_sold = 0 AND g > 0 THEN 'revenue_without_sales:gross_room_revenue' END,
                      CASE WHEN rooms_sold = 0 AND l > 0 THEN 'revenue_without_sales:listed_room_revenue' END,
                      CASE WHEN rooms_sold = 0 AND n > 0 THEN 'revenue_without_sales:net_room_revenue' END],
                     lambda x: x IS NOT NULL) AS violations
  FROM c)
SELECT room_revenue_id, CASE WHEN len(violations) > 0 THEN 'rejected' ELSE 'clean' END AS outcome, violations FROM t
"""

FK_ORPHANS_SQL = f"""
WITH cal AS ({_CAL_KEYS})
SELECT 'date_key' AS column_name, date_key::BIGINT AS orphan_value, COUNT(*)::BIGINT AS row_count
FROM room_revenue_daily WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT k FROM cal) GROUP BY date_key
UNION ALL
SELECT 'room_type_id', room_type_id::BIGINT, COUNT(*)::BIGINT FROM room_revenue_daily
WHERE room_type_id IS NOT NULL AND room_type_id NOT IN (SELECT room_type_id FROM dim_room_type) GROUP BY room_type_id
UNION ALL
SELECT 'channel_id', channel_id::BIGINT, COUNT(*)::BIGINT FROM room_revenue_daily
WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM dim_channel) GROUP BY channel_id
UNION ALL
SELECT 'promotion_id', promotion_id::BIGINT, COUNT(*)::BIGINT FROM room_revenue_daily
WHERE promotion_id IS NOT NULL AND promotion_id NOT IN (SELECT promotion_id FROM dim_promotion) GROUP BY promotion_id
"""

FK_ENFORCE_SQL = f"""
WITH cal AS ({_CAL_KEYS})
SELECT * FROM room_revenue_daily
WHERE (date_key IS NULL OR date_key IN (SELECT k FROM cal))
  AND (room_type_id IS NULL OR room_type_id IN (SELECT room_type_id FROM dim_room_type))
  AND (channel_id IS NULL OR channel_id IN (SELECT channel_id FROM dim_channel))
  AND (promotion_id IS NULL OR promotion_id IN (SELECT promotion_id FROM dim_promotion))
"""

QUALITY_REPORT_SQL = """
WITH f AS (
  SELECT 'room_revenue_daily' AS table_name, r.rule, r.column_name, r.offending_rows FROM (
    SELECT [
      {'rule': 'negative_money', 'column_name': 'gross_room_revenue', 'offending_rows': COUNT(*) FILTER (WHERE gross_room_revenue < 0)},
      {'rule': 'negative_money', 'column_name': 'listed_room_revenue', 'offending_rows': COUNT(*) FILTER (WHERE listed_room_revenue < 0)},
      {'rule': 'negative_money', 'column_name': 'net_room_revenue', 'offending_rows': COUNT(*) FILTER (WHERE net_room_revenue < 0)},
      {'rule': 'revenue_without_sales', 'column_name': 'gross_room_revenue', 'offending_rows': COUNT(*) FILTER (WHERE rooms_sold = 0 AND gross_room_revenue > 0)},
      {'rule': 'revenue_without_sales', 'column_name': 'listed_room_revenue', 'offending_rows': COUNT(*) FILTER (WHERE rooms_sold = 0 AND listed_room_revenue > 0)},
      {'rule': 'revenue_without_sales', 'column_name': 'net_room_revenue', 'offending_rows': COUNT(*) FILTER (WHERE rooms_sold = 0 AND net_room_revenue > 0)}
    ] AS l FROM room_revenue_daily
    WHERE NOT (room_revenue_id IS NULL AND date_key IS NULL AND room_type_id IS NULL AND channel_id IS NULL AND segment_id IS NULL
               AND promotion_id IS NULL AND rooms_sold IS NULL AND gross_room_revenue IS NULL AND listed_room_revenue IS NULL
               AND net_room_revenue IS NULL)
  ) s, unnest(s.l) u(r)
  UNION ALL
  SELECT 'room_inventory_daily', 'over_capacity', NULL, COUNT(*) FILTER (WHERE sellable_rooms > 212) FROM room_inventory_daily
  UNION ALL
  SELECT 'room_cost_daily', r.rule, r.column_name, r.offending_rows FROM (
    SELECT [
      {'rule': 'negative_money', 'column_name': 'cost_category_id', 'offending_rows': COUNT(*) FILTER (WHERE cost_category_id < 0)},
      {'rule': 'negative_money', 'column_name': 'cost_amount', 'offending_rows': COUNT(*) FILTER (WHERE cost_amount < 0)}
    ] AS l FROM room_cost_daily) s, unnest(s.l) u(r)
  UNION ALL
  SELECT 'bookings', r.rule, r.column_name, r.offending_rows FROM (
    SELECT [
      {'rule': 'negative_money', 'column_name': 'gross_room_revenue', 'offending_rows': COUNT(*) FILTER (WHERE gross_room_revenue < 0)},
      {'rule': 'negative_money', 'column_name': 'commission_amount', 'offending_rows': COUNT(*) FILTER (WHERE commission_amount < 0)},
      {'rule': 'negative_money', 'column_name': 'promotion_cost', 'offending_rows': COUNT(*) FILTER (WHERE promotion_cost < 0)}
    ] AS l FROM bookings) s, unnest(s.l) u(r))
SELECT table_name, rule, column_name, offending_rows::BIGINT AS offending_rows,
       (COUNT(*) FILTER (WHERE offending_rows > 0) OVER (PARTITION BY table_name))::BIGINT AS error_count,
       CASE WHEN COUNT(*) FILTER (WHERE offending_rows > 0) OVER (PARTITION BY table_name) > 0 THEN 'warning' ELSE 'ok' END AS table_status
FROM f
"""

VIOLATION_SAMPLES_SQL = f"""
WITH q AS ({QUARANTINE_SPLIT_SQL}),
r AS (SELECT DISTINCT room_revenue_id FROM q WHERE outcome = 'rejected' ORDER BY room_revenue_id LIMIT 10),
o AS ({FK_ORPHANS_SQL})
SELECT 'rejected_row' AS kind, 'room_revenue_id' AS column_name, room_revenue_id AS sample,
       (row_number() OVER (ORDER BY room_revenue_id))::INT AS rank FROM r
UNION ALL
SELECT * FROM (
  SELECT 'orphan_value', column_name, orphan_value::VARCHAR,
         (row_number() OVER (PARTITION BY column_name ORDER BY orphan_value))::INT AS rank FROM o)
WHERE rank <= 5
"""
