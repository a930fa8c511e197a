"""Reference SQL (DuckDB dialect) for hotel resolution and registration, used to test the Spark plans."""

_NORM = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

RESOLVE_HOTELS_SQL = f"""
WITH dim AS (SELECT {_NORM.format(c="hotel_name")} AS n, MAX(hotel_id) AS id FROM dim_hotel GROUP BY ALL),
own AS (SELECT {_NORM.format(c="hotel_name")} AS o FROM dim_hotel WHERE hotel_id = 1),
names AS (SELECT DISTINCT competitor_hotel_name FROM price_snapshots),
x AS (SELECT competitor_hotel_name, {_NORM.format(c="competitor_hotel_name")} AS n FROM names)
SELECT x.competitor_hotel_name,
       (CASE WHEN contains(x.n, 'muong thanh') OR contains(x.n, 'mường thanh') THEN 2
             WHEN contains(x.n, 'sala') THEN 3
             WHEN contains(x.n, 'stella maris') THEN 4
             WHEN contains(x.n, 'novotel') THEN 5
             WHEN x.n = (SELECT o FROM own) THEN 1
             ELSE dim.id END)::INT AS hotel_id
FROM x LEFT JOIN dim ON x.n = dim.n
"""

REGISTER_HOTELS_SQL = f"""
WITH r AS ({RESOLVE_HOTELS_SQL}),
u AS (SELECT s.competitor_hotel_name AS name, s.snapshot_datetime AS t, s.snapshot_id AS i,
             {_NORM.format(c="s.competitor_hotel_name")} AS n
      FROM price_snapshots s JOIN r ON s.competitor_hotel_name = r.competitor_hotel_name
      WHERE r.hotel_id IS NULL),
g AS (SELECT n, arg_min(name, (t, i)) AS name, MIN((t, i)) AS first FROM u GROUP BY n),
start AS (SELECT GREATEST(MAX(hotel_id), 5) AS s FROM dim_hotel)
SELECT ((SELECT s FROM start) + row_number() OVER (ORDER BY first, n))::INT AS hotel_id, 'AUTO_GEN' AS hotel_code,
       regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS hotel_name, 'Competitor' AS hotel_type, 0 AS star_rating, 0 AS total_rooms,
       'Unknown' AS address, 'Unknown' AS location_area, 0 AS distance_to_beach_m, 0 AS has_pool, 0 AS has_spa,
       0 AS has_restaurant, 'Scraper Auto-Discovery' AS data_source
FROM g
"""
