"""DuckDB SQL equivalents of the queries in `sites`, using distances within latitude bands."""

from airloom.plans.hourly_sql import HOURLY_OZONE

# Half a degree of latitude exceeds 50 km, the largest search radius used by these queries.
_DISTANCES = """
located AS (
    SELECT id, coordinates.latitude AS lat, coordinates.longitude AS lon FROM stations
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat <> 0 OR lon <> 0)
),
distances AS (
    SELECT a.id AS location_id, b.id AS neighbour_id, 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat))
            * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
    FROM located a JOIN located b ON b.lat BETWEEN a.lat - 0.5 AND a.lat + 0.5 AND a.id <> b.id
)"""

NEAREST_STATIONS = f"""
WITH {_DISTANCES}
SELECT location_id, row_number() OVER (
        PARTITION BY location_id ORDER BY round(distance_km, 6), neighbour_id)::INT AS rank,
    neighbour_id, distance_km
FROM distances WHERE round(distance_km, 6) <= 50 QUALIFY rank <= 3
"""

NEIGHBOUR_AGREEMENT = f"""
WITH {HOURLY_OZONE}
SELECT p.location_id, p.neighbour_id, count(*) AS shared_hours, avg(a.mean) AS station_mean,
    avg(b.mean) AS neighbour_mean, avg(abs(a.mean - b.mean)) AS mean_abs_difference,
    CASE WHEN least(stddev_samp(a.mean), stddev_samp(b.mean)) >= 1e-9
        THEN corr(a.mean, b.mean) END AS correlation
FROM ({NEAREST_STATIONS}) p
JOIN hourly_ozone a ON a.location_id = p.location_id
JOIN hourly_ozone b ON b.location_id = p.neighbour_id AND a.hour = b.hour
GROUP BY 1, 2 HAVING count(*) >= 24
"""

COLOCATED_SITES = f"""
WITH RECURSIVE {_DISTANCES},
links AS (SELECT * FROM distances WHERE round(distance_km, 6) <= 1),
reachable(origin, reached) AS (
    SELECT id, id FROM stations
    UNION
    SELECT origin, neighbour_id FROM reachable JOIN links ON reached = location_id
)
SELECT origin AS location_id, min(reached) AS site_id, count(*) AS site_size
FROM reachable GROUP BY origin
"""
