"""DuckDB reference queries for zone extents and pickup density."""

from kerbline.plans.features_sql import ROTATED_CTES
from kerbline.plans.shared_sql import POOLED_CTE, nearest_zone_sql

_IN_CITY_PREDICATE = "pickup_longitude BETWEEN -74.03 AND -73.75 AND pickup_latitude BETWEEN 40.63 AND 40.85"

ZONE_FOOTPRINTS = f"""
SELECT zone_id, count(id) AS n_pickups,
       min(pickup_latitude) AS min_latitude, max(pickup_latitude) AS max_latitude,
       min(pickup_longitude) AS min_longitude, max(pickup_longitude) AS max_longitude
FROM zone_centers
LEFT JOIN (SELECT *, {nearest_zone_sql("pickup")} AS zone_id FROM trips WHERE {_IN_CITY_PREDICATE})
USING (zone_id)
GROUP BY zone_id"""

ROTATED_DENSITY_GRID = f"""
WITH {POOLED_CTE}, {ROTATED_CTES}
SELECT floor(1000 * pickup_pca0)::BIGINT AS pca0_cell,
       floor(1000 * pickup_pca1)::BIGINT AS pca1_cell, count(*) AS n_points
FROM rotated WHERE split = 'train' AND {_IN_CITY_PREDICATE} GROUP BY ALL"""
