"""DuckDB reference queries for the jobs in ``outliers``."""

from outskirts.plans.common_sql import (
    POINTS_CTE,
    CELL_STATUS_EXPR,
    neighbor_counts_sql,
    blocks,
    bounds,
    connected_components_cte,
    distance,
    point_cells_sql,
    nearest,
    within_radius_sql,
)

_SPLIT = f"""{POINTS_CTE}, counted AS MATERIALIZED {neighbor_counts_sql()},
outliers AS (SELECT * FROM counted WHERE n_neighbors <= 5),
inliers AS (SELECT point_id, point_id AS inlier_id, x, y FROM counted WHERE n_neighbors > 5)"""

_REACHES = f"""{POINTS_CTE}, reaches AS (
    SELECT a.*, min({distance()}, 6)[6] AS reach FROM points a, points b GROUP BY a.point_id, a.x, a.y)"""


def _neighbor_counts_by_radius_sql(radii: list[int]) -> str:
    return " UNION ALL ".join(
        f"SELECT *, {radius} AS radius FROM {neighbor_counts_sql(radius=radius)}"
        for radius in radii
    )


RADIUS_PAIRS = f"""
WITH {POINTS_CTE}, positions AS (SELECT x, y, min(point_id) AS id, count(*) AS n FROM points GROUP BY ALL)
SELECT a.id AS id_a, b.id AS id_b, {distance()} AS distance, a.n * b.n AS n_pairs
FROM positions a JOIN positions b ON {within_radius_sql(2)} AND least(a.id, b.id) != b.id
UNION ALL
SELECT id, id, 0, n * (n - 1) // 2 FROM positions WHERE n > 1
"""

NEIGHBOR_COUNTS = (
    f"WITH {POINTS_CTE} SELECT point_id, n_neighbors FROM {neighbor_counts_sql()}"
)

EXACT_OUTLIERS = (
    f"WITH {POINTS_CTE} SELECT * FROM {neighbor_counts_sql()} WHERE n_neighbors <= 5"
)

EXACT_OUTLIER_COUNT = f"SELECT count(*) AS n_outliers FROM ({EXACT_OUTLIERS})"

TOP_OUTLIERS = f"{EXACT_OUTLIERS} ORDER BY n_neighbors, point_id LIMIT 20"

RESOLVE_UNCERTAIN_POINTS = f"""
WITH {POINTS_CTE}, {blocks()}
SELECT point_id, n3, n7, n_neighbors, n_neighbors <= 5 AS is_outlier
FROM {point_cells_sql(neighbor_counts_sql())} JOIN blocks USING (i, j) WHERE {CELL_STATUS_EXPR} = 'uncertain'
"""

ISOLATED_EVENTS = f"""
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS number, event_id, user_id, event_type, value,
           (epoch_us(ts) - epoch_us(TIMESTAMP '2024-01-01')) / 3.6e9 AS x, value AS y
    FROM events WHERE ts IS NOT NULL AND abs(value) <= 1e9)
SELECT event_id, user_id, event_type, value, n_neighbors FROM {neighbor_counts_sql()} WHERE n_neighbors <= 5
"""

MOST_ISOLATED_POINTS = f"""
WITH {_REACHES}
SELECT (row_number() OVER (ORDER BY reach DESC, point_id))::int AS place, *
FROM reaches WHERE reach IS NOT NULL QUALIFY place <= 100
"""

RADIUS_FOR_OUTLIER_SHARE = f"""
WITH {_REACHES},
tried AS (
    SELECT radius, count(*) FILTER (reach > radius) AS n_outliers, count(*) AS n_points
    FROM reaches, (SELECT DISTINCT greatest(ceil(reach), 1)::bigint AS radius FROM reaches WHERE reach IS NOT NULL)
    GROUP BY ALL)
SELECT (SELECT count(*) FROM points) AS n_points, min(radius) AS radius, max(n_outliers) AS n_outliers
FROM tried WHERE n_outliers <= n_points * 3 // 100
"""

OUTLIER_NEAREST_INLIER = f"""
WITH {_SPLIT}
SELECT point_id, outliers.n_neighbors, inlier_id, distance
FROM outliers LEFT JOIN {nearest("outliers", "inlier_id", "inliers")} USING (point_id)
"""

PEEL_OUTLIERS = f"""
WITH RECURSIVE {POINTS_CTE},
links AS MATERIALIZED (SELECT a.point_id AS source, b.point_id AS target FROM points a JOIN points b ON {within_radius_sql(10)}),
peels AS (
    SELECT source AS point_id, 1 AS peel_round, count(*) AS n_neighbors FROM links GROUP BY source
    UNION ALL
    SELECT source, a.peel_round + 1, count(*)
    FROM links JOIN peels a ON a.point_id = source JOIN peels b ON b.point_id = target
    WHERE a.n_neighbors > 5 AND b.n_neighbors > 5 AND EXISTS (FROM peels WHERE n_neighbors <= 5)
    GROUP BY source, a.peel_round)
SELECT * FROM peels WHERE n_neighbors <= 5
"""

DENSITY_CLUSTERS = f"""
WITH RECURSIVE {_SPLIT}, {connected_components_cte("inliers")},
attached AS (
    SELECT near.point_id, lowest FROM {nearest("outliers", "inlier_id", "inliers")} near
    JOIN components ON components.point_id = inlier_id WHERE distance <= 10)
SELECT point_id, 'core' AS kind, lowest AS cluster_id FROM components
UNION ALL
SELECT point_id, if(lowest IS NULL, 'noise', 'border'), lowest FROM outliers LEFT JOIN attached USING (point_id)
"""

OUTLIER_GROUPS = f"""
WITH RECURSIVE {_SPLIT}, {connected_components_cte("outliers")}
SELECT lowest AS group_id, count(*) AS n_points, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM outliers JOIN components USING (point_id) GROUP BY ALL
"""

EXACT_OUTLIER_SWEEP = f"""
WITH {POINTS_CTE}, counted AS MATERIALIZED ({_neighbor_counts_by_radius_sql([2, 5, 10, 20, 40])}), {blocks("counted", "radius", by="radius")},
settings AS (SELECT * FROM unnest([2, 5, 10, 20, 40]) r(radius), unnest([1, 5, 25]) m(max_neighbors)),
exact AS (
    SELECT radius, max_neighbors, count(*) FILTER (n_neighbors <= max_neighbors) AS n_outliers
    FROM settings LEFT JOIN counted USING (radius) GROUP BY ALL)
SELECT radius, max_neighbors, n_outliers, {bounds("max_neighbors")}
FROM exact LEFT JOIN blocks ON point_set = radius GROUP BY ALL
"""

TUNE_OUTLIER_PARAMS = f"""
WITH {POINTS_CTE}, counted AS ({_neighbor_counts_by_radius_sql([5, 10, 20, 40])}),
settings AS (SELECT * FROM unnest([5, 10, 20, 40]) r(radius), unnest([1, 5, 10, 25]) m(max_neighbors)),
scores AS (
    SELECT radius, max_neighbors,
           count(*) FILTER (n_neighbors <= max_neighbors AND is_anomaly) AS tp,
           count(*) FILTER (n_neighbors <= max_neighbors AND NOT is_anomaly) AS fp,
           count(*) FILTER (n_neighbors > max_neighbors AND is_anomaly) AS fn
    FROM settings LEFT JOIN (counted JOIN point_reviews USING (point_id)) USING (radius) GROUP BY ALL)
SELECT *, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
       row_number() OVER (ORDER BY f1 DESC, radius, max_neighbors) = 1 AS is_best
FROM scores
"""

LOCAL_OUTLIER_FACTORS = f"""
WITH {POINTS_CTE}, positions AS MATERIALIZED (SELECT x, y, min(point_id) AS id FROM points GROUP BY ALL),
nearest AS MATERIALIZED (
    SELECT id, unnest(ten) AS other FROM (
        SELECT a.id, arg_min(b.id, ({distance()}, b.x, b.y), 10) AS ten
        FROM positions a, positions b WHERE a.id != b.id GROUP BY a.id HAVING count(*) >= 10)),
links AS (
    SELECT nearest.id, other, {distance()} AS distance
    FROM nearest JOIN positions a USING (id) JOIN positions b ON b.id = other),
reaches AS (SELECT id, max(distance) AS k_distance FROM links GROUP BY id),
spreads AS (
    SELECT links.id, greatest(avg(greatest(distance, k_distance)), 1e-12) AS spread
    FROM links JOIN reaches ON reaches.id = other GROUP BY links.id),
factors AS (
    SELECT links.id, avg(a.spread / b.spread) AS outlier_factor
    FROM links JOIN spreads a USING (id) JOIN spreads b ON b.id = other GROUP BY links.id)
SELECT point_id, k_distance, outlier_factor
FROM points JOIN positions USING (x, y) LEFT JOIN reaches USING (id) LEFT JOIN factors USING (id)
"""
