"""DuckDB reference queries for the jobs in ``clustering``."""

from outskirts.plans.common_sql import (
    POINTS_CTE,
    VALID_POINT_FILTER,
    neighbor_counts_sql,
    blocks,
    bounds,
    centers,
    distance,
    nearest,
    farthest_first_cte,
    two_stage_kcenter_cte,
)

FARTHEST_FIRST = f"""
WITH RECURSIVE {POINTS_CTE}, {farthest_first_cte("picks", "(SELECT *, 0 AS point_set FROM points)", 33)}
SELECT center_rank, point_id, x, y, lead(gap, 1, 0) OVER (ORDER BY center_rank) AS radius
FROM picks QUALIFY center_rank <= 32
"""

KCENTER_CORESET = f"""
WITH RECURSIVE {POINTS_CTE}, {two_stage_kcenter_cte()},
owners AS (
    SELECT a.point_id AS member_id, point_set, arg_min(center_rank, ({distance()}, center_rank)) AS center_rank
    FROM points a JOIN picks b ON point_set = (a.point_id % 64 + 64) % 64 GROUP BY ALL)
SELECT point_set::int AS group_id, center_rank, point_id, x, y, count(*) AS weight
FROM picks JOIN owners USING (point_set, center_rank) GROUP BY ALL
"""

KCENTER_CENTERS = f"WITH RECURSIVE {POINTS_CTE}, {two_stage_kcenter_cte()} SELECT center_rank, point_id, x, y FROM centers"

NEAREST_CENTER = f"""
WITH {POINTS_CTE}, {centers("fine")} SELECT point_id, center_id, distance FROM {nearest("points", "center_id")}
"""

KCENTER_RADIUS = f"""
WITH {POINTS_CTE}, centers AS (SELECT * FROM center_sets WHERE {VALID_POINT_FILTER}),
served AS (SELECT set_name, point_id, min({distance()}) AS distance FROM points a, centers b GROUP BY ALL)
SELECT set_name, n_centers, max(distance) AS radius, first(point_id ORDER BY distance DESC, point_id) AS farthest_id
FROM (SELECT set_name, count(*) AS n_centers FROM centers GROUP BY ALL) LEFT JOIN served USING (set_name) GROUP BY ALL
"""

EXTEND_CENTERS = f"""
WITH RECURSIVE {POINTS_CTE}, {centers("medium")},
served AS (SELECT *, 0 AS point_set FROM {nearest("points", "center_id")}),
{farthest_first_cte("added", "served", 16, gap="distance")}
SELECT center_rank, point_id, x, y, gap FROM added
"""

KCENTER_WITHOUT_OUTLIERS = f"""
WITH RECURSIVE {POINTS_CTE}, inliers AS MATERIALIZED (SELECT * FROM {neighbor_counts_sql()} WHERE n_neighbors > 5),
{two_stage_kcenter_cte("inliers")}
SELECT center_rank, centers.point_id, count(*) AS n_points, max(distance) AS radius
FROM centers JOIN {nearest("inliers", "center_rank")} USING (center_rank) GROUP BY ALL
"""

AUTO_RADIUS_EXACT_OUTLIERS = f"""
WITH RECURSIVE {POINTS_CTE}, {two_stage_kcenter_cte()},
scaled AS MATERIALIZED (SELECT *, max(distance) OVER () AS radius FROM {nearest("points", "center_rank")})
SELECT a.point_id, count(*) AS n_neighbors, radius
FROM scaled a, points b WHERE {distance()} <= radius GROUP BY ALL HAVING n_neighbors <= 5
"""


def _auto_radius_sql(k: int) -> str:
    return f"""(
    WITH RECURSIVE {POINTS_CTE}, {two_stage_kcenter_cte(k=k)},
    found AS MATERIALIZED (SELECT max(distance) AS radius FROM {nearest("points", "center_rank")}),
    scaled AS (SELECT * FROM points, found WHERE radius > 0), {blocks("scaled", "radius")}
    SELECT {k} AS k, * FROM found LEFT JOIN (SELECT {bounds()} FROM blocks) ON radius > 0)"""


AUTO_RADIUS_SWEEP = " UNION ALL ".join(_auto_radius_sql(k) for k in (8, 16, 32, 64))

CLUSTER_PROFILE = f"""
WITH {POINTS_CTE}, {centers("medium")}
SELECT center_id, count(point_id) AS n_points, count(*) FILTER (n_neighbors <= 5) AS n_outliers,
       avg(distance) AS mean_distance, list(distance ORDER BY distance)[(count(*) + 1) // 2] AS median_distance,
       max(distance) AS radius
FROM centers LEFT JOIN {nearest(neighbor_counts_sql(), "center_id")} USING (center_id) GROUP BY center_id
"""

KCENTER_NOVELTY_MODEL = f"""
WITH RECURSIVE {POINTS_CTE}, {two_stage_kcenter_cte(k=64)},
model AS (SELECT center_rank, max(distance) AS radius FROM {nearest("points", "center_rank")} GROUP BY ALL),
feed AS (SELECT DISTINCT feed_id, x, y FROM point_feed WHERE {VALID_POINT_FILTER})
SELECT feed_id, center_rank, distance, radius, distance > radius AS is_novel
FROM {nearest("feed", "center_rank")} JOIN model USING (center_rank)
"""

KMEANS_FROM_KCENTER = f"""
WITH RECURSIVE {POINTS_CTE}, {two_stage_kcenter_cte()},
steps AS (
    SELECT 0 AS step, center_rank, x, y FROM centers
    UNION ALL
    SELECT step + 1, center_rank, coalesce(avg(member.x), steps.x), coalesce(avg(member.y), steps.y)
    FROM steps LEFT JOIN {nearest("points", "center_rank", "steps")} member USING (center_rank)
    WHERE step < 10 GROUP BY step, center_rank, steps.x, steps.y),
means AS (SELECT center_rank, x, y FROM steps WHERE step = 10)
SELECT center_rank, means.x, means.y, count(point_id) AS n_points, if(max(distance) < 1e-6, 0, max(distance)) AS radius
FROM means LEFT JOIN {nearest("points", "center_rank", "means")} USING (center_rank) GROUP BY ALL
"""
