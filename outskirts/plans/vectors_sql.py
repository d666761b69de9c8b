"""DuckDB reference queries for the jobs in ``vectors``."""

from outskirts.plans.common_sql import distance, nearest, two_stage_kcenter_cte

_AXES = [f"c{dim}" for dim in range(1, 9)]
_POINTS_CTE = f"""points AS (
    SELECT vector_id AS point_id, {", ".join(f"coords[{axis[1:]}] AS {axis}" for axis in _AXES)}
    FROM vector_points WHERE len(coords) = 8 AND {" AND ".join(f"abs({axis}) <= 1e9" for axis in _AXES)})"""

VECTOR_RADIUS_PAIRS = f"""
WITH {_POINTS_CTE}
SELECT a.point_id AS id_a, b.point_id AS id_b, {distance(_AXES)} AS distance
FROM points a, points b WHERE id_a < id_b AND distance <= 1.5
"""

VECTOR_POSITION_PAIRS = f"""
WITH {_POINTS_CTE},
positions AS (SELECT {", ".join(_AXES)}, min(point_id) AS id, count(*) AS n FROM points GROUP BY ALL)
SELECT a.id AS id_a, b.id AS id_b, {distance(_AXES)} AS distance,
       if(a.id = b.id, a.n * (a.n - 1) // 2, a.n * b.n) AS n_pairs
FROM positions a, positions b WHERE id_a <= id_b AND distance <= 1.5 AND n_pairs > 0
"""

VECTOR_NEIGHBOR_COUNTS = f"""
WITH {_POINTS_CTE}
SELECT a.point_id AS vector_id, count(*) AS n_neighbors
FROM points a, points b WHERE {distance(_AXES)} <= 4 GROUP BY ALL
"""

VECTOR_OUTLIERS = f"{VECTOR_NEIGHBOR_COUNTS} HAVING n_neighbors <= 5"

_PEERS_SQL = " UNION ALL ".join(
    f"""SELECT a.point_id AS vector_id, {axis[1:]} AS axis, a.{axis} AS coordinate, b.{axis} AS value
    FROM outliers a, points b WHERE {distance([other for other in _AXES if other != axis])} <= 4"""
    for axis in _AXES
)

OUTLIER_AXIS_CAUSES = f"""
WITH {_POINTS_CTE},
outliers AS MATERIALIZED (
    SELECT a.* FROM points a, points b WHERE {distance(_AXES)} <= 4 GROUP BY ALL HAVING count(*) <= 5)
SELECT vector_id, axis, coordinate, count(*) AS n_peers, count(*) > 5 AS is_cause,
       if(count(*) > 5, list_sort(list(value))[(count(*) + 1) // 2], NULL) AS typical_value
FROM ({_PEERS_SQL}) GROUP BY ALL
"""

VECTOR_KCENTER = f"""
WITH RECURSIVE {_POINTS_CTE}, {two_stage_kcenter_cte(axes=_AXES)}
SELECT center_rank, centers.point_id AS vector_id, count(*) AS n_points, max(distance) AS radius
FROM centers JOIN {nearest("points", "center_rank", axes=_AXES)} USING (center_rank) GROUP BY ALL
"""
