"""DuckDB reference queries for the jobs in ``grid``."""

from outskirts.plans.common_sql import (
    POINTS_CTE,
    CELL_STATUS_EXPR,
    blocks,
    bounds,
    point_cells_sql,
)

POINT_COUNT = f"""
WITH {POINTS_CTE}
SELECT count(*) AS n_points, (SELECT count(*) FROM planar_points) - count(*) AS n_rejected,
       count(DISTINCT (x + 0, y + 0)) AS n_positions,
       min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM points
"""

ASSIGN_CELLS = f"WITH {POINTS_CTE} SELECT * FROM {point_cells_sql()}"

CELL_COUNTS = f"WITH {POINTS_CTE} SELECT i, j, count(*) AS size FROM {point_cells_sql()} GROUP BY ALL"

SMALLEST_CELLS = f"{CELL_COUNTS} ORDER BY size, i, j LIMIT 20"

CELL_NEIGHBORHOODS = (
    f"WITH {POINTS_CTE}, {blocks()} SELECT i, j, size, n3, n7 FROM blocks"
)

CLASSIFY_CELLS = f"WITH {POINTS_CTE}, {blocks()} SELECT i, j, size, n3, n7, {CELL_STATUS_EXPR} AS status FROM blocks"

APPROX_OUTLIERS = f"""
WITH {POINTS_CTE}, {blocks()} SELECT coalesce(sum(size), 0)::bigint AS n_points, {bounds()} FROM blocks
"""

LABEL_POINTS = f"""
WITH {POINTS_CTE}, {blocks()}
SELECT point_id, x, y, i, j, {CELL_STATUS_EXPR} AS status FROM {point_cells_sql()} JOIN blocks USING (i, j)
"""

GRID_OUTLIER_RUNS = f"""
WITH {POINTS_CTE},
runs AS (
    SELECT run_id,
           CASE WHEN regexp_full_match(d_arg, '[0-9.]{{1,9}}') THEN try_cast(d_arg AS double) END AS d,
           CASE WHEN regexp_full_match(m_arg, '[0-9]{{1,9}}') THEN m_arg::bigint END AS m,
           CASE WHEN coalesce(d, 0) = 0 THEN 'bad_d' WHEN coalesce(m, 0) = 0 THEN 'bad_m' ELSE 'ok' END AS verdict
    FROM outlier_runs),
copies AS (SELECT * FROM points, (SELECT DISTINCT d FROM runs WHERE verdict = 'ok')),
{blocks("copies", "d", by="d")}
SELECT run_id, verdict, {bounds("m")} FROM runs LEFT JOIN blocks ON point_set = d WHERE verdict = 'ok' GROUP BY ALL
UNION ALL
SELECT run_id, verdict, NULL, NULL FROM runs WHERE verdict != 'ok'
"""

FREQUENT_CELLS = f"""
WITH {POINTS_CTE}, positions AS (SELECT i, j, x, y, count(*) AS n FROM {point_cells_sql()} GROUP BY ALL)
SELECT i, j, sum(n)::bigint AS size, count(*) AS n_positions,
       first(x ORDER BY n DESC, x, y) AS top_x, first(y ORDER BY n DESC, x, y) AS top_y, max(n) AS top_count
FROM positions GROUP BY i, j HAVING sum(n) >= 15e-4 * (SELECT count(*) FROM points)
"""
