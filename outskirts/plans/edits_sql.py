"""DuckDB reference queries for the jobs in ``edits``, using full recomputation before and after the edits."""

from outskirts.plans.common_sql import (
    POINTS_CTE,
    VALID_POINT_FILTER,
    neighbor_counts_sql,
    point_cells_sql,
)

_MERGED = f"""{POINTS_CTE},
winners AS (
    SELECT * FROM point_edits WHERE is_delete OR ({VALID_POINT_FILTER})
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY edited_at DESC, edit_id DESC) = 1),
merged AS (
    SELECT *, 'kept' AS origin FROM points ANTI JOIN winners USING (point_id)
    UNION ALL
    SELECT point_id, x, y, if(point_id IN (SELECT point_id FROM points), 'updated', 'inserted')
    FROM winners WHERE NOT is_delete)"""

MERGE_POINT_EDITS = f"WITH {_MERGED} SELECT * FROM merged"

UPDATE_CELL_COUNTS = f"""
WITH {_MERGED}, both_sets AS (SELECT x, y, true AS is_old FROM points UNION ALL SELECT x, y, false FROM merged)
SELECT i, j, count(*) FILTER (is_old) AS size_before, count(*) FILTER (NOT is_old) AS size_after
FROM {point_cells_sql("both_sets")} GROUP BY ALL HAVING size_before != size_after
"""

UPDATE_OUTLIERS = f"""
WITH {_MERGED},
earlier AS (SELECT * FROM {neighbor_counts_sql("points")} WHERE n_neighbors <= 5),
later AS (SELECT * FROM {neighbor_counts_sql("merged")} WHERE n_neighbors <= 5)
SELECT *, point_id IN (SELECT point_id FROM winners) AS was_edited FROM (
    SELECT point_id, 'entered' AS transition, n_neighbors FROM later ANTI JOIN earlier USING (point_id)
    UNION ALL
    SELECT point_id, 'left', n_neighbors FROM earlier ANTI JOIN later USING (point_id))
"""
