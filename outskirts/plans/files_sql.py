"""DuckDB reference queries for the jobs in ``files``."""

from outskirts.plans.common_sql import (
    NUMERIC_FIELD_PATTERN,
    LINE_POINTS_CTE,
    TRIM_CHARS,
    neighbor_counts_sql,
    blocks,
    bounds,
    farthest_first_cte,
)

_VALIDATED_LINES_CTE = f"""checked AS (
    SELECT line_id, file_name, string_split(line, ',') AS fields,
           [try_cast(trim(field, {TRIM_CHARS}) AS double) FOR field IN fields] AS coords,
           CASE WHEN coalesce(trim(line, {TRIM_CHARS}), '') = '' THEN 'blank'
                WHEN NOT list_bool_and([regexp_full_match(field, '{NUMERIC_FIELD_PATTERN}') FOR field IN fields]) THEN 'not_numeric'
                WHEN list_bool_or([coalesce(abs(value) > 1e9, true) FOR value IN coords]) THEN 'out_of_range'
                WHEN len(fields) != 2 THEN 'wrong_arity'
                ELSE 'ok' END AS verdict
    FROM point_lines)"""

READ_POINTS = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT line_id, generate_subscripts(coords, 1)::int AS axis, len(coords)::int AS n_dims, unnest(coords) AS coordinate
FROM checked WHERE verdict IN ('ok', 'wrong_arity')
"""

POINT_FILE_AUDIT = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT file_name, verdict, count(*) AS n_lines, min(line_id) AS first_line_id FROM checked GROUP BY ALL
"""

CLEAN_POINT_FILES = f"WITH {LINE_POINTS_CTE} SELECT file_name, x, y FROM {neighbor_counts_sql()} WHERE n_neighbors > 5"

OUTLIERS_PER_FILE = f"""
WITH {LINE_POINTS_CTE}, {blocks(by="file_name")},
files AS (SELECT file_name, count(*) AS n_lines FROM point_lines GROUP BY ALL),
exact AS (SELECT file_name, count(*) AS n FROM {neighbor_counts_sql(by="file_name")} WHERE n_neighbors <= 5 GROUP BY ALL)
SELECT file_name, coalesce(sum(size), 0)::bigint AS n_points, n_lines - n_points AS n_rejected,
       coalesce(n, 0) AS n_outliers, {bounds()}
FROM files LEFT JOIN exact USING (file_name) LEFT JOIN blocks ON point_set = file_name
GROUP BY file_name, n_lines, n
"""

AUTO_RADIUS_PER_FILE = f"""
WITH RECURSIVE {LINE_POINTS_CTE}, {farthest_first_cte("picks", "(SELECT *, file_name AS point_set FROM points)", 17)},
radii AS (
    SELECT point_set AS file_name, coalesce(max(gap) FILTER (center_rank = 17), 0) AS radius FROM picks GROUP BY ALL),
scaled AS (SELECT * FROM points JOIN radii USING (file_name) WHERE radius > 0),
{blocks("scaled", "radius", by="file_name")}
SELECT file_name, n_points, radius, n_sure, n_uncertain
FROM (SELECT file_name, count(*) AS n_points FROM points GROUP BY ALL) JOIN radii USING (file_name)
LEFT JOIN (SELECT point_set AS file_name, {bounds()} FROM blocks GROUP BY ALL) USING (file_name)
"""
