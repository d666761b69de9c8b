"""DuckDB reference queries over full tables for the final results of the non-sampling jobs in ``streams``."""

from outskirts.plans.common_sql import (
    POINTS_CTE,
    CELL_STATUS_EXPR,
    VALID_POINT_FILTER,
    neighbor_counts_sql,
    blocks,
    centers,
    nearest,
    within_radius_sql,
)

_LINES_CTE = """lines AS (
    SELECT batch_id, generate_subscripts(payload, 1)::int AS line_no, batch_time, unnest(payload) AS item
    FROM (
        SELECT DISTINCT batch_id, make_timestamp(epoch_us(batch_time)) AS batch_time,
               [line FOR line IN payload IF line IS NOT NULL] AS payload
        FROM item_batches))"""

_FEED_CTE = f"""feed AS (
    SELECT DISTINCT feed_id, x, y, make_timestamp(epoch_us(observed_at)) AS observed,
           observed::date AS observed_date, epoch_us(received_at) - epoch_us(observed_at) AS delay
    FROM point_feed WHERE {VALID_POINT_FILTER}),
on_time AS (SELECT * FROM feed WHERE delay BETWEEN 0 AND 3600000000)"""

READ_ITEM_STREAM = f"WITH {_LINES_CTE} SELECT * FROM lines"

STREAM_FIRST_N = f"""
WITH {_LINES_CTE}
SELECT row_number() OVER (ORDER BY batch_id, line_no) - 1 AS stream_index, item
FROM lines QUALIFY stream_index < count(*) OVER () * 80 // 100
"""

STREAM_ITEM_COUNTS = (
    f"WITH {_LINES_CTE} SELECT item, count(*) AS n_occurrences FROM lines GROUP BY ALL"
)

STREAM_WINDOW_FREQUENT_ITEMS = """
WITH windowed AS (
    SELECT item, time_bucket(INTERVAL 6 HOUR, make_timestamp(epoch_us(sent_at))) - to_hours(6 * back) AS window_start
    FROM item_log, range(4) r(back)
    WHERE item IS NOT NULL AND epoch_us(received_at) - epoch_us(sent_at) BETWEEN 0 AND 3600000000)
SELECT window_start, item, count(*) AS n_occurrences,
       (sum(count(*)) OVER (PARTITION BY window_start))::bigint AS n_window
FROM windowed GROUP BY window_start, item QUALIFY n_occurrences >= 15e-3 * n_window
"""

STREAM_GRID_OUTLIERS = f"""
WITH {_FEED_CTE}, {blocks("feed")} SELECT i, j, size, n3, n7, {CELL_STATUS_EXPR} AS status FROM blocks WHERE status != 'inlier'
"""

STREAM_WINDOW_OUTLIERS = f"""
WITH {_FEED_CTE}
SELECT feed_id, observed_date, n_neighbors FROM {neighbor_counts_sql("on_time", by="observed_date")} WHERE n_neighbors <= 5
"""

STREAM_RECENT_OUTLIERS = f"""
WITH {_FEED_CTE}
SELECT a.feed_id, a.observed AS observed_at,
       count(*) FILTER (b.observed BETWEEN a.observed - INTERVAL 6 HOUR AND a.observed) AS n_recent
FROM on_time a JOIN on_time b ON {within_radius_sql(10)} GROUP BY ALL HAVING n_recent <= 5
"""

STREAM_SCORE_POINTS = f"""
WITH {_FEED_CTE}, {POINTS_CTE}
SELECT feed_id, a.x, a.y, 1 + count(point_id) AS n_neighbors
FROM feed a LEFT JOIN points b ON {within_radius_sql(10)} GROUP BY ALL HAVING n_neighbors <= 5
"""

STREAM_CENTER_RADIUS = f"""
WITH {_FEED_CTE}, {centers("medium")}
SELECT observed_date, center_id, count(*) AS n_points, max(distance) AS radius
FROM {nearest("feed", "center_id")} WHERE observed_date IS NOT NULL GROUP BY ALL
"""
