"""Shared SQL fragments for the DuckDB reference queries.

The queries implement the definitions as directly as possible, with default parameters inlined, and
use none of the Spark jobs' optimizations. This makes them useful as independent test oracles.
"""

from collections.abc import Sequence

VALID_POINT_FILTER = "abs(x) <= 1e9 AND abs(y) <= 1e9"
POINTS_CTE = (
    f"points AS (SELECT point_id, x, y FROM planar_points WHERE {VALID_POINT_FILTER})"
)

NUMERIC_FIELD_PATTERN = (
    r"[ \t\r]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\r]*"
)
TRIM_CHARS = "' ' || chr(9) || chr(13)"
LINE_POINTS_CTE = f"""points AS (
    SELECT * FROM (
        SELECT line_id AS point_id, file_name,
               try_cast(trim(split_part(line, ',', 1), {TRIM_CHARS}) AS double) AS x,
               try_cast(trim(split_part(line, ',', 2), {TRIM_CHARS}) AS double) AS y
        FROM point_lines WHERE regexp_full_match(line, '{NUMERIC_FIELD_PATTERN},{NUMERIC_FIELD_PATTERN}')
    ) WHERE {VALID_POINT_FILTER})"""


def distance(axes: Sequence[str] = ("x", "y")) -> str:
    """Build an expression for the Euclidean distance between rows ``a`` and ``b``."""
    return (
        "sqrt("
        + " + ".join(f"(a.{axis} - b.{axis}) * (a.{axis} - b.{axis})" for axis in axes)
        + ")"
    )


def within_radius_sql(radius: float | str) -> str:
    """Build the neighbor predicate for rows ``a`` and ``b``. The padded range on ``x`` is only an optimization."""
    return f"b.x BETWEEN a.x - {radius} - 1 AND a.x + {radius} + 1 AND {distance()} <= {radius}"


def centers(set_name: str) -> str:
    """Build a ``centers`` CTE containing the valid centers of one set."""
    return f"centers AS (SELECT center_id, x, y FROM center_sets WHERE set_name = '{set_name}' AND {VALID_POINT_FILTER})"


def neighbor_counts_sql(
    points: str = "points", radius: float | str = 10, by: str | None = None
) -> str:
    """Build a subquery that adds each point's neighbor count, including itself, as ``n_neighbors``."""
    same_group = f"a.{by} = b.{by}" if by else "true"
    return f"""(SELECT a.*, count(*) FILTER ({same_group}) AS n_neighbors
        FROM {points} a JOIN {points} b ON {within_radius_sql(radius)} GROUP BY ALL)"""


def point_cells_sql(points: str = "points", radius: float | str = 10) -> str:
    """Build a subquery that adds each point's grid cell indices as ``i, j``."""
    cell_side = f"({radius} / (2 * sqrt(2)))"
    return f"(SELECT *, floor(x / {cell_side})::bigint AS i, floor(y / {cell_side})::bigint AS j FROM {points})"


def blocks(points: str = "points", radius: float | str = 10, by: str = "0") -> str:
    """Build the ``cells`` CTE of non-empty cells per ``point_set`` and the ``blocks`` CTE that adds ``n3, n7``."""
    return f"""cells AS (SELECT {by} AS point_set, i, j, count(*) AS size FROM {point_cells_sql(points, radius)} GROUP BY ALL),
    blocks AS (
        SELECT a.point_set, a.i, a.j, a.size,
               (sum(b.size) FILTER (abs(di) <= 1 AND abs(dj) <= 1))::bigint AS n3, sum(b.size)::bigint AS n7
        FROM (SELECT *, i + di AS near_i, j + dj AS near_j FROM cells, range(-3, 4) s(di), range(-3, 4) t(dj)) a
        JOIN cells b ON b.point_set = a.point_set AND b.i = near_i AND b.j = near_j
        GROUP BY ALL)"""


CELL_STATUS_EXPR = (
    "CASE WHEN n3 > 5 THEN 'inlier' WHEN n7 <= 5 THEN 'sure' ELSE 'uncertain' END"
)


def bounds(max_neighbors: int | str = 5) -> str:
    """Build the ``n_sure, n_uncertain`` aggregate expressions over ``blocks``."""
    return f"""coalesce(sum(size) FILTER (n7 <= {max_neighbors}), 0)::bigint AS n_sure,
        coalesce(sum(size) FILTER (n3 <= {max_neighbors} AND n7 > {max_neighbors}), 0)::bigint AS n_uncertain"""


def farthest_first_cte(
    name: str,
    points: str,
    k: int | str,
    axes: Sequence[str] = ("x", "y"),
    gap: str = "'inf'",
) -> str:
    """Build the CTE ``name``, which selects centers per ``point_set`` by recursive farthest-first traversal."""
    columns = ", ".join(f"a.{column}" for column in ("point_set", "point_id", *axes))
    return f"""{name}_walk AS (
        SELECT *, row_number() OVER (PARTITION BY point_set ORDER BY gap DESC, point_id) = 1 AS picked
        FROM (SELECT {columns}, 1 AS center_rank, {gap}::double AS gap FROM {points} a) WHERE gap > 0
        UNION ALL
        SELECT *, row_number() OVER (PARTITION BY point_set ORDER BY gap DESC, point_id) = 1
        FROM (
            SELECT {columns}, a.center_rank + 1 AS center_rank, least(a.gap, {distance(axes)}) AS gap
            FROM {name}_walk a JOIN {name}_walk b ON a.point_set = b.point_set AND b.picked
        ) WHERE gap > 0 AND center_rank <= {k}),
    {name} AS (SELECT * EXCLUDE (picked) FROM {name}_walk WHERE picked)"""


def two_stage_kcenter_cte(
    points: str = "points", k: int = 32, axes: Sequence[str] = ("x", "y")
) -> str:
    """Build recursive CTEs that select candidates (``picks``) from 64 groups, then ``centers`` from the candidates."""
    grouped = f"(SELECT *, (point_id % 64 + 64) % 64 AS point_set FROM {points})"
    coreset = "(SELECT * REPLACE (0 AS point_set) FROM picks)"
    return f"{farthest_first_cte('picks', grouped, k, axes)}, {farthest_first_cte('centers', coreset, k, axes)}"


def nearest(
    points: str, id_col: str, centers: str = "centers", axes: Sequence[str] = ("x", "y")
) -> str:
    """Build a subquery that adds the ID of each point's nearest center and the ``distance`` to it."""
    return f"""(SELECT a.*, arg_min(b.{id_col}, ({distance(axes)}, b.{id_col})) AS {id_col},
        min({distance(axes)}) AS distance FROM {points} a, {centers} b GROUP BY ALL)"""


def connected_components_cte(vertices: str) -> str:
    """Build a recursive ``components`` CTE: each vertex with the lowest ID reachable via edges of length <= 10."""
    return f"""links AS MATERIALIZED (
        SELECT a.point_id AS source, b.point_id AS target FROM {vertices} a JOIN {vertices} b ON {within_radius_sql(10)}),
    components(point_id, lowest) USING KEY (point_id) AS (
        SELECT point_id, point_id FROM {vertices}
        UNION ALL
        SELECT target, min(changed.lowest)
        FROM components changed JOIN links ON source = changed.point_id
        JOIN recurring.components known ON known.point_id = target AND changed.lowest < known.lowest
        GROUP BY target)"""
