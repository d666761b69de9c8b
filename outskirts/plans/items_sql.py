"""DuckDB reference queries for the non-sampling jobs in ``items``."""

_ITEMS_CTE = "items AS (SELECT * FROM item_log WHERE item IS NOT NULL)"

FIRST_N_ITEMS = f"""
WITH {_ITEMS_CTE}
SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS stream_index, item
FROM items QUALIFY stream_index < count(*) OVER () * 80 // 100
"""

ITEM_COUNTS = (
    f"WITH {_ITEMS_CTE} SELECT item, count(*) AS n_occurrences FROM items GROUP BY ALL"
)

EXACT_FREQUENT_ITEMS = f"""
WITH {_ITEMS_CTE}
SELECT item, count(*) AS n_occurrences,
       (row_number() OVER (
           ORDER BY CASE WHEN regexp_full_match(item, '[+-]?[0-9]{{1,18}}') THEN item::bigint END NULLS LAST, item
       ))::int AS place
FROM items GROUP BY item HAVING count(*) >= 15e-3 * (SELECT count(*) FROM items)
"""

FREQUENT_ITEMS_SWEEP = f"""
WITH {_ITEMS_CTE}, numbered AS (SELECT item, row_number() OVER (ORDER BY seq) AS number FROM items),
prefixes AS (
    SELECT prefix_percent, n_all, n_all * prefix_percent // 100 AS n
    FROM unnest([1, 10, 50, 100]) p(prefix_percent), (SELECT count(*) AS n_all FROM items)),
counts AS (
    SELECT prefix_percent, item, count(*) FILTER (number <= n) AS in_prefix, count(*) AS in_all
    FROM prefixes, numbered GROUP BY ALL HAVING in_prefix > 0)
SELECT prefix_percent, phi_permille, n, count(item) AS n_distinct,
       count(*) FILTER (in_prefix >= phi_permille / 1000 * n) AS n_frequent,
       count(*) FILTER (in_prefix >= phi_permille / 1000 * n AND in_all >= phi_permille / 1000 * n_all) AS n_confirmed
FROM prefixes LEFT JOIN counts USING (prefix_percent), unnest([1, 5, 15, 50]) f(phi_permille) GROUP BY ALL
"""

FREQUENT_ITEMS_PER_ENDPOINT = f"""
WITH {_ITEMS_CTE}
SELECT endpoint, item, count(*) AS n_occurrences, (sum(count(*)) OVER (PARTITION BY endpoint))::bigint AS n_endpoint,
       sum(count(*)) OVER (PARTITION BY item) >= 15e-3 * sum(count(*)) OVER () AS frequent_overall
FROM items GROUP BY endpoint, item QUALIFY n_occurrences >= 15e-3 * n_endpoint
"""

FREQUENT_ITEM_CHANGES = f"""
WITH {_ITEMS_CTE},
days AS (
    SELECT make_timestamp(epoch_us(received_at))::date AS log_date, item, count(*) AS n,
           count(*) >= 15e-3 * sum(count(*)) OVER (PARTITION BY log_date) AS frequent
    FROM items GROUP BY log_date, item)
SELECT log_date, item, coalesce(today.n, 0) AS n_occurrences, coalesce(earlier.n, 0) AS n_day_before,
       CASE WHEN today.frequent AND earlier.frequent THEN 'steady'
            WHEN today.frequent THEN 'new'
            ELSE 'gone' END AS trend
FROM days today FULL JOIN (SELECT * REPLACE (log_date + 1 AS log_date) FROM days) earlier USING (log_date, item)
WHERE (today.frequent OR earlier.frequent) AND log_date IN (SELECT log_date FROM days)
"""

ITEM_AUDIT = r"""
SELECT endpoint,
       CASE WHEN item IS NULL THEN 'missing'
            WHEN regexp_full_match(item, '0|-?[1-9][0-9]*') THEN 'canonical'
            WHEN regexp_full_match(item, '[ \t]*[+-]?[0-9]+[ \t]*') THEN 'variant'
            ELSE 'other' END AS form,
       count(*) AS n_rows, count(DISTINCT item) AS n_items, min(seq) AS first_seq
FROM item_log GROUP BY ALL
"""
