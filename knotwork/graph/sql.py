"""DuckDB queries for page graph neighbourhoods. They enumerate every pair, so they only suit small tables."""

from knotwork.operators.sql import LINK_EDGES

_SIMPLE_EDGES = (
    f"SELECT src, dst FROM ({LINK_EDGES}) WHERE src != dst AND src != 0 AND dst != 0"
)

RELATED_PAGES = f"""
    WITH edges AS (SELECT *, count(*) OVER (PARTITION BY dst) AS n_sources FROM ({_SIMPLE_EDGES})),
    related AS (
        SELECT a.dst AS wid, b.dst AS related_wid, count(*) AS n_shared,
               count(*) / (min(a.n_sources + b.n_sources) - count(*)) AS similarity
        FROM edges a JOIN edges b ON a.src = b.src AND a.dst != b.dst GROUP BY ALL HAVING n_shared >= 2)
    SELECT wid, (row_number() OVER (PARTITION BY wid ORDER BY similarity DESC, related_wid))::INT AS place,
           related_wid, n_shared, similarity
    FROM related QUALIFY place <= 5
"""

LINK_TRIANGLES = f"""
    WITH around AS (SELECT DISTINCT unnest([src, dst]) AS wid, unnest([dst, src]) AS other FROM ({_SIMPLE_EDGES})),
    closed AS (
        SELECT a.wid, count(*) AS n
        FROM around a JOIN around b ON b.wid = a.wid AND a.other < b.other
        JOIN around c ON c.wid = a.other AND c.other = b.other GROUP BY ALL)
    SELECT wid, n_neighbours, coalesce(n, 0) AS n_triangles,
           2 * n_triangles / greatest(n_neighbours * (n_neighbours - 1), 1) AS clustering
    FROM (SELECT wid, count(*) AS n_neighbours FROM around GROUP BY wid) LEFT JOIN closed USING (wid)
"""
