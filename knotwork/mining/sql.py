"""DuckDB queries for mining property usage patterns from the archived tables."""

from knotwork.operators.sql import LATEST_PROPERTIES, RELATIONSHIPS

_DISTINCT_EDGES = f"SELECT DISTINCT * FROM ({RELATIONSHIPS}) WHERE src != dest"

PROPERTY_USAGE = f"""
    WITH uses AS (
        SELECT *, count(DISTINCT dest) OVER (PARTITION BY property, src) AS n_values,
               count(*) OVER (PARTITION BY property, dest) AS n_uses
        FROM ({RELATIONSHIPS}))
    SELECT property, count(id) > 0 AS described, min(label_en) AS label_en, count(src) AS n_relationships,
           count(DISTINCT src) AS n_sources, count(DISTINCT dest) AS n_dests,
           count(DISTINCT src) FILTER (n_values > 1) AS n_multi_valued,
           first(dest ORDER BY n_uses DESC, dest) AS top_dest
    FROM uses FULL JOIN (SELECT *, id AS property FROM ({LATEST_PROPERTIES})) USING (property) GROUP BY property
"""

CLASS_RELATIONSHIP_SUMMARY = f"""
    WITH triples AS (SELECT DISTINCT * FROM ({RELATIONSHIPS}) WHERE src != '00' AND dest != 'Q0'),
    classes AS (SELECT src AS id, dest AS class_id FROM triples WHERE property = 'P1')
    SELECT coalesce(a.class_id, '') AS src_class, property, coalesce(b.class_id, '') AS dest_class,
           count(*) AS n_relationships, count(DISTINCT src) AS n_sources, count(*) / min(n_all) AS share
    FROM (SELECT *, count(*) OVER (PARTITION BY property) AS n_all FROM triples WHERE property != 'P1')
    LEFT JOIN classes a ON a.id = src LEFT JOIN classes b ON b.id = dest GROUP BY ALL
"""

INVERSE_PROPERTY_PAIRS = f"""
    WITH steps AS (SELECT *, count(*) OVER (PARTITION BY property) AS n_all FROM ({_DISTINCT_EDGES}))
    SELECT there.property, back.property AS inverse, count(*) AS n_mirrored,
           min(there.n_all) - count(*) AS n_unmirrored, count(*) / min(there.n_all) AS share
    FROM steps there JOIN steps back ON back.src = there.dest AND back.dest = there.src GROUP BY ALL
"""

TWO_HOP_PATHS = f"""
    WITH steps AS ({_DISTINCT_EDGES})
    SELECT a.property AS first_property, b.property AS second_property, count(*) AS n_paths,
           count(shortcut.src) AS n_closed, count(DISTINCT a.src) AS n_starts
    FROM steps a JOIN steps b ON b.src = a.dest AND b.dest != a.src
    LEFT JOIN (SELECT DISTINCT src, dest FROM steps) shortcut ON shortcut.src = a.src AND shortcut.dest = b.dest
    GROUP BY ALL
"""
