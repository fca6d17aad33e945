"""DuckDB queries for rankings and labelled relationships over the archived tables."""

from knotwork.operators.sql import (
    LATEST_ITEMS,
    LATEST_PROPERTIES,
    RELATIONSHIPS,
    WEIGHTED_ITEMS,
)

ITEM_RANKING = f"""
    SELECT *, row_number() OVER heaviest AS place, sum(weight) OVER heaviest / sum(weight) OVER () AS cumulative_share
    FROM ({WEIGHTED_ITEMS}) WINDOW heaviest AS (ORDER BY round(weight, 6) DESC, id)
"""

TOP_ITEMS_PER_CLASS = f"""
    SELECT class_id, (row_number() OVER (PARTITION BY class_id ORDER BY round(weight, 6) DESC, id))::INT AS place,
           class_label, id, title, weight, count(*) OVER (PARTITION BY class_id) AS n_members
    FROM (SELECT DISTINCT src AS id, dest AS class_id FROM ({RELATIONSHIPS}) WHERE property = 'P1')
    JOIN ({WEIGHTED_ITEMS}) USING (id)
    LEFT JOIN (SELECT id AS class_id, label_en AS class_label FROM ({LATEST_ITEMS})) USING (class_id)
    QUALIFY place <= 10
"""

ITEM_NEIGHBOURS = f"""
    WITH ends AS (
        SELECT unnest([src, dest]) AS id, unnest([dest, src]) AS neighbour_id, unnest(['out', 'in']) AS way, property
        FROM ({RELATIONSHIPS}) WHERE src != dest)
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY round(weight, 6) DESC, neighbour_id))::INT AS place,
           neighbour_id, weight AS neighbour_weight, if(min(way) = max(way), min(way), 'both') AS direction,
           string_agg(DISTINCT property, ',' ORDER BY property) AS properties
    FROM ends JOIN (SELECT id AS neighbour_id, weight FROM ({WEIGHTED_ITEMS})) USING (neighbour_id)
    WHERE id IN (SELECT id FROM ({LATEST_ITEMS}))
    GROUP BY id, neighbour_id, weight QUALIFY place <= 10
"""

LABELLED_RELATIONSHIPS = f"""
    WITH items AS (SELECT id, coalesce(label_en, label_zh) AS label FROM ({LATEST_ITEMS}))
    SELECT src, dest, property, n_statements, sources.label AS src_label,
           coalesce(label_en, label_zh) AS property_label, dests.label AS dest_label
    FROM (SELECT *, count(*) AS n_statements FROM ({RELATIONSHIPS}) GROUP BY ALL)
    LEFT JOIN items sources ON sources.id = src
    LEFT JOIN items dests ON dests.id = dest
    LEFT JOIN ({LATEST_PROPERTIES}) described ON described.id = property
"""
