"""DuckDB SQL implementations of the audits, run against the archived tables."""

from knotwork.operators.sql import (
    ITEM_TITLE_KEYS,
    LINK_EDGES,
    LINKS,
    PAGES,
    ITEMS_WITH_PAGES,
    RELATIONSHIPS,
)

DUMP_KEY_CONFLICTS = f"""
    WITH page_lines AS ({PAGES}), item_lines AS ({ITEM_TITLE_KEYS}),
    keyed (key_kind, key_value, partner, line_no) AS (
        SELECT 'page_wid', wid::VARCHAR, title, line_no FROM page_lines
        UNION ALL SELECT 'page_title', title, wid::VARCHAR, line_no FROM page_lines
        UNION ALL SELECT 'item_id', id, title_key, line_no FROM item_lines WHERE id IS NOT NULL
        UNION ALL SELECT 'item_title', title_key, id, line_no FROM item_lines WHERE title_key != '')
    SELECT key_kind, key_value, count(*) AS n_lines, count(DISTINCT partner) AS n_partners,
           min(line_no) AS first_line_no, max(line_no) AS last_line_no
    FROM keyed GROUP BY ALL HAVING n_lines > 1
"""

ITEM_PAGE_MATCH_AUDIT = f"""
    SELECT title, coalesce(page_lines, 0) AS n_pages, coalesce(item_lines, 0) AS n_items,
           n_pages * n_items AS n_exported,
           CASE WHEN n_items = 0 THEN 'page_only' WHEN n_pages = 0 THEN 'item_only'
                WHEN n_exported = 1 THEN 'matched' ELSE 'multiplied' END AS status
    FROM (SELECT title, count(*) AS page_lines FROM ({PAGES}) GROUP BY ALL)
    FULL JOIN (SELECT title_key AS title, count(*) AS item_lines FROM ({ITEM_TITLE_KEYS}) GROUP BY ALL) USING (title)
"""

MISSING_LINK_TARGETS = f"""
    SELECT target, count(*) AS n_links, count(DISTINCT src) AS n_sources, min(line_no) AS first_line_no
    FROM ({LINKS}) WHERE target NOT IN (SELECT title FROM ({PAGES})) GROUP BY target
"""

DANGLING_RELATIONSHIP_ENDS = f"""
    WITH items AS (SELECT * FROM ({ITEM_TITLE_KEYS}) WHERE id IS NOT NULL),
    exported AS (SELECT id FROM items WHERE has_link AND title_key IN (SELECT title FROM ({PAGES}))),
    ends AS (SELECT unnest([src, dest]) AS id, unnest([true, false]) AS is_src FROM ({RELATIONSHIPS}))
    SELECT id,
           CASE WHEN id NOT IN (SELECT id FROM items) THEN 'no_item'
                WHEN id IN (SELECT id FROM items WHERE title_key != '') THEN 'no_page'
                ELSE 'no_english_title' END AS reason,
           count(*) FILTER (is_src) AS n_as_src, count(*) FILTER (NOT is_src) AS n_as_dest
    FROM ends ANTI JOIN exported USING (id) GROUP BY id
"""

LINKS_VERSUS_RELATIONSHIPS = f"""
    WITH placed AS (SELECT id, wid FROM ({ITEMS_WITH_PAGES}) WHERE wid != 0),
    linked AS (
        SELECT a.id AS src, b.id AS dest, n_links AS links
        FROM ({LINK_EDGES}) JOIN placed a ON a.wid = src JOIN placed b ON b.wid = dst),
    related AS (
        SELECT src, dest, count(DISTINCT property) AS properties FROM ({RELATIONSHIPS})
        WHERE src IN (SELECT id FROM placed) AND dest IN (SELECT id FROM placed) GROUP BY ALL)
    SELECT src, dest, coalesce(links, 0) AS n_links, coalesce(properties, 0) AS n_properties,
           CASE WHEN n_links = 0 THEN 'relationship_only' WHEN n_properties = 0 THEN 'link_only'
                ELSE 'both' END AS status
    FROM linked FULL JOIN related USING (src, dest) WHERE src != dest
"""
