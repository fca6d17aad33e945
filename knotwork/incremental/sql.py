"""DuckDB queries that compute snapshots and changes from the archived tables."""

from knotwork.functions.sql import text
from knotwork.operators.sql import PAGES, entities_query, facts_query, pages_query

PAGE_SNAPSHOT = f"""
    WITH dump AS (SELECT * FROM ({PAGES}) QUALIFY line_no = max(line_no) OVER (PARTITION BY wid)),
    edits AS (SELECT DISTINCT ON (wid) * FROM ({pages_query("page_edits")}) ORDER BY rev_id DESC)
    SELECT wid, rev_id, op IS NOT DISTINCT FROM 'delete' AS deleted,
           if(deleted, NULL, coalesce(edits.title, dump.title)) AS title,
           if(deleted, NULL, len(coalesce(edits.targets, dump.targets))) AS n_links, dump.title AS dump_title
    FROM dump FULL JOIN edits USING (wid)
"""

_STARTING_ENTITIES = f"""
    SELECT id, NULL::BIGINT AS rev_id, type, line, doc FROM ({entities_query("entity_dump")})
    WHERE id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
"""

_CURRENT_ENTITIES = f"""
    SELECT DISTINCT ON (id) * FROM (
        ({_STARTING_ENTITIES})
        UNION ALL SELECT entity_id, rev_id, type, line, doc FROM ({entities_query("entity_edits")}) WHERE op != 'delete'
        UNION ALL SELECT entity_id, rev_id, NULL, NULL, NULL FROM entity_edits WHERE op = 'delete')
    ORDER BY rev_id DESC NULLS LAST
"""

ENTITY_SNAPSHOT = f"""
    WITH latest AS ({_CURRENT_ENTITIES})
    SELECT id, rev_id, doc IS NULL AS deleted, type, {text("doc", "labels.en.value")} AS label_en,
           {text("doc", "sitelinks.enwiki.title")} AS english_title, coalesce(n, 0) AS n_relationships
    FROM latest LEFT JOIN (SELECT id, count(*) AS n FROM ({facts_query("FROM latest")}) GROUP BY id) USING (id)
"""

RELATIONSHIP_DELTA = f"""
    WITH latest AS ({_CURRENT_ENTITIES}),
    earlier AS (SELECT id, dest, property FROM ({facts_query(_STARTING_ENTITIES)})),
    later AS (SELECT id, dest, property FROM ({facts_query("FROM latest")})),
    changes AS (
        SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
        UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later))
    SELECT id AS src, dest, property, change, rev_id FROM changes JOIN latest USING (id)
"""
