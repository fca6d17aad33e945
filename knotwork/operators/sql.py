"""DuckDB queries for pages, entities, edges, relationships and weights over the archived tables."""

from __future__ import annotations

from knotwork.functions.sql import text, value


def pages_query(table: str) -> str:
    """Build a query for the rows of `table` whose `line` parses as a page, adding `wid`, `title` and `targets`."""
    return f"""
        WITH parsed AS (
            SELECT *, try_cast(if(regexp_full_match(line, '\\s*'), '{{}}', line) AS JSON) AS doc FROM {table}),
        fields AS (
            SELECT *, coalesce({value("doc", "wid")} ->> '$', '0') AS digits,
                   coalesce(json_extract({value("doc", "links")}, '$[*]'), []) AS links
            FROM parsed WHERE doc IS NOT NULL)
        SELECT *, try_cast(digits AS BIGINT) AS wid, coalesce({text("doc", "title")}, 'xxx') AS title,
               [coalesce({text("link", "id")}, 'x') FOR link IN links] AS targets
        FROM fields WHERE regexp_full_match(digits, '[+-]?[0-9]+') AND wid IS NOT NULL
    """


def entities_query(table: str) -> str:
    """Build a query for the rows of `table` whose `line` parses as an entity, adding the JSON `doc`, `id` and `type`."""
    return f"""
        SELECT *, {text("doc", "id")} AS id, {text("doc", "type")} AS type
        FROM (SELECT *, try_cast(regexp_replace(line, ',$', '') AS JSON) AS doc FROM {table})
        WHERE json_type(doc) = 'OBJECT'
    """


def statements_query(entities_sql: str) -> str:
    """Build a query that unnests the claims of `entities_sql` into one row per `statement`."""
    return f"""
        WITH objects AS (SELECT * EXCLUDE (line, doc), {value("doc", "claims")} AS claims FROM ({entities_sql})),
        keyed AS (
            SELECT * EXCLUDE (claims), json_keys(claims) AS keys, unnest(json_keys(claims)) AS claim_key,
                   generate_subscripts(json_keys(claims), 1) AS key_no, unnest(json_extract(claims, '$.*')) AS held
            FROM objects),
        lists AS (
            SELECT * EXCLUDE (keys, held), json_extract(held, '$[*]') AS statements
            FROM keyed WHERE NOT list_contains(keys[key_no + 1:], claim_key))
        SELECT * EXCLUDE (statements), unnest(statements) AS statement,
               (generate_subscripts(statements, 1) - 1)::INT AS statement_no
        FROM lists
    """


def facts_query(entities_sql: str) -> str:
    """Build a query that returns one row per relationship in `entities_sql`, adding `dest` and `property`."""
    return f"""
        SELECT *, 'Q' || coalesce({text("target", "numeric-id")}, '0') AS dest,
               coalesce({text("statement", "mainsnak.property")}, '') AS property
        FROM (SELECT *, {value("statement", "mainsnak.datavalue.value")} AS target FROM ({statements_query(entities_sql)}))
        WHERE type = 'item' AND {text("target", "entity-type")} = 'item'
    """


def weights_query(edges_sql: str) -> str:
    """Build a PageRank query (`id`, `weight`) at the default tolerance from a query of `src`, `dst` and `n_links`."""
    return f"""
        WITH RECURSIVE shares AS MATERIALIZED (
            SELECT src, dst, 0.85::DOUBLE * n_links / sum(n_links) OVER (PARTITION BY src) AS share FROM ({edges_sql})),
        increments AS (
            SELECT DISTINCT unnest([src, dst]) AS id, 0.15::DOUBLE AS amount FROM shares
            UNION ALL
            SELECT dst, sum(amount * share) FROM increments JOIN shares ON id = src
            WHERE amount - 0.01 > 1e-12 GROUP BY dst)
        SELECT id, sum(amount) / avg(sum(amount)) OVER () AS weight FROM increments GROUP BY id
    """


PAGES = pages_query("page_dump")

PAGE_RECORDS = f"SELECT line_no, wid, title, len(targets) AS n_links FROM ({PAGES})"

TITLE_DICTIONARY = f"SELECT title, arg_max(wid, line_no) AS wid, count(*) AS n_pages FROM ({PAGES}) GROUP BY title"

LINKS = f"SELECT line_no, wid AS src, unnest(targets) AS target FROM ({PAGES})"

LINK_EDGES = f"""
    SELECT src, coalesce(wid, 0) AS dst, count(*) AS n_links
    FROM ({LINKS}) LEFT JOIN ({TITLE_DICTIONARY}) ON target = title GROUP BY ALL
"""

VERTEX_DEGREES = f"""
    WITH edges AS ({LINK_EDGES}),
    leaving AS (SELECT src AS wid, sum(n_links)::BIGINT AS links, count(*) AS partners FROM edges GROUP BY src),
    arriving AS (SELECT dst AS wid, sum(n_links)::BIGINT AS links, count(*) AS partners FROM edges GROUP BY dst)
    SELECT wid, coalesce(leaving.links, 0) AS out_degree, coalesce(arriving.links, 0) AS in_degree,
           coalesce(leaving.partners, 0) AS n_targets, coalesce(arriving.partners, 0) AS n_sources,
           CASE WHEN out_degree = 0 THEN 'dead_end' WHEN in_degree = 0 THEN 'orphan' ELSE 'inner' END AS role
    FROM leaving FULL JOIN arriving USING (wid)
"""

PAGE_WEIGHTS = f"SELECT id AS wid, weight FROM ({weights_query(LINK_EDGES)})"

WEIGHTED_PAGES = f"""
    SELECT line_no, wid, title, coalesce(known.weight, 0.15) AS weight, known.weight IS NOT NULL AS in_graph
    FROM ({PAGES}) LEFT JOIN ({PAGE_WEIGHTS}) known USING (wid)
"""

ENTITIES = f"""
    SELECT *, id IS NOT NULL AND line_no = max(line_no) OVER (PARTITION BY id, type) AS is_latest,
           {text("doc", "labels.en.value")} AS label_en, {text("doc", "labels.zh.value")} AS label_zh,
           {value("doc", "sitelinks.enwiki")} IS NOT NULL AS has_link,
           coalesce({text("doc", "sitelinks.enwiki.title")}, '') AS title_key
    FROM ({entities_query("entity_dump")})
"""

ENTITY_RECORDS = f"""
    SELECT line_no, id, type, if(type IN ('item', 'property'), type, 'dropped') AS route, is_latest FROM ({ENTITIES})
"""

ITEM_TITLE_KEYS = (
    f"SELECT line_no, id, has_link, title_key FROM ({ENTITIES}) WHERE type = 'item'"
)

LATEST_ITEMS = f"SELECT id, title_key, label_en, label_zh FROM ({ENTITIES}) WHERE type = 'item' AND is_latest"

LATEST_PROPERTIES = f"SELECT id, label_en, label_zh FROM ({ENTITIES}) WHERE type = 'property' AND is_latest"

CLAIM_STATEMENTS = f"""
    SELECT line_no, claim_key, statement_no, id, {text("snak", "property")} AS property,
           {text("statement", "rank")} AS statement_rank, {text("snak", "datavalue.type")} AS value_type,
           CASE WHEN type IS DISTINCT FROM 'item' THEN 'not_on_item'
                WHEN json_type(snak) IS DISTINCT FROM 'OBJECT' THEN 'no_mainsnak'
                WHEN coalesce(json_type({value("snak", "datavalue.value")}), 'NULL') = 'NULL' THEN 'no_value'
                WHEN {text("snak", "datavalue.value.entity-type")} = 'item' THEN 'relationship'
                ELSE 'other_value' END AS outcome
    FROM (SELECT *, {value("statement", "mainsnak")} AS snak FROM ({statements_query(entities_query("entity_dump"))}))
"""

RELATIONSHIPS = f"SELECT coalesce(id, '00') AS src, dest, property FROM ({facts_query(entities_query('entity_dump'))})"

_RELATIONSHIP_EDGES = (
    f"SELECT src, dest AS dst, count(*) AS n_links FROM ({RELATIONSHIPS}) GROUP BY ALL"
)

RELATIONSHIP_WEIGHTS = f"""
    SELECT id, coalesce(vertices.weight, 0.15) AS weight, vertices.id IS NOT NULL AS in_graph,
           items.id IS NOT NULL AS is_item
    FROM ({weights_query(_RELATIONSHIP_EDGES)}) vertices FULL JOIN ({LATEST_ITEMS}) items USING (id)
"""

ITEMS_WITH_PAGES = f"SELECT id, title, wid FROM ({LATEST_ITEMS}) JOIN ({TITLE_DICTIONARY}) ON title = nullif(title_key, '')"

WEIGHTED_ITEMS = f"""
    SELECT id, title, wid, coalesce(weight, 0.15) AS weight FROM ({ITEMS_WITH_PAGES}) LEFT JOIN ({PAGE_WEIGHTS}) USING (wid)
"""
