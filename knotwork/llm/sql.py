"""DuckDB reference queries for the corpus jobs. Each query reads views named after the input tables."""

_LOWERCASED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERCASED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASED_TEXT} AS folded FROM documents)
WINDOW same AS (PARTITION BY folded)
"""

CONTAMINATION_REPORT = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
item_windows AS (
    SELECT item_id, size,
           unnest(list_transform(range(1, len(words) - size + 2),
                                 lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
    FROM items WHERE size > 0
),
doc_words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
onward AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM doc_words
),
doc_windows AS (
    SELECT doc_id, place, array_to_string(words[1:size], ' ') AS phrase
    FROM onward JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
          FROM doc_windows JOIN item_windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

DOCUMENTS_WITHOUT_BOILERPLATE = """
WITH pages AS (
    SELECT *, string_split(text, chr(10)) AS parts, count(*) OVER (PARTITION BY source) AS total FROM documents
),
lines AS (SELECT doc_id, source, total, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM pages),
counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, trimmed) AS n_pages
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed FROM lines)
),
kept AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place)
                            FILTER (trimmed = '' OR n_pages < 3 OR n_pages / total <= 0.02), '') AS text
    FROM counted GROUP BY doc_id
)
SELECT doc_id, kept.text, lang, source, length(kept.text) AS n_chars FROM documents LEFT JOIN kept USING (doc_id)
"""
