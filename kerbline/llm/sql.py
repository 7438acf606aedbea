"""Reference implementations of the deduplication queries in plain DuckDB SQL, used by tests.

They compare all pairs by brute force and favour obvious correctness over performance.
"""

_LOWERED = """
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS text
    FROM documents
"""

_COMPONENTS = """
reached(id, other) AS (
    SELECT id, id FROM items
    UNION
    SELECT reached.id, links.b FROM reached JOIN links ON links.a = reached.other
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

EXACT_DUPLICATES = f"""
SELECT
    doc_id,
    max(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    doc_id = max(doc_id) OVER same_text AS kept,
    sha256(text) AS text_sha256
FROM ({_LOWERED})
WINDOW same_text AS (PARTITION BY text)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE items AS (
    SELECT doc_id AS id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM ({_LOWERED})
),
placed AS (
    SELECT id, len(words) AS length, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM items
),
shingles AS (
    SELECT DISTINCT id, shingle
    FROM (
        SELECT *, concat_ws(
            ' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text
        ) AS shingle
        FROM placed
        WINDOW text AS (PARTITION BY id ORDER BY place)
    )
    WHERE place <= greatest(length - 4, 0)
),
sizes AS (SELECT id, count(*) AS size FROM shingles GROUP BY id),
links AS (
    SELECT a, b
    FROM (
        SELECT one.id AS a, two.id AS b, count(*) AS shared
        FROM shingles AS one JOIN shingles AS two USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS one ON one.id = a
    JOIN sizes AS two ON two.id = b
    WHERE 100 * shared >= 80 * (one.size + two.size - shared)
),
{_COMPONENTS}
SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, component_id, id = component_id AS kept
FROM components LEFT JOIN sizes USING (id)
"""
