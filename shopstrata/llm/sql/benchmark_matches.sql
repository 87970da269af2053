WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark),
shingles AS (
    SELECT DISTINCT is_item, id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS shingle
    FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts)),
items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles
    FROM shingles WHERE is_item)
SELECT id AS doc_id, item_id, count(*) AS shared_shingles, item_shingles,
       count(*) / item_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, item_shingles
HAVING 5 * count(*) >= 4 * item_shingles
