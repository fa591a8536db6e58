-- Each document's number of three-word shingles, and the smallest id that similarities of 0.9 or more lead to.
-- uses: document_words
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
               array_to_string(lower_words[i:i + 2], ' ')
               FOR i IN range(1, greatest(len(lower_words) - 2, least(len(lower_words), 1)) + 1)
           ]) AS shingles
    FROM document_words
), members AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached(doc_id, there) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.there FROM reached JOIN links ON links.here = reached.there
)
SELECT doc_id, len(shingles) AS n_shingles, min(there) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, len(shingles)
