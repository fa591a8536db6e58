-- Each document's log10 probability under the add-one word counts of the documents that are not held out.
-- uses: document_words
WITH checksums AS (
    -- CRC-32 of the id's digits, bit by bit; 3988292384 is its reversed polynomial.
    SELECT *, xor(4294967295, list_reduce(
               [4294967295::BIGINT] || flatten([[ascii(d), 0, 0, 0, 0, 0, 0, 0] FOR d IN split(doc_id::VARCHAR, '')]),
               lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384)
           )) AS crc
    FROM document_words
), tokens AS (
    SELECT doc_id, crc % 7 = 2 AS held_out, unnest(list_append(lower_words, '')) AS token FROM checksums
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
