-- uses: lowered_documents
-- Each document's log10 probability by the smoothed word counts of four fifths of them.
WITH id_bits AS (
    SELECT doc_id, words, [
        (ascii(substr(doc_id::VARCHAR, i // 8 + 1)) >> (i % 8)) & 1
        FOR i IN range(8 * length(doc_id::VARCHAR))
    ] AS bits
    FROM lowered_documents
), checksums AS (
    -- CRC-32, a bit at a time; 3988292384 is its reversed polynomial.
    SELECT doc_id, words, xor(4294967295, list_reduce(
        list_prepend(4294967295, bits), lambda crc, b: xor(crc >> 1, xor(crc & 1, b) * 3988292384)
    )) AS crc
    FROM id_bits
), tokens AS (
    SELECT doc_id, crc % 5 = 1 AS held_out, unnest(list_append(words, '')) AS token FROM checksums
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(n) AS n_known,
    train_tokens,
    sum(log10((coalesce(n, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
