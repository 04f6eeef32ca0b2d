WITH spelled AS (
    SELECT doc_id, doc_id::VARCHAR AS digits, text FROM documents
), folded AS (
    -- The CRC-32 of the id's digits, bit by bit. 3988292384 is its reflected polynomial.
    SELECT doc_id, text, xor(list_reduce(
        [4294967295] || [(ascii(digits[place // 8 + 1]) >> (place % 8)) & 1 FOR place IN range(8 * len(digits))],
        lambda crc, input: xor(crc >> 1, (xor(crc, input) & 1) * 3988292384)
    ), 4294967295) % 7 = 2 AS held_out
    FROM spelled
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), ' ')) AS token
    FROM folded
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
    sum(log10((coalesce(uses, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
