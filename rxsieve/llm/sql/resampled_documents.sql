WITH texts AS (
    SELECT false AS is_target, doc_id, text FROM documents UNION ALL SELECT true, NULL, text FROM benchmark
), words AS MATERIALIZED (
    SELECT is_target, doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM texts
), spelled AS (
    SELECT word, encode(word)::BIT::VARCHAR AS bits FROM (SELECT DISTINCT word FROM words)
), buckets AS (
    -- CRC-32 bit by bit, from the lowest of each byte; 3988292384 is its reflected polynomial.
    SELECT word, xor(4294967295, list_reduce(
        list_prepend(4294967295, [bits[place - place % 8 + 8 - place % 8]::BIGINT FOR place IN range(len(bits))]),
        lambda crc, next_bit: xor(crc >> 1, xor(crc & 1, next_bit) * 3988292384)
    )) % 10000 AS bucket
    FROM spelled
), features AS MATERIALIZED (
    SELECT is_target, doc_id, bucket FROM words JOIN buckets USING (word)
), counts AS (
    SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t FROM features GROUP BY bucket
), gains AS (
    SELECT bucket,
        floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
        (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT::DOUBLE + 0.5) / 4294967296 AS draw
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
), scores AS (
    SELECT doc_id, n_features, weight, weight + floor(-1000 * ln(-ln(draw)))::BIGINT AS score FROM weights
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank FROM scores WHERE n_features >= 20
    QUALIFY rank <= 10 * count(*) OVER () // 100
)
SELECT * FROM scores LEFT JOIN drawn USING (doc_id)
