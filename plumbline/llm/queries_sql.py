"""DuckDB reference queries that define the expected output of the corpus jobs."""

_LOWERCASE_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWERCASE_TEXT_SQL = _LOWERCASE_SQL.format("coalesce(text, '')")
_WHITESPACE_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
# Bitwise CRC-32, least significant bit of each byte first, using the reversed polynomial 0xEDB88320.
_CRC32_SQL = """xor(4294967295, list_reduce(
    [get_bit(encode({0})::BIT, xor(i, 7)::INT)::BIGINT FOR i IN range(8 * strlen({0}))],
    lambda crc, b: xor(crc >> 1, xor(crc & 1, b) * 3988292384), 4294967295))"""

BENCHMARK_HITS = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM benchmark),
phrases AS (
    SELECT item_id, least(len(words), 10) AS length,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0),
texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
runs AS (
    SELECT doc_id, length, unnest(range(1, len(words) - length + 2)) AS start,
           unnest([array_to_string(words[i:i + length - 1], ' ') FOR i IN range(1, len(words) - length + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT length FROM phrases)),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + length)) AS word FROM runs JOIN phrases USING (length, phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

TEXTS_WITHOUT_COMMON_LINES = f"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM texts),
keyed AS (SELECT *, {_LOWERCASE_SQL.format(f"trim(line, {_WHITESPACE_SQL})")} AS key FROM lines),
judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5 AND doc_id < max(doc_id) OVER same AS lost
    FROM keyed WINDOW same AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (lost) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT lost), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

SHINGLE_COMPONENTS = rf"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id
FROM reached GROUP BY doc_id"""

UNIGRAM_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (SELECT *, {_CRC32_SQL.format("doc_id::VARCHAR")} % 5 = 1 AS held_out FROM documents)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5::DOUBLE) / (n + 0.5::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n"""

IMPORTANCE_RANKS = f"""
WITH features AS (
    SELECT doc_id, false AS in_target, unnest({_ALPHANUMERIC_WORDS_SQL}) AS word FROM documents
    UNION ALL SELECT NULL, true, unnest({_ALPHANUMERIC_WORDS_SQL}) FROM benchmark),
buckets AS (SELECT word, {_CRC32_SQL.format("word")} % 10000 AS bucket FROM (SELECT DISTINCT word FROM features)),
hashed AS (FROM features JOIN buckets USING (word)),
counts AS (
    SELECT bucket, count_if(NOT in_target)::DOUBLE AS s, count_if(in_target)::DOUBLE AS t FROM hashed GROUP BY bucket),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts),
weights AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           ('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT::DOUBLE AS h
    FROM documents LEFT JOIN hashed USING (doc_id) LEFT JOIN gains USING (bucket) GROUP BY doc_id),
scores AS (
    SELECT doc_id, n_features, weight, weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score
    FROM weights)
SELECT *, if(n_features >= 20 AND row_number() OVER placed <= count(*) OVER alike // 10,
             row_number() OVER placed, NULL) AS rank
FROM scores WINDOW alike AS (PARTITION BY n_features >= 20),
                   placed AS (PARTITION BY n_features >= 20 ORDER BY score DESC, doc_id)"""
