"""DuckDB SQL that states the results of the jobs in :mod:`shareshift.llm.queries`, where SQL can."""

from shareshift.llm.scripts import UNSPACED_RANGES

UNSPACED_CHAR_CLASS = "".join(
    rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in UNSPACED_RANGES
)

EXACT_DUPLICATE_GROUPS = r"""
WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS solid
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY solid ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY solid) AS group_size,
       doc_id = keep_id AS kept,
       sha256(solid) AS text_sha256
FROM squeezed
"""

BENCHMARK_CONTAMINATION = rf"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, hash(text) AS variant, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(regexp_replace(lower(text), '[{UNSPACED_CHAR_CLASS}]', ' \0 ', 'g'), '[\pL\pM\pN]+') AS found
        FROM texts
    )
), windows AS (
    SELECT is_item, id, variant, place, list(word) OVER next_five AS ahead
    FROM words
    WINDOW next_five AS (PARTITION BY is_item, id, variant ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), widths AS (
    SELECT DISTINCT len(ahead) AS width FROM windows WHERE is_item AND place = 1
), shingles AS (
    SELECT is_item, id, variant, ahead AS shingle FROM windows WHERE is_item AND (len(ahead) = 5 OR place = 1)
    UNION SELECT is_item, id, variant, ahead[:width] FROM windows, widths WHERE NOT is_item AND len(ahead) >= width
), items AS (
    SELECT *, count(*) OVER (PARTITION BY id, variant) AS size FROM shingles WHERE is_item
), matches AS (
    SELECT d.id AS doc_id, i.id AS item_id, count(*) / i.size AS share
    FROM shingles d JOIN items i USING (shingle)
    WHERE NOT d.is_item
    GROUP BY d.id, i.id, i.variant, i.size
    HAVING share >= 0.8
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items, coalesce(max(share), 0) AS containment,
       first(item_id ORDER BY share DESC, item_id) AS item_id
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""

REPEATED_PASSAGE_REMOVAL = r"""
WITH words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), starts AS (
    SELECT doc_id, word, place, size = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
), digests AS (
    SELECT page_id,
           string_agg('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, place, 5))::INT + 1], '' ORDER BY place)
               AS payload_digest
    FROM (SELECT page_id, bits, unnest(range(1, 160, 5)) AS place FROM payloads)
    GROUP BY page_id
)
SELECT page_id, strlen(payload) AS payload_bytes, payload_digest,
       if(page_id = response_id, 'response', 'revisit') AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads JOIN digests USING (page_id)
"""
