"""Brute-force DuckDB SQL equivalents of the exact corpus queries, for tables with unique ids."""

TEXTS_WITHOUT_REPEATED_LINES = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS line_no FROM split
),
filled AS (
    SELECT doc_id, line_no, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines WHERE content <> ''
),
windows AS (
    SELECT doc_id, line_no, lead(line_no, 2) OVER w AS last_no,
           [content, lead(content) OVER w, lead(content, 2) OVER w] AS contents
    FROM filled WINDOW w AS (PARTITION BY doc_id ORDER BY line_no)
),
later AS (
    SELECT * FROM windows WHERE last_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, line_no) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(line_no, last_no + 1)) AS line_no FROM later),
runs AS (
    SELECT *, line_no - row_number() OVER (PARTITION BY doc_id ORDER BY line_no) AS run_no
    FROM covered
),
spans AS (
    SELECT doc_id, {'start': min(line_no)::INT, 'end': max(line_no)::INT + 1} AS span
    FROM runs GROUP BY doc_id, run_no
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (run_no IS NULL), '') AS text,
       count(*) AS n_lines,
       count(run_no) AS n_removed_lines,
       (SELECT coalesce(list(span ORDER BY span), []) FROM spans WHERE doc_id = lines.doc_id)
           AS removed
FROM lines LEFT JOIN runs USING (doc_id, line_no)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS parts
    FROM documents
),
words AS (
    SELECT doc_id, len(parts) AS n_words, unnest(parts) AS word,
           generate_subscripts(parts, 1) AS word_no
    FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
                                      lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY word_no)
    QUALIFY word_no <= greatest(n_words - 4, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_common >= 85 * (a.n_shingles + b.n_shingles - n_common)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

CHAT_PERSPECTIVES = r"""
WITH distinct_turns AS (
    SELECT DISTINCT conv_id, coalesce(turn, 0) AS turn_no,
           trim(regexp_replace(coalesce(role, ''), '\s+', ' ', 'g')) AS author,
           regexp_replace(coalesce(text, ''), '<(\|im_(?:start|end)\|>)', '<\\\1', 'g') AS words
    FROM conversations WHERE conv_id IS NOT NULL
),
turns AS (
    SELECT *, words || '<|im_end|>' AS body,
           (row_number() OVER (PARTITION BY conv_id ORDER BY turn_no, author, words) - 1) // 1024
               AS part
    FROM distinct_turns
),
speakers AS (
    SELECT DISTINCT conv_id, author AS speaker FROM turns WHERE author NOT IN ('system', '')
),
messages AS (
    SELECT *, '<|im_start|>' || CASE author WHEN speaker THEN 'assistant'
                                            WHEN 'system' THEN 'system'
                                            WHEN '' THEN 'user name=unknown'
                                            ELSE 'user name=' || author END
              || chr(10) || body || chr(10) AS message
    FROM turns JOIN speakers USING (conv_id)
),
placed AS (
    SELECT *, (sum(length(message)) OVER (
        PARTITION BY conv_id, part, speaker ORDER BY turn_no, author, words) - 1)::BIGINT
        AS body_end
    FROM messages
)
SELECT conv_id, part * 1024 AS first_turn, part, speaker, count(*) AS n_turns,
       string_agg(message, '' ORDER BY body_end) AS text,
       coalesce(list({'start': body_end - length(body), 'end': body_end} ORDER BY body_end)
           FILTER (author = speaker), []) AS loss_spans
FROM placed GROUP BY conv_id, part, speaker
"""

EXACT_DUPLICATE_GROUPS = r"""
WITH contents AS (
    SELECT doc_id, coalesce(length(text), 0) AS n_code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY content ORDER BY n_code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM contents
"""
