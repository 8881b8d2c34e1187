"""DuckDB reference queries that the tests use to validate the exact tagging jobs."""

TAG_COUNTS_CTE = """
good AS (SELECT DISTINCT question_id, score, title, body FROM questions WHERE score > 5),
uses AS (SELECT * FROM question_tags SEMI JOIN good USING (question_id) WHERE tag IS NOT NULL),
counts AS (
    SELECT tag, count(*) AS n_rows,
        n_rows >= 800 OR n_rows * 100 >= (SELECT count(*) FROM uses) AS is_frequent
    FROM uses GROUP BY tag
)"""

_LABELLED_CTE = f"""{TAG_COUNTS_CTE},
frequent AS (
    SELECT tag, n_rows, row_number() OVER (ORDER BY n_rows DESC, tag)::INT AS rank_no,
        (row_number() OVER (ORDER BY tag) - 1)::INT AS label_index
    FROM counts WHERE is_frequent
),
labelled AS (
    SELECT question_id, list(tag ORDER BY tag) AS frequent_tags, min(tag) AS label_tag,
        min(label_index) AS label_index
    FROM uses JOIN frequent USING (tag) GROUP BY ALL
)"""

_VOTES_CTE = f"""{_LABELLED_CTE},
texts AS (
    SELECT question_id, label_tag, title, body,
        (SELECT list(tag ORDER BY tag) FROM frequent) AS tags
    FROM labelled JOIN good USING (question_id)
),
votes AS (
    SELECT question_id, label_tag AS true_tag,
        coalesce([t FOR t IN tags IF contains(title, t)][1], tags[1]) AS vote_a,
        coalesce([t FOR t IN tags IF contains(body, t)][1], tags[1]) AS vote_b,
        coalesce([t FOR t IN tags IF contains(body, t)][-1], tags[1]) AS vote_c
    FROM texts
)"""

_PLAIN_TEXT_CTE = r"""
plain AS (
    SELECT DISTINCT question_id, coalesce(title, '') AS title,
        regexp_replace(coalesce(body, ''), '<[^\n\r\x{85}\x{2028}\x{2029}]*?>', '', 'g') AS body
    FROM questions
),
fields AS (UNPIVOT plain ON title, body INTO NAME field VALUE content)"""

_NON_WORD_ASCII_PATTERN = r"[^0-9A-Za-z_ \t\n\v\f\r]"
_UNICODE_SPACE_CHARS = r"\t\n\v\f\r\x{85}\p{Z}"
_STOP_WORDS_SUBQUERY = "(SELECT coalesce(list(word), []) FROM stop_words) AS stop_list"

_TOKENS_CTE = rf"""{_PLAIN_TEXT_CTE},
spaced AS (
    SELECT question_id, field, {_STOP_WORDS_SUBQUERY},
        regexp_replace(lower(regexp_replace(content, '{_NON_WORD_ASCII_PATTERN}', '', 'g')),
            '[\t\n\v\f\r]', ' ', 'g') AS words
    FROM fields
),
tokens AS (
    SELECT question_id, field,
        CASE WHEN words <> '' AND rtrim(words, ' ') = '' THEN []
            ELSE [t FOR t IN string_split(rtrim(words, ' '), ' ') IF t NOT IN stop_list]
        END AS terms
    FROM spaced
)"""

_TOKENS_SELECT = """
SELECT question_id, any_value(terms) FILTER (field = 'title') AS title_tokens,
    any_value(terms) FILTER (field = 'body') AS body_tokens
FROM tokens GROUP BY ALL"""

_VOCABULARY_CTE = f"""{_TOKENS_CTE},
occurrences AS (SELECT question_id, field, unnest(terms) AS term FROM tokens),
vocabulary AS (
    SELECT field,
        (row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, term) - 1)::INT
            AS term_index,
        term, count(*) AS total_count, count(DISTINCT question_id) AS doc_count,
        ln(((SELECT count(*) FROM plain) + 1) / (doc_count + 1)) AS idf
    FROM occurrences GROUP BY field, term HAVING doc_count >= 3 QUALIFY term_index < 5000
)"""

DUPLICATE_QUESTION_IDS = """
SELECT question_id, count(*) AS n_copies FROM questions SEMI JOIN question_tags USING (question_id)
WHERE score > 5 GROUP BY ALL HAVING n_copies > 1"""

TAGGED_QUESTIONS = """
SELECT question_id, score, title, body,
    coalesce(list(tag ORDER BY tag) FILTER (tag IS NOT NULL), []) AS tags
FROM (SELECT DISTINCT * FROM questions WHERE score > 5) JOIN question_tags USING (question_id)
GROUP BY ALL"""

TOP_TAGS = f"""
WITH {TAG_COUNTS_CTE}
SELECT tag, n_rows, row_number() OVER (ORDER BY n_rows DESC, tag)::INT AS rank_no
FROM counts QUALIFY rank_no <= 1000"""

TAG_COUNT_HISTOGRAM = f"""
WITH {TAG_COUNTS_CTE},
spread AS (SELECT n_rows, min(n_rows) OVER () AS lo, max(n_rows) OVER () AS hi FROM counts),
bins AS (
    SELECT lo, hi, unnest(range(if(lo = hi, 1, 50))) AS bin_no
    FROM (SELECT DISTINCT lo, hi FROM spread)
),
placed AS (
    SELECT n_rows, if(lo = hi, 0, least(50 * (n_rows - lo) // (hi - lo), 49)) AS bin_no FROM spread
)
SELECT bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 50 AS lower_edge,
    lo + (bin_no + 1) * (hi - lo) / 50 AS upper_edge, count(n_rows) AS n_tags
FROM bins LEFT JOIN placed USING (bin_no) GROUP BY ALL"""

FREQUENT_TAG_LABELS = f"WITH {_LABELLED_CTE} SELECT * FROM frequent"

QUESTION_LABELS = f"WITH {_LABELLED_CTE} SELECT * FROM labelled"

TAG_COOCCURRENCE = """
WITH assigned AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS n
    FROM (SELECT DISTINCT * FROM question_tags WHERE tag IS NOT NULL)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
FROM assigned a JOIN assigned b ON a.question_id = b.question_id AND a.tag < b.tag GROUP BY ALL"""

QUESTION_CLEAN_TEXT = f"""
WITH {_PLAIN_TEXT_CTE}
SELECT question_id, regexp_replace(title, '{_NON_WORD_ASCII_PATTERN}', '', 'g') AS clean_title,
    body AS plain_body, regexp_replace(body, '{_NON_WORD_ASCII_PATTERN}', '', 'g') AS clean_body
FROM plain"""

QUESTION_TOKENS = f"WITH {_TOKENS_CTE} {_TOKENS_SELECT}"

QUESTION_TOKENS_UNICODE = rf"""
WITH {_PLAIN_TEXT_CTE},
cleaned AS (
    SELECT question_id, field, {_STOP_WORDS_SUBQUERY},
        lower(regexp_replace(content, '[^\p{{L}}\p{{M}}\p{{Nd}}_{_UNICODE_SPACE_CHARS}]', '', 'g'))
            AS words
    FROM fields
),
tokens AS (
    SELECT question_id, field,
        [t FOR t IN regexp_split_to_array(words, '[{_UNICODE_SPACE_CHARS}]')
            IF t <> '' AND t NOT IN stop_list] AS terms
    FROM cleaned
) {_TOKENS_SELECT}"""

TERM_VOCABULARY = f"WITH {_VOCABULARY_CTE} SELECT * FROM vocabulary"

QUESTION_TFIDF = f"""
WITH {_VOCABULARY_CTE},
features AS (
    SELECT *, (row_number() OVER (ORDER BY field DESC, term_index) - 1)::INT AS feature_no
    FROM vocabulary
)
SELECT question_id, feature_no, count(*)::INT AS term_count, count(*) * any_value(idf) AS weight
FROM occurrences JOIN features USING (field, term) GROUP BY question_id, feature_no"""

TAG_MAJORITY_VOTE = f"""
WITH {_VOTES_CTE}
SELECT votes.*, tag AS predicted_tag, label_index AS predicted_index
FROM votes JOIN frequent ON tag = if(vote_b = vote_c, vote_b, vote_a)"""

TAG_CLASSIFICATION_METRICS = f"""
WITH {_VOTES_CTE},
guesses AS (
    SELECT 'title' AS predictor, true_tag, vote_a AS guess FROM votes
    UNION ALL SELECT 'body', true_tag, vote_b FROM votes
),
guessed AS (SELECT predictor, guess AS true_tag, count(*) AS n_predicted FROM guesses GROUP BY ALL),
labels AS (
    SELECT predictor, count(*) AS n, count(*) FILTER (guess = true_tag) AS n_correct,
        coalesce(n_correct / any_value(n_predicted), 0) AS p, n_correct / n AS r
    FROM guesses LEFT JOIN guessed USING (predictor, true_tag) GROUP BY predictor, true_tag
)
SELECT predictor, sum(n)::BIGINT AS n_questions, sum(n_correct) / sum(n) AS accuracy,
    sum(n * p) / sum(n) AS weighted_precision, sum(n * r) / sum(n) AS weighted_recall,
    sum(n * if(p + r = 0, 0, 2 * p * r / (p + r))) / sum(n) AS weighted_f1
FROM labels GROUP BY ALL"""

TAG_RECALL_BY_LABEL = f"""
WITH {_VOTES_CTE},
confusion AS (SELECT true_tag AS tag, vote_b AS guess, count(*) AS n FROM votes GROUP BY ALL)
SELECT tag, sum(n)::BIGINT AS n_true,
    (SELECT count(*) FROM votes WHERE vote_b = tag) AS n_predicted,
    sum(if(guess = tag, n, 0))::BIGINT AS n_correct, n_correct / n_true AS recall,
    first(guess ORDER BY n DESC, guess) FILTER (guess <> tag) AS confused_with
FROM confusion GROUP BY tag"""

TAG_ROC_AUC = f"""
WITH {_VOTES_CTE},
scores AS (
    SELECT tag, tag = label_tag AS is_positive,
        CASE WHEN body <> '' AND tag <> '' THEN (len(string_split(body, tag)) - 1) / length(body)
            ELSE 0 END AS score
    FROM (SELECT label_tag, body, unnest(tags) AS tag FROM texts)
),
ranks AS (
    SELECT tag, is_positive, rank() OVER (PARTITION BY tag ORDER BY score)
        + (count(*) OVER (PARTITION BY tag, score) - 1) / 2 AS mid_rank
    FROM scores
)
SELECT tag, count(*) FILTER (is_positive) AS n_positive,
    count(*) FILTER (NOT is_positive) AS n_negative,
    (sum(mid_rank) FILTER (is_positive) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM ranks GROUP BY tag"""
