"""DuckDB reference SQL that the tests use to validate the CSV queries."""

# Splitting on '"' leaves unquoted text at the odd (1-based) indices. Delimiters there are replaced
# with control characters 30 (record separator) and 31 (field separator), which are safe to split on.
_RECORDS_CTE = """
marked AS (
    SELECT file_name, dataset, array_to_string(list_transform(
        string_split(replace(csv_text, chr(13) || chr(10), chr(10)), '"'),
        lambda part, i: if(i % 2 = 1, translate(part, chr(10) || ',', chr(30) || chr(31)), part)
    ), '"') AS content
    FROM csv_exports
),
split AS (
    SELECT file_name, dataset, [
        [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN string_split(line, chr(31))]
        FOR line IN string_split(content, chr(30)) IF line <> ''
    ] AS lines
    FROM marked
),
records AS (SELECT file_name, dataset, unnest(lines[2:]) AS f FROM split)"""


def _cast_if_matches(field: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN {field} SIMILAR TO '{pattern}' THEN try_cast({field} AS {data_type}) END"


def _cast_integer(field: str, data_type: str = "BIGINT") -> str:
    return _cast_if_matches(field, "[+-]?[0-9]+", data_type)


def _cast_double(field: str) -> str:
    return _cast_if_matches(field, "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", "DOUBLE")


def _cast_timestamp(field: str) -> str:
    return _cast_if_matches(
        field, "[0-9]{4}(-[0-9]{2}){2}T([01][0-9]|2[0-3])(:[0-5][0-9]){2}Z", "TIMESTAMP"
    )


RATING_RECORDS = f"""
WITH {_RECORDS_CTE},
typed AS (
    SELECT file_name, {_cast_integer("f[1]")} AS u, {_cast_integer("f[2]")} AS m, {_cast_double("f[3]")} AS r,
        to_timestamp({_cast_if_matches("f[4]", "[+-]?[0-9]{1,10}", "BIGINT")}) AS t,
        len(f) = 4 AND [x IS NULL FOR x IN f] = [u IS NULL, m IS NULL, r IS NULL, t IS NULL] AS ok
    FROM records WHERE dataset = 'ratings'
)
SELECT file_name, ok AS is_valid, if(ok, u, NULL) AS user_id, if(ok, m, NULL) AS movie_id,
    if(ok, r, NULL) AS rating, if(ok, t, NULL) AS rated_at
FROM typed"""

QUESTION_RECORDS = f"""
WITH {_RECORDS_CTE},
typed AS (
    SELECT file_name, f, {_cast_integer("f[1]")} AS id, {_cast_integer("f[5]")} AS points,
        len(f) = 7 AND (f[1] IS NULL) = (id IS NULL) AND (f[5] IS NULL) = (points IS NULL) AS ok
    FROM records WHERE dataset = 'questions'
)
SELECT file_name, ok AS is_valid, if(ok, id, NULL) AS question_id, if(ok, points, NULL) AS score,
    if(ok, f[6], NULL) AS title, if(ok, f[7], NULL) AS body
FROM typed"""

MERGED_CATALOGUE = f"""
WITH {_RECORDS_CTE},
delivered AS (
    SELECT {_cast_integer("f[1]")} AS movie_id, f[2] AS title, f[3] AS genres
    FROM records WHERE dataset = 'movies' AND len(f) = 3 AND movie_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY file_name DESC, title DESC NULLS LAST, genres DESC NULLS LAST
    ) = 1
)
SELECT *, if(movie_id IN (SELECT movie_id FROM movies), 'updated', 'inserted') AS origin
FROM delivered
UNION ALL
SELECT *, 'kept' FROM movies ANTI JOIN delivered USING (movie_id)"""

DELIVERED_TAG_LISTS = f"""
WITH {_RECORDS_CTE}
SELECT {_cast_integer("f[1]")} AS question_id, count(*) AS n_records,
    coalesce(list(f[2] ORDER BY f[2]) FILTER (f[2] IS NOT NULL), []) AS tags
FROM records WHERE dataset = 'tags' AND len(f) = 2 AND question_id IS NOT NULL GROUP BY ALL"""

DELIVERY_ACCOUNTS = f"""
WITH {_RECORDS_CTE},
files AS (
    SELECT file_name, lines, [lower(name) FOR name IN lines[1]] AS header,
        CASE WHEN list_has_all(header, ['userid', 'movieid', 'rating']) THEN 'ratings'
            WHEN list_has_all(header, ['movieid', 'title', 'genres']) THEN 'movies'
            WHEN list_has_all(header, ['id', 'score', 'title', 'body']) THEN 'questions'
            WHEN list_has_all(header, ['id', 'tag']) THEN 'tags' ELSE 'unknown' END AS kind
    FROM split
),
bound AS (
    SELECT file_name, kind <> 'unknown' AND len(f) = len(header) AS fits,
        f[list_position(header, CASE kind WHEN 'ratings' THEN 'userid'
            WHEN 'movies' THEN 'movieid' ELSE 'id' END)] AS a,
        f[list_position(header, CASE kind WHEN 'ratings' THEN 'movieid'
            WHEN 'questions' THEN 'score' ELSE '' END)] AS b,
        if(kind = 'ratings', f[list_position(header, 'rating')], NULL) AS c
    FROM (SELECT file_name, kind, header, unnest(lines[2:]) AS f FROM files)
),
checked AS (
    SELECT file_name, {_cast_integer("a")} AS id, fits AND [a IS NULL, b IS NULL, c IS NULL]
        = [id IS NULL, {_cast_integer("b")} IS NULL, {_cast_double("c")} IS NULL] AS ok
    FROM bound
)
SELECT file_name, kind, count(*) FILTER (ok) AS n_valid, count(*) FILTER (NOT ok) AS n_invalid,
    min(id) FILTER (ok) AS min_id, max(id) FILTER (ok) AS max_id
FROM files LEFT JOIN checked USING (file_name) GROUP BY ALL"""

INFERRED_COLUMN_TYPES = f"""
WITH {_RECORDS_CTE},
headers AS (
    SELECT file_name, len(lines[1]) AS width, unnest(range(width))::INT AS column_no,
        unnest(lines[1]) AS column_name
    FROM split
),
cells AS (
    SELECT file_name, len(f) AS width, unnest(range(width)) AS column_no, unnest(f) AS v
    FROM records
)
SELECT file_name, headers.column_no, column_name, count(v) AS n_values,
    CASE n_values WHEN 0 THEN 'string'
        WHEN count({_cast_integer("v", "INT")}) THEN 'int'
        WHEN count({_cast_integer("v")}) THEN 'bigint'
        WHEN count({_cast_double("v")}) THEN 'double'
        WHEN count({_cast_timestamp("v")}) THEN 'timestamp'
        ELSE 'string' END AS inferred_type
FROM headers LEFT JOIN cells USING (file_name, width, column_no) GROUP BY 1, 2, 3"""
