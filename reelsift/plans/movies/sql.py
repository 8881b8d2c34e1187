"""DuckDB reference queries that the tests use to validate the exact movie jobs."""


def _hash_bucket_sql(seed: int) -> str:
    key = f"'{seed}:' || coalesce(user_id::VARCHAR, '') || ':' || coalesce(movie_id::VARCHAR, '')"
    return f"('0x' || md5({key})[:8])::BIGINT % 100"


def _pairs(name: str = "pairs", condition: str = "true") -> str:
    return f"""
{name} AS (
    SELECT user_id, movie_id, max(rating) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ({condition})
    GROUP BY ALL
)"""


def _similarities_cte(pairs: str) -> str:
    return f"""
{pairs}_norms AS (SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM {pairs} GROUP BY ALL),
{pairs}_cosines AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS n_shared,
        coalesce(sum(a.rating * b.rating) / nullif(any_value(x.norm * y.norm), 0), 0) AS similarity
    FROM {pairs} a JOIN {pairs} b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    JOIN {pairs}_norms x ON x.movie_id = a.movie_id
    JOIN {pairs}_norms y ON y.movie_id = b.movie_id
    GROUP BY ALL
)"""


def _neighbors(pairs: str, name: str = "neighbors") -> str:
    return f"""{_similarities_cte(pairs)},
{pairs}_edges AS (
    SELECT movie_id, neighbor_id, similarity FROM {pairs}_cosines
    UNION ALL
    SELECT movie_id, unnest((SELECT min(movie_id, 6) FROM {pairs}_norms)), 0 FROM {pairs}_norms
),
{name} AS (
    SELECT movie_id,
        row_number() OVER (
            PARTITION BY movie_id ORDER BY round(max(similarity), 9) DESC, neighbor_id
        )::INT AS rank_no,
        neighbor_id, max(similarity) AS similarity
    FROM {pairs}_edges WHERE movie_id <> neighbor_id
    GROUP BY movie_id, neighbor_id QUALIFY rank_no <= 5
)"""


_SPLIT_CTE = f"""{_pairs()},
train AS (SELECT * FROM pairs WHERE {_hash_bucket_sql(123)} < 80),
held_out AS (SELECT * FROM pairs WHERE {_hash_bucket_sql(123)} >= 80)"""

_EVIDENCE_CTE = f"""{_SPLIT_CTE}, {_neighbors("train")},
evidence AS (
    SELECT h.user_id, h.movie_id, n.neighbor_id, n.similarity, h.rating AS true_rating,
        t.rating AS neighbor_rating
    FROM held_out h LEFT JOIN neighbors n USING (movie_id)
    LEFT JOIN train t ON t.user_id = h.user_id AND t.movie_id = n.neighbor_id
)"""

_LIST_QUALITY_CTE = f"""{_SPLIT_CTE},
popular AS (
    SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS rank_no
    FROM train GROUP BY movie_id
),
users AS (
    SELECT * FROM (SELECT user_id, count(*) AS n_actual FROM held_out GROUP BY ALL)
    JOIN (SELECT user_id, count(*) AS n_trained FROM train GROUP BY ALL) USING (user_id)
),
offers AS (SELECT user_id, movie_id, rank_no FROM users JOIN popular ON rank_no <= 100 + n_trained),
lists AS (
    SELECT 'keep_seen' AS variant, user_id, movie_id, rank_no AS place FROM offers
    UNION ALL
    SELECT 'drop_seen', user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY rank_no)
    FROM offers ANTI JOIN train USING (user_id, movie_id)
),
hit_places AS (
    SELECT variant, user_id, list(place ORDER BY place) AS places
    FROM lists SEMI JOIN held_out USING (user_id, movie_id) WHERE place <= 100 GROUP BY ALL
),
hits AS (
    SELECT variant, user_id, n_actual, coalesce(places, []) AS places
    FROM (SELECT *, unnest(['keep_seen', 'drop_seen']) AS variant FROM users)
    LEFT JOIN hit_places USING (variant, user_id)
),
quality AS (
    SELECT variant, user_id, n_actual, len(places) AS n_hits,
        list_avg([len([p FOR p IN places IF p <= k]) / k FOR k IN range(1, n_actual + 1)])
            AS prefix_precision,
        coalesce(list_sum([list_position(places, p) / p FOR p IN places]), 0) / n_actual
            AS average_precision
    FROM hits
)"""

RATINGS_SAMPLE = f"SELECT * FROM ratings WHERE {_hash_bucket_sql(42)} < 20"

RATINGS_WITH_MOVIES = """
SELECT user_id, r.movie_id, rating, title, genres, m.movie_id IS NOT NULL AS is_listed
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id"""

MOVIE_RATING_VECTORS = f"""
WITH {_pairs()},
numbered AS (
    SELECT *, (row_number() OVER (movie ORDER BY user_id) - 1) // 1000 AS block_no,
        count(*) OVER movie AS n_raters, sqrt(sum(rating * rating) OVER movie) AS norm
    FROM pairs WINDOW movie AS (PARTITION BY movie_id)
)
SELECT movie_id, block_no, list(struct_pack(user_id, rating) ORDER BY user_id) AS raters,
    n_raters, norm
FROM numbered GROUP BY ALL"""

MOVIE_PAIR_SIMILARITY = f"""
WITH {_pairs()}, {_similarities_cte("pairs")}
SELECT movie_id AS movie_a, neighbor_id AS movie_b, n_shared, similarity
FROM pairs_cosines WHERE movie_id < neighbor_id"""

MOVIE_NEAREST_NEIGHBORS = (
    f"WITH {_pairs()}, {_neighbors('pairs')} SELECT * FROM neighbors"
)

_BEFORE_CUTOFF_FILTER = (
    "rated_at IS NULL OR rated_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'"
)

MOVIE_NEIGHBORS_REFRESH = f"""
WITH {_pairs()}, {_neighbors("pairs")},
{_pairs("old_pairs", _BEFORE_CUTOFF_FILTER)}, {_neighbors("old_pairs", "old_neighbors")}
SELECT n.*, o.rank_no IS NULL AS is_new
FROM neighbors n LEFT JOIN old_neighbors o USING (movie_id, neighbor_id)"""

ITEM_CF_EVIDENCE = (
    f"WITH {_EVIDENCE_CTE} SELECT * FROM evidence WHERE neighbor_rating IS NOT NULL"
)

ITEM_CF_USER_PREDICTIONS = f"""
WITH {_EVIDENCE_CTE},
marked AS (SELECT *, similarity > 0 AND neighbor_rating IS NOT NULL AS is_used FROM evidence)
SELECT user_id, movie_id, true_rating AS rating, (count(*) FILTER (is_used))::INT AS n_used,
    sum(similarity * neighbor_rating) FILTER (is_used) / sum(similarity) FILTER (is_used)
        AS prediction
FROM marked GROUP BY ALL"""

ITEM_CF_POOLED_PREDICTIONS = f"""
WITH {_EVIDENCE_CTE}
SELECT movie_id, count(DISTINCT user_id) AS n_pairs, arg_min(true_rating, user_id) AS true_rating,
    sum(similarity * neighbor_rating) / nullif(sum(similarity), 0) AS prediction
FROM evidence GROUP BY ALL"""

ITEM_CF_RECOMMENDATIONS = f"""
WITH {_pairs()}, {_neighbors("pairs")},
scores AS (
    SELECT user_id, neighbor_id AS movie_id, sum(rating * similarity) AS score
    FROM pairs JOIN neighbors USING (movie_id) GROUP BY user_id, neighbor_id
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, movie_id)::INT
        AS rank_no,
    movie_id, score, title
FROM scores ANTI JOIN pairs USING (user_id, movie_id) LEFT JOIN movies USING (movie_id)
WHERE score > 0 QUALIFY rank_no <= 10"""

RATING_ERRORS_BY_GENRE = f"""
WITH {_SPLIT_CTE},
means AS (SELECT movie_id, avg(rating) AS prediction FROM train GROUP BY ALL),
errors AS (
    SELECT movie_id, (rating - prediction) ^ 2 AS e FROM held_out LEFT JOIN means USING (movie_id)
),
by_genre AS (
    SELECT unnest(list_distinct(string_split(genres, '|'))) AS genre, e
    FROM errors JOIN movies USING (movie_id)
)
SELECT 'genre' AS scope, genre, count(*) AS n_total, count(e) AS n_scored, avg(e) AS mse,
    sqrt(avg(e)) AS rmse
FROM by_genre WHERE genre <> '' GROUP BY genre
UNION ALL
SELECT 'all', '', count(*), count(e), avg(e), sqrt(avg(e)) FROM errors"""

RANKING_PRECISION_PER_USER = f"""
WITH {_LIST_QUALITY_CTE} SELECT * EXCLUDE (variant) FROM quality WHERE variant = 'keep_seen'"""

RANKING_METRICS_SUMMARY = f"""
WITH {_LIST_QUALITY_CTE}
SELECT variant, count(user_id) AS n_users, avg(prefix_precision) AS mean_prefix_precision,
    avg(average_precision) AS mean_average_precision
FROM (SELECT unnest(['keep_seen', 'drop_seen']) AS variant) LEFT JOIN quality USING (variant)
GROUP BY ALL"""
