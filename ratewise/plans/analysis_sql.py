"""Reference SQL for the analysis jobs, in DuckDB's dialect.

Each constant restates what one job of ``analysis`` returns, over the input
tables registered as views under their own names (``ratings``, ``film_lines``,
``rating_lines``). They are written the plain way, on purpose differently from
the Spark jobs: the split ranks each stratum with one window, models explode
ratings by genre and cross the penalty grid with every rating, and genre
substrings are tested pair by pair. The tests compare every job with its
constant; none of this SQL runs in the library.
"""

from __future__ import annotations

# Catalogue, clean ratings, split: a WITH list the job queries continue.
STAGES_SQL = r"""
WITH lines AS (
  SELECT file, line_no, value, regexp_replace(value, '\r$', '') AS v FROM film_lines
), fields AS (
  SELECT file, line_no, value,
         regexp_matches(v, '(?s)^.*?::.*?::') AS three,
         regexp_extract(v, '(?s)^(.*?)::(.*?)::(.*)$', 1) AS f1,
         regexp_extract(v, '(?s)^(.*?)::(.*?)::(.*)$', 2) AS f2,
         regexp_extract(v, '(?s)^(.*?)::(.*?)::(.*)$', 3) AS f3
  FROM lines
), parsed AS (
  SELECT file, line_no, TRY_CAST(trim(f1, ' ' || chr(9)) AS BIGINT) AS item_id, f2 AS title, f3 AS genres
  FROM fields
  WHERE three AND regexp_matches(f1, '^[ \t]*[+-]?[0-9]+[ \t]*$')
    AND TRY_CAST(trim(f1, ' ' || chr(9)) AS BIGINT) IS NOT NULL
), titled AS (
  SELECT file, line_no, item_id,
         CASE WHEN regexp_matches(title, '(?s)^(.+) \((\d+)\)$')
              THEN regexp_extract(title, '(?s)^(.+) \((\d+)\)$', 1) END AS title,
         CASE WHEN regexp_matches(title, '(?s)^(.+) \((\d+)\)$')
              THEN TRY_CAST(regexp_extract(title, '(?s)^(.+) \((\d+)\)$', 2) AS INTEGER) END AS release_year,
         genres,
         regexp_extract(file, '(\d{4}-\d{2}-\d{2})', 1) AS snapshot
  FROM parsed
), catalog AS (
  SELECT item_id, title, release_year, genres, snapshot FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY snapshot DESC, line_no DESC, file DESC) AS rn
    FROM titled) WHERE rn = 1
), checked AS (
  SELECT r.*,
         CASE WHEN r.rating IS NULL OR isnan(r.rating)
                   OR r.rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
              WHEN r.epoch_s IS NULL OR r.epoch_s <= 0 OR r.epoch_s > epoch(r.received_at) THEN 'bad_time'
              WHEN r.item_id NOT IN (SELECT item_id FROM catalog) THEN 'unknown_item'
         END AS reason
  FROM ratings r
), clean AS (
  SELECT user_id, item_id, rating, epoch_s, make_timestamp(epoch_us(received_at)) AS received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                 ORDER BY epoch_s DESC, received_at DESC, rating DESC) AS rn
    FROM checked WHERE reason IS NULL) WHERE rn = 1
), joined AS (
  SELECT c.user_id, c.item_id, c.rating, k.title, k.release_year, k.genres,
         make_timestamp(c.epoch_s * 1000000) AS rated_at
  FROM clean c JOIN catalog k USING (item_id)
), cuts AS (
  SELECT min(rating) AS lo,
         quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS q2, quantile_cont(rating, 0.75) AS q3
  FROM joined
), strata AS (
  SELECT j.*,
         CASE WHEN q1 > lo AND rating <= q1 THEN 1 WHEN q2 > lo AND rating <= q2 THEN 2
              WHEN q3 > lo AND rating <= q3 THEN 3 ELSE 4 END AS stratum,
         md5('1:' || CAST(user_id AS VARCHAR) || ':' || CAST(item_id AS VARCHAR)) AS draw
  FROM joined j, cuts
), drawn AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY draw, user_id, item_id)
              <= ceil(0.1 * count(*) OVER (PARTITION BY stratum)) AS held
  FROM strata
), assigned AS (
  SELECT *, held AND bool_or(NOT held) OVER (PARTITION BY item_id)
                 AND bool_or(NOT held) OVER (PARTITION BY user_id) AS is_validation
  FROM drawn
), train AS (
  SELECT user_id, item_id, rating, title, release_year, genres, rated_at FROM assigned WHERE NOT is_validation
), validation AS (
  SELECT user_id, item_id, rating, title, release_year, genres, rated_at FROM assigned WHERE is_validation
)"""

CLEAN_RATINGS_SQL = STAGES_SQL + "\nSELECT user_id, item_id, rating, epoch_s, received_at FROM clean"

PARSE_CATALOG_LINES_SQL = STAGES_SQL + "\nSELECT file, line_no, item_id, title, genres FROM parsed"

SPLIT_TITLE_YEAR_SQL = STAGES_SQL + "\nSELECT file, line_no, item_id, title, release_year FROM titled"

CURRENT_CATALOG_SQL = STAGES_SQL + (
    "\nSELECT item_id, title, release_year, string_split(genres, '|') AS genres, snapshot FROM catalog"
)

# Valid rows of the raw rating drops.
_DROPS = r"""
, rl AS (
  SELECT string_split(regexp_replace(value, '\r$', ''), '::') AS f FROM rating_lines
), typed AS (
  SELECT TRY_CAST(trim(f[1], ' ' || chr(9)) AS BIGINT) AS user_id,
         TRY_CAST(trim(f[2], ' ' || chr(9)) AS BIGINT) AS item_id,
         TRY_CAST(trim(f[3], ' ' || chr(9)) AS DOUBLE) AS rating,
         TRY_CAST(trim(f[4], ' ' || chr(9)) AS BIGINT) AS epoch_s
  FROM rl
  WHERE len(f) = 4
    AND regexp_matches(f[1], '^[ \t]*[+-]?[0-9]+[ \t]*$')
    AND regexp_matches(f[2], '^[ \t]*[+-]?[0-9]+[ \t]*$')
    AND regexp_matches(f[3], '^[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t]*$')
    AND regexp_matches(f[4], '^[ \t]*[+-]?[0-9]+[ \t]*$')
), drops AS (
  SELECT DISTINCT user_id, item_id, rating, epoch_s, CAST(NULL AS TIMESTAMP) AS received_at FROM typed
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND epoch_s IS NOT NULL
    AND NOT isnan(rating) AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND epoch_s > 0 AND item_id IN (SELECT item_id FROM catalog)
)"""

PARSE_RATING_LINES_SQL = STAGES_SQL + _DROPS + """
, merged AS (
  SELECT * FROM clean UNION ALL SELECT * FROM drops
)
SELECT user_id, item_id, rating, epoch_s, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
            ORDER BY epoch_s DESC, received_at IS NOT NULL DESC, received_at DESC, rating DESC) AS rn
  FROM merged) WHERE rn = 1"""

TRAIN_VALIDATION_SPLIT_SQL = STAGES_SQL + (
    "\nSELECT user_id, item_id, rating, title, release_year, genres, rated_at, is_validation FROM assigned"
)

ATTACH_ITEMS_SQL = STAGES_SQL + """
SELECT c.user_id, c.item_id, c.rating, c.epoch_s, k.title, k.release_year, k.genres
FROM clean c LEFT JOIN catalog k USING (item_id)"""

EPOCH_TO_TIMESTAMP_SQL = STAGES_SQL + (
    "\nSELECT user_id, item_id, rating, make_timestamp(epoch_s * 1000000) AS rated_at FROM clean"
)

STRATIFIED_HOLDOUT_SQL = STAGES_SQL + "\nSELECT user_id, item_id, rating, stratum, held FROM drawn"

_HELD_SQL = """
, held_rows AS (SELECT user_id, item_id, rating FROM drawn WHERE held)
, kept_rows AS (SELECT user_id, item_id, rating FROM drawn WHERE NOT held)
, known AS (
  SELECT * FROM held_rows
  WHERE item_id IN (SELECT item_id FROM kept_rows) AND user_id IN (SELECT user_id FROM kept_rows)
), rejected AS (
  SELECT * FROM held_rows h WHERE NOT EXISTS (
    SELECT 1 FROM known k WHERE k.user_id IS NOT DISTINCT FROM h.user_id
      AND k.item_id IS NOT DISTINCT FROM h.item_id AND k.rating IS NOT DISTINCT FROM h.rating)
)"""

KEEP_KNOWN_KEYS_SQL = STAGES_SQL + _HELD_SQL + "\nSELECT * FROM known"

REJECTED_ROWS_SQL = STAGES_SQL + _HELD_SQL + "\nSELECT * FROM rejected"

RETURN_TO_TRAIN_SQL = STAGES_SQL + _HELD_SQL + "\nSELECT * FROM kept_rows UNION ALL SELECT * FROM rejected"

TABLE_SHAPE_SQL = STAGES_SQL + "\nSELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(7 AS BIGINT) AS n_cols FROM train"

NULL_AUDIT_SQL = STAGES_SQL + """
, flags AS (
  SELECT 'train' AS split, (user_id IS NULL OR item_id IS NULL OR rating IS NULL OR isnan(rating) OR title IS NULL
         OR release_year IS NULL OR genres IS NULL OR rated_at IS NULL) AS miss FROM train
  UNION ALL
  SELECT 'validation', (user_id IS NULL OR item_id IS NULL OR rating IS NULL OR isnan(rating) OR title IS NULL
         OR release_year IS NULL OR genres IS NULL OR rated_at IS NULL) FROM validation
)
SELECT s.split, coalesce(bool_or(f.miss), false) AS has_null
FROM (VALUES ('train'), ('validation')) s(split) LEFT JOIN flags f USING (split) GROUP BY s.split"""

FLAG_WHOLE_STAR_SQL = STAGES_SQL + """
SELECT user_id, item_id, rating,
       CASE WHEN rating IN (1, 2, 3, 4, 5) THEN 'Yes' ELSE 'No' END AS whole_star FROM train"""

FILTER_BY_GENRE_SQL = STAGES_SQL + """
SELECT user_id, item_id, rating, genres FROM train WHERE list_contains(string_split(genres, '|'), 'Drama')"""

FILTER_BY_GENRE_SUBSTRING_SQL = STAGES_SQL + """
SELECT user_id, item_id, rating, genres FROM train WHERE regexp_matches(genres, 'Drama')"""

UNTAGGED_ITEMS_SQL = STAGES_SQL + """
SELECT DISTINCT item_id, title, release_year FROM train WHERE genres = '(no genres listed)'"""

EXPLODE_GENRES_SQL = STAGES_SQL + """
SELECT user_id, item_id, rating, release_year, unnest(string_split(genres, '|')) AS genre FROM train"""

ITEM_CATALOG_SQL = STAGES_SQL + "\nSELECT DISTINCT item_id, title, release_year, genres FROM train"

GENRE_VOCABULARY_SQL = STAGES_SQL + """
SELECT DISTINCT unnest(string_split(genres, '|')) AS genre FROM train ORDER BY genre COLLATE C"""

SORT_RATINGS_SQL = STAGES_SQL + "\nSELECT * FROM train ORDER BY user_id, item_id"

PREVIEW_SQL = STAGES_SQL + "\nSELECT * FROM train ORDER BY user_id, item_id LIMIT 6"

DISTINCT_COUNTS_SQL = STAGES_SQL + """
SELECT CAST(count(DISTINCT item_id) AS BIGINT) AS n_items, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       CAST((SELECT count(DISTINCT g) FROM (SELECT unnest(string_split(genres, '|')) AS g FROM train)) AS BIGINT)
         AS n_genres
FROM train"""

COLUMN_RANGES_SQL = STAGES_SQL + """
SELECT min(release_year) AS min_year, max(release_year) AS max_year,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at FROM train"""

_ITEM_STATS = """
, item_stats AS (
  SELECT item_id, any_value(title) AS title, any_value(release_year) AS release_year,
         CAST(count(*) AS BIGINT) AS n, avg(rating) AS avg_rating,
         quantile_cont(rating, 0.5) AS median_rating, stddev_samp(rating) AS sd_rating
  FROM train GROUP BY item_id
), user_stats AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS n, avg(rating) AS avg_rating FROM train GROUP BY user_id
)"""

ITEM_STATS_SQL = STAGES_SQL + _ITEM_STATS + "\nSELECT * FROM item_stats"

USER_STATS_SQL = STAGES_SQL + _ITEM_STATS + "\nSELECT * FROM user_stats"

USER_MEAN_SUMMARY_SQL = STAGES_SQL + _ITEM_STATS + (
    "\nSELECT avg(avg_rating) AS mean, stddev_samp(avg_rating) AS st_dev FROM user_stats"
)

POPULARITY_CORRELATION_SQL = STAGES_SQL + _ITEM_STATS + """
SELECT covar_samp(n, avg_rating) / nullif(stddev_samp(n) * stddev_samp(avg_rating), 0) AS r FROM item_stats"""

RELEASES_PER_YEAR_SQL = STAGES_SQL + """
SELECT release_year, CAST(count(DISTINCT item_id) AS BIGINT) AS n FROM train GROUP BY release_year"""

MEAN_RATING_BY_RELEASE_YEAR_SQL = STAGES_SQL + """
SELECT release_year, avg(rating) AS avg_rating FROM train GROUP BY release_year"""

_TOKENS = """
, vocab AS (SELECT DISTINCT unnest(string_split(genres, '|')) AS genre FROM train)
, tokens AS (SELECT item_id, rating, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM train)"""

ITEMS_PER_GENRE_SQL = STAGES_SQL + _TOKENS + """
SELECT genre, CAST(count(DISTINCT item_id) AS BIGINT) AS n FROM tokens GROUP BY genre
ORDER BY n DESC, genre COLLATE C"""

RATINGS_PER_GENRE_SQL = STAGES_SQL + _TOKENS + """
SELECT genre, CAST(count(*) AS BIGINT) AS n FROM tokens GROUP BY genre ORDER BY n DESC, genre COLLATE C"""

GENRE_RATING_STATS_SQL = STAGES_SQL + _TOKENS + """
SELECT genre, CAST(count(*) AS BIGINT) AS n, avg(rating) AS avg_rating, stddev_samp(rating) / sqrt(count(*)) AS se
FROM tokens WHERE genre <> '(no genres listed)' GROUP BY genre ORDER BY avg_rating DESC, genre COLLATE C"""

_SUBSTRINGS = """
, vocab AS (SELECT DISTINCT unnest(string_split(genres, '|')) AS genre FROM train)
, hits AS (SELECT v.genre, t.item_id, t.rating FROM train t JOIN vocab v ON contains(t.genres, v.genre))"""

ITEMS_PER_GENRE_SUBSTRING_SQL = STAGES_SQL + _SUBSTRINGS + """
SELECT genre, CAST(count(DISTINCT item_id) AS BIGINT) AS n FROM hits GROUP BY genre ORDER BY n DESC, genre COLLATE C"""

RATINGS_PER_GENRE_SUBSTRING_SQL = STAGES_SQL + _SUBSTRINGS + """
SELECT genre, CAST(count(*) AS BIGINT) AS n FROM hits GROUP BY genre ORDER BY n DESC, genre COLLATE C"""

GENRE_RATING_STATS_SUBSTRING_SQL = STAGES_SQL + _SUBSTRINGS + """
SELECT genre, CAST(count(*) AS BIGINT) AS n, avg(rating) AS avg_rating, stddev_samp(rating) / sqrt(count(*)) AS se
FROM hits WHERE genre <> '(no genres listed)' GROUP BY genre ORDER BY avg_rating DESC, genre COLLATE C"""

GENRE_ERROR_BARS_SQL = STAGES_SQL + _TOKENS + """
, s AS (
  SELECT genre, avg(rating) AS avg_rating, stddev_samp(rating) / sqrt(count(*)) AS se
  FROM tokens WHERE genre <> '(no genres listed)' GROUP BY genre
)
SELECT genre, avg_rating, avg_rating - 2 * se AS lo, avg_rating + 2 * se AS hi,
       CAST(row_number() OVER (ORDER BY avg_rating, genre COLLATE C) AS INTEGER) AS position FROM s"""

RATING_FREQUENCIES_SQL = STAGES_SQL + """
SELECT rating, CAST(count(*) AS BIGINT) AS n FROM train GROUP BY rating ORDER BY n DESC, rating DESC"""

WHOLE_STAR_BY_YEAR_SQL = STAGES_SQL + """
SELECT CAST(year(rated_at) AS INTEGER) AS rating_year,
       CAST(nullif(count(*) FILTER (WHERE rating NOT IN (1, 2, 3, 4, 5)), 0) AS BIGINT) AS n_no,
       CAST(nullif(count(*) FILTER (WHERE rating IN (1, 2, 3, 4, 5)), 0) AS BIGINT) AS n_yes
FROM train GROUP BY rating_year"""

WHOLE_STAR_SHARE_SQL = STAGES_SQL + """
, f AS (SELECT CASE WHEN rating IN (1, 2, 3, 4, 5) THEN 'Yes' ELSE 'No' END AS whole_star FROM train)
SELECT whole_star, CAST(count(*) AS BIGINT) AS n, count(*) / (SELECT count(*) FROM f) AS proportion
FROM f GROUP BY whole_star"""

TOP_N_WITH_TIES_SQL = STAGES_SQL + _ITEM_STATS + """
SELECT user_id, n_ratings, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT user_id, n AS n_ratings, rank() OVER (ORDER BY n DESC) AS rnk FROM user_stats) WHERE rnk <= 10"""

MOST_RATED_ITEMS_SQL = STAGES_SQL + _ITEM_STATS + (
    "\nSELECT item_id, title, n FROM item_stats ORDER BY n DESC, item_id LIMIT 10"
)

BEST_ITEMS_BY_MEAN_SQL = STAGES_SQL + _ITEM_STATS + """
SELECT item_id, title, avg_rating, n FROM item_stats WHERE n >= 1000 ORDER BY avg_rating DESC, item_id LIMIT 10"""

WORST_ITEMS_BY_MEAN_SQL = STAGES_SQL + _ITEM_STATS + """
SELECT item_id, title, avg_rating, n FROM item_stats WHERE n >= 1000 ORDER BY avg_rating, item_id LIMIT 10"""

BEST_ITEMS_BY_MEDIAN_SQL = STAGES_SQL + _ITEM_STATS + """
SELECT item_id, title, median_rating, n FROM item_stats WHERE n >= 1000
ORDER BY median_rating DESC, item_id LIMIT 10"""

WORST_ITEMS_BY_MEDIAN_SQL = STAGES_SQL + _ITEM_STATS + """
SELECT item_id, title, median_rating, n FROM item_stats WHERE n >= 1000 ORDER BY median_rating, item_id LIMIT 10"""

MOST_DIVISIVE_ITEMS_SQL = STAGES_SQL + _ITEM_STATS + """
SELECT item_id, title, sd_rating, avg_rating, n FROM item_stats WHERE n >= 100
ORDER BY round(sd_rating, 10) DESC NULLS LAST, item_id LIMIT 10"""

MOST_ACTIVE_USERS_SQL = STAGES_SQL + _ITEM_STATS + """
SELECT user_id, n FROM user_stats
WHERE n >= (SELECT min(n) FROM (SELECT n FROM user_stats ORDER BY n DESC LIMIT 10))"""

BUSIEST_RELEASE_YEARS_SQL = STAGES_SQL + """
, per_year AS (SELECT release_year, CAST(count(DISTINCT item_id) AS BIGINT) AS n FROM train GROUP BY release_year)
SELECT release_year, n FROM per_year
WHERE n >= (SELECT min(n) FROM (SELECT n FROM per_year ORDER BY n DESC LIMIT 10))"""


def _histogram_sql(values: str, column: str, bins: int) -> str:
    return STAGES_SQL + _ITEM_STATS + f"""
, v AS (SELECT CAST({column} AS DOUBLE) AS v FROM {values} WHERE {column} IS NOT NULL AND NOT isnan({column}))
, e AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / ({bins} - 1) AS w FROM v)
, j AS (SELECT CAST(greatest(ceil(v.v / e.w - 0.5 - 1e-8), ceil(e.lo / e.w - 0.5 - 1e-8)) AS BIGINT) AS j FROM v, e WHERE e.w > 0)
, span AS (SELECT CAST(ceil(lo / w - 0.5 - 1e-8) AS BIGINT) AS j_lo, CAST(ceil(hi / w - 0.5 - 1e-8) AS BIGINT) AS j_hi, w FROM e WHERE w > 0)
, bins AS (SELECT range AS j, j_lo, w FROM span, range(j_lo, j_hi + 1))
SELECT CAST(b.j - b.j_lo + 1 AS INTEGER) AS bin, (b.j - 0.5) * b.w AS lo, (b.j + 0.5) * b.w AS hi,
       CAST((SELECT count(*) FROM j WHERE j.j = b.j) AS BIGINT) AS n
FROM bins b
UNION ALL
SELECT 1, lo, hi, CAST((SELECT count(*) FROM v) AS BIGINT) FROM e WHERE w = 0
ORDER BY bin"""


ITEM_MEAN_HISTOGRAM_SQL = _histogram_sql("item_stats", "avg_rating", 50)

ITEM_MEDIAN_HISTOGRAM_SQL = _histogram_sql("item_stats", "median_rating", 10)

USER_MEAN_HISTOGRAM_SQL = _histogram_sql("user_stats", "avg_rating", 50)

POPULARITY_BOXPLOT_SQL = STAGES_SQL + _ITEM_STATS + """
, q AS (
  SELECT release_year, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median, quantile_cont(n, 0.75) AS q3
  FROM item_stats GROUP BY release_year
)
SELECT q.release_year,
       least(q.q1, min(i.n) FILTER (WHERE i.n >= q.q1 - 1.5 * (q.q3 - q.q1))) AS whisker_lo,
       q.q1, q.median, q.q3,
       greatest(q.q3, max(i.n) FILTER (WHERE i.n <= q.q3 + 1.5 * (q.q3 - q.q1))) AS whisker_hi,
       CAST(count(*) FILTER (WHERE i.n < q.q1 - 1.5 * (q.q3 - q.q1) OR i.n > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT)
         AS n_outliers
FROM q JOIN item_stats i ON i.release_year IS NOT DISTINCT FROM q.release_year
GROUP BY q.release_year, q.q1, q.median, q.q3"""


# Bias models, in the direct per-rating form with the penalty as a row.


def _models_sql(lams: str, train: str = "train", validation: str = "validation") -> str:
    return f"""
, lams AS ({lams})
, mu AS (SELECT avg(rating) AS mu FROM {train})
, bi AS (
  SELECT l.lam, t.item_id, count(*) AS n, sum(t.rating - mu.mu) / (count(*) + l.lam) AS b_item
  FROM {train} t, mu, lams l GROUP BY l.lam, t.item_id
), bu AS (
  SELECT bi.lam, t.user_id, count(*) AS n, sum(t.rating - mu.mu - bi.b_item) / (count(*) + bi.lam) AS b_user
  FROM {train} t, mu JOIN bi ON bi.item_id = t.item_id GROUP BY bi.lam, t.user_id
), r2 AS (
  SELECT bi.lam, t.item_id, t.release_year, t.genres, t.rating - mu.mu - bi.b_item - bu.b_user AS r
  FROM {train} t, mu JOIN bi ON bi.item_id = t.item_id JOIN bu ON bu.user_id = t.user_id AND bu.lam = bi.lam
), byear AS (
  SELECT lam, release_year, count(*) AS n, sum(r) / (count(*) + lam) AS b_year FROM r2 GROUP BY lam, release_year
), r3 AS (
  SELECT r2.lam, unnest(list_distinct(string_split(r2.genres, '|'))) AS genre, r2.r - byear.b_year AS r
  FROM r2 JOIN byear ON byear.lam = r2.lam AND byear.release_year IS NOT DISTINCT FROM r2.release_year
), bg AS (
  SELECT lam, genre, count(*) AS n, sum(r) / (count(*) + lam) AS b_genre FROM r3 GROUP BY lam, genre
), vrows AS (
  SELECT row_number() OVER () AS row_id, * FROM {validation}
), vgenre AS (
  SELECT v.row_id, l.lam, avg(bg.b_genre) AS g_mean, count(*) = count(bg.b_genre) AS complete
  FROM (SELECT row_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM vrows) v
  CROSS JOIN lams l LEFT JOIN bg ON bg.lam = l.lam AND bg.genre = v.genre GROUP BY v.row_id, l.lam
), preds AS (
  SELECT v.user_id, v.item_id, v.rating, l.lam,
         mu.mu + bi.b_item AS p_item,
         mu.mu + bi.b_item + bu.b_user AS p_item_user,
         mu.mu + bi.b_item + bu.b_user + byear.b_year AS p_item_user_year,
         mu.mu + bi.b_item + bu.b_user + byear.b_year + CASE WHEN vg.complete THEN vg.g_mean END AS p_full
  FROM vrows v CROSS JOIN lams l CROSS JOIN mu
  LEFT JOIN bi ON bi.lam = l.lam AND bi.item_id = v.item_id
  LEFT JOIN bu ON bu.lam = l.lam AND bu.user_id = v.user_id
  LEFT JOIN byear ON byear.lam = l.lam AND byear.release_year IS NOT DISTINCT FROM v.release_year
  LEFT JOIN vgenre vg ON vg.row_id = v.row_id AND vg.lam = l.lam
), curves AS (
  SELECT 'item' AS model, lam, CASE WHEN count(*) = count(p_item) THEN sqrt(avg((rating - p_item) ^ 2)) END AS rmse
  FROM preds GROUP BY lam
  UNION ALL
  SELECT 'item_user', lam, CASE WHEN count(*) = count(p_item_user) THEN sqrt(avg((rating - p_item_user) ^ 2)) END
  FROM preds GROUP BY lam
  UNION ALL
  SELECT 'item_user_year', lam,
         CASE WHEN count(*) = count(p_item_user_year) THEN sqrt(avg((rating - p_item_user_year) ^ 2)) END
  FROM preds GROUP BY lam
  UNION ALL
  SELECT 'full', lam, CASE WHEN count(*) = count(p_full) THEN sqrt(avg((rating - p_full) ^ 2)) END
  FROM preds GROUP BY lam
), best AS (
  SELECT model, lam, rmse FROM (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY round(rmse, 10), lam) AS rn
    FROM curves WHERE rmse IS NOT NULL) WHERE rn = 1
)"""


_GRID = "SELECT CAST(range AS DOUBLE) * 0.25 AS lam FROM range(41)"
_ZERO = "SELECT 0.0::DOUBLE AS lam"
_FULL_LAMBDA = "SELECT 1.75::DOUBLE AS lam"

MODEL_MEAN_SQL = STAGES_SQL + "\nSELECT avg(rating) AS mu FROM train"

MODEL_ITEM_SQL = STAGES_SQL + _models_sql(_ZERO) + "\nSELECT item_id, CAST(n AS BIGINT) AS n, b_item FROM bi"

MODEL_ITEM_USER_SQL = STAGES_SQL + _models_sql(_ZERO) + "\nSELECT user_id, CAST(n AS BIGINT) AS n, b_user FROM bu"

MODEL_ITEM_USER_YEAR_SQL = STAGES_SQL + _models_sql(_ZERO) + (
    "\nSELECT release_year, CAST(n AS BIGINT) AS n, b_year FROM byear"
)

MODEL_FULL_SQL = STAGES_SQL + _models_sql(_ZERO) + "\nSELECT genre, CAST(n AS BIGINT) AS n, b_genre FROM bg"

PREDICT_SQL = STAGES_SQL + _models_sql(_ZERO) + """
SELECT user_id, item_id, rating, p_item, p_item_user, p_item_user_year, p_full FROM preds"""

ATTACH_EFFECTS_SQL = STAGES_SQL + _models_sql(_ZERO) + """
SELECT user_id, item_id, p_item - mu.mu AS b_item, p_item_user - p_item AS b_user,
       p_item_user_year - p_item_user AS b_year, p_full - p_item_user_year AS b_genre_mean
FROM preds, mu"""

FIT_FULL_MODEL_SQL = STAGES_SQL + _models_sql(_FULL_LAMBDA) + """
SELECT 'mu' AS effect, CAST(NULL AS VARCHAR) AS key, mu AS value FROM mu
UNION ALL SELECT 'item', CAST(item_id AS VARCHAR), b_item FROM bi
UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), b_user FROM bu
UNION ALL SELECT 'year', CAST(release_year AS VARCHAR), b_year FROM byear
UNION ALL SELECT 'genre', genre, b_genre FROM bg"""

SCORE_RATINGS_SQL = STAGES_SQL + _models_sql(_FULL_LAMBDA) + (
    "\nSELECT user_id, item_id, rating, p_full AS prediction FROM preds"
)

RMSE_SQL = STAGES_SQL + _models_sql(_FULL_LAMBDA) + "\nSELECT rmse FROM curves WHERE model = 'full'"

SWEEP_ITEM_SQL = STAGES_SQL + _models_sql(_GRID) + "\nSELECT lam, rmse FROM curves WHERE model = 'item'"

SWEEP_ITEM_USER_SQL = STAGES_SQL + _models_sql(_GRID) + "\nSELECT lam, rmse FROM curves WHERE model = 'item_user'"

SWEEP_ITEM_USER_YEAR_SQL = STAGES_SQL + _models_sql(_GRID) + (
    "\nSELECT lam, rmse FROM curves WHERE model = 'item_user_year'"
)

SWEEP_FULL_SQL = STAGES_SQL + _models_sql(_GRID) + "\nSELECT lam, rmse FROM curves WHERE model = 'full'"

BEST_LAMBDA_SQL = STAGES_SQL + _models_sql(_GRID) + "\nSELECT model, lam, rmse FROM best"

FLAG_BEST_LAMBDA_SQL = STAGES_SQL + _models_sql(_GRID) + """
SELECT model, lam, rmse,
       coalesce(round(rmse, 10) = min(round(rmse, 10)) OVER (PARTITION BY model), false) AS is_best FROM curves"""

_BOARD_SQL = """
, board AS (
  SELECT 1 AS position, 'mean' AS model, CAST(NULL AS DOUBLE) AS lam,
         (SELECT sqrt(avg((v.rating - mu.mu) ^ 2)) FROM {validation} v, mu) AS rmse
  UNION ALL SELECT 2, 'item', 0.0, rmse FROM curves WHERE model = 'item' AND lam = 0
  UNION ALL SELECT 3, 'item_reg', lam, rmse FROM best WHERE model = 'item'
  UNION ALL SELECT 4, 'item_user', 0.0, rmse FROM curves WHERE model = 'item_user' AND lam = 0
  UNION ALL SELECT 5, 'item_user_reg', lam, rmse FROM best WHERE model = 'item_user'
  UNION ALL SELECT 6, 'item_user_year', 0.0, rmse FROM curves WHERE model = 'item_user_year' AND lam = 0
  UNION ALL SELECT 7, 'item_user_year_reg', lam, rmse FROM best WHERE model = 'item_user_year'
  UNION ALL SELECT 8, 'full', 0.0, rmse FROM curves WHERE model = 'full' AND lam = 0
  UNION ALL SELECT 9, 'full_reg', lam, rmse FROM best WHERE model = 'full'
)
SELECT CAST(position AS INTEGER) AS position, model, lam, rmse, rmse < 0.8649 AS meets_target FROM board"""

MODEL_LEADERBOARD_SQL = STAGES_SQL + _models_sql(_GRID) + _BOARD_SQL.format(validation="validation")

STREAM_ITEM_STATS_SQL = STAGES_SQL + """
SELECT item_id, CAST(count(*) AS BIGINT) AS n, avg(rating) AS avg_rating FROM clean GROUP BY item_id"""

RATING_STREAM_INGEST_SQL = CLEAN_RATINGS_SQL

TRENDING_ITEMS_SQL = STAGES_SQL + """
, monthly AS (
  SELECT CAST(date_trunc('month', to_timestamp(epoch_s)) AS DATE) AS month, item_id, count(*) AS n FROM clean GROUP BY 1, 2
), risen AS (
  SELECT m.month, m.item_id, m.n, coalesce(b.n, 0) AS n_before
  FROM monthly m LEFT JOIN monthly b ON b.item_id = m.item_id AND b.month = m.month - INTERVAL 1 MONTH
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY n - n_before DESC, item_id) AS position FROM risen WHERE n > n_before
)
SELECT month, CAST(position AS INTEGER) AS position, item_id, title, n, n_before
FROM placed JOIN catalog USING (item_id) WHERE position <= 10"""

ACTIVE_RATERS_SQL = STAGES_SQL + """
, rated AS (
  SELECT user_id, date_trunc('month', make_timestamp(epoch_s * 1000000)) AS month, string_split(genres, '|') AS genres
  FROM clean LEFT JOIN catalog USING (item_id)
), tagged AS (
  SELECT user_id, month, unnest(list_distinct(genres)) AS genre FROM rated
  UNION ALL SELECT user_id, month, NULL FROM rated
), months AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM rated
)
SELECT CAST(m.month AS DATE) AS month, genre, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM months m JOIN tagged t ON t.month <= m.month AND t.month > m.month - INTERVAL 12 MONTH
GROUP BY 1, 2"""

ANALYSIS_ENTRY_SQL = MODEL_LEADERBOARD_SQL

# Train rows with the residual of the full model at lambda 1.75 (null where a genre effect is missing).
_TRAIN_RESIDUALS = """
, trows AS (
  SELECT row_number() OVER () AS row_id, * FROM train
), tgenre AS (
  SELECT t.row_id, avg(bg.b_genre) AS g_mean, count(*) = count(bg.b_genre) AS complete
  FROM (SELECT row_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM trows) t
  LEFT JOIN bg ON bg.genre = t.genre GROUP BY t.row_id
), tres AS (
  SELECT t.user_id, t.item_id, t.rated_at, t.genres,
         t.rating - (mu.mu + bi.b_item + bu.b_user + byear.b_year + CASE WHEN tg.complete THEN tg.g_mean END)
           AS residual
  FROM trows t CROSS JOIN mu
  LEFT JOIN bi ON bi.item_id = t.item_id
  LEFT JOIN bu ON bu.user_id = t.user_id
  LEFT JOIN byear ON byear.release_year IS NOT DISTINCT FROM t.release_year
  LEFT JOIN tgenre tg ON tg.row_id = t.row_id
)"""

TEMPORAL_DRIFT_SQL = STAGES_SQL + _models_sql(_FULL_LAMBDA) + _TRAIN_RESIDUALS + """
SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n,
       avg(residual) AS mean_residual, sqrt(avg(residual * residual)) AS rmse
FROM tres WHERE residual IS NOT NULL GROUP BY 1 ORDER BY 1"""

USER_GENRE_AFFINITY_SQL = STAGES_SQL + _models_sql(_FULL_LAMBDA) + _TRAIN_RESIDUALS + """
SELECT user_id, genre, CAST(count(*) AS BIGINT) AS n, sum(residual) / (count(*) + 1.75) AS affinity
FROM (SELECT user_id, residual, unnest(list_distinct(string_split(genres, '|'))) AS genre
      FROM tres WHERE residual IS NOT NULL)
GROUP BY user_id, genre"""

# Each user's latest ceil(0.1 n) ratings by (rated_at, item_id) are held out; held rows with a user
# or item missing from the other rows return to train.
_TIME_SPLIT = """
, tdrawn AS (
  SELECT user_id, item_id, rating, title, release_year, genres, rated_at,
         row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, item_id DESC)
           <= ceil(0.1 * count(*) OVER (PARTITION BY user_id)) AS held
  FROM (SELECT user_id, item_id, rating, title, release_year, genres, rated_at FROM assigned)
), tassigned AS (
  SELECT *, held AND bool_or(NOT held) OVER (PARTITION BY item_id)
                 AND bool_or(NOT held) OVER (PARTITION BY user_id) AS is_validation
  FROM tdrawn
)"""

TIME_HOLDOUT_SPLIT_SQL = STAGES_SQL + _TIME_SPLIT + """
SELECT user_id, item_id, rating, title, release_year, genres, rated_at, is_validation FROM tassigned"""

TIME_HOLDOUT_LEADERBOARD_SQL = STAGES_SQL + _TIME_SPLIT + """
, ttrain AS (SELECT user_id, item_id, rating, title, release_year, genres, rated_at FROM tassigned WHERE NOT is_validation)
, tvalidation AS (SELECT user_id, item_id, rating, title, release_year, genres, rated_at FROM tassigned WHERE is_validation)""" + _models_sql(
    _GRID, "ttrain", "tvalidation"
) + _BOARD_SQL.format(validation="tvalidation")

ATTACH_ITEMS_AS_OF_SQL = STAGES_SQL + """
, versions AS (
  SELECT item_id, snapshot, title, release_year, string_split(genres, '|') AS genres FROM titled
  QUALIFY row_number() OVER (PARTITION BY item_id, snapshot ORDER BY line_no DESC, file DESC) = 1
), met AS (
  SELECT c.user_id, c.item_id, c.rating, make_timestamp(c.epoch_s * 1000000) AS rated_at, v.* EXCLUDE (item_id),
         CAST(v.snapshot AS TIMESTAMP) <= make_timestamp(c.epoch_s * 1000000) AS begun
  FROM clean c JOIN versions v USING (item_id)
)
SELECT user_id, item_id, rating, rated_at, snapshot, title, release_year, genres FROM met
QUALIFY row_number() OVER (PARTITION BY user_id, item_id
                           ORDER BY begun DESC, CASE WHEN begun THEN snapshot END DESC, snapshot) = 1"""

SCORE_NEW_RATINGS_SQL = STAGES_SQL + _models_sql(_FULL_LAMBDA) + _DROPS + """
, fresh AS (
  SELECT user_id, item_id, rating FROM drops
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY epoch_s DESC, rating DESC) = 1
), genre_means AS (
  SELECT g.item_id, avg(coalesce(bg.b_genre, 0)) AS b
  FROM (SELECT item_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM catalog) g
  LEFT JOIN bg ON bg.genre = g.genre GROUP BY g.item_id
)
SELECT f.user_id, f.item_id, f.rating, bu.b_user IS NULL AS new_user, bi.b_item IS NULL AS new_item,
       mu.mu + coalesce(bi.b_item, 0) + coalesce(bu.b_user, 0) + coalesce(byear.b_year, 0) + gm.b AS prediction
FROM fresh f CROSS JOIN mu JOIN catalog k ON k.item_id = f.item_id JOIN genre_means gm ON gm.item_id = f.item_id
LEFT JOIN bi ON bi.item_id = f.item_id LEFT JOIN bu ON bu.user_id = f.user_id
LEFT JOIN byear ON byear.release_year IS NOT DISTINCT FROM k.release_year"""

# Every train user with every train item and its score: the prediction less the user's effect.
_CANDIDATES = """
, listed AS (
  SELECT DISTINCT item_id, title, release_year, genres FROM train
), scores AS (
  SELECT l.item_id, l.title, mu.mu + bi.b_item + byear.b_year
         + (SELECT avg(b_genre) FROM bg WHERE list_contains(string_split(l.genres, '|'), bg.genre)) AS score
  FROM listed l CROSS JOIN mu JOIN bi ON bi.item_id = l.item_id
  JOIN byear ON byear.release_year IS NOT DISTINCT FROM l.release_year
), candidates AS (
  SELECT bu.user_id, s.item_id, s.title, s.score, s.score + bu.b_user AS prediction FROM bu CROSS JOIN scores s
)"""

RECOMMEND_ITEMS_SQL = STAGES_SQL + _models_sql(_FULL_LAMBDA) + _CANDIDATES + """
SELECT user_id, CAST(row_number() OVER best_first AS INTEGER) AS position, item_id, title, prediction
FROM candidates ANTI JOIN clean USING (user_id, item_id)
WINDOW best_first AS (PARTITION BY user_id ORDER BY round(score, 8) DESC, item_id)
QUALIFY row_number() OVER best_first <= 10"""

RECOMMENDATION_QUALITY_SQL = STAGES_SQL + _models_sql(_FULL_LAMBDA) + _CANDIDATES + """
, places AS (
  SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 8) DESC, item_id) AS place
  FROM candidates ANTI JOIN train USING (user_id, item_id)
), per_user AS (
  SELECT k, user_id, count(*) AS n, count(*) FILTER (place <= k) AS hits
  FROM (SELECT unnest([1, 5, 10, 20, 50, 100]) AS k), validation JOIN places USING (user_id, item_id)
  WHERE rating >= 4 GROUP BY k, user_id
)
SELECT CAST(k AS INTEGER) AS k, count(*) AS n_users, CAST(sum(hits) AS BIGINT) AS hits,
       sum(hits) / (k * count(*)) AS precision, avg(hits / n) AS recall
FROM per_user GROUP BY k"""
