"""Reference SQL (DuckDB) stating what each deterministic job returns.

Tests register the parquet tables as views and compare every job with its
statement here.  Jobs whose result is not fixed (the factor model) or that
run as streams (whose final tables equal batch jobs) have no entry.
"""

from __future__ import annotations

from tastegraph.plans.common_sql import (
    CURRENT_CTE,
    NEIGHBOUR_CTE,
    PEARSON_EXPR,
    SPLIT_CTE,
    USER_WEIGHTS_CTE,
    candidates_cte,
    clamp_expr,
    item_based_cte,
    jaccard_cte,
    minhash_cte,
    top10_cte,
    with_ctes,
)

LATEST_RATINGS = with_ctes(CURRENT_CTE, select="SELECT * FROM R")

TRAINING_RATINGS = with_ctes(SPLIT_CTE, select="SELECT * FROM T")

SCORING_REQUESTS = "SELECT DISTINCT user_id, product_id FROM holdout_ratings"

HOLDOUT_OVERLAP_KEYS = with_ctes(
    SPLIT_CTE, select="SELECT r.user_id, r.product_id FROM R r JOIN REQ q USING (user_id, product_id)"
)

INVALID_RATING_ROWS = """
SELECT user_id, product_id, rating, rated_at, loaded_at,
       CASE WHEN rating IS NULL THEN 'null' WHEN isnan(rating) THEN 'nan' ELSE 'out_of_range' END AS reason
FROM video_ratings
WHERE rating IS NULL OR isnan(rating) OR rating < 0 OR rating > 5
"""

RATING_LOAD_AUDIT = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE rating IS NULL) AS n_null_rating,
       count(*) FILTER (WHERE isnan(rating)) AS n_nan_rating,
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND (rating < 0 OR rating > 5)) AS n_out_of_range,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM video_ratings)) AS n_repeated_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, product_id FROM video_ratings
                              WHERE rating IS NOT NULL AND NOT isnan(rating))) AS n_keys,
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating))
         - (SELECT count(*) FROM (SELECT DISTINCT user_id, product_id FROM video_ratings
                                  WHERE rating IS NOT NULL AND NOT isnan(rating))) AS n_superseded,
       count(*) FILTER (WHERE loaded_at > rated_at + INTERVAL 24 HOUR) AS n_late
FROM video_ratings
"""

CONFLICTING_RATING_KEYS = """
SELECT user_id, product_id, count(*) AS n_rows, count(DISTINCT rating) AS n_values,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM video_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
GROUP BY 1, 2 HAVING count(DISTINCT rating) >= 2
"""

HOLDOUT_ORPHANS = """
SELECT DISTINCT h.user_id, h.product_id, h.rating FROM holdout_ratings h
WHERE NOT EXISTS (SELECT 1 FROM video_ratings v WHERE v.user_id = h.user_id AND v.product_id = h.product_id)
"""

HOLDOUT_CONFLICTING_TRUTHS = """
SELECT user_id, product_id, count(DISTINCT rating) AS n_values, min(rating) AS min_rating, max(rating) AS max_rating
FROM holdout_ratings GROUP BY 1, 2 HAVING count(DISTINCT rating) >= 2
"""

COLD_START_REQUESTS = with_ctes(
    SPLIT_CTE,
    select="""
SELECT user_id, product_id,
       CASE WHEN u AND p THEN 'both' WHEN u THEN 'user' ELSE 'product' END AS reason
FROM (SELECT user_id, product_id,
             user_id NOT IN (SELECT user_id FROM T) AS u,
             product_id NOT IN (SELECT product_id FROM T) AS p FROM REQ)
WHERE u OR p
""",
)

TRAINING_SPLIT_COUNTS = with_ctes(
    SPLIT_CTE,
    select="""
SELECT (SELECT count(*) FROM R) AS n_current,
       (SELECT count(*) FROM REQ) AS n_requests,
       (SELECT count(*) FROM R JOIN REQ USING (user_id, product_id)) AS n_overlap,
       (SELECT count(*) FROM T) AS n_training,
       (SELECT count(*) FROM REQ WHERE user_id NOT IN (SELECT user_id FROM T)
                                    OR product_id NOT IN (SELECT product_id FROM T)) AS n_cold,
       (SELECT count(DISTINCT user_id) FROM T) AS n_train_users,
       (SELECT count(DISTINCT product_id) FROM T) AS n_train_products
""",
)

ONE_RATING_PER_USER = with_ctes(
    SPLIT_CTE, select="SELECT user_id, product_id, rating FROM T QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY product_id) = 1"
)

RATING_MATRIX_SHAPE = """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT product_id) AS n_products,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, product_id FROM video_ratings)) AS n_cells
FROM video_ratings
"""

PRODUCT_AUDIENCES = """
SELECT product_id, list(DISTINCT user_id ORDER BY user_id) AS users, count(DISTINCT user_id) AS n_users
FROM video_ratings GROUP BY 1
"""

USER_PROFILES = with_ctes(
    SPLIT_CTE,
    select="""
SELECT user_id, list({'product_id': product_id, 'rating': rating} ORDER BY product_id) AS ratings, count(*) AS n_ratings
FROM T GROUP BY 1
""",
)

PRODUCT_PROFILES = with_ctes(
    SPLIT_CTE,
    select="""
SELECT product_id, list({'user_id': user_id, 'rating': rating} ORDER BY user_id) AS ratings, count(*) AS n_ratings
FROM T GROUP BY 1
""",
)

USER_MEANS = with_ctes(SPLIT_CTE, select="SELECT * FROM UM")

PRODUCT_MEANS = with_ctes(SPLIT_CTE, select="SELECT * FROM PM")

PRODUCT_POPULARITY = with_ctes(
    SPLIT_CTE, select="SELECT product_id, n_ratings AS n_raters, ln(3374.0 / n_ratings) AS factor FROM PM"
)

LEAVE_ONE_OUT_MEANS = with_ctes(
    SPLIT_CTE,
    select="""
SELECT t.user_id, t.product_id,
       CASE WHEN s.n > 1 THEN (s.sm - t.rating) / (s.n - 1) END AS loo_mean
FROM T t JOIN (SELECT user_id, sum(rating) AS sm, count(*) AS n FROM T GROUP BY 1) s USING (user_id)
""",
)

_AUD = "AUD AS (SELECT DISTINCT product_id, user_id FROM video_ratings),\n"

MINHASH_SIGNATURES = with_ctes(
    _AUD, minhash_cte("AUD", "SIG"), select="SELECT product_id, list(v ORDER BY k) AS signature FROM SIG GROUP BY 1"
)

LSH_CANDIDATES = with_ctes(
    _AUD, minhash_cte("AUD", "SIG"), candidates_cte("SIG", 36, "C36"), select="SELECT * FROM C36"
)

CANDIDATE_JACCARD = with_ctes(
    _AUD,
    minhash_cte("AUD", "SIG"),
    candidates_cte("SIG", 36, "C36"),
    jaccard_cte("C36", "AUD", "J36"),
    select="SELECT * FROM J36",
)

SIMILAR_PRODUCTS = with_ctes(
    _AUD,
    minhash_cte("AUD", "SIG"),
    candidates_cte("SIG", 36, "C36"),
    jaccard_cte("C36", "AUD", "J36"),
    select="SELECT product_a, product_b, jaccard FROM J36 WHERE 2 * n_common >= n_union",
)

SIMILAR_PRODUCTS_TRAIN = with_ctes(
    SPLIT_CTE,
    "TAUD AS (SELECT DISTINCT product_id, user_id FROM T),\n",
    minhash_cte("TAUD", "TSIG"),
    candidates_cte("TSIG", 36, "TC36"),
    jaccard_cte("TC36", "TAUD", "TJ36"),
    select="SELECT product_a, product_b, jaccard FROM TJ36 WHERE 2 * n_common >= n_union",
)

_ALL_PAIRS = """
SZ AS (SELECT product_id, count(*) AS n FROM AUD GROUP BY 1),
CO AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_common
  FROM AUD a JOIN AUD b ON a.user_id = b.user_id AND a.product_id < b.product_id GROUP BY 1, 2),
XJ AS (
  SELECT co.product_a, co.product_b, co.n_common, sa.n + sb.n - co.n_common AS n_union,
         co.n_common / (sa.n + sb.n - co.n_common) AS jaccard
  FROM CO co JOIN SZ sa ON sa.product_id = co.product_a JOIN SZ sb ON sb.product_id = co.product_b),
"""

EXACT_SIMILAR_PRODUCTS = with_ctes(_AUD, _ALL_PAIRS, select="SELECT * FROM XJ WHERE 2 * n_common >= n_union")

EXACT_NEIGHBORS_TOP10 = with_ctes(_AUD, _ALL_PAIRS, top10_cte("XJ", "X10"), select="SELECT * FROM X10")

_CURATED = """
CP AS (
  SELECT DISTINCT least(product_a, product_b) AS product_a, greatest(product_a, product_b) AS product_b
  FROM curated_pairs WHERE product_a <> product_b),
"""

CURATED_PAIR_JACCARD = with_ctes(_AUD, _CURATED, jaccard_cte("CP", "AUD", "JC"), select="SELECT * FROM JC")

SYMMETRIC_SIMILARITY_EDGES = with_ctes(
    NEIGHBOUR_CTE, select="SELECT product_id, neighbor_id, jaccard FROM E_NB10"
)

PRODUCT_NEIGHBORS_TOP10 = with_ctes(NEIGHBOUR_CTE, select="SELECT * FROM NB10")

PAIR_PRECISION_RECALL = with_ctes(
    _AUD,
    minhash_cte("AUD", "SIG"),
    candidates_cte("SIG", 36, "C36"),
    _CURATED,
    select="""
SELECT tp, fp, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM (SELECT count(*) FILTER (WHERE f.product_a IS NOT NULL AND c.product_a IS NOT NULL) AS tp,
             count(*) FILTER (WHERE f.product_a IS NOT NULL AND c.product_a IS NULL) AS fp,
             count(*) FILTER (WHERE f.product_a IS NULL AND c.product_a IS NOT NULL) AS fn
      FROM (SELECT product_a, product_b FROM C36) f
      FULL OUTER JOIN CP c ON f.product_a = c.product_a AND f.product_b = c.product_b)
""",
)

LSH_RECALL_VS_EXACT = with_ctes(
    _AUD,
    minhash_cte("AUD", "SIG"),
    candidates_cte("SIG", 36, "C36"),
    _ALL_PAIRS,
    select="""
SELECT ((x.n_common * 10) // x.n_union)::INTEGER AS decile, count(*) AS n_exact,
       count(c.product_a) AS n_found, count(c.product_a) / count(*) AS recall
FROM XJ x LEFT JOIN C36 c ON c.product_a = x.product_a AND c.product_b = x.product_b
WHERE 2 * x.n_common >= x.n_union GROUP BY 1
""",
)

CO_RATED_PRODUCTS = with_ctes(SPLIT_CTE, USER_WEIGHTS_CTE, select="SELECT * FROM CR")

USER_PEARSON_WEIGHTS = with_ctes(SPLIT_CTE, USER_WEIGHTS_CTE, select="SELECT * FROM UW")

AMPLIFIED_USER_WEIGHTS = with_ctes(
    SPLIT_CTE,
    USER_WEIGHTS_CTE,
    select="SELECT user_id, neighbor_id, weight, weight * sqrt(abs(weight)) AS amplified FROM UW",
)

USER_BASED_RAW_PREDICTIONS = with_ctes(
    SPLIT_CTE, USER_WEIGHTS_CTE, select="SELECT user_id, product_id, prediction, n_neighbors, weighted FROM UB"
)

USER_BASED_NO_FACTOR_PREDICTIONS = with_ctes(
    SPLIT_CTE, USER_WEIGHTS_CTE, select="SELECT user_id, product_id, prediction_no_factor AS prediction FROM UB"
)

USER_BASED_AMPLIFIED_PREDICTIONS = with_ctes(
    SPLIT_CTE, USER_WEIGHTS_CTE, select="SELECT user_id, product_id, prediction_amplified AS prediction FROM UB"
)

USER_BASED_CF = with_ctes(
    SPLIT_CTE,
    USER_WEIGHTS_CTE,
    select=f"SELECT user_id, product_id, {clamp_expr('prediction')} AS prediction FROM UB",
)

_ITEM = SPLIT_CTE + NEIGHBOUR_CTE + item_based_cte("NB10")

CO_RATING_USERS = with_ctes(_ITEM, select="SELECT * FROM CU")

PRODUCT_PEARSON_WEIGHTS = with_ctes(_ITEM, select="SELECT * FROM PW")

GATED_PRODUCT_WEIGHTS = with_ctes(_ITEM, select="SELECT * FROM G")

TOP_PRODUCT_WEIGHTS = with_ctes(_ITEM, select="SELECT * FROM TOP2")

ITEM_BASED_RAW_PREDICTIONS = with_ctes(_ITEM, select="SELECT * FROM IB")

ITEM_BASED_CF = with_ctes(
    _ITEM, select=f"SELECT user_id, product_id, {clamp_expr('prediction')} AS prediction FROM IB"
)

_TRAIN_NEIGHBOUR_CTE = (
    "TAUD AS (SELECT DISTINCT product_id, user_id FROM T),\n"
    + minhash_cte("TAUD", "TSIG")
    + candidates_cte("TSIG", 35, "TC35")
    + jaccard_cte("TC35", "TAUD", "TJ35")
    + top10_cte("TJ35", "TNB10")
)

ITEM_BASED_TRAIN_NEIGHBORS_PREDICTIONS = with_ctes(
    SPLIT_CTE + _TRAIN_NEIGHBOUR_CTE + item_based_cte("TNB10"),
    select=f"SELECT user_id, product_id, {clamp_expr('prediction')} AS prediction FROM IB",
)

RESCALED_ITEM_BASED_PREDICTIONS = with_ctes(
    _ITEM,
    select="""
SELECT user_id, product_id, prediction AS raw,
       CASE WHEN hi > lo THEN 5 * (prediction - lo) / (hi - lo) END AS prediction
FROM IB, (SELECT min(prediction) AS lo, max(prediction) AS hi FROM IB)
""",
)

PRODUCT_MEAN_BASELINE = with_ctes(
    SPLIT_CTE, select="SELECT q.user_id, q.product_id, pm.mean_rating AS prediction FROM REQ q JOIN PM pm USING (product_id)"
)

USER_MEAN_BASELINE = with_ctes(
    SPLIT_CTE, select="SELECT q.user_id, q.product_id, um.mean_rating AS prediction FROM REQ q JOIN UM um USING (user_id)"
)

_METHODS = (
    _ITEM
    + USER_WEIGHTS_CTE
    + f"""
PRED AS (
  SELECT 'user_based' AS method, user_id, product_id, {clamp_expr('prediction')} AS prediction FROM UB
  UNION ALL SELECT 'item_based', user_id, product_id, {clamp_expr('prediction')} FROM IB
  UNION ALL SELECT 'product_mean', q.user_id, q.product_id, pm.mean_rating FROM REQ q JOIN PM pm USING (product_id)
  UNION ALL SELECT 'user_mean', q.user_id, q.product_id, um.mean_rating FROM REQ q JOIN UM um USING (user_id)),
HR AS (SELECT DISTINCT user_id, product_id, rating FROM holdout_ratings),
SC AS (
  SELECT p.method, h.user_id, h.product_id, h.rating, p.prediction, abs(h.rating - p.prediction) AS abs_error
  FROM HR h JOIN PRED p USING (user_id, product_id)),
M AS (SELECT * FROM (VALUES ('user_based'), ('item_based'), ('product_mean'), ('user_mean')) t(method)),
"""
)

SCORED_USER_BASED = with_ctes(
    _METHODS, select="SELECT user_id, product_id, rating, prediction, abs_error FROM SC WHERE method = 'user_based'"
)

SCORED_ITEM_BASED = with_ctes(
    _METHODS, select="SELECT user_id, product_id, rating, prediction, abs_error FROM SC WHERE method = 'item_based'"
)

ERROR_HISTOGRAMS = with_ctes(
    _METHODS,
    select="""
SELECT m.method, b.bucket, b.label, count(sc.method) AS n
FROM M m CROSS JOIN (VALUES (0, '>=0 and <1'), (1, '>=1 and <2'), (2, '>=2 and <3'),
                            (3, '>=3 and <4'), (4, '>=4')) b(bucket, label)
LEFT JOIN SC sc ON sc.method = m.method AND least(floor(round(sc.abs_error, 9)), 4) = b.bucket
GROUP BY 1, 2, 3
""",
)

RMSE_BY_METHOD = with_ctes(
    _METHODS,
    select="""
SELECT m.method, count(sc.method) AS n_scored, sqrt(avg(sc.abs_error * sc.abs_error)) AS rmse
FROM M m LEFT JOIN SC sc USING (method) GROUP BY 1
""",
)

METHOD_COMPARISON = with_ctes(
    _METHODS,
    select="""
SELECT h.user_id, h.product_id, h.rating,
       max(p.prediction) FILTER (WHERE p.method = 'user_based') AS user_based,
       max(p.prediction) FILTER (WHERE p.method = 'item_based') AS item_based,
       max(p.prediction) FILTER (WHERE p.method = 'product_mean') AS product_mean,
       max(p.prediction) FILTER (WHERE p.method = 'user_mean') AS user_mean
FROM HR h LEFT JOIN PRED p USING (user_id, product_id) GROUP BY 1, 2, 3
""",
)

FALLBACK_COUNTS = with_ctes(
    _METHODS,
    select="""
SELECT method, (SELECT count(*) FROM REQ) AS n_requests,
       (SELECT count(*) FROM REQ) - (SELECT count(*) FROM WARM) AS n_cold,
       n_weighted, n_fallback
FROM (SELECT 'user_based' AS method, count(*) FILTER (WHERE weighted) AS n_weighted,
             count(*) FILTER (WHERE NOT weighted) AS n_fallback FROM UB
      UNION ALL
      SELECT 'item_based', count(*) FILTER (WHERE weighted), count(*) FILTER (WHERE NOT weighted) FROM IB)
""",
)

_LINES = r"""
HDR AS (SELECT file_name, line AS header FROM rating_lines WHERE line_no = 1),
HF AS (
  SELECT l.line_id, l.file_name, l.line_no, l.line FROM rating_lines l LEFT JOIN HDR h USING (file_name)
  WHERE h.header IS NULL OR l.line <> h.header),
F AS (
  SELECT *, string_split(line, ',') AS parts FROM HF),
P AS (
  SELECT line_id, file_name, line_no, line, len(parts) AS n_fields,
         trim(line, ' ' || chr(9) || chr(13)) = '' AS blank,
         CASE WHEN regexp_full_match(trim(parts[1], ' ' || chr(9) || chr(13)), '-?[0-9]+')
              THEN try_cast(trim(parts[1], ' ' || chr(9) || chr(13)) AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(trim(parts[2], ' ' || chr(9) || chr(13)), '-?[0-9]+')
              THEN try_cast(trim(parts[2], ' ' || chr(9) || chr(13)) AS BIGINT) END AS product_id,
         CASE WHEN regexp_full_match(trim(parts[3], ' ' || chr(9) || chr(13)),
                                     '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(trim(parts[3], ' ' || chr(9) || chr(13)) AS DOUBLE) END AS rating
  FROM F),
V AS (
  SELECT *, CASE WHEN blank THEN 'blank'
                 WHEN n_fields < 3 THEN 'too_few_fields'
                 WHEN user_id IS NULL THEN 'bad_user_id'
                 WHEN product_id IS NULL THEN 'bad_product_id'
                 WHEN rating IS NULL OR isnan(rating) OR isinf(rating) THEN 'bad_rating' END AS reason
  FROM P),
"""

HEADER_FREE_LINES = with_ctes(_LINES, select="SELECT * FROM HF")

RATINGS_CSV_INGEST = with_ctes(
    _LINES, select="SELECT line_id, user_id, product_id, rating FROM V WHERE reason IS NULL"
)

RATING_LINE_REJECTS = with_ctes(
    _LINES, select="SELECT line_id, file_name, line_no, line, reason FROM V WHERE reason IS NOT NULL"
)

INTERACTIONS_CSV_INGEST = with_ctes(
    _LINES,
    select="""
SELECT line_id, user_id, product_id FROM V
WHERE NOT blank AND n_fields >= 2 AND user_id IS NOT NULL AND product_id IS NOT NULL
""",
)

# Streams end in the same tables as these batch statements.
STREAMING_RATING_UPSERT = LATEST_RATINGS

STREAMING_PRODUCT_RATER_COUNTS = """
SELECT product_id, count(DISTINCT user_id) AS n_raters, count(*) AS n_rows
FROM video_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY 1
"""

STREAMING_MINHASH_SIGNATURES = MINHASH_SIGNATURES

REFERENCE_SQL: dict[str, str] = {
    "latest_ratings": LATEST_RATINGS,
    "training_ratings": TRAINING_RATINGS,
    "scoring_requests": SCORING_REQUESTS,
    "holdout_overlap_keys": HOLDOUT_OVERLAP_KEYS,
    "invalid_rating_rows": INVALID_RATING_ROWS,
    "rating_load_audit": RATING_LOAD_AUDIT,
    "conflicting_rating_keys": CONFLICTING_RATING_KEYS,
    "holdout_orphans": HOLDOUT_ORPHANS,
    "cold_start_requests": COLD_START_REQUESTS,
    "holdout_conflicting_truths": HOLDOUT_CONFLICTING_TRUTHS,
    "training_split_counts": TRAINING_SPLIT_COUNTS,
    "one_rating_per_user": ONE_RATING_PER_USER,
    "rating_matrix_shape": RATING_MATRIX_SHAPE,
    "product_audiences": PRODUCT_AUDIENCES,
    "user_profiles": USER_PROFILES,
    "product_profiles": PRODUCT_PROFILES,
    "user_means": USER_MEANS,
    "product_means": PRODUCT_MEANS,
    "product_popularity": PRODUCT_POPULARITY,
    "leave_one_out_means": LEAVE_ONE_OUT_MEANS,
    "co_rated_products": CO_RATED_PRODUCTS,
    "user_pearson_weights": USER_PEARSON_WEIGHTS,
    "amplified_user_weights": AMPLIFIED_USER_WEIGHTS,
    "user_based_raw_predictions": USER_BASED_RAW_PREDICTIONS,
    "user_based_no_factor_predictions": USER_BASED_NO_FACTOR_PREDICTIONS,
    "user_based_amplified_predictions": USER_BASED_AMPLIFIED_PREDICTIONS,
    "co_rating_users": CO_RATING_USERS,
    "product_pearson_weights": PRODUCT_PEARSON_WEIGHTS,
    "gated_product_weights": GATED_PRODUCT_WEIGHTS,
    "top_product_weights": TOP_PRODUCT_WEIGHTS,
    "item_based_raw_predictions": ITEM_BASED_RAW_PREDICTIONS,
    "item_based_train_neighbors_predictions": ITEM_BASED_TRAIN_NEIGHBORS_PREDICTIONS,
    "rescaled_item_based_predictions": RESCALED_ITEM_BASED_PREDICTIONS,
    "product_mean_baseline": PRODUCT_MEAN_BASELINE,
    "user_mean_baseline": USER_MEAN_BASELINE,
    "streaming_product_rater_counts": STREAMING_PRODUCT_RATER_COUNTS,
    "streaming_minhash_signatures": STREAMING_MINHASH_SIGNATURES,
}

__all__ = ["REFERENCE_SQL", "PEARSON_EXPR"]
