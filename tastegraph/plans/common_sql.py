"""Shared DuckDB SQL fragments (common table expressions) for the reference SQL.

The reference SQL states what each job returns, independently of how the
Spark plans compute it; tests run it in DuckDB over the same parquet tables
(registered as views video_ratings, holdout_ratings, curated_pairs and
rating_lines) and compare.  Each fragment ends with a comma so fragments
chain inside one WITH clause.
"""

# R: one current rating per key; null and NaN ignored; latest rated_at, loaded_at, rating wins.
CURRENT_CTE = """
R AS (
  SELECT user_id, product_id, rating, rated_at FROM (
    SELECT user_id, product_id, rating, rated_at,
           row_number() OVER (PARTITION BY user_id, product_id
                              ORDER BY rated_at DESC, loaded_at DESC, rating DESC) AS rn
    FROM video_ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating)) WHERE rn = 1),
"""

# T: training set; REQ: distinct requests; WARM: requests with user and product in T.
SPLIT_CTE = CURRENT_CTE + """
REQ AS (SELECT DISTINCT user_id, product_id FROM holdout_ratings),
T AS (
  SELECT r.user_id, r.product_id, r.rating FROM R r
  WHERE NOT EXISTS (SELECT 1 FROM REQ q WHERE q.user_id = r.user_id AND q.product_id = r.product_id)),
WARM AS (
  SELECT * FROM REQ
  WHERE user_id IN (SELECT user_id FROM T) AND product_id IN (SELECT product_id FROM T)),
UM AS (SELECT user_id, avg(rating) AS mean_rating, count(*) AS n_ratings FROM T GROUP BY 1),
PM AS (SELECT product_id, avg(rating) AS mean_rating, count(*) AS n_ratings FROM T GROUP BY 1),
"""

# Pearson weight from one-pass sums n, sx, sy, sxy, sxx, syy, rounded to 9 places.
PEARSON_EXPR = """
CASE WHEN n * sxy - sx * sy = 0
       OR n * sxx - sx * sx <= 0
       OR n * syy - sy * sy <= 0 THEN 0.0
     ELSE round((n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)), 9) END
"""


def minhash_cte(audience: str, name: str = "SIG") -> str:
    """Signature rows (product_id, k, v) of an audience relation, with the SHA-256 derived hash family."""
    return f"""
HASHES_{name} AS (
  SELECT k,
         1 + (('0x' || substr(sha256('1:a:' || k), 1, 8))::UBIGINT % 2147483646)::BIGINT AS a,
         (('0x' || substr(sha256('1:b:' || k), 1, 8))::UBIGINT % 2147483647)::BIGINT AS b
  FROM range(180) t(k)),
{name} AS (
  SELECT au.product_id, h.k,
         min((h.a * (((au.user_id % 2147483647) + 2147483647) % 2147483647) + h.b) % 2147483647) AS v
  FROM {audience} au CROSS JOIN HASHES_{name} h GROUP BY 1, 2),
"""


def candidates_cte(sig: str, bands: int, name: str) -> str:
    """Pairs equal on all five values of some band below ``bands``, with n_bands."""
    return f"""
BK_{name} AS (
  SELECT product_id, k // 5 AS band, list(v ORDER BY k) AS band_key
  FROM {sig} WHERE k // 5 < {bands} GROUP BY 1, 2),
{name} AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::INTEGER AS n_bands
  FROM BK_{name} a JOIN BK_{name} b
    ON a.band = b.band AND a.band_key = b.band_key AND a.product_id < b.product_id
  GROUP BY 1, 2),
"""


def jaccard_cte(pairs: str, audience: str, name: str) -> str:
    """Exact overlap of each pair: product_a, product_b, n_common, n_union, jaccard."""
    return f"""
SZ_{name} AS (SELECT product_id, count(*) AS n FROM {audience} GROUP BY 1),
CM_{name} AS (
  SELECT p.product_a, p.product_b, count(*) AS n_common
  FROM {pairs} p JOIN {audience} x ON x.product_id = p.product_a
  JOIN {audience} y ON y.product_id = p.product_b AND y.user_id = x.user_id
  GROUP BY 1, 2),
{name} AS (
  SELECT p.product_a, p.product_b, coalesce(c.n_common, 0) AS n_common,
         coalesce(a.n, 0) + coalesce(b.n, 0) - coalesce(c.n_common, 0) AS n_union,
         CASE WHEN coalesce(a.n, 0) + coalesce(b.n, 0) - coalesce(c.n_common, 0) > 0
              THEN coalesce(c.n_common, 0) / (coalesce(a.n, 0) + coalesce(b.n, 0) - coalesce(c.n_common, 0)) END AS jaccard
  FROM {pairs} p
  LEFT JOIN CM_{name} c ON c.product_a = p.product_a AND c.product_b = p.product_b
  LEFT JOIN SZ_{name} a ON a.product_id = p.product_a
  LEFT JOIN SZ_{name} b ON b.product_id = p.product_b),
"""


def top10_cte(verified: str, name: str) -> str:
    """Each product's ten best neighbours of a verified pair relation (both directions)."""
    return f"""
E_{name} AS (
  SELECT product_a AS product_id, product_b AS neighbor_id, jaccard FROM {verified}
  UNION ALL
  SELECT product_b, product_a, jaccard FROM {verified}),
{name} AS (
  SELECT product_id, neighbor_id, jaccard,
         row_number() OVER (PARTITION BY product_id ORDER BY jaccard DESC, neighbor_id DESC)::INTEGER AS rank
  FROM E_{name} QUALIFY rank <= 10),
"""


# AUD: distinct (product_id, user_id) over all events; NB10: item-based neighbour gate (35 bands).
NEIGHBOUR_CTE = (
    "AUD AS (SELECT DISTINCT product_id, user_id FROM video_ratings),\n"
    + minhash_cte("AUD", "SIG")
    + candidates_cte("SIG", 35, "C35")
    + jaccard_cte("C35", "AUD", "J35")
    + top10_cte("J35", "NB10")
)

# NEEDED_U: needed user pairs; UW: their Pearson weights over shared training products.
USER_WEIGHTS_CTE = """
NEEDED_U AS (
  SELECT DISTINCT q.user_id, t.user_id AS neighbor_id
  FROM REQ q JOIN T t ON t.product_id = q.product_id AND t.user_id <> q.user_id),
CR AS (
  SELECT nu.user_id, nu.neighbor_id, a.product_id, a.rating AS x, b.rating AS y
  FROM NEEDED_U nu JOIN T a ON a.user_id = nu.user_id
  JOIN T b ON b.user_id = nu.neighbor_id AND b.product_id = a.product_id),
UW AS (
  SELECT user_id, neighbor_id, n AS n_common, """ + PEARSON_EXPR + """ AS weight FROM (
    SELECT user_id, neighbor_id, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * y) AS sxy,
           sum(x * x) AS sxx, sum(y * y) AS syy
    FROM CR GROUP BY 1, 2)),
LOO AS (
  SELECT t.user_id, t.product_id, t.rating, (s.sm - t.rating) / (s.n - 1) AS loo
  FROM T t JOIN (SELECT user_id, sum(rating) AS sm, count(*) AS n FROM T GROUP BY 1) s USING (user_id)
  WHERE s.n > 1),
UTERMS AS (
  SELECT w.user_id, w.product_id, count(*) AS n_neighbors,
         sum(abs(uw.weight)) AS den, sum(uw.weight * (l.rating - l.loo)) AS dev,
         sum(abs(uw.weight * sqrt(abs(uw.weight)))) AS den_amp,
         sum(uw.weight * sqrt(abs(uw.weight)) * (l.rating - l.loo)) AS dev_amp
  FROM WARM w JOIN LOO l ON l.product_id = w.product_id AND l.user_id <> w.user_id
  JOIN UW uw ON uw.user_id = w.user_id AND uw.neighbor_id = l.user_id
  GROUP BY 1, 2),
UB AS (
  SELECT w.user_id, w.product_id,
         CASE WHEN coalesce(s.den, 0) > 0
              THEN (um.mean_rating + s.dev / s.den) * ln(3374.0 / pm.n_ratings)
              ELSE um.mean_rating END AS prediction,
         CASE WHEN coalesce(s.den, 0) > 0 THEN um.mean_rating + s.dev / s.den
              ELSE um.mean_rating END AS prediction_no_factor,
         CASE WHEN coalesce(s.den_amp, 0) > 0
              THEN (um.mean_rating + s.dev_amp / s.den_amp) * ln(3374.0 / pm.n_ratings)
              ELSE um.mean_rating END AS prediction_amplified,
         coalesce(s.n_neighbors, 0) AS n_neighbors,
         coalesce(s.den, 0) > 0 AS weighted
  FROM WARM w JOIN UM um USING (user_id) JOIN PM pm USING (product_id)
  LEFT JOIN UTERMS s USING (user_id, product_id)),
"""

# PQ: needed product pairs; PW: their Pearson weights; IB: item-based raw predictions with gate NB.
def item_based_cte(gate: str) -> str:
    return """
PQ AS (
  SELECT DISTINCT q.product_id, t.product_id AS neighbor_id
  FROM REQ q JOIN T t ON t.user_id = q.user_id AND t.product_id <> q.product_id),
CU AS (
  SELECT pq.product_id, pq.neighbor_id, a.user_id, a.rating AS x, b.rating AS y
  FROM PQ pq JOIN T a ON a.product_id = pq.product_id
  JOIN T b ON b.product_id = pq.neighbor_id AND b.user_id = a.user_id),
PW AS (
  SELECT product_id, neighbor_id, n AS n_common, """ + PEARSON_EXPR + f""" AS weight FROM (
    SELECT product_id, neighbor_id, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * y) AS sxy,
           sum(x * x) AS sxx, sum(y * y) AS syy
    FROM CU GROUP BY 1, 2)),
G AS (
  SELECT w.user_id, w.product_id, t.product_id AS neighbor_id,
         CASE WHEN nb.neighbor_id IS NOT NULL THEN pw.weight ELSE 0.0 END AS weight, t.rating
  FROM WARM w JOIN T t ON t.user_id = w.user_id AND t.product_id <> w.product_id
  JOIN PW pw ON pw.product_id = w.product_id AND pw.neighbor_id = t.product_id
  LEFT JOIN {gate} nb ON nb.product_id = w.product_id AND nb.neighbor_id = t.product_id),
TOP2 AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, product_id
                               ORDER BY weight DESC, neighbor_id DESC)::INTEGER AS rank
  FROM G QUALIFY rank <= 2),
IB AS (
  SELECT w.user_id, w.product_id,
         CASE WHEN coalesce(s.den, 0) > 0 THEN s.num / s.den ELSE pm.mean_rating END AS prediction,
         coalesce(s.den, 0) > 0 AS weighted
  FROM WARM w JOIN PM pm USING (product_id)
  LEFT JOIN (SELECT user_id, product_id, sum(weight * rating) AS num, sum(abs(weight)) AS den
             FROM TOP2 GROUP BY 1, 2) s USING (user_id, product_id)),
"""


def clamp_expr(col: str) -> str:
    """SQL for a value forced into [0, 5]."""
    return f"CASE WHEN {col} < 0 THEN 0.0 WHEN {col} > 5 THEN 5.0 ELSE {col} END"


def with_ctes(*fragments: str, select: str) -> str:
    """Assemble fragments into one WITH statement ending in ``select``."""
    body = "".join(fragments).rstrip().rstrip(",")
    return "WITH " + body + "\n" + select
