"""Reference SQL (DuckDB dialect) for the rating queries of ``ratings``."""

from revlens.plans.reviews_sql import CLEAN_REVIEWS_CTES, _norm

# Support filters, users first, then products among the active users' rows.
RATINGS_CTES = CLEAN_REVIEWS_CTES + """,
users AS (
  SELECT user_id, count(*) AS n_rows FROM clean GROUP BY user_id HAVING count(*) >= 5
),
user_rows AS (SELECT * FROM clean WHERE user_id IN (SELECT user_id FROM users)),
products AS (
  SELECT product_id, count(*) AS n_rows FROM user_rows GROUP BY product_id HAVING count(*) >= 30
),
supported AS (SELECT * FROM user_rows WHERE product_id IN (SELECT product_id FROM products)),
active AS (SELECT user_id, product_id, TRY_CAST(score AS FLOAT) AS score FROM supported),
means AS (
  SELECT product_id, user_id, avg(score::DOUBLE) AS rating, count(*) AS n_rows
  FROM active GROUP BY product_id, user_id
),
dense AS (
  SELECT 'product' AS kind, id, (row_number() OVER (ORDER BY id) - 1)::BIGINT AS idx
  FROM (SELECT DISTINCT product_id AS id FROM active)
  UNION ALL
  SELECT 'user' AS kind, id, (row_number() OVER (ORDER BY id) - 1)::BIGINT AS idx
  FROM (SELECT DISTINCT user_id AS id FROM active)
),
cells AS (
  SELECT p.idx AS product_idx, u.idx AS user_idx, m.product_id, m.user_id, coalesce(m.rating, 0.0) AS rating
  FROM means m
  JOIN dense p ON p.kind = 'product' AND p.id = m.product_id
  JOIN dense u ON u.kind = 'user' AND u.id = m.user_id
)"""

USER_SUPPORT = "WITH" + RATINGS_CTES + " SELECT * FROM users"

PRODUCT_SUPPORT = "WITH" + RATINGS_CTES + " SELECT * FROM products"

PROJECT_RATINGS = "WITH" + CLEAN_REVIEWS_CTES + """
SELECT user_id, product_id, TRY_CAST(score AS FLOAT) AS score FROM clean"""

ACTIVE_RATINGS = "WITH" + RATINGS_CTES + " SELECT * FROM active"

MEAN_RATINGS = "WITH" + RATINGS_CTES + " SELECT * FROM means"

DENSE_INDEX = "WITH" + RATINGS_CTES + " SELECT * FROM dense"

RATING_MATRIX_CELLS = "WITH" + RATINGS_CTES + " SELECT * FROM cells"

ITEM_VECTORS = "WITH" + RATINGS_CTES + """,
entries AS (
  SELECT product_id, list(user_idx::INTEGER ORDER BY user_idx) AS indices, list(rating ORDER BY user_idx) AS vals
  FROM cells WHERE rating <> 0.0 GROUP BY product_id
)
SELECT d.id AS product_id, (SELECT count(*) FROM dense WHERE kind = 'user')::INTEGER AS size,
       coalesce(e.indices, []::INTEGER[]) AS indices, coalesce(e.vals, []::DOUBLE[]) AS "values"
FROM dense d LEFT JOIN entries e ON e.product_id = d.id
WHERE d.kind = 'product'"""

RATING_MATRIX_SUMMARY = "WITH" + RATINGS_CTES + """
SELECT (SELECT count(*) FROM active) AS n_rows,
       (SELECT count(DISTINCT user_id) FROM active) AS n_users,
       (SELECT count(DISTINCT product_id) FROM active) AS n_products,
       (SELECT count(*) FROM cells) AS n_cells,
       CASE WHEN (SELECT count(DISTINCT user_id) FROM active) * (SELECT count(DISTINCT product_id) FROM active) > 0
            THEN (SELECT count(*) FROM cells)::DOUBLE
                 / ((SELECT count(DISTINCT user_id) FROM active) * (SELECT count(DISTINCT product_id) FROM active))
       END AS density"""

CATEGORY_SUPPORT_SUMMARY = "WITH" + RATINGS_CTES + """
SELECT cat1, count(DISTINCT product_id) AS products, count(*) AS ratings,
       avg(TRY_CAST(score AS FLOAT)::DOUBLE) AS mean_score
FROM supported GROUP BY cat1"""

CATEGORY_TREE = "WITH" + CLEAN_REVIEWS_CTES + f""",
listed AS (
  SELECT DISTINCT product_id, {_norm('cat1')} AS cat1, {_norm('cat2')} AS cat2, {_norm('cat3')} AS cat3
  FROM categories
),
reviewed AS (SELECT DISTINCT product_id, cat1, cat2, cat3 FROM clean)
SELECT l.cat1, l.cat2, l.cat3, count(*) AS products, count(r.product_id) AS reviewed
FROM listed l LEFT JOIN reviewed r
  ON l.product_id = r.product_id AND l.cat1 = r.cat1 AND l.cat2 = r.cat2 AND l.cat3 = r.cat3
GROUP BY l.cat1, l.cat2, l.cat3"""

PRODUCT_REVIEW_STATS = "WITH" + CLEAN_REVIEWS_CTES + """
SELECT product_id, count(*) AS reviews, count(DISTINCT user_id) AS reviewers,
       avg(TRY_CAST(score AS FLOAT)::DOUBLE) AS mean_score,
       coalesce(sum(CASE WHEN len(string_split(helpfulness, '/')) = 2
                         THEN TRY_CAST(string_split(helpfulness, '/')[1] AS BIGINT) END), 0)::BIGINT AS helpful_votes,
       coalesce(sum(CASE WHEN len(string_split(helpfulness, '/')) = 2
                         THEN TRY_CAST(string_split(helpfulness, '/')[2] AS BIGINT) END), 0)::BIGINT AS total_votes
FROM clean GROUP BY product_id"""

SCORE_DISTRIBUTION = "WITH" + CLEAN_REVIEWS_CTES + """
SELECT cat1, score, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY cat1) AS share
FROM clean GROUP BY cat1, score"""
