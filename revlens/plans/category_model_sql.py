"""Reference SQL (DuckDB dialect) for the text queries of ``category_model``."""

from revlens.plans.reviews_sql import CLEAN_REVIEWS_CTES

TEXT_CTES = CLEAN_REVIEWS_CTES + r""",
labelled AS (
  SELECT (row_number() OVER (ORDER BY product_id, user_id, title, helpfulness, score, text, cat1, cat2, cat3) - 1)::BIGINT
           AS doc_id, text, cat1 AS label
  FROM clean
),
tokens AS (
  SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS tokens FROM labelled
),
token_rows AS (
  SELECT doc_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM tokens
),
kept AS (
  SELECT doc_id, token, pos FROM token_rows WHERE token NOT IN (SELECT word FROM stop_words)
),
terms AS (
  SELECT l.doc_id, coalesce(k.terms, []::VARCHAR[]) AS terms
  FROM labelled l LEFT JOIN (SELECT doc_id, list(token ORDER BY pos) AS terms FROM kept GROUP BY doc_id) k
    ON l.doc_id = k.doc_id
),
counts AS (
  SELECT doc_id, token AS term, count(*)::INTEGER AS tf FROM kept GROUP BY doc_id, token
),
vocab AS (
  SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, count(*) AS df
  FROM counts GROUP BY term
),
idf AS (
  SELECT term, df, ln((1 + (SELECT count(*) FROM labelled)) / (1 + df)) + 1 AS idf FROM vocab
),
tfidf AS (
  SELECT c.doc_id, c.term, c.tf * i.idf / sqrt(sum(c.tf * i.idf * c.tf * i.idf) OVER (PARTITION BY c.doc_id)) AS weight
  FROM counts c JOIN idf i ON c.term = i.term
)"""

LABELLED_TEXTS = "WITH" + TEXT_CTES + " SELECT * FROM labelled"

CLASS_SIZES = "WITH" + TEXT_CTES + """
SELECT label, count(*) AS n_docs, count(*) / (SELECT count(*) FROM labelled) AS share FROM labelled GROUP BY label"""

TOKENIZE_TEXTS = "WITH" + TEXT_CTES + " SELECT * FROM tokens"

REMOVE_STOP_WORDS = "WITH" + TEXT_CTES + " SELECT * FROM terms"

VOCABULARY = "WITH" + TEXT_CTES + " SELECT * FROM vocab"

TERM_COUNTS = "WITH" + TEXT_CTES + " SELECT * FROM counts"

INVERSE_DOCUMENT_FREQUENCY = "WITH" + TEXT_CTES + " SELECT * FROM idf"

TFIDF_VECTORS = "WITH" + TEXT_CTES + " SELECT * FROM tfidf"

TOKEN_STATISTICS = "WITH" + TEXT_CTES + """
SELECT (SELECT count(*) FROM labelled) AS n_docs,
       (SELECT coalesce(sum(len(tokens)), 0) FROM tokens)::BIGINT AS n_tokens,
       (SELECT count(DISTINCT token) FROM token_rows) AS n_distinct_tokens,
       (SELECT coalesce(sum(len(terms)), 0) FROM terms)::BIGINT AS n_terms,
       (SELECT count(*) FROM vocab) AS vocabulary_size,
       (SELECT count(*) FROM terms WHERE len(terms) = 0) AS empty_docs"""
