"""Reference SQL (DuckDB dialect) for the request parsers of ``serving``."""

PARSE_CLASSIFY_REQUESTS = r"""
WITH req AS (SELECT DISTINCT ON (request_id) request_id, body FROM classify_requests),
valid AS (
  SELECT request_id, body,
         body IS NOT NULL AND json_valid(body) AS ok_json
  FROM req
),
j AS (
  SELECT request_id,
         CASE WHEN ok_json AND json_type(CASE WHEN ok_json THEN body END, '$.inputs') = 'ARRAY'
                   AND json_type(CASE WHEN ok_json THEN body END) = 'OBJECT'
              THEN json_extract(CASE WHEN ok_json THEN body END, '$.inputs[*]') END AS items
  FROM valid
)
SELECT request_id, CASE WHEN items IS NULL THEN 'bad_request' ELSE 'ok' END AS status,
       list_transform(items, lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END)
         AS texts
FROM j"""

PARSE_RECOMMEND_REQUESTS = r"""
WITH req AS (SELECT DISTINCT ON (request_id) request_id, body FROM recommend_requests),
valid AS (
  SELECT request_id, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS doc FROM req
),
typed AS (
  SELECT request_id, doc,
         doc IS NOT NULL AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.inputs') = 'OBJECT'
           AND json_type(doc, '$.inputs.basket') = 'ARRAY' AS well_formed
  FROM valid
)
SELECT request_id,
  CASE WHEN NOT coalesce(well_formed, false) THEN 'bad_request'
       WHEN NOT json_exists(doc, '$.inputs.customer_id') THEN 'missing_customer'
       WHEN json_array_length(doc, '$.inputs.basket') = 0 THEN 'empty_basket'
       ELSE 'ok' END AS status,
  CASE WHEN coalesce(well_formed, false) THEN
    CASE WHEN json_type(doc, '$.inputs.customer_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(doc, '$.inputs.customer_id') END END AS customer_id,
  CASE WHEN coalesce(well_formed, false) THEN
    list_transform(json_extract(doc, '$.inputs.basket[*]'),
                   lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END) END AS basket
FROM typed"""
