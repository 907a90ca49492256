"""Reference SQL (DuckDB dialect) for the loading queries of ``reviews``.

Each constant is one self-contained query over the input tables registered as
views under their own names (``review_records``, ``category_lines``).  They
state the same results as the Spark plans in the plainest relational form,
with single-machine windows, and serve as test oracles.
"""

# Records split into lines, checked against the ten-line layout.
_RECORDS = r"""
records AS (
  SELECT record_id, dump, body, string_split_regex(body, '\r?\n') AS lines
  FROM review_records
),
checked AS (
  SELECT *,
    CASE WHEN len(lines) < 10 THEN 'short'
         WHEN NOT (contains(lines[1], ': ') AND contains(lines[2], ': ') AND contains(lines[4], ': ')
               AND contains(lines[6], ': ') AND contains(lines[7], ': ') AND contains(lines[10], ': '))
         THEN 'no_separator' END AS reason
  FROM records
)"""

_PARSED = _RECORDS + r""",
parsed AS (
  SELECT record_id, dump,
    string_split(lines[1], ': ')[2] AS product_id,
    string_split(lines[2], ': ')[2] AS title,
    string_split(lines[4], ': ')[2] AS user_id,
    string_split(lines[6], ': ')[2] AS helpfulness,
    string_split(lines[7], ': ')[2] AS score,
    string_split(lines[10], ': ')[2] AS text
  FROM checked WHERE reason IS NULL
)"""

# Latin-1: every byte is the code point of one character.
_LINES = r"""
lines AS (
  SELECT line_no,
    array_to_string(list_transform(range(octet_length(raw)),
      lambda i: chr(('0x' || substr(hex(raw), 2 * i + 1, 2))::INTEGER)), '') AS line
  FROM category_lines
),
paired AS (
  SELECT lag(line_no) OVER (ORDER BY line_no) AS prev_line_no,
         lag(line) OVER (ORDER BY line_no) AS prev_line, line_no, line
  FROM lines
),
id_pairs AS (
  SELECT prev_line_no, prev_line, line_no, line FROM paired WHERE contains(prev_line, 'B00')
),
categories AS (
  SELECT prev_line AS product_id,
    coalesce(string_split(line, ', ')[1], 'Unknown') AS cat1,
    coalesce(string_split(line, ', ')[2], 'Unknown') AS cat2,
    coalesce(string_split(line, ', ')[3], 'Unknown') AS cat3
  FROM id_pairs
)"""


def _norm(col: str) -> str:
    return f"lower(trim(replace(regexp_replace({col}, '[^a-zA-Z]', ' ', 'g'), '  ', ' ')))"


_CLEAN = _PARSED + "," + _LINES + f""",
joined AS (
  SELECT p.record_id, p.dump, p.product_id, p.title, p.user_id, p.helpfulness, p.score, p.text,
         c.cat1, c.cat2, c.cat3
  FROM parsed p JOIN categories c ON p.product_id = c.product_id
),
present AS (SELECT * FROM joined WHERE text IS NOT NULL),
deduped AS (
  SELECT DISTINCT product_id, title, user_id, helpfulness, score, text, cat1, cat2, cat3 FROM present
),
normalised AS (
  SELECT product_id, title, user_id, helpfulness, score, text,
         {_norm('cat1')} AS cat1, {_norm('cat2')} AS cat2, {_norm('cat3')} AS cat3
  FROM deduped
),
clean AS (
  SELECT * FROM normalised
  WHERE cat1 IN ('pet supplies', 'baby products', 'beauty', 'grocery  gourmet food')
)"""

# Common table expressions the other modules' reference SQL builds on.
CLEAN_REVIEWS_CTES = _CLEAN

PARSE_REVIEWS = "WITH" + _PARSED + " SELECT * FROM parsed"

PARSE_REVIEWS_FULL_VALUES = "WITH" + _RECORDS + r"""
SELECT record_id, dump,
  substr(lines[1], instr(lines[1], ': ') + 2) AS product_id,
  substr(lines[2], instr(lines[2], ': ') + 2) AS title,
  substr(lines[4], instr(lines[4], ': ') + 2) AS user_id,
  substr(lines[6], instr(lines[6], ': ') + 2) AS helpfulness,
  substr(lines[7], instr(lines[7], ': ') + 2) AS score,
  substr(lines[10], instr(lines[10], ': ') + 2) AS text
FROM checked WHERE reason IS NULL"""

QUARANTINE_MALFORMED_RECORDS = "WITH" + _RECORDS + """
SELECT record_id, dump, reason, len(lines)::INTEGER AS line_count, body
FROM checked WHERE reason IS NOT NULL"""

PAIR_CATEGORY_LINES = "WITH" + _LINES + " SELECT * FROM id_pairs"

LOAD_CATEGORIES = "WITH" + _LINES + " SELECT * FROM categories"

CATEGORY_LEVELS = "WITH" + _LINES + """
SELECT line_no,
  coalesce(string_split(line, ', ')[1], 'Unknown') AS cat1,
  coalesce(string_split(line, ', ')[2], 'Unknown') AS cat2,
  coalesce(string_split(line, ', ')[3], 'Unknown') AS cat3,
  len(string_split(line, ', '))::INTEGER AS n_levels
FROM lines WHERE starts_with(line, ' ')"""

NORMALIZE_CATEGORY_LABELS = "WITH" + _LINES + f""",
raws AS (
  SELECT cat1 AS raw FROM categories UNION SELECT cat2 FROM categories UNION SELECT cat3 FROM categories
)
SELECT raw, {_norm('raw')} AS label FROM raws"""

ATTACH_CATEGORIES = "WITH" + _CLEAN + " SELECT * FROM joined"

FILTER_TEXT_PRESENT = "WITH" + _CLEAN + " SELECT * FROM present"

DEDUPE_REVIEWS = "WITH" + _CLEAN + " SELECT * FROM deduped"

FILTER_ALLOWED_CATEGORIES = "WITH" + _CLEAN + " SELECT * FROM clean"

LOAD_REVIEWS = "WITH" + _CLEAN + " SELECT * FROM clean"

REVIEWS_FOR_PRODUCT = "WITH" + _CLEAN + " SELECT * FROM clean WHERE product_id = 'B00HQ7ZK2M'"

PREVIEW_REVIEWS = "WITH" + _CLEAN + """
SELECT (row_number() OVER (ORDER BY product_id, user_id, score, title, text, helpfulness, cat1, cat2, cat3))::INTEGER
         AS position, *
FROM clean
ORDER BY product_id, user_id, score, title, text, helpfulness, cat1, cat2, cat3
LIMIT 5"""
