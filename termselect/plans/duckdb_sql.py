"""DuckDB SQL stating what the review jobs return, for checking them.

Each constant is one SQL statement over the tables registered as views under
their own names (``reviews``, ``review_lines``, ``stopword_lines``,
``documents``, ``labels``). They restate the rules of the jobs in plain SQL:
labels stripped of Unicode white space, text case-folded, split at
separators, short tokens and stopwords dropped, terms made distinct in order
of first occurrence, document counts, the 2x2 chi-square score, top 75 by
score then term.

DuckDB's ``lower`` is simple lower-casing; the replacements listed in
``_FOLD`` add the full case foldings that occur in review text (sharp s,
final sigma, ligatures, long s, micro sign, dotted capital I). That is enough
for checking, not a general case folding.
"""

from __future__ import annotations

# Unicode white space (as Python's str.isspace) and the separator class, in RE2 syntax.
_WS = r"[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]"
_SEP = r"[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Nd}()\[\]{}.!?,;:+=\-_" + '"' + r"'`~#@&*%€$§\\/]+"

# Full case foldings that simple lower-casing misses, as (from, to) pairs.
_FOLD_BEFORE_LOWER = [("İ", "i̇")]
_FOLD = [
    ("ß", "ss"),
    ("ẞ", "ss"),
    ("ς", "σ"),
    ("ſ", "s"),
    ("µ", "μ"),
    ("ŉ", "ʼn"),
    ("ﬀ", "ff"),
    ("ﬁ", "fi"),
    ("ﬂ", "fl"),
    ("ﬃ", "ffi"),
    ("ﬄ", "ffl"),
    ("ﬅ", "st"),
    ("ﬆ", "st"),
]


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _fold(expr: str) -> str:
    out = expr
    for a, b in _FOLD_BEFORE_LOWER:
        out = f"replace({out}, {_q(a)}, {_q(b)})"
    out = f"lower({out})"
    for a, b in _FOLD:
        out = f"replace({out}, {_q(a)}, {_q(b)})"
    return out


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, {_q('^' + _WS + '+|' + _WS + '+$')}, '', 'g')"


def _label(expr: str) -> str:
    return f"coalesce({_strip(expr)}, 'Unknown')"


def _raw_tokens(expr: str) -> str:
    folded = _fold("coalesce(" + expr + ", '')")
    return f"list_filter(regexp_split_to_array({folded}, {_q(_SEP)}), lambda x: x <> '')"


STOPWORDS_CTE = f"""sw AS (
  SELECT DISTINCT w AS word FROM (
    SELECT {_fold(_strip('line'))} AS w FROM stopword_lines WHERE list_name = 'standard'
  ) WHERE w <> ''
),
swl AS (SELECT coalesce(list(word), []::VARCHAR[]) AS words FROM sw)"""

EMPTY_STOPWORDS_CTE = "swl AS (SELECT []::VARCHAR[] AS words)"


def _terms_ctes(source: str, id_col: str, text_expr: str, class_expr: str, extra: str = "") -> str:
    """CTEs docs (one row per document) and terms (its distinct terms)."""
    return f"""docs AS (
  SELECT {id_col} AS id, {class_expr} AS category, {text_expr} AS text{extra} FROM {source}
),
kept AS (
  SELECT d.*, list_filter({_raw_tokens('d.text')}, lambda x: length(x) >= 2 AND NOT list_contains(swl.words, x)) AS t
  FROM docs d, swl
),
terms AS (
  SELECT *, list_filter(t, lambda x, i: list_position(t, x) = i) AS terms FROM kept
)"""


def _selection_ctes(by: str = "") -> str:
    """CTEs pairs, totals and scores over ``terms`` (``by``: extra group column)."""
    g = f"{by}, " if by else ""
    on = f" AND p.{by} = c.{by}" if by else ""
    on_n = f"c.{by} = n.{by}" if by else "TRUE"
    return f"""pairs AS (
  SELECT {g}term, category, count(*) AS n_tc FROM (SELECT {g}category, unnest(terms) AS term FROM terms) GROUP BY ALL
),
nt AS (SELECT {g}term, sum(n_tc)::BIGINT AS n_t FROM pairs GROUP BY ALL),
nc AS (SELECT {g}category, count(*) AS n_c FROM docs GROUP BY ALL),
nn AS (SELECT {g}count(*) AS n FROM docs GROUP BY ALL),
joined AS (
  SELECT {"p." + by + ", " if by else ""}p.term, p.category, p.n_tc, t.n_t, c.n_c, n.n
  FROM pairs p JOIN nt t ON p.term = t.term{(" AND p." + by + " = t." + by) if by else ""}
  JOIN nc c ON p.category = c.category{on}
  JOIN nn n ON {on_n}
),
scores AS (
  SELECT {g}category, term, n_tc, n_t, n_c, n,
    n::DOUBLE * ((n * n_tc - n_t * n_c)::DOUBLE * (n * n_tc - n_t * n_c)::DOUBLE)
      / ((n_t * (n - n_t))::DOUBLE * (n_c * (n - n_c))::DOUBLE) AS chi2
  FROM joined WHERE n_t < n AND n_c < n
),
top AS (
  SELECT {g}category, term, chi2,
    row_number() OVER (PARTITION BY {g}category ORDER BY chi2 DESC, term) AS rank
  FROM scores QUALIFY rank <= 75
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_REVIEWS = _terms_ctes("reviews", "review_id", "coalesce(review_text, '')", _label("category"))
_BASE = _with(STOPWORDS_CTE, _REVIEWS, _selection_ctes())

CORPUS_SIZE_SQL = "SELECT count(*) AS n FROM reviews"

CATEGORY_SIZES_SQL = f"SELECT {_label('category')} AS category, count(*) AS n_c FROM reviews GROUP BY 1"

CORPUS_TOTALS_SQL = f"""SELECT category, n_c, sum(n_c) OVER ()::BIGINT AS n FROM (
  SELECT {_label('category')} AS category, count(*) AS n_c FROM reviews GROUP BY 1)"""

LABELED_REVIEWS_SQL = f"SELECT review_id, {_label('category')} AS category, coalesce(review_text, '') AS text FROM reviews"

CATEGORY_LABEL_AUDIT_SQL = f"""SELECT category AS raw_category, {_label('category')} AS label, count(*) AS n_rows
FROM reviews GROUP BY category"""

REPEATED_REVIEWS_SQL = "SELECT review_id, count(*) AS n_copies FROM reviews GROUP BY review_id HAVING count(*) >= 2"

STOPWORD_LIST_SQL = _with(STOPWORDS_CTE) + "SELECT word FROM sw"

CASE_FOLD_TEXT_SQL = f"SELECT review_id, {_fold('review_text')} AS text FROM reviews"

TOKENIZE_REVIEWS_SQL = f"SELECT review_id, {_raw_tokens('review_text')} AS tokens FROM reviews"

DROP_SHORT_TOKENS_SQL = f"SELECT review_id, list_filter({_raw_tokens('review_text')}, lambda x: length(x) >= 2) AS tokens FROM reviews"

REMOVE_STOPWORDS_SQL = _with(STOPWORDS_CTE) + (
    f"SELECT review_id, list_filter({_raw_tokens('review_text')}, "
    "lambda x: length(x) >= 2 AND NOT list_contains(swl.words, x)) AS tokens FROM reviews, swl"
)

DISTINCT_TOKENS_SQL = _with(STOPWORDS_CTE, _REVIEWS) + "SELECT id AS review_id, terms AS tokens FROM terms"

PREPROCESS_REVIEWS_SQL = _with(STOPWORDS_CTE, _REVIEWS) + "SELECT id AS review_id, category, terms AS tokens FROM terms"

REVIEW_POSTINGS_SQL = _with(STOPWORDS_CTE, _REVIEWS) + (
    "SELECT review_id, category, term FROM (SELECT id AS review_id, category, unnest(terms) AS term FROM terms)"
)

DOCUMENT_FREQUENCY_SQL = _BASE + "SELECT term, n_t FROM nt"

CATEGORY_DOCUMENT_FREQUENCY_SQL = _BASE + "SELECT term, category, n_tc FROM pairs"

COUNT_FAMILIES_SQL = _BASE + """SELECT 'N' AS kind, NULL::VARCHAR AS term, NULL::VARCHAR AS category, n AS n_docs FROM nn
UNION ALL SELECT 'C', NULL, category, n_c FROM nc
UNION ALL SELECT 'T', term, NULL, n_t FROM nt
UNION ALL SELECT 'TC', term, category, n_tc FROM pairs"""

TERM_COUNT_JOIN_SQL = _BASE + "SELECT term, category, n_tc, n_t FROM joined"

CORPUS_TOTALS_JOIN_SQL = _BASE + "SELECT term, category, n_tc, n_t, n_c, n FROM joined"

DEGENERATE_PAIR_FILTER_SQL = _BASE + "SELECT term, category, n_tc, n_t, n_c, n FROM joined WHERE n_t < n AND n_c < n"

CONTINGENCY_TABLES_SQL = _BASE + """SELECT term, category, n_tc AS a, n_t - n_tc AS b, n_c - n_tc AS c,
  n - n_tc - (n_t - n_tc) - (n_c - n_tc) AS d FROM joined"""

CHI_SQUARE_SCORES_SQL = _BASE + "SELECT category, term, chi2 FROM scores"

TOP_TERMS_PER_CATEGORY_SQL = _BASE + "SELECT category, term, chi2, rank::INTEGER AS rank FROM top"

MERGED_DICTIONARY_SQL = _BASE + "SELECT DISTINCT term FROM top"

SHARED_DICTIONARY_TERMS_SQL = _BASE + """SELECT term, count(DISTINCT category) AS n_categories,
  list_sort(list(DISTINCT category)) AS categories, min(rank)::INTEGER AS best_rank
FROM top GROUP BY term HAVING count(DISTINCT category) >= 2"""

CATEGORY_LINES_SQL = _BASE + """SELECT category,
  category || ' ' || string_agg(term || ':' || chi2::VARCHAR, ' ' ORDER BY rank) AS line
FROM top GROUP BY category"""

FULL_REPORT_SQL = _BASE + """, lines AS (
  SELECT 0 AS section, category, category || ' ' || string_agg(term || ':' || chi2::VARCHAR, ' ' ORDER BY rank) AS line
  FROM top GROUP BY category
  UNION ALL
  SELECT 1, NULL, coalesce((SELECT string_agg(term, ' ' ORDER BY term) FROM (SELECT DISTINCT term FROM top)), '')
)
SELECT (row_number() OVER (ORDER BY section, category NULLS LAST))::INTEGER AS line_no, line FROM lines"""

POSITIVE_TOP_TERMS_SQL = _BASE.replace(
    "FROM scores QUALIFY rank <= 75", "FROM scores WHERE n * n_tc > n_t * n_c QUALIFY rank <= 75"
) + "SELECT category, term, chi2, rank::INTEGER AS rank FROM top"

VOCABULARY_SIZE_SQL = _BASE + """SELECT c.category, coalesce(v.n_terms, 0)::BIGINT AS n_terms FROM nc c
LEFT JOIN (SELECT category, count(DISTINCT term) AS n_terms FROM pairs GROUP BY category) v USING (category)
UNION ALL SELECT NULL, count(DISTINCT term) FROM pairs"""

DICTIONARY_CATEGORY_PROFILE_SQL = _BASE + """SELECT d.term, c.category, coalesce(p.n_tc, 0)::BIGINT AS n_tc,
  coalesce(p.n_tc, 0)::DOUBLE / c.n_c AS share
FROM (SELECT DISTINCT term FROM top) d CROSS JOIN nc c
LEFT JOIN pairs p ON p.term = d.term AND p.category = c.category"""

CATEGORY_PAIR_OVERLAP_SQL = _BASE + """, sel AS (SELECT category, count(*) AS n_sel FROM top GROUP BY category),
shared AS (
  SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_shared
  FROM top a JOIN top b ON a.term = b.term AND a.category < b.category GROUP BY ALL
)
SELECT a.category AS category_a, b.category AS category_b, coalesce(s.n_shared, 0)::BIGINT AS n_shared,
  coalesce(s.n_shared, 0)::DOUBLE / (a.n_sel + b.n_sel - coalesce(s.n_shared, 0)) AS jaccard
FROM sel a JOIN sel b ON a.category < b.category
LEFT JOIN shared s ON s.category_a = a.category AND s.category_b = b.category"""

TERM_SELECTION_FROM_REVIEWS_SQL = TOP_TERMS_PER_CATEGORY_SQL
INCREMENTAL_TERM_SELECTION_SQL = TOP_TERMS_PER_CATEGORY_SQL
COUNT_MERGE_SQL = COUNT_FAMILIES_SQL

FREQUENT_TERMS_SQL = _with(EMPTY_STOPWORDS_CTE, _REVIEWS, _selection_ctes()) + """SELECT
  (row_number() OVER (ORDER BY n_t DESC, term))::INTEGER AS rank, term, n_t, n_t::DOUBLE / (SELECT n FROM nn) AS share
FROM nt ORDER BY n_t DESC, term LIMIT 100"""

SUMMARY_TERM_SELECTION_SQL = _with(
    STOPWORDS_CTE, _terms_ctes("reviews", "review_id", "coalesce(summary, '')", _label("category")), _selection_ctes()
) + "SELECT category, term, chi2, rank::INTEGER AS rank FROM top"

DEDUPLICATED_TERM_SELECTION_SQL = _with(
    STOPWORDS_CTE,
    _terms_ctes(
        "(SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id) = 1)",
        "review_id",
        "coalesce(review_text, '')",
        _label("category"),
    ),
    _selection_ctes(),
) + "SELECT category, term, chi2, rank::INTEGER AS rank FROM top"

_YEAR = "year(to_timestamp(unix_review_time) AT TIME ZONE 'UTC')::INTEGER"

YEARLY_TERM_SELECTION_SQL = _with(
    STOPWORDS_CTE,
    _terms_ctes("reviews", "review_id", "coalesce(review_text, '')", _label("category"), f", {_YEAR} AS year"),
    _selection_ctes("year"),
) + "SELECT year, category, term, chi2, rank::INTEGER AS rank FROM top"

DICTIONARY_DRIFT_SQL = _with(
    STOPWORDS_CTE,
    _terms_ctes(
        f"(SELECT * FROM reviews WHERE {_YEAR} IN (2012, 2013))",
        "review_id",
        "coalesce(review_text, '')",
        _label("category"),
        f", {_YEAR} AS year",
    ),
    _selection_ctes("year"),
) + """, d AS (SELECT DISTINCT year, term FROM top)
SELECT term, CASE WHEN max(year) = 2013 THEN 'added' ELSE 'removed' END AS change
FROM d GROUP BY term HAVING count(*) = 1"""

_RATING = (
    "CASE WHEN overall IS NULL THEN 'Unknown' WHEN overall = floor(overall) "
    "THEN (floor(overall)::BIGINT)::VARCHAR ELSE overall::VARCHAR END"
)

RATING_TERM_SELECTION_SQL = _with(
    STOPWORDS_CTE, _terms_ctes("reviews", "review_id", "coalesce(review_text, '')", _RATING), _selection_ctes()
) + "SELECT category AS rating, term, chi2, rank::INTEGER AS rank FROM top"

LANGUAGE_TERM_SELECTION_SQL = _with(
    EMPTY_STOPWORDS_CTE, _terms_ctes("documents", "doc_id", "coalesce(text, '')", _label("lang")), _selection_ctes()
) + "SELECT category, term, chi2, rank::INTEGER AS rank FROM top"

SOURCE_TERM_SELECTION_SQL = _with(
    EMPTY_STOPWORDS_CTE, _terms_ctes("documents", "doc_id", "coalesce(text, '')", _label("source")), _selection_ctes()
) + "SELECT category, term, chi2, rank::INTEGER AS rank FROM top"

QUALITY_TERM_SELECTION_SQL = _with(
    EMPTY_STOPWORDS_CTE,
    _terms_ctes(
        "(SELECT d.doc_id, d.text, l.quality FROM documents d JOIN labels l USING (doc_id))",
        "doc_id",
        "coalesce(text, '')",
        "coalesce(quality::VARCHAR, 'Unknown')",
    ),
    _selection_ctes(),
) + "SELECT category, term, chi2, rank::INTEGER AS rank FROM top"

DAILY_INGEST_COUNTS_SQL = f"""SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date, {_label('category')} AS category,
  count(*) AS n_reviews FROM reviews GROUP BY ALL"""

STREAMING_COUNT_FAMILIES_SQL = COUNT_FAMILIES_SQL
STREAMING_TOP_TERMS_SQL = TOP_TERMS_PER_CATEGORY_SQL

_HELPFULNESS = (
    "CASE WHEN helpful[2] IS NULL OR helpful[1] IS NULL OR helpful[2] <= 0 THEN 'unrated' "
    "WHEN helpful[1] * 2 >= helpful[2] THEN 'helpful' ELSE 'unhelpful' END"
)

HELPFULNESS_TERM_SELECTION_SQL = _with(
    STOPWORDS_CTE, _terms_ctes("reviews", "review_id", "coalesce(review_text, '')", _HELPFULNESS), _selection_ctes()
) + "SELECT category AS helpfulness, term, chi2, rank::INTEGER AS rank FROM top"

PRODUCT_TERM_SELECTION_SQL = _with(
    STOPWORDS_CTE, _terms_ctes("reviews", "review_id", "coalesce(review_text, '')", _label("asin")), _selection_ctes()
) + "SELECT category AS asin, term, chi2, rank::INTEGER AS rank FROM top"
