"""Base rows shared by the dump reports.

"Base rows" are the valid rows of each dump file's first-landed copy, each
line once.  Filters that narrow the rows (tracked titles, exact titles) are
applied *before* the copy selection and de-duplication, so the shuffle that
removes repeated lines moves only the rows that matter.  Without such a filter
only lines near a repeat are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.hours import hour_of_file
from tidewatch.operators.keywords import KeywordMatcher, company_matcher
from tidewatch.sources.dumps import keep_first_copy, lines_once, valid_rows


def base_rows(lines: DataFrame, narrow=None) -> DataFrame:
    """Valid rows of first-landed copies, each line once.

    ``narrow`` optionally filters the valid rows before copy selection.
    Columns: file_name, landed_at, line_no, hour_ts, project, symbol, views, size.
    """
    if narrow is None:
        return valid_rows(lines_once(lines, first_copy=True))
    return keep_first_copy(narrow(valid_rows(lines)), lines.select("file_name", "landed_at"))


def tracked_base_rows(lines: DataFrame, keywords: DataFrame) -> DataFrame:
    """Base rows whose title contains a tracked keyword (simple case folding)."""
    matcher = KeywordMatcher(keywords.select("keyword"), case="fold")
    return base_rows(lines, lambda r: matcher.matching(r))


def company_base_rows(lines: DataFrame, keywords: DataFrame) -> DataFrame:
    """Base rows paired with every company their title contains.

    Companies are the distinct lower-cased keywords; a row appears once per
    company it names.  The pairing happens before copy selection, and the
    de-duplication key includes the company.
    """
    matcher = company_matcher(keywords, case="fold")
    rows = matcher.attach(valid_rows(lines))
    first = lines.select("file_name", "landed_at").groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return (rows.join(first, ["file_name", "landed_at"], "left_semi")
            .dropDuplicates(["company", "file_name", "line_no"]))


def company_hourly(lines: DataFrame, keywords: DataFrame) -> DataFrame:
    """(company, hour_ts, views, lines): sums of counted rows per company and hour."""
    return (company_base_rows(lines, keywords)
            .groupBy("company", "hour_ts")
            .agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("lines")))


def file_hour_span(lines: DataFrame):
    """Earliest and latest file hour named in the dump lines."""
    from tidewatch.operators.series import span
    return span(lines.select("file_name").distinct().select(hour_of_file("file_name").alias("hour_ts")), "hour_ts")


# Reference SQL (DuckDB) for the same base rows, used by tests to check the
# DataFrame plans: ``valid`` are all valid rows, ``base`` the valid rows of
# first-landed copies with each line once, ``tracked`` the base rows whose title
# contains a keyword ignoring case (RE2's ``(?i)`` folds case simply), and
# ``company_rows`` base rows paired with each company they name.
PARSED_LINES_SQL = r"""
parsed AS (
  SELECT file_name, landed_at, line_no, line, string_split(line, ' ') AS p FROM dump_lines
),
classified AS (
  SELECT *, CASE WHEN line = '' THEN 'blank'
                 WHEN len(p) <> 4 THEN 'field_count'
                 WHEN regexp_full_match(p[3], '-?[0-9]+') AND try_cast(p[3] AS BIGINT) IS NOT NULL
                  AND regexp_full_match(p[4], '-?[0-9]+') AND try_cast(p[4] AS BIGINT) IS NOT NULL
                 THEN 'valid' ELSE 'bad_number' END AS status
  FROM parsed
),
valid AS (
  SELECT file_name, landed_at, line_no, nullif(p[1], '') AS project, nullif(p[2], '') AS symbol,
         CAST(p[3] AS BIGINT) AS views, CAST(p[4] AS BIGINT) AS size,
         CAST(strptime(substr(file_name, 11, 11), '%Y%m%d-%H') AS TIMESTAMP) AS hour_ts
  FROM classified WHERE status = 'valid'
)"""

BASE_ROWS_SQL = PARSED_LINES_SQL + r""",
first_copy AS (SELECT file_name, min(landed_at) AS landed_at FROM dump_lines GROUP BY file_name),
base AS (SELECT DISTINCT v.* FROM valid v JOIN first_copy f USING (file_name, landed_at)),
companies AS (SELECT DISTINCT lower(keyword) AS company FROM tracked_keywords),
tracked AS (
  SELECT * FROM base b WHERE b.symbol IS NOT NULL AND EXISTS (
    SELECT 1 FROM tracked_keywords k WHERE regexp_matches(b.symbol, '(?i)\Q' || k.keyword || '\E'))
),
company_rows AS (
  SELECT c.company, b.* FROM base b JOIN companies c
    ON b.symbol IS NOT NULL AND regexp_matches(b.symbol, '(?i)\Q' || c.company || '\E')
),
file_span AS (
  SELECT min(CAST(strptime(substr(file_name, 11, 11), '%Y%m%d-%H') AS TIMESTAMP)) AS lo,
         max(CAST(strptime(substr(file_name, 11, 11), '%Y%m%d-%H') AS TIMESTAMP)) AS hi
  FROM dump_lines
),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_ts FROM file_span),
dense AS (
  SELECT c.company, h.hour_ts, coalesce(sum(r.views), 0)::BIGINT AS views
  FROM companies c CROSS JOIN hours h
  LEFT JOIN company_rows r ON r.company = c.company AND r.hour_ts = h.hour_ts
  GROUP BY c.company, h.hour_ts
)"""
