"""DuckDB reference queries that the tests compare with the case report results."""

from moodwire.plans.shared_sql import (
    count,
    json_integer_sql,
    json_string_sql,
    valid_json_sql,
)

_PARSED_DOCUMENTS = f"(SELECT *, {valid_json_sql('body')} AS doc FROM feed_documents)"


def _feed_records_sql(feed: str, path: str, columns: str) -> str:
    return f"""
    SELECT fetch_id, fetched_at, position::INT AS position, {columns}
    FROM (
        SELECT fetch_id, fetched_at, unnest(items) AS r, generate_subscripts(items, 1) AS position
        FROM (SELECT *, json_extract(doc, '{path}[*]') AS items FROM {_PARSED_DOCUMENTS})
        WHERE feed = '{feed}'
    )
    WHERE json_type(r) = 'OBJECT'"""


def _parse_date_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} >= '0001' THEN TRY_CAST({expr} AS DATE) END"""


_TOTALS_COLUMNS = f"""
    {json_integer_sql("r", "NewConfirmed")} AS new_confirmed,
    {json_integer_sql("r", "TotalConfirmed")} AS total_confirmed,
    {json_integer_sql("r", "TotalDeaths")} AS total_deaths,
    {json_integer_sql("r", "TotalRecovered")} AS total_recovered"""

_COUNTRY_RECORDS = _feed_records_sql(
    "summary",
    "$.Countries",
    f"""{json_string_sql("r", "Country")} AS country, {json_string_sql("r", "CountryCode")} AS country_code,
    {json_string_sql("r", "Date")} AS report_date, {_TOTALS_COLUMNS}""",
)
_STATE_RECORDS = _feed_records_sql(
    "states",
    "$",
    f"""{json_string_sql("r", "Province")} AS province, {json_string_sql("r", "Date")} AS report_date,
    {json_integer_sql("r", "Confirmed")} AS confirmed, {json_integer_sql("r", "Deaths")} AS deaths""",
)
_TIMELINE_RECORDS = _feed_records_sql(
    "timeline",
    "$.data",
    f"""{json_string_sql("r", "countrycode")} AS country_code,
    {json_string_sql("r", "date")} AS report_date, {json_string_sql("r", "cases")} AS cases,
    {json_string_sql("r", "deaths")} AS deaths, {json_string_sql("r", "recovered")} AS recovered""",
)
_TYPED_TIMELINE = f"""
    SELECT * REPLACE ({count("cases")} AS cases, {count("recovered")} AS recovered)
    FROM case_timeline"""
_LATEST_REVISION = f"""
    SELECT * FROM ({_TYPED_TIMELINE})
    WHERE country_code IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country_code, report_date
        ORDER BY fetched_at DESC, fetch_id DESC, cases DESC NULLS LAST, recovered DESC NULLS LAST
    ) = 1"""

GLOBAL_TOTALS_REPORT = f"""
SELECT fetch_id, fetched_at, {_TOTALS_COLUMNS}
FROM (SELECT *, json_extract(doc, '$.Global') AS r FROM {_PARSED_DOCUMENTS})
WHERE feed = 'summary' AND json_type(r) = 'OBJECT'
"""

SUMMARY_COUNTRY_RECORDS = f"SELECT * EXCLUDE (position) FROM ({_COUNTRY_RECORDS})"

STATE_FEED_RECORDS = f"SELECT * EXCLUDE (fetched_at) FROM ({_STATE_RECORDS})"

TIMELINE_FEED_RECORDS = f"SELECT * EXCLUDE (position) FROM ({_TIMELINE_RECORDS})"

COUNTRY_CONFIRMED_REPORT = f"""
SELECT fetch_id, country, total_confirmed FROM ({_COUNTRY_RECORDS}) WHERE contains(report_date, '2020')
"""

WORLD_CASE_MAP = f"""
SELECT fetch_id, code AS country, total_confirmed AS value
FROM ({COUNTRY_CONFIRMED_REPORT}) JOIN country_codes USING (country)
"""

LATEST_STATE_RECORDS = f"""
SELECT fetch_id, province, report_date, confirmed
FROM ({_STATE_RECORDS})
QUALIFY row_number() OVER (
    PARTITION BY fetch_id
    ORDER BY report_date DESC NULLS LAST, province DESC NULLS LAST, confirmed DESC NULLS LAST
) <= 56
"""

STATE_CASE_MAP = f"""
SELECT fetch_id, code AS state, confirmed AS value
FROM ({LATEST_STATE_RECORDS}) JOIN state_codes ON state_codes.state = province
"""

CASES_BY_DATE = f"""
SELECT fetch_id, report_date, sum({count("cases")})::BIGINT AS cases
FROM ({_TIMELINE_RECORDS})
GROUP BY fetch_id, report_date
"""

CASES_VS_RECOVERED = f"""
SELECT fetch_id, report_date, sum(cases)::BIGINT AS cases, sum(recovered)::BIGINT AS recovered
FROM ({_TYPED_TIMELINE})
GROUP BY fetch_id, report_date
"""

TIMELINE_TYPED_COUNTS = f"""
SELECT fetch_id, country_code, report_date, cases, recovered FROM ({_TYPED_TIMELINE})
"""

CURRENT_CASES_BY_DATE = f"""
SELECT day, count(*) AS countries, sum(cases)::BIGINT AS cases, sum(recovered)::BIGINT AS recovered
FROM (SELECT *, {_parse_date_sql("report_date")} AS day FROM ({_LATEST_REVISION}))
WHERE day IS NOT NULL
GROUP BY day
"""

STATE_REPORTS_SORTED = """
SELECT row_number() OVER (
           ORDER BY report_date DESC NULLS LAST, province DESC NULLS LAST,
                    confirmed DESC NULLS LAST, fetch_id DESC
       ) AS position,
       fetch_id, province, report_date, confirmed
FROM state_reports
"""

LATEST_PER_STATE = """
SELECT province, report_date, confirmed, deaths, fetch_id, fetched_at
FROM state_reports
WHERE province IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY province
    ORDER BY report_date DESC NULLS LAST, fetched_at DESC, fetch_id DESC,
             confirmed DESC NULLS LAST, deaths DESC NULLS LAST
) = 1
"""

STATE_DAILY_NEW_CASES = f"""
SELECT province, day, confirmed, lag(day) OVER by_day AS previous_day,
       confirmed - lag(confirmed) OVER by_day AS new_cases
FROM (
    SELECT * FROM (SELECT *, {_parse_date_sql("left(report_date, 10)")} AS day FROM state_reports)
    WHERE province IS NOT NULL AND confirmed IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY province, day
        ORDER BY report_date DESC, fetched_at DESC, fetch_id DESC, confirmed DESC
    ) = 1
)
WINDOW by_day AS (PARTITION BY province ORDER BY day)
"""

FEED_DOCUMENT_CHECK = rf"""
SELECT fetch_id, feed,
       CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
            WHEN doc IS NULL THEN 'invalid'
            WHEN json_type(items) = 'ARRAY' THEN 'ok'
            ELSE 'wrong_shape' END AS verdict,
       CASE WHEN json_type(items) = 'ARRAY'
            THEN len(list_filter(json_type(items, '$[*]'), lambda t: t = 'OBJECT')) END AS records
FROM (
    SELECT *, CASE feed WHEN 'summary' THEN json_extract(doc, '$.Countries')
                        WHEN 'timeline' THEN json_extract(doc, '$.data')
                        WHEN 'states' THEN json_extract(doc, '$') END AS items
    FROM {_PARSED_DOCUMENTS}
)
"""

SUMMARY_TOTALS_CHECK = f"""
SELECT fetch_id, coalesce(listed, 0) AS countries, country_total,
       {json_integer_sql("doc", "Global.TotalConfirmed")} AS global_total,
       TRY_CAST(global_total::HUGEINT - country_total AS BIGINT) AS difference
FROM {_PARSED_DOCUMENTS}
LEFT JOIN (
    SELECT fetch_id, count(*) AS listed, TRY_CAST(sum(total_confirmed) AS BIGINT) AS country_total
    FROM ({_COUNTRY_RECORDS})
    GROUP BY fetch_id
) USING (fetch_id)
WHERE feed = 'summary' AND json_type(doc, '$.Countries') = 'ARRAY'
"""

UNMATCHED_REGION_NAMES = f"""
SELECT * FROM (
    SELECT 'country' AS kind, r.country AS name, count(*) AS records,
           (SELECT count(*) FROM country_codes c WHERE c.country = r.country) AS lookup_rows
    FROM ({_COUNTRY_RECORDS}) r
    GROUP BY r.country
    UNION ALL
    SELECT 'state', province, count(*), (SELECT count(*) FROM state_codes WHERE state = province)
    FROM state_reports
    GROUP BY province
)
WHERE lookup_rows <> 1
"""

COUNTRY_LATEST_UPSERT = f"""
SELECT country, report_date, total_confirmed, fetch_id
FROM ({_COUNTRY_RECORDS})
WHERE country IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY country
    ORDER BY report_date DESC NULLS LAST, fetched_at DESC, fetch_id DESC,
             total_confirmed DESC NULLS LAST
) = 1
"""

TIMELINE_REVISION_UPSERT = f"""
SELECT country_code, report_date, cases, recovered, fetch_id, fetched_at FROM ({_LATEST_REVISION})
"""
