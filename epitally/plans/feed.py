"""Parsing and validation of raw inputs: feed lines, the population file and
requested date ranges, plus the multi-range totals job.

Bad lines never stop a query here: they are quarantined with their file name,
line number and text, so a delivery can be repaired or refused while the good
lines still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.operators import (
    checked_broadcast,
    feed_file_audit,
    first_requests,
    latest_population_lines,
    latest_populations,
    parse_report_lines,
    population_line_check,
    population_line_parse,
    quarantine_report,
    quarantined_report_lines,
    range_request_check,
    recovered_lines,
    report_line_check,
    request_totals,
    requested_running_totals,
)
from epitally.sinks.folders import write_sorted_folders
from epitally.sinks.tsv import LINE_PATTERN, check_output_path
from epitally.sources import daily_reports, population_lines, populations, range_requests
from epitally.sources import report_lines as _report_lines
from epitally.sources.lines import spread_small_input
from epitally.workspace import materialize, work_path


def write_request_totals(
    checked: DataFrame, totals: DataFrame, output_path: str, inputs: tuple[str, ...] = ()
) -> None:
    """Write the answers of ``request_totals``, one sorted file per request.

    ``<output>/totals/request_id=<id>/`` holds ``location<TAB>total`` lines
    sorted by location; ``<output>/rejected`` holds the rejected requests
    with their reason, ``<output>/without_reports`` the accepted ones that
    match no reports (both Parquet). ``totals`` needs only the answers to the
    ``first_requests``, which the other requests share.
    """
    check_output_path(checked.sparkSession, output_path, inputs)
    asked = ["measure", "start_date", "end_date"]
    firsts = first_requests(checked).select(*asked, F.col("request_id").alias("first"))
    alike = checked.where("accepted").join(firsts, asked).select("request_id", "first")
    # The tab after the location sorts below every printable character, so
    # line order is location byte order.
    line = F.concat(
        F.col("location"), F.lit("\t"), F.coalesce(F.col("total").cast("string"), F.lit(""))
    )
    lines = totals.select("request_id", line.alias("value"))
    answered = write_sorted_folders(lines, alike, "request_id", f"{output_path}/totals")
    (
        checked.filter(~F.col("accepted"))
        .select("request_id", "start_date", "end_date", "reason")
        .write.mode("overwrite")
        .parquet(f"{output_path}/rejected")
    )
    (
        checked.filter(F.col("accepted"))
        .select("request_id", "start_date", "end_date")
        .join(answered, "request_id", "left_anti")
        .write.mode("overwrite")
        .parquet(f"{output_path}/without_reports")
    )


def read_request_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """The per-request files of ``write_request_totals`` as (request_id, location, total)."""
    raw = F.regexp_extract("value", LINE_PATTERN, 2)
    return spark.read.text(f"{output_path}/totals").select(
        F.col("request_id").cast("bigint"),
        F.regexp_extract("value", LINE_PATTERN, 1).alias("location"),
        F.when(raw == "", F.lit(None)).otherwise(raw.cast("bigint")).alias("total"),
    )


def _feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_small_input(_report_lines(spark, tables_dir))


def run_parse_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_report_lines(_feed_lines(spark, tables_dir))


def run_report_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_line_check(_feed_lines(spark, tables_dir))


def run_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_report(_feed_lines(spark, tables_dir))


def run_feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_file_audit(_feed_lines(spark, tables_dir))


def add_recovered_lines(quarantined: DataFrame, reports_path: str, remaining_path: str) -> DataFrame:
    """Append the lines that pass a second reading to the typed reports in
    ``reports_path`` and write the others to the new folder ``remaining_path``.

    Lines already among the reports are not added again, so that a rerun
    changes nothing. Returns the recovered lines.
    """
    spark = quarantined.sparkSession
    recovered = materialize(recovered_lines(quarantined), "recovered-lines")
    ids = checked_broadcast(recovered.select("line_id"))
    # Written first: the table cannot be read while it is appended to.
    present = materialize(
        spark.read.parquet(reports_path).select("line_id").join(ids, "line_id", "left_semi"), "present-lines"
    )
    recovered.join(present, "line_id", "left_anti").write.mode("append").parquet(reports_path)
    quarantined.join(ids, "line_id", "left_anti").write.parquet(remaining_path)
    return recovered


def run_recovered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, output = _feed_lines(spark, tables_dir), work_path(spark, "recovered_lines")
    parse_report_lines(lines).write.parquet(f"{output}/reports")
    quarantined = materialize(quarantined_report_lines(lines), "quarantined-lines")
    return add_recovered_lines(quarantined, f"{output}/reports", f"{output}/quarantine")


def run_population_line_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population_line_parse(population_lines(spark, tables_dir))


def run_population_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population_line_check(population_lines(spark, tables_dir))


def run_latest_population_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_population_lines(population_line_parse(population_lines(spark, tables_dir)))


def run_latest_populations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_populations(populations(spark, tables_dir))


def run_range_request_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return range_request_check(range_requests(spark, tables_dir)).drop("measure")


def run_totals_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer all requests, write the per-request files to a new work folder
    and return the answers.

    Many requests may ask for the same range, so the files are made from one
    answer per range.
    """
    output = work_path(spark, "totals_for_requests")
    checked = materialize(range_request_check(range_requests(spark, tables_dir)), "checked-requests")
    daily = daily_reports(spark, tables_dir)
    running = requested_running_totals(checked, daily)
    write_request_totals(checked, request_totals(first_requests(checked), daily, running), output)
    return request_totals(checked, daily, running)


# Reference SQL over the tables as views. The line rules are stated once as
# CTEs: fields split with trailing empty fields removed, the lenient date rule
# with calendar roll-over and the strict 32-bit count rule.

_DATE_PATTERN = "'^([0-9]+)-([0-9]+)-([0-9]+)'"


def _lenient_date_sql(text: str) -> str:
    def part(i: int) -> str:
        digits = f"regexp_replace(regexp_extract({text}, {_DATE_PATTERN}, {i}), '^0+([0-9])', '\\1')"
        return f"(CASE WHEN length({digits}) <= 18 THEN CAST({digits} AS BIGINT) END)"

    y, m, d = part(1), part(2), part(3)
    moved = f"floor(({m} - 1) / 12)"
    return (
        f"CASE WHEN regexp_matches({text}, {_DATE_PATTERN}) AND {y} IS NOT NULL "
        f"AND {m} IS NOT NULL AND {d} IS NOT NULL AND {y} >= 1 "
        f"AND {y} + {moved} BETWEEN 1 AND 9998 AND {y} + {moved} + {d} / 365.0 <= 9998 "
        f"THEN CAST((make_date(CAST({y} AS INTEGER), 1, 1) + to_months(CAST({m} - 1 AS INTEGER))) "
        f"+ to_days(CAST({d} - 1 AS INTEGER)) AS DATE) END"
    )


def _strict_count_sql(text: str, lo: int = -(2**31), hi: int = 2**31 - 1) -> str:
    value = f"TRY_CAST(regexp_replace({text}, '^([+-]?)0+([0-9])', '\\1\\2') AS BIGINT)"
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') AND {value} BETWEEN {lo} AND {hi} "
        f"THEN {value} END"
    )


CLASSIFIED_LINES_CTE = f"""
split_lines AS (
  SELECT line_id, file_name, line_no, value,
         contains(value, 'new_cases') AS is_header,
         CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS parts
  FROM report_lines
), classified AS (
  SELECT line_id, file_name, line_no, value, is_header,
         len(parts) > 1 AS has_location,
         CASE WHEN len(parts) > 1 THEN parts[2] END AS location,
         {_lenient_date_sql("CASE WHEN len(parts) > 0 THEN parts[1] END")} AS date,
         {_strict_count_sql("CASE WHEN len(parts) > 2 THEN parts[3] END")} AS new_cases,
         {_strict_count_sql("CASE WHEN len(parts) > 3 THEN parts[4] END")} AS new_deaths
  FROM split_lines
)"""

_PARSED_OK = (
    "NOT is_header AND date IS NOT NULL AND has_location "
    "AND new_cases IS NOT NULL AND new_deaths IS NOT NULL"
)


def _breaks_sql(measure: str, start: str, end: str) -> str:
    return (
        f"(NOT is_header AND (date IS NULL OR (date BETWEEN DATE '{start}' AND DATE '{end}' "
        f"AND (NOT has_location OR {measure} IS NULL))))"
    )


BREAKS_CASES_SQL = _breaks_sql("new_cases", "2020-01-01", "2020-04-08")
BREAKS_CASES_NO_WORLD_SQL = (
    f"(NOT is_header AND (NOT has_location OR (lower(location) <> 'world' AND {BREAKS_CASES_SQL})))"
)
BREAKS_DEATHS_SQL = _breaks_sql("new_deaths", "2020-01-01", "2020-03-31")
BREAKS_RATES_SQL = "(NOT is_header AND (NOT has_location OR new_cases IS NULL))"

PARSE_REPORT_LINES_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT line_id, file_name, line_no, date, location, new_cases, new_deaths
FROM classified WHERE {_PARSED_OK}
"""

REPORT_LINE_CHECK_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}, flags AS (
  SELECT line_id, file_name, line_no, value,
         COALESCE({BREAKS_CASES_SQL}, FALSE) AS breaks_cases,
         COALESCE({BREAKS_CASES_NO_WORLD_SQL}, FALSE) AS breaks_cases_no_world,
         COALESCE({BREAKS_DEATHS_SQL}, FALSE) AS breaks_deaths,
         COALESCE({BREAKS_RATES_SQL}, FALSE) AS breaks_rates
  FROM classified
)
SELECT * FROM flags WHERE breaks_cases OR breaks_cases_no_world OR breaks_deaths OR breaks_rates
"""

FEED_FILE_AUDIT_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT file_name, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE is_header) AS header_lines,
       COUNT(*) FILTER (WHERE value = '') AS blank_lines,
       COUNT(*) FILTER (WHERE NOT is_header AND NOT ({_PARSED_OK})) AS quarantined_lines,
       COALESCE(bool_or(is_header) FILTER (WHERE line_no = 1), FALSE) AS starts_with_header,
       MAX(line_no) AS last_line_no
FROM classified GROUP BY file_name
"""

CLASSIFIED_POPULATION_LINES_CTE = f"""
pop_split AS (
  SELECT line_no, value,
         CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS parts
  FROM population_lines
), pop_classified AS (
  SELECT line_no, value,
         CASE WHEN len(parts) > 1 THEN parts[2] END AS location,
         {_strict_count_sql("CASE WHEN len(parts) > 4 THEN parts[5] END",
                            -(2**63), 2**63 - 1)} AS population_value,
         len(parts) AS n
  FROM pop_split
), pop_reasoned AS (
  SELECT *, CASE WHEN line_no = (SELECT MIN(line_no) FROM population_lines) THEN 'first_line'
                 WHEN value = '' THEN 'empty'
                 WHEN n < 5 THEN 'short'
                 WHEN population_value IS NULL THEN 'bad_population' END AS reason
  FROM pop_classified
)"""

POPULATION_LINE_PARSE_SQL = f"""
WITH {CLASSIFIED_POPULATION_LINES_CTE}
SELECT line_no, location, population_value AS population FROM pop_reasoned WHERE reason IS NULL
"""

POPULATION_LINE_CHECK_SQL = f"""
WITH {CLASSIFIED_POPULATION_LINES_CTE}
SELECT line_no, value, reason, location FROM pop_reasoned WHERE reason IS NOT NULL
"""

LATEST_POPULATION_LINES_SQL = f"""
WITH {CLASSIFIED_POPULATION_LINES_CTE}, ranked AS (
  SELECT location, population_value AS population, line_no,
         row_number() OVER (PARTITION BY location ORDER BY line_no DESC) AS rn
  FROM pop_reasoned WHERE reason IS NULL
)
SELECT location, population, line_no FROM ranked WHERE rn = 1
"""

LATEST_POPULATIONS_SQL = """
SELECT location, population, population_year, continent, area_code, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY line_no DESC) AS rn
  FROM populations WHERE population IS NOT NULL AND location IS NOT NULL
) WHERE rn = 1
"""

CHECKED_REQUESTS_CTE = f"""
parsed_requests AS (
  SELECT DISTINCT request_id, measure,
         {_lenient_date_sql("start_text")} AS start_date,
         {_lenient_date_sql("end_text")} AS end_date
  FROM range_requests
), checked_requests AS (
  SELECT *, CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_format'
                 WHEN start_date >= end_date THEN 'not_before'
                 WHEN end_date < DATE '2020-01-01' THEN 'too_early'
                 WHEN start_date > DATE '2020-04-08' THEN 'too_late'
                 WHEN measure IS NULL OR measure NOT IN ('cases', 'deaths') THEN 'bad_measure'
            END AS reason
  FROM parsed_requests
)"""

RANGE_REQUEST_CHECK_SQL = f"""
WITH {CHECKED_REQUESTS_CTE}
SELECT request_id, start_date, end_date, reason IS NULL AS accepted, reason
FROM checked_requests
"""

TOTALS_FOR_REQUESTS_SQL = f"""
WITH {CHECKED_REQUESTS_CTE}
SELECT r.request_id, r.measure, d.location,
       CAST(SUM(CASE WHEN r.measure = 'cases' THEN d.new_cases ELSE d.new_deaths END) AS BIGINT)
         AS total
FROM checked_requests r
JOIN daily_reports d ON d.date BETWEEN r.start_date AND r.end_date
WHERE r.reason IS NULL AND d.location IS NOT NULL
GROUP BY r.request_id, r.measure, d.location
"""
