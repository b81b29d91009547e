"""Requested ranges together: shared days, and how many locations reported in each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.operators import range_request_check
from epitally.operators.shared_ranges import overlapping_requests
from epitally.sinks.summaries import add_to_summaries, distinct_locations, stored_summaries
from epitally.plans.feed import CHECKED_REQUESTS_CTE
from epitally.sources import daily_reports, range_requests
from epitally.workspace import work_path


def run_overlapping_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlapping_requests(range_request_check(range_requests(spark, tables_dir)))


def locations_in_requests(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per accepted request, about how many locations reported in its range, from ``summaries`` alone."""
    accepted = range_request_check(requests).where("accepted").select("request_id", "start_date", "end_date")
    return distinct_locations(summaries, accepted)


def run_locations_in_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise the reports in two deliveries, as they arrived, then answer all requests."""
    daily = daily_reports(spark, tables_dir)
    path = work_path(spark, "daily-summaries")
    middle = daily.agg(F.percentile_approx(F.unix_timestamp("reported_at"), 0.5)).first()[0]
    arrived_early = F.unix_timestamp("reported_at") <= F.lit(middle)
    add_to_summaries(spark, path, daily.where(arrived_early))
    add_to_summaries(spark, path, daily.where(~arrived_early))
    return locations_in_requests(range_requests(spark, tables_dir), stored_summaries(spark, path))


# Reference SQL over the tables as views.

OVERLAPPING_REQUESTS_SQL = f"""
WITH {CHECKED_REQUESTS_CTE}, r AS (SELECT * FROM checked_requests WHERE reason IS NULL), pairs AS (
  SELECT a.request_id, b.request_id AS other,
         b.start_date <= a.start_date AND b.end_date >= a.end_date AS contains, b.end_date - b.start_date AS days
  FROM r a JOIN r b ON a.measure = b.measure AND a.request_id <> b.request_id
   AND a.start_date <= b.end_date AND b.start_date <= a.end_date
)
SELECT r.request_id, COUNT(other) AS overlaps,
       (MIN(struct_pack(days := days, id := other)) FILTER (WHERE contains)).id AS containing_request_id
FROM r LEFT JOIN pairs p ON p.request_id = r.request_id GROUP BY r.request_id
"""
