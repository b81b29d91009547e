"""DataFrame operators of the report domain: filters, aggregations, joins,
feed-line and population-line classification, range checks and time series."""

from epitally.operators.aggregates import (
    case_totals_by_level,
    daily_series,
    dated_rows,
    delay_days,
    delay_hours,
    late_flag,
    month_start,
    sum_by_location,
    sum_by_period,
    week_start,
    world_check_by_date,
)
from epitally.operators.cleaning import clean_reports
from epitally.operators.filters import (
    date_between,
    exclude_world,
    filter_date_range,
    filter_fixed_window,
    is_world,
    out_of_window_rows,
)
from epitally.operators.joins import (
    checked_broadcast,
    join_population,
    join_population_as_of,
    missing_population,
)
from epitally.operators.lateness import case_total_history, forecast_backtest, nowcast_cases
from epitally.operators.lines import (
    classify_report_lines,
    feed_file_audit,
    parse_report_lines,
    quarantine_report,
    quarantined_report_lines,
    report_line_check,
)
from epitally.operators.populations import (
    latest_population_lines,
    latest_populations,
    population_conflicts,
    population_line_check,
    population_line_parse,
)
from epitally.operators.ranges import (
    RangeRejected,
    check_range,
    first_requests,
    range_request_check,
    request_totals,
    requested_running_totals,
    validate_range,
)
from epitally.operators.recovery import recovered_lines
from epitally.operators.timeseries import (
    case_forecast,
    case_growth_rate,
    cumulative_cases,
    daily_top_locations,
    first_case_date,
    reporting_gaps,
    seven_day_average,
)

__all__ = [
    "RangeRejected",
    "case_forecast",
    "case_growth_rate",
    "case_total_history",
    "case_totals_by_level",
    "check_range",
    "checked_broadcast",
    "classify_report_lines",
    "clean_reports",
    "cumulative_cases",
    "daily_series",
    "daily_top_locations",
    "date_between",
    "dated_rows",
    "delay_days",
    "delay_hours",
    "exclude_world",
    "feed_file_audit",
    "filter_date_range",
    "filter_fixed_window",
    "first_case_date",
    "first_requests",
    "forecast_backtest",
    "is_world",
    "join_population",
    "join_population_as_of",
    "late_flag",
    "latest_population_lines",
    "latest_populations",
    "missing_population",
    "month_start",
    "nowcast_cases",
    "out_of_window_rows",
    "parse_report_lines",
    "population_conflicts",
    "population_line_check",
    "population_line_parse",
    "quarantine_report",
    "quarantined_report_lines",
    "range_request_check",
    "recovered_lines",
    "report_line_check",
    "reporting_gaps",
    "request_totals",
    "requested_running_totals",
    "seven_day_average",
    "sum_by_location",
    "sum_by_period",
    "validate_range",
    "week_start",
    "world_check_by_date",
]
