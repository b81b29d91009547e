"""The batch jobs: raw feed lines in, one sorted tab-separated file out.

* ``cases_job``       - cases per location over 2020-01-01..2020-04-08, with
  an optional World flag;
* ``deaths_job``      - deaths per location over a validated range;
* ``cases_range_job`` - cases per location over a validated range;
* ``rates_job``       - cases over all dates per million people, using the raw
  population file as a lookup.

Every job reads all lines of a file, folder or glob (or an archived Parquet
line table), skips header lines, quarantines the lines that would break it -
with file name, line number and text - instead of failing the whole run,
sums the rest per verbatim location text and replaces the output folder with
one ``location<TAB>value`` file in ascending byte order. Each returns the
written file read back.

The quarantine goes to a sibling folder, ``<output>.quarantine`` by default,
as Parquet. An output folder that equals or contains an input is refused.

Plan: one read of the lines with a staged parse; one aggregation keyed by
location for counted lines (partial before the shuffle, so one row per
location and task crosses the network), by line id for breaking lines and,
for text input, by file split to count lines; its small result is written
once, then split into the sorted file (one small task sorts the per-location
rows) and the quarantine, whose lines are numbered from the split counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.constants import DEFAULT_RANGE_END, DEFAULT_RANGE_START, WINDOW_END, WINDOW_START
from epitally.functions import per_million
from epitally.operators import (
    checked_broadcast,
    classify_report_lines,
    date_between,
    is_world,
    latest_population_lines,
    population_line_parse,
    validate_range,
)
from epitally.operators.lines import (
    LINE_COLUMNS,
    breaks_cases_without_world,
    breaks_measure,
    breaks_rates,
)
from epitally.plans.feed import (
    BREAKS_CASES_NO_WORLD_SQL,
    BREAKS_CASES_SQL,
    BREAKS_DEATHS_SQL,
    BREAKS_RATES_SQL,
    CLASSIFIED_LINES_CTE,
    CLASSIFIED_POPULATION_LINES_CTE,
)
from epitally.sinks import check_output_path, read_tsv, write_sorted_tsv
from epitally.sources import (
    number_lines,
    read_feed_lines,
    scan_lines,
    scan_unnumbered_lines,
    split_offsets,
    table_path,
)
from epitally.workspace import materialize, work_path


def _quarantine_path(output_path: str, quarantine_path: str | None) -> str:
    return quarantine_path or f"{output_path.rstrip('/')}.quarantine"


def classified_feed(
    spark: SparkSession, path: str, files: Sequence[str] | None = None
) -> tuple[DataFrame, bool]:
    """Classified feed lines and whether their line numbers are still unknown.

    With ``files``, only lines of the feed files with these names are read.

    An archived line table already numbers its lines. Text files are read
    once without numbers; the jobs number only the lines they quarantine.
    """
    if path.rstrip("/").endswith(".parquet"):
        lines = read_feed_lines(spark, path)
        lines = lines if files is None else lines.where(F.col("file_name").isin(*files))
        return classify_report_lines(lines), False
    raw = scan_unnumbered_lines(spark, path, files).withColumn("line_no", F.lit(None).cast("bigint"))
    return classify_report_lines(raw, carry=("split_start",)), True


def _entry(kind: int, **fields: Column) -> Column:
    typed = {
        "k_location": "string", "k_line": "bigint", "k_file": "string", "k_split": "bigint",
        "measure": "bigint", "line_id": "bigint", "file_name": "string",
        "split_start": "bigint", "value": "string", "line_no": "bigint",
    }
    cols = [F.lit(kind).alias("kind")]
    for name, kind_type in typed.items():
        cols.append(fields.get(name, F.lit(None)).cast(kind_type).alias(name))
    return F.struct(*cols)


COUNTED, QUARANTINED, SPLIT = 0, 1, 2


def totals_and_quarantine(
    classified: DataFrame,
    counted: Column,
    breaks: Column,
    measure: str,
    name: str,
    number_later: bool = False,
    by_file: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """(per-location totals, quarantined lines) from one pass over the lines.

    With ``by_file``, the totals are per ``file_name`` and location, and say
    how many ``lines`` each of them sums.

    Every line becomes at most two rows of one aggregation: a counted line
    adds its measure to its location's key, a breaking line is keyed by its
    own line id and comes out unchanged, and - when line numbers are still
    unknown - every line also counts towards its file split. Partial
    aggregation collapses the counted and split rows per task, so the shuffle
    carries one row per location, one per split and one per bad line. The
    result is written once to the checkpoint folder; the bad lines are then
    numbered from the split counts. The feed itself is read once.
    """
    split_start = F.col("split_start") if number_later else F.lit(None)
    of_file = {"k_file": F.col("file_name")} if by_file else {}
    main = F.when(
        breaks,
        _entry(
            QUARANTINED, k_line=F.col("line_id"), line_id=F.col("line_id"),
            file_name=F.col("file_name"), split_start=split_start,
            value=F.col("value"), line_no=F.col("line_no"),
        ),
    ).when(counted, _entry(COUNTED, k_location=F.col("location"), measure=F.col(measure), **of_file))
    entries = [main]
    if number_later:
        entries.append(
            _entry(SPLIT, k_file=F.col("file_name"), k_split=split_start, line_id=F.col("line_id"))
        )
    rows = classified.select(F.inline(F.array_compact(F.array(*entries))))
    # The texts of a bad line follow from its id; as keys they leave the
    # aggregation free to hash instead of sorting every line.
    keys = ("k_location", "k_line", "k_file", "k_split", "file_name", "split_start", "value", "line_no")
    grouped = rows.groupBy("kind", *keys).agg(
        F.sum("measure").alias(name),
        F.min("line_id").alias("line_id"),
        F.count(F.lit(1)).alias("lines"),
    )
    both = materialize(grouped, "job-totals-and-quarantine")
    of_file = [F.col("k_file").alias("file_name"), "lines"] if by_file else []
    totals = both.filter(F.col("kind") == COUNTED).select(F.col("k_location").alias("location"), name, *of_file)
    bad = both.filter(F.col("kind") == QUARANTINED)
    if number_later:
        splits = both.filter(F.col("kind") == SPLIT).select(
            F.col("k_file").alias("file_name"),
            F.col("k_split").alias("split_start"),
            F.col("lines").alias("split_lines"),
            F.col("line_id").alias("first_id"),
        )
        bad = number_lines(
            bad.select("line_id", "file_name", "split_start", "value"), split_offsets(splits)
        )
    return totals, bad.select(*LINE_COLUMNS)


def _publish(
    spark: SparkSession,
    classified: DataFrame,
    number_later: bool,
    counted: Column,
    breaks: Column,
    measure: str,
    name: str,
    output_path: str,
    quarantine_path: str | None,
    inputs: tuple[str, ...],
) -> DataFrame:
    quarantine = _quarantine_path(output_path, quarantine_path)
    check_output_path(spark, output_path, inputs)
    check_output_path(spark, quarantine, inputs)
    totals, bad = totals_and_quarantine(
        classified, counted & ~breaks, breaks, measure, name, number_later
    )
    write_sorted_tsv(totals, "location", name, output_path)
    bad.write.mode("overwrite").parquet(quarantine)
    return read_tsv(spark, output_path, "location", name, "bigint")


def cases_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    include_world: bool = True,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Cases per location in the covered period from raw feed lines.

    With ``include_world=False`` a line whose location equals world in any
    letter case is dropped right after the header check, whatever its date or
    counts.
    """
    classified, number_later = classified_feed(spark, input_path)
    counted = ~F.col("is_header") & date_between("date", WINDOW_START, WINDOW_END)
    if include_world:
        breaks = breaks_measure("new_cases", WINDOW_START, WINDOW_END)
    else:
        # World lines stay in the feed, so that the lines after them keep their numbers.
        kept = F.col("is_header") | ~F.coalesce(F.col("has_location") & is_world("location"), F.lit(False))
        breaks = kept & breaks_cases_without_world(WINDOW_START, WINDOW_END)
        counted = kept & counted
    return _publish(
        spark, classified, number_later, counted, breaks, "new_cases", "total_cases",
        output_path, quarantine_path, (input_path,),
    )


def _range_job(
    spark: SparkSession,
    input_path: str,
    start: str,
    end: str,
    output_path: str,
    measure: str,
    name: str,
    quarantine_path: str | None,
) -> DataFrame:
    lo, hi = validate_range(start, end)
    classified, number_later = classified_feed(spark, input_path)
    breaks = breaks_measure(measure, lo, hi)
    counted = ~F.col("is_header") & date_between("date", lo, hi)
    return _publish(
        spark, classified, number_later, counted, breaks, measure, name,
        output_path, quarantine_path, (input_path,),
    )


def deaths_job(
    spark: SparkSession,
    input_path: str,
    start: str,
    end: str,
    output_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Deaths per location over ``start..end`` from raw feed lines.

    The range is validated before anything is read or written; a rejected
    range raises ``RangeRejected`` naming the reason.
    """
    return _range_job(
        spark, input_path, start, end, output_path, "new_deaths", "total_deaths", quarantine_path
    )


def cases_range_job(
    spark: SparkSession,
    input_path: str,
    start: str,
    end: str,
    output_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Cases per location over ``start..end`` from raw feed lines."""
    return _range_job(
        spark, input_path, start, end, output_path, "new_cases", "total_cases", quarantine_path
    )


def read_population_file(spark: SparkSession, path: str) -> DataFrame:
    """Population file lines as (line_no, value): a Parquet line table or a text file.

    Of a location's lines the last one counts, which several files would leave
    open, so a folder or wild card may name only one.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("line_no", "value")
    files = spark.read.text(path).inputFiles()
    if len(files) > 1:
        raise ValueError(f"{path!r} names {len(files)} population files; give one")
    return scan_lines(spark, path).select("line_no", "value")


def rates_job(
    spark: SparkSession,
    input_path: str,
    population_path: str,
    output_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Cases over all dates per million people from raw feed and population files.

    The population file is read once into a one-row-per-location lookup (the
    last line wins), written to the checkpoint folder and broadcast after its
    size is checked. Dates are not read.
    """
    quarantine = _quarantine_path(output_path, quarantine_path)
    inputs = (input_path, population_path)
    check_output_path(spark, output_path, inputs)
    check_output_path(spark, quarantine, inputs)
    # The file is read once: the one-row-per-location lookup is written to the
    # checkpoint folder, then checked and broadcast from there.
    lookup = checked_broadcast(
        materialize(
            latest_population_lines(
                population_line_parse(read_population_file(spark, population_path))
            ),
            "population-lookup",
        )
    )
    classified, number_later = classified_feed(spark, input_path)
    breaks = breaks_rates()
    totals, bad = totals_and_quarantine(
        classified, ~F.col("is_header") & ~breaks, breaks, "new_cases", "_total", number_later
    )
    rates = totals.join(lookup, "location").select(
        "location", per_million("_total", "population").alias("cases_per_million")
    )
    write_sorted_tsv(rates, "location", "cases_per_million", output_path)
    bad.write.mode("overwrite").parquet(quarantine)
    return read_tsv(spark, output_path, "location", "cases_per_million", "double")


# Runners: feed and population lines from the tables under ``tables_dir``,
# output to a new folder under the session's checkpoint folder.

def run_cases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases_job(
        spark, table_path(tables_dir, "report_lines"), work_path(spark, "cases_job")
    )


def run_cases_job_without_world(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases_job(
        spark,
        table_path(tables_dir, "report_lines"),
        work_path(spark, "cases_job_without_world"),
        include_world=False,
    )


def run_deaths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deaths_job(
        spark,
        table_path(tables_dir, "report_lines"),
        DEFAULT_RANGE_START,
        DEFAULT_RANGE_END,
        work_path(spark, "deaths_job"),
    )


def run_cases_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases_range_job(
        spark,
        table_path(tables_dir, "report_lines"),
        DEFAULT_RANGE_START,
        DEFAULT_RANGE_END,
        work_path(spark, "cases_range_job"),
    )


def run_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates_job(
        spark,
        table_path(tables_dir, "report_lines"),
        table_path(tables_dir, "population_lines"),
        work_path(spark, "rates_job"),
    )


# Reference SQL over the tables as views, built on the line rules in
# ``plans.feed``.

CASES_JOB_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT location, CAST(SUM(new_cases) AS BIGINT) AS total_cases
FROM classified
WHERE NOT is_header AND NOT COALESCE({BREAKS_CASES_SQL}, FALSE)
  AND date BETWEEN DATE '2020-01-01' AND DATE '2020-04-08'
GROUP BY location
"""

CASES_JOB_WITHOUT_WORLD_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT location, CAST(SUM(new_cases) AS BIGINT) AS total_cases
FROM classified
WHERE NOT is_header AND NOT (has_location AND lower(location) = 'world')
  AND NOT COALESCE({BREAKS_CASES_NO_WORLD_SQL}, FALSE)
  AND date BETWEEN DATE '2020-01-01' AND DATE '2020-04-08'
GROUP BY location
"""

DEATHS_JOB_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT location, CAST(SUM(new_deaths) AS BIGINT) AS total_deaths
FROM classified
WHERE NOT is_header AND NOT COALESCE({BREAKS_DEATHS_SQL}, FALSE)
  AND date BETWEEN DATE '2020-01-01' AND DATE '2020-03-31'
GROUP BY location
"""

CASES_RANGE_JOB_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT location, CAST(SUM(new_cases) AS BIGINT) AS total_cases
FROM classified
WHERE NOT is_header
  AND NOT COALESCE((date IS NULL OR (date BETWEEN DATE '2020-01-01' AND DATE '2020-03-31'
                    AND (NOT has_location OR new_cases IS NULL))), FALSE)
  AND date BETWEEN DATE '2020-01-01' AND DATE '2020-03-31'
GROUP BY location
"""

RATES_JOB_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}, {CLASSIFIED_POPULATION_LINES_CTE}, lookup AS (
  SELECT location, population_value AS population FROM (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY line_no DESC) AS rn
    FROM pop_reasoned WHERE reason IS NULL
  ) WHERE rn = 1
), totals AS (
  SELECT location, CAST(SUM(new_cases) AS BIGINT) AS total
  FROM classified WHERE NOT is_header AND NOT COALESCE({BREAKS_RATES_SQL}, FALSE)
  GROUP BY location
)
SELECT t.location,
       CASE WHEN p.population = 0 THEN CAST(t.total AS DOUBLE) * CAST('Infinity' AS DOUBLE)
            ELSE CAST(t.total AS DOUBLE) / p.population * 1000000 END AS cases_per_million
FROM totals t JOIN lookup p ON t.location = p.location
"""
