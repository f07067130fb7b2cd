"""Jobs: each reads the tables it needs from a table folder and returns its result.

A table folder holds ``admission_plans.parquet``, ``plan_lines.parquet`` and
the reference lists (``province_names``, ``list_985``, ``list_211``,
``province_985``, ``province_211``, ``university_locations``,
``first_class_disciplines``, ``exam_candidates``). Every job has the
signature ``(spark, tables_dir) -> DataFrame``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlake.plans import approx, breakdowns, catalogue, comparisons, history, insights, loading, locations, publish, quality, regional, reports, rules, students
from seatlake.session import run_folder
from seatlake.sources import sinks
from seatlake.sources.records import upsert_records, write_records
from seatlake.sources.stored import ensure_namespace, store_if_absent, store_replace
from seatlake.sources.tables import read_admissions, read_plan_lines, read_table
from seatlake.streaming import jobs as stream_jobs


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_admissions(spark, tables_dir)


def _namespace(folder: str) -> str:
    """A catalog namespace named after a run folder."""
    return "seatlake_" + os.path.basename(folder).replace("-", "_")


def seats_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.seats_by_source(_fact(spark, tables_dir))


def major_name_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.major_name_pairs(_fact(spark, tables_dir))


def major_canonical_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.major_canonical_name(_fact(spark, tables_dir))


def top_majors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_majors(_fact(spark, tables_dir))


def bottom_majors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bottom_majors(_fact(spark, tables_dir))


def seats_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.seats_by_province(_fact(spark, tables_dir), read_table(spark, tables_dir, "province_names"))


def top_universities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_universities(_fact(spark, tables_dir))


def liberal_arts_seats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.liberal_arts_seats(_fact(spark, tables_dir))


def science_seats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.science_seats(_fact(spark, tables_dir))


def total_seats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.total_seats(_fact(spark, tables_dir))


def share_985(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.share_985(_fact(spark, tables_dir), read_table(spark, tables_dir, "list_985"))


def share_211(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.share_211(_fact(spark, tables_dir), read_table(spark, tables_dir, "list_211"))


def province_985_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.province_985_count(read_table(spark, tables_dir, "province_985"))


def province_211_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.province_211_count(read_table(spark, tables_dir, "province_211"))


def province_first_class_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.province_first_class_count(
        read_table(spark, tables_dir, "first_class_disciplines"), read_table(spark, tables_dir, "university_locations")
    )


def first_class_discipline_lookup(
    spark: SparkSession, tables_dir: str, uni: str | None = None, discipline: str | None = None
) -> DataFrame:
    return locations.first_class_discipline_lookup(
        read_table(spark, tables_dir, "first_class_disciplines"), uni, discipline
    )


def province_university_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.province_university_count(read_table(spark, tables_dir, "university_locations"))


def admission_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.admission_ratio(_fact(spark, tables_dir), read_table(spark, tables_dir, "exam_candidates"))


def seats_by_province_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.seats_by_province_track(_fact(spark, tables_dir))


def seats_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.seats_rollup(_fact(spark, tables_dir))


def top_majors_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.top_majors_by_province(_fact(spark, tables_dir))


def top_universities_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.top_universities_by_province(_fact(spark, tables_dir))


def seats_by_year_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.seats_by_year_track(_fact(spark, tables_dir))


def year_over_year_seats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.year_over_year_seats(_fact(spark, tables_dir))


def province_year_seats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.province_year_seats(_fact(spark, tables_dir))


def new_majors_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.new_majors_by_year(_fact(spark, tables_dir))


def cumulative_university_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.cumulative_university_share(_fact(spark, tables_dir))


def local_admission_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.local_admission_share(
        _fact(spark, tables_dir), read_table(spark, tables_dir, "university_locations")
    )


def tier_seats_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.tier_seats_by_province(
        _fact(spark, tables_dir), read_table(spark, tables_dir, "list_985"), read_table(spark, tables_dir, "list_211")
    )


def major_offer_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.major_offer_breadth(_fact(spark, tables_dir))


def university_major_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.university_major_count(_fact(spark, tables_dir))


def seats_by_batch_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.seats_by_batch_level(_fact(spark, tables_dir))


def seats_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.seats_by_category(_fact(spark, tables_dir))


def plan_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.plan_size_histogram(_fact(spark, tables_dir))


def vocational_share_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.vocational_share_by_province(_fact(spark, tables_dir))


def students_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.students_by_province(_fact(spark, tables_dir))


def university_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.university_name_variants(_fact(spark, tables_dir))


def seats_by_university_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.seats_by_university_code(
        _fact(spark, tables_dir), read_table(spark, tables_dir, "university_locations")
    )


def training_type_seats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.training_type_seats(_fact(spark, tables_dir))


def track_share_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.track_share_by_province(_fact(spark, tables_dir))


def seats_by_study_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.seats_by_study_length(_fact(spark, tables_dir))


# Data quality, versions and loading -------------------------------------------------------


def clean_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.clean_admissions(_fact(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(_fact(spark, tables_dir))


def dedupe_exact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedupe_exact_rows(_fact(spark, tables_dir))


def latest_plan_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.latest_plan_version(_fact(spark, tables_dir))


def duplicate_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_record_ids(_fact(spark, tables_dir))


def major_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.major_name_conflicts(_fact(spark, tables_dir))


def university_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.university_code_conflicts(_fact(spark, tables_dir))


def province_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.province_coverage(_fact(spark, tables_dir), read_table(spark, tables_dir, "province_names"))


def plan_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.plan_revisions(_fact(spark, tables_dir))


def major_name_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.major_name_groups(_fact(spark, tables_dir))


def quarantine_bad_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route the fact into clean rows and quarantined rows (with reasons) in a new run folder."""
    path = os.path.join(run_folder(spark, "quarantine"), "routed")
    quality.route_bad_plans(_fact(spark, tables_dir), path)
    return quality.read_quarantine(spark, path).select("id", "fetched_at", "reason")


def validate_plan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route 'ok' lines to the parsed fact and the others to quarantine; return every line's status."""
    lines = read_plan_lines(spark, tables_dir)
    folder = run_folder(spark, "plan-lines")
    loading.route_plan_lines(lines, os.path.join(folder, "fact"), os.path.join(folder, "quarantine"))
    return loading.validate_plan_lines(lines)


def load_plan_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the parsed plan lines to a stored fact table; return the parsed lines with their ids."""
    lines = read_plan_lines(spark, tables_dir)
    folder = run_folder(spark, "fact")
    namespace = _namespace(folder)
    ensure_namespace(spark, namespace, folder)
    loading.load_plan_lines(spark, lines, namespace, "admissions")
    return loading.parse_plan_lines(lines)


def incremental_load_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load plan files not recorded as loaded; a second run finds nothing new and adds nothing."""
    folder = run_folder(spark, "incremental")
    target, ledger = os.path.join(folder, "fact"), os.path.join(folder, "loaded_files")
    lines = read_plan_lines(spark, tables_dir)
    loading.load_new_files(spark, lines, target, ledger)
    return loading.load_new_files(spark, lines, target, ledger)


def merge_plan_versions(
    spark: SparkSession, tables_dir: str, cutoff: str = "2021-07-15 00:00:00", buckets: int = 16
) -> DataFrame:
    """Store the latest versions collected before ``cutoff``, then upsert the records collected since.

    ``buckets`` fixes the record table's layout; a batch rewrites only the
    buckets its ids fall into.
    """
    fact = _fact(spark, tables_dir)
    at = F.lit(cutoff).cast("timestamp_ntz")
    path = os.path.join(run_folder(spark, "records"), "plan_records")
    write_records(quality.latest_plan_version(fact.where(F.col("fetched_at") < at), buckets), path, "id", buckets, dealt=True)
    return upsert_records(spark, fact.where(F.col("fetched_at") >= at), path, "id", "fetched_at", buckets)


def reload_corrected_files(spark: SparkSession, tables_dir: str, buckets: int = 16) -> DataFrame:
    """Load delivered plan files into a new record table in two runs; return the rows that stay.

    A hash deals whole deliveries to the runs, so the second one brings both
    corrections and outdated deliveries of files that are stored already.
    """
    deliveries = read_table(spark, tables_dir, "plan_deliveries")
    path = os.path.join(run_folder(spark, "deliveries"), "plan_rows")
    write_records(loading.parse_plan_lines(deliveries.limit(0), keep=["line_id", "file_name", "issued_at"]), path, "file_name", buckets)
    second = F.pmod(F.xxhash64("file_name", "issued_at"), F.lit(2)) == 1
    catalogue.load_deliveries(spark, deliveries.where(~second), path, buckets)
    return catalogue.load_deliveries(spark, deliveries.where(second), path, buckets)


def build_offer_catalogue(spark: SparkSession, tables_dir: str, namespace: str = "seatlake_offers") -> DataFrame:
    """Store the offer catalogue as ``offer_catalogue`` in ``namespace``, in place of an earlier one, and return it."""
    folder = run_folder(spark, "catalogue")
    lists = [read_table(spark, tables_dir, name) for name in ("university_locations", "list_985", "list_211", "first_class_disciplines")]
    offers = catalogue.offer_catalogue(_fact(spark, tables_dir), *lists)
    return store_replace(spark, offers, namespace, "offer_catalogue", "Current seats of every offer", folder)


def read_lookup_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.read_lookup_lists(spark, tables_dir)


# Stored reports and report files ---------------------------------------------------------


def store_report_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store seats by source province as a commented table in a new namespace, unless present."""
    folder = run_folder(spark, "reports")
    report = reports.seats_by_source(_fact(spark, tables_dir))
    return store_if_absent(spark, report, _namespace(folder), "seats_by_source", "Seats by source province", folder)


def store_report_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the stored 985 share report by dropping and storing it anew."""
    folder = run_folder(spark, "reports")
    report = reports.share_985(_fact(spark, tables_dir), read_table(spark, tables_dir, "list_985"))
    return store_replace(spark, report, _namespace(folder), "share_985", "Seats and share of 985 universities", folder)


def write_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the 985 share report as a report file; return its lines."""
    path = os.path.join(run_folder(spark, "report-files"), "share_985")
    report = reports.share_985(_fact(spark, tables_dir), read_table(spark, tables_dir, "list_985"))
    sinks.write_report_csv(report, path, ratio_columns=["whole_ratio_985"], files=1)
    return spark.read.text(path).select(F.col("value").alias("line"))


def run_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every report of the reporting run in a new namespace (no database publishing)."""
    folder = run_folder(spark, "reports")
    return publish.run_all_reports(
        spark,
        _fact(spark, tables_dir),
        read_table(spark, tables_dir, "province_names"),
        read_table(spark, tables_dir, "list_985"),
        read_table(spark, tables_dir, "list_211"),
        _namespace(folder),
        folder,
    )


# Estimates ------------------------------------------------------------------------------


def approx_distinct_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_students(_fact(spark, tables_dir))


def approx_plan_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_plan_quantiles(_fact(spark, tables_dir))


def approx_heavy_majors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_majors(_fact(spark, tables_dir))


# Streams over the table folder ----------------------------------------------------------


def _stream_folders(spark: SparkSession, label: str) -> tuple[str, str]:
    folder = run_folder(spark, label)
    return os.path.join(folder, "out"), os.path.join(folder, "checkpoint")


def _stream_source(tables_dir: str, name: str) -> str:
    """A table as a path pattern, since a stream takes a plain path only for a folder and a table may be a single file."""
    return os.path.join(tables_dir, f"{name}[.]parquet")


def stream_load_plan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream plan lines into a parsed fact table, exactly once; return the stored rows."""
    out, checkpoint = _stream_folders(spark, "stream-lines")
    stream_jobs.load_plan_files(spark, _stream_source(tables_dir, "plan_lines"), out, checkpoint)
    return spark.read.parquet(out)


def stream_seats_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream plan records into running seats per source province; return the result table."""
    out, checkpoint = _stream_folders(spark, "stream-sources")
    stream_jobs.seats_by_source(spark, _stream_source(tables_dir, "admission_plans"), out, checkpoint)
    return stream_jobs.read_result(spark, out)


def stream_daily_seats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream plan records into rows and seats per collection day and track; return the result table."""
    out, checkpoint = _stream_folders(spark, "stream-daily")
    stream_jobs.daily_seats(spark, _stream_source(tables_dir, "admission_plans"), out, checkpoint)
    return stream_jobs.read_result(spark, out)


def stream_dedupe_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream plan records, storing each distinct record once; return the stored rows."""
    out, checkpoint = _stream_folders(spark, "stream-dedupe")
    stream_jobs.dedupe_rows(spark, _stream_source(tables_dir, "admission_plans"), out, checkpoint)
    return stream_jobs.read_deduped(spark, out)


def stream_current_seats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream delivered plan files into seats per university, newest deliveries only; return the result table."""
    out, checkpoint = _stream_folders(spark, "stream-current")
    stream_jobs.current_seats(spark, _stream_source(tables_dir, "plan_deliveries"), out, checkpoint)
    return stream_jobs.read_current_seats(spark, out)


# Forecasts, inference and clusters -------------------------------------------------------


def seat_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.seat_forecast(_fact(spark, tables_dir))


def track_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.track_inference(_fact(spark, tables_dir))


def province_major_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.province_major_clusters(_fact(spark, tables_dir))


def track_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.track_rules(read_table(spark, tables_dir, "regional_plans"))


def complete_regional_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the regional offices' records, cleaned and filled, complete ones apart from the others; return all."""
    found = regional.complete_plans(read_table(spark, tables_dir, "regional_plans"), read_table(spark, tables_dir, "university_locations"))
    return regional.store_completed(found, os.path.join(run_folder(spark, "regional"), "plans"))


# Comparisons and history -----------------------------------------------------------------


def similar_universities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.similar_universities(_fact(spark, tables_dir))


def province_quotas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.province_quotas(_fact(spark, tables_dir), read_table(spark, tables_dir, "exam_candidates"))


def unusual_seat_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.unusual_seat_changes(_fact(spark, tables_dir))


def offer_skyline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.offer_skyline(_fact(spark, tables_dir), read_table(spark, tables_dir, "university_locations"))


def student_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store sketches of the students per province and year; return the counts that they merge to."""
    path = os.path.join(run_folder(spark, "students"), "sketches")
    students.add_student_sketches(_fact(spark, tables_dir), path)
    return students.student_counts(spark, path)


def plans_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.plans_as_of(_fact(spark, tables_dir))


def refresh_reports_from_changes(
    spark: SparkSession, tables_dir: str, cutoff: str = "2021-07-15 00:00:00", buckets: int = 16
) -> DataFrame:
    """Store the seat reports of the records collected before ``cutoff``, then refresh them from those collected since."""
    fact, at = _fact(spark, tables_dir), F.lit(cutoff).cast("timestamp_ntz")
    path = os.path.join(run_folder(spark, "seat-reports"), "reports")
    history.create_reports(spark, path, buckets)
    history.refresh_reports(spark, fact.where(F.col("fetched_at") < at), path, buckets)
    return history.refresh_reports(spark, fact.where(F.col("fetched_at") >= at), path, buckets)
