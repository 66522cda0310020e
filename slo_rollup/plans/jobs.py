"""Named jobs: each reads the tables of a data folder and returns one result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds
``metrics_5m``, ``metrics_landing``, ``service_features_hourly`` and
``rollup_runs`` as Parquet. Reports return lazy DataFrames; jobs that write
(runs, backfills, compaction) do their writes under a fresh folder in the
session's checkpoint area, leave the input tables untouched, and return what
they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slo_rollup import schemas
from slo_rollup.operators import feature_checks, progress, reports, rollup, run_log, source_checks, summaries, versions
from slo_rollup.operators.forecast import traffic_forecast
from slo_rollup.operators.model import next_hour_breach
from slo_rollup.operators.point_in_time import known_at_arrival
from slo_rollup.plans.compaction import compact_months
from slo_rollup.plans.incremental import IncrementalRollup
from slo_rollup.plans.repair import Quarantine, repair_features
from slo_rollup.plans.replay import replay_schedule
from slo_rollup.session import configure, fresh_work_dir
from slo_rollup.sources import landing as landing_rules
from slo_rollup.sources.feature_store import AuditLog, FeatureStore
from slo_rollup.sources.tables import read_features, read_landing, read_metrics, read_runs

UTC = timezone.utc

# Parameters of the scheduled reports.
SLICE_START = datetime(2026, 12, 1, tzinfo=UTC)
SLICE_END = datetime(2026, 12, 2, tzinfo=UTC)
BACKFILL_FIRST_HOUR = datetime(2026, 11, 25, 0, tzinfo=UTC)
BACKFILL_LAST_HOUR = datetime(2026, 11, 27, 23, tzinfo=UTC)
COMPACT_MONTHS = (202611,)
AS_OF = datetime(2026, 11, 28, tzinfo=UTC)
MODEL_CUTOFF = datetime(2026, 12, 12, tzinfo=UTC)

FEATURES_WITH_VERSION = (*schemas.FEATURE_COLUMNS, "updated_at")


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly features of every closed hour of the source, without the quantiles, which no report reads."""
    configure(spark)
    return rollup.closed_hourly_features(read_metrics(spark, data_dir), quantiles="none")


def _cursor(spark: SparkSession, data_dir: str) -> datetime | None:
    row = progress.resume_cursor(progress.newest_complete_month(read_features(spark, data_dir))).first()
    return row["cursor_hour"] if row else None


# -- rollup ----------------------------------------------------------------
def hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both metrics for every service and closed hour, long format."""
    configure(spark)
    return rollup.closed_hourly_features(read_metrics(spark, data_dir))


def success_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success-rate features only (one aggregation, no latency work)."""
    configure(spark)
    return rollup.closed_hourly_features(read_metrics(spark, data_dir), specs=(schemas.SUCCESS_RATE,))


def latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency-compliance features only."""
    configure(spark)
    return rollup.closed_hourly_features(read_metrics(spark, data_dir), specs=(schemas.LATENCY,))


def application_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same features per application and hour, over all its services' windows."""
    configure(spark)
    return rollup.closed_hourly_features(read_metrics(spark, data_dir), keys=("application_id",), quantiles="spread")


def approx_hourly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly features with fixed-size quantile sketches instead of exact quantiles."""
    configure(spark)
    return rollup.closed_hourly_features(read_metrics(spark, data_dir), quantiles="approx")


def time_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows of one day, start included, end excluded."""
    configure(spark)
    return rollup.time_slice(read_metrics(spark, data_dir), SLICE_START, SLICE_END)


def wide_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both metrics side by side, one row per service and closed hour."""
    configure(spark)
    return rollup.hourly_wide(rollup.closed_rows(read_metrics(spark, data_dir)))


# -- progress ----------------------------------------------------------------
def source_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return rollup.source_bounds(read_metrics(spark, data_dir))


def hour_metric_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return progress.metric_completeness(read_features(spark, data_dir))


def resume_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return progress.resume_cursor(progress.newest_complete_month(read_features(spark, data_dir)))


def pending_range(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    plan = progress.pending_range(read_metrics(spark, data_dir), read_features(spark, data_dir))
    return plan.select("status", "range_start", "range_end", "hours", "batch_mode", "batch_count", "remainder_hours")


def backfill_chunk_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    plan = progress.pending_range(read_metrics(spark, data_dir), read_features(spark, data_dir))
    return progress.chunk_plan(plan)


# -- runs --------------------------------------------------------------------
def _first_run(spark: SparkSession, data_dir: str) -> tuple[FeatureStore, AuditLog]:
    configure(spark)
    work = fresh_work_dir(spark, "first-run")
    store = FeatureStore(spark, f"{work}/service_features_hourly")
    audit = AuditLog(spark, f"{work}/rollup_runs")
    IncrementalRollup(read_metrics(spark, data_dir), store, audit).run()
    return store, audit


def _incremental_run(spark: SparkSession, data_dir: str) -> tuple[FeatureStore, AuditLog]:
    configure(spark)
    work = fresh_work_dir(spark, "incremental-run")
    store = FeatureStore(spark, f"{work}/service_features_hourly", base=read_features(spark, data_dir))
    audit = AuditLog(spark, f"{work}/rollup_runs")
    IncrementalRollup(read_metrics(spark, data_dir), store, audit).run()
    return store, audit


def hourly_rollup_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a first run writes into an empty feature table."""
    store, _ = _first_run(spark, data_dir)
    return store.own().select(*FEATURES_WITH_VERSION)


def first_run_audit_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit row a first run appends."""
    _, audit = _first_run(spark, data_dir)
    return audit.read()


def incremental_rollup_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a scheduled run appends on top of the stored feature table."""
    store, _ = _incremental_run(spark, data_dir)
    return store.own().select(*FEATURES_WITH_VERSION)


def run_audit_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit row a scheduled run appends."""
    _, audit = _incremental_run(spark, data_dir)
    return audit.read()


def range_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a repair of a fixed hour range appends as new versions."""
    configure(spark)
    work = fresh_work_dir(spark, "range-backfill")
    store = FeatureStore(spark, f"{work}/service_features_hourly", base=read_features(spark, data_dir))
    IncrementalRollup(read_metrics(spark, data_dir), store).backfill(BACKFILL_FIRST_HOUR, BACKFILL_LAST_HOUR)
    return store.own().select(*FEATURES_WITH_VERSION)


def late_data_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that a repair of late data appends as new versions."""
    configure(spark)
    work = fresh_work_dir(spark, "late-repair")
    store = FeatureStore(spark, f"{work}/service_features_hourly", base=read_features(spark, data_dir))
    IncrementalRollup(read_metrics(spark, data_dir), store).repair_late()
    return store.own().select(*FEATURES_WITH_VERSION)


def scheduled_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that hourly runs would have stored from what had arrived by then, with an audit row per run."""
    configure(spark)
    work = fresh_work_dir(spark, "schedule-replay")
    store = FeatureStore(spark, f"{work}/service_features_hourly")
    replay_schedule(read_metrics(spark, data_dir), store, AuditLog(spark, f"{work}/rollup_runs"))
    return store.own().select(*FEATURES_WITH_VERSION)


def load_and_rollup_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing records beside the stored 5-minute rows, then roll up every closed hour of both."""
    configure(spark)
    work = fresh_work_dir(spark, "load-and-rollup")
    loaded = _load_landing(spark, data_dir, work).withColumnRenamed("received_at", "ingested_at").drop("landing_id")
    metrics = read_metrics(spark, data_dir).unionByName(loaded)
    store = FeatureStore(spark, f"{work}/service_features_hourly")
    IncrementalRollup(metrics, store, AuditLog(spark, f"{work}/rollup_runs")).run()
    return store.own().select(*FEATURES_WITH_VERSION)


# -- versions ----------------------------------------------------------------
def latest_feature_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return versions.latest_versions(read_features(spark, data_dir))


def latest_feature_versions_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return versions.latest_versions_by_project(read_features(spark, data_dir))


def feature_versions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return versions.versions_as_of(read_features(spark, data_dir), AS_OF)


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return versions.version_history(read_features(spark, data_dir))


def partitioned_features(spark: SparkSession, data_dir: str, work: str) -> FeatureStore:
    """The stored features, copied into a month-partitioned table under ``work``."""
    store = FeatureStore(spark, f"{work}/service_features_hourly")
    (
        read_features(spark, data_dir)
        .sortWithinPartitions("ts_month", *schemas.TABLE_KEY)
        .write.mode("overwrite")
        .partitionBy("ts_month")
        .parquet(store.path)
    )
    return store


def feature_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the feature table into a month-partitioned table, compact the chosen months, read it back."""
    configure(spark)
    store = partitioned_features(spark, data_dir, fresh_work_dir(spark, "compaction"))
    compact_months(store, COMPACT_MONTHS)
    return store.own()


def stored_feature_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the feature table, set its derived values anew, part off what can't be right, and read it back."""
    configure(spark)
    work = fresh_work_dir(spark, "feature-repair")
    store = partitioned_features(spark, data_dir, work)
    repair_features(store, Quarantine(spark, f"{work}/quarantine"))
    return store.own()


# -- landing -----------------------------------------------------------------
def _load_landing(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Write valid records to ``metrics_5m`` and failed ones to ``quarantine`` under ``work``; the valid ones, read back."""
    judged = landing_rules.judge(read_landing(spark, data_dir))
    landing_rules.loaded(judged).write.parquet(f"{work}/metrics_5m")
    landing_rules.quarantined(judged).write.parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/metrics_5m")


def landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing records: valid rows to a metrics table, failed records to a quarantine table.

    Returns the loaded rows as the table holds them.
    """
    configure(spark)
    return _load_landing(spark, data_dir, fresh_work_dir(spark, "landing"))


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return landing_rules.quarantined(landing_rules.judge(read_landing(spark, data_dir)))


def clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return landing_rules.cleaned_timestamps(read_landing(spark, data_dir))


def landing_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return landing_rules.duplicate_records(read_landing(spark, data_dir))


def landing_exporter_health(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return landing_rules.exporter_health(landing_rules.judge(read_landing(spark, data_dir)))


# -- reports over features -----------------------------------------------------
def daily_slo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return reports.daily_summary(rollup.closed_rows(read_metrics(spark, data_dir)))


def monthly_slo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_report(_features(spark, data_dir))


def monthly_error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed requests against the month's error budget, and the hour in which it ran out."""
    configure(spark)
    return reports.error_budget(rollup.closed_rows(read_metrics(spark, data_dir)))


def services_breaching_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of services of one application that miss their objectives in the same hours."""
    return reports.breaching_together(_features(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_hour_profile(_features(spark, data_dir))


def top_breaching_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_breaching(_features(spark, data_dir))


def worst_hours_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.worst_hours(_features(spark, data_dir))


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.breach_episodes(_features(spark, data_dir))


def rolling_24h_breach_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rolling_breach_ratio(_features(spark, data_dir))


def latency_jump_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    rows = rollup.closed_rows(read_metrics(spark, data_dir))
    return reports.latency_jumps(rollup.hourly_features(rows, specs=(schemas.LATENCY,), quantiles="none"))


def zero_traffic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    rows = rollup.closed_rows(read_metrics(spark, data_dir))
    return reports.zero_traffic_hours(rollup.hourly_features(rows, specs=(schemas.LATENCY,), quantiles="none"))


def latency_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    rows = rollup.closed_rows(read_metrics(spark, data_dir))
    return reports.latency_anomalies(rollup.hourly_features(rows, specs=(schemas.LATENCY,), quantiles="none"))


def approx_distinct_services_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return reports.distinct_services_per_hour(read_metrics(spark, data_dir))


def next_hour_breach_model(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    rows = rollup.closed_rows(read_metrics(spark, data_dir))
    path = fresh_work_dir(spark, "breach-model")
    rollup.hourly_features(rows, specs=(schemas.SUCCESS_RATE,)).write.parquet(path)
    return next_hour_breach(spark.read.parquet(path), MODEL_CUTOFF)


def next_day_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of every service-hour from the cutoff on, beside the forecast made when its day began."""
    configure(spark)
    rows = rollup.closed_rows(read_metrics(spark, data_dir))
    path = fresh_work_dir(spark, "traffic")
    rollup.hourly_features(rows, specs=(schemas.SUCCESS_RATE,), quantiles="none").write.parquet(path)
    return traffic_forecast(spark.read.parquet(path), MODEL_CUTOFF)


# -- source checks ---------------------------------------------------------------
def service_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return source_checks.service_activity(read_metrics(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return source_checks.source_freshness(read_metrics(spark, data_dir))


def source_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return source_checks.row_violations(read_metrics(spark, data_dir))


def duplicate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return source_checks.duplicate_windows(read_metrics(spark, data_dir))


def missing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return source_checks.missing_windows(read_metrics(spark, data_dir))


def ingest_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return source_checks.ingest_delay_profile(read_metrics(spark, data_dir))


def project_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return source_checks.project_key_collisions(read_metrics(spark, data_dir))


def service_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return source_checks.name_variants(read_metrics(spark, data_dir))


def target_changes_within_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return source_checks.target_changes(read_metrics(spark, data_dir))


def target_history(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return source_checks.target_history(read_metrics(spark, data_dir))


# -- feature table checks ----------------------------------------------------------
def feature_invariant_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return feature_checks.feature_violations(read_features(spark, data_dir))


def metric_pair_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return feature_checks.metric_pair_mismatch(read_features(spark, data_dir))


def feature_hour_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    cursor = _cursor(spark, data_dir)
    return feature_checks.hour_holes(read_metrics(spark, data_dir), read_features(spark, data_dir), cursor)


def lagging_services(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return feature_checks.lagging_services(read_features(spark, data_dir), _cursor(spark, data_dir))


def stale_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    cursor = _cursor(spark, data_dir)
    # Only hours up to the cursor are compared, so only they are read.
    rows = rollup.closed_rows(read_metrics(spark, data_dir))
    if cursor is not None:
        rows = rows.where(F.col("ts") < F.lit(cursor + timedelta(hours=1)))
    fresh = rollup.hourly_features(rows, quantiles="none")
    return feature_checks.stale_rows(read_features(spark, data_dir), fresh, cursor)


def ignored_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    cursor = _cursor(spark, data_dir)
    return feature_checks.ignored_late_rows(read_metrics(spark, data_dir), read_features(spark, data_dir), cursor)


# -- audit log ---------------------------------------------------------------------
def run_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return run_log.run_summary(read_runs(spark, data_dir))


def scheduler_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return run_log.scheduler_gaps(read_runs(spark, data_dir))


def audit_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return run_log.audit_violations(read_runs(spark, data_dir))



# -- long periods and stored layouts -------------------------------------------------
def long_period_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles per service, day and month, answered from stored hourly summaries."""
    configure(spark)
    path = fresh_work_dir(spark, "hourly-summaries")
    summaries.hourly_summaries(rollup.closed_rows(read_metrics(spark, data_dir))).write.parquet(path)
    return summaries.period_percentiles(spark.read.parquet(path))


def weekly_service_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services that each application gained, lost and kept from week to week."""
    configure(spark)
    return summaries.weekly_turnover(read_metrics(spark, data_dir))


def features_known_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 5-minute row with the newest hourly features of its service that were stored when it arrived."""
    configure(spark)
    return known_at_arrival(read_metrics(spark, data_dir), read_features(spark, data_dir))
