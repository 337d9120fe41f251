"""Daily activity: sign-ins per site and contact, app usage per site, per-person running totals.

Sign-in and usage feeds repeat deliveries, so each event is first reduced to
one row per event id with a partially aggregated ``dropDuplicates``; the
grouping by site and day is then also pre-aggregated on the map side, which
keeps a busy site from concentrating raw rows in one task.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starweave.functions import date_literal, norm_key, retention_start, ts_literal
from starweave.plans.catalog import conform, spec
from starweave.sinks.warehouse import LoadResult, TableSpec, Warehouse, publish, run_load
from starweave.sources.tables import Sources

log = logging.getLogger(__name__)

AS_OF_YEAR = 2026
RETENTION_YEARS = 7
LOGIN_ACTIVITY = "Login"  # exact activity names counted by the usage fact; case matters
VITALS_ACTIVITY = "VitalsSubmission"
PROFILE_PROCESS_DATE = "2026-06-30"
BY_MONTH = "date_format(day, 'yyyy-MM')"


def unique_sign_ins(sign_in: DataFrame) -> DataFrame:
    return sign_in.dropDuplicates(["sign_in_id"])


def signin_cutoff(as_of_year: int = AS_OF_YEAR) -> F.Column:
    """Sign-ins count only strictly after 1 January of the retention start year (a timestamp test)."""
    return F.col("at") > ts_literal(f"{retention_start(as_of_year, RETENTION_YEARS)} 00:00:00")


def login_daily_from(sign_ins: DataFrame, person_contact: DataFrame, site_master: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Daily sign-in counts per current site and current contact for already de-duplicated sign-ins.

    A sign-in counts once for every current contact with its person id and
    every current site with its unit id. The cutoff compares the timestamp,
    so sign-ins later on the cutoff day stay.
    """
    # Count per (person, unit, day) first: the joins then see one row per group instead of one per
    # sign-in, and the counts are multiplied out by the contact/site fan-out afterwards.
    s = (
        sign_ins.filter(signin_cutoff(as_of_year) & F.col("person_id").isNotNull())
        .groupBy("person_id", "unit_id", F.to_date("at").alias("day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return conform(login_counts_by_site(s, "_n", person_contact, site_master), "fact_login_daily")


def login_counts_by_site(counts: DataFrame, n: str, person_contact: DataFrame, site_master: DataFrame) -> DataFrame:
    """``logins`` per current site, current contact and day from ``counts`` (column ``n``) per person, unit and day."""
    contacts = person_contact.filter(F.col("status").isNotNull()).select(
        F.col("person_id").alias("_pid"), norm_key("contact_key").alias("contact_key")
    )
    sites = site_master.filter("is_current").select(F.col("unit_id").alias("_uid"), norm_key("location").alias("location"))
    j = counts.join(contacts, counts["person_id"] == contacts["_pid"]).join(sites, F.col("unit_id") == sites["_uid"])
    return j.groupBy("location", "contact_key", "day").agg(F.sum(n).cast("bigint").alias("logins"))


def build_fact_login_daily(sign_in: DataFrame, person_contact: DataFrame, site_master: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Daily sign-ins per current site and contact.

    Copies of a sign-in id are identical, so the cutoff can run before the
    repeats are removed; that way it reaches the parquet scan as a pushed
    filter and the de-duplication only sees the retention window.
    """
    recent = sign_in.filter(signin_cutoff(as_of_year))
    return login_daily_from(unique_sign_ins(recent), person_contact, site_master, as_of_year)


def activity_daily_from(events: DataFrame) -> DataFrame:
    """Login and vitals counts per normalized site and day for de-duplicated events with a site.

    A day with only other activities is a row of zeros.
    """
    out = events.groupBy(norm_key("location").alias("location"), F.to_date("used_at").alias("day")).agg(
        F.count_if(F.col("activity") == F.lit(LOGIN_ACTIVITY)).cast("bigint").alias("logins"),
        F.count_if(F.col("activity") == F.lit(VITALS_ACTIVITY)).cast("bigint").alias("vitals"),
    )
    return conform(out, "fact_activity_daily")


def build_fact_activity_daily(usage_event: DataFrame, held_back: Observation | None = None) -> DataFrame:
    """The usage fact; with ``held_back``, the distinct events dropped for a NULL site are counted
    (as ``held_back``) on the same pass that computes the fact."""
    events = usage_event.dropDuplicates(["usage_id"])
    if held_back is not None:
        events = events.observe(held_back, F.count_if(F.col("location").isNull()).alias("held_back"))
    return activity_daily_from(events.filter(F.col("location").isNotNull()))


# ---- running totals -------------------------------------------------------------


PROFILE_TABLE = "signin_profile"
PROFILE_COLUMNS = "person_id bigint, total bigint, created_date date, last_active date"
#: Every sign-in that the totals hold, with the number of the run that counted it. A sign-in's day never changes.
COUNTED = TableSpec("signin_counted", ("sign_in_id",), part_by=BY_MONTH)


def fold_signin_batch(state: DataFrame, batch: DataFrame, process_date: str) -> DataFrame:
    """Fold the sign-ins of one or more days into per-person running totals.

    ``state`` has (person_id, total, created_date, last_active); ``batch`` has
    one row per sign-in with ``person_id`` and, where it holds several days,
    ``day`` (else all are of ``process_date``). New total = old total + batch
    sign-ins; the dates are those of the first and the last sign-in, in
    whatever order they are folded. One full outer join on person id after
    counting the batch per person.
    """
    day = F.col("day") if "day" in batch.columns else date_literal(process_date)
    counts = batch.filter(F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min(day).alias("_first"), F.max(day).alias("_last")
    )
    j = state.join(counts, "person_id", "full")
    return j.select(
        "person_id",
        (F.coalesce("total", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("bigint").alias("total"),
        F.least("created_date", "_first").alias("created_date"),
        F.greatest("_last", "last_active").alias("last_active"),
    )


def apply_signin_day(wh: Warehouse, sign_in: DataFrame, process_date: str, max_delay: str | None = None) -> DataFrame:
    """Bring the published totals up to the end of a process date, counting every sign-in once.

    Sign-ins count in whatever order they are delivered: each run looks for
    those dated up to ``process_date`` that no run has counted, days that were
    skipped and late deliveries of earlier days included. It first enters them
    in the table of counted sign-ins under its own run number, then folds all
    numbers that the totals lack. Each of the two steps is published at once,
    so a run that stops in between is made up for by the next one.

    ``max_delay`` (such as ``"30 days"``) promises that no sign-in joins the
    feed later than that after others with a newer ``loaded_at``. Then only
    new days and new deliveries are read, and only their months are compared.

    A date before the last one processed is answered from the feed and
    publishes nothing.
    """
    wh.recover(PROFILE_TABLE)
    wh.recover(COUNTED.name)
    dated = sign_in.filter(F.col("person_id").isNotNull() & (F.col("at") < F.date_add(date_literal(process_date), 1).cast("timestamp_ntz")))
    delivered = ["loaded_at"] if "loaded_at" in sign_in.columns else []
    state, folded, run = wh.spark.createDataFrame([], PROFILE_COLUMNS), 0, 1
    if wh.exists(PROFILE_TABLE):
        published = wh.read(PROFILE_TABLE)
        state, folded = published.drop("folded_run"), published.agg(F.max("folded_run")).first()[0] or 0
    counted = None
    if wh.exists(COUNTED.name):
        counted = wh.read(COUNTED.name)
        last_day, last_run, *newest = counted.agg(F.max("day"), F.max("run"), *map(F.max, delivered)).first()
        run = max(last_run or 0, folded) + 1
        if last_day is not None and last_day > date.fromisoformat(process_date):
            return fold_signin_batch(wh.spark.createDataFrame([], PROFILE_COLUMNS), _sign_in_days(dated), process_date)
        if max_delay is not None and last_day is not None:
            late = F.col("loaded_at") >= F.lit(newest[0]).cast("timestamp_ntz") - F.expr(f"INTERVAL {max_delay}")
            dated = dated.filter((F.col("at") >= F.date_add(F.lit(last_day), 1).cast("timestamp_ntz")) | late)
    fresh = _sign_in_days(dated, delivered)
    if counted is not None:
        known = counted if max_delay is None else wh.read_touched(COUNTED, fresh)
        fresh = fresh.join(known.select("sign_in_id"), "sign_in_id", "left_anti")
    wh.upsert(COUNTED, fresh.withColumn("run", F.lit(run)), gate_keys=())
    missing = wh.read(COUNTED.name).filter(F.col("run") > folded)
    totals = fold_signin_batch(state, missing, process_date).withColumn("folded_run", F.lit(run))
    wh.write_version(PROFILE_TABLE, totals, keys=("person_id",))
    return wh.read(PROFILE_TABLE).drop("folded_run")


def _sign_in_days(sign_in: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """One row per sign-in: its id, person and day."""
    return unique_sign_ins(sign_in.select("sign_in_id", "person_id", F.to_date("at").alias("day"), *more))


# ---- jobs ----------------------------------------------------------------------


def fact_login_daily_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish daily sign-in counts per current site and contact."""
    src = Sources(spark, source_root)
    wh = Warehouse.fresh(spark, "fact_login_daily")
    return publish(wh, spec("fact_login_daily"), lambda: build_fact_login_daily(src.sign_in, src.person_contact, src.site_master))


def publish_activity_daily(wh: Warehouse, usage_event: DataFrame, **options) -> LoadResult:
    """Load the usage fact and record how many events were held back for a NULL site."""
    obs = Observation(f"usage_held_back_{uuid.uuid4().hex[:8]}")
    result = run_load(wh, spec("fact_activity_daily"), lambda: build_fact_activity_daily(usage_event, obs), **options)
    if result.stats is None:
        return result
    result.stats.held_back = int(obs.get.get("held_back") or 0)
    log.info("fact_activity_daily: %d usage events held back for a NULL site", result.stats.held_back)
    return result


def fact_activity_daily_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish daily app-login and vitals counts per site, counting NULL-site events aside."""
    wh = Warehouse.fresh(spark, "fact_activity_daily")
    publish_activity_daily(wh, Sources(spark, source_root).usage_event)
    return wh.read("fact_activity_daily")


def signin_running_totals_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Fold the configured process day into per-person sign-in totals, at most once."""
    wh = Warehouse.fresh(spark, "signin_profile")
    return apply_signin_day(wh, Sources(spark, source_root).sign_in, PROFILE_PROCESS_DATE)
