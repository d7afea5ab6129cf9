"""Review analytics on current review versions.

The review extract carries every version of a review.  ``latest_reviews``
reduces it to the current one per review with an aggregate (map-side
combined), and the summaries below are single aggregations over that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govtables.functions import code_in, fractional_days_between, is_active, whole_days_between, yes_no
from govtables.operators.latest import latest_reviews
from govtables.operators.lookups import records_of
from govtables.operators.numbering import with_previous
from govtables.plans.review_report import review_models
from govtables.schemas import APPROVED_STATUS_IDS, COMPLETE_STATUS_ID, IN_PROGRESS_STATUSES, STATUS_NAMES

DEFAULT_AS_OF = dt.datetime(2027, 1, 1)


def timestamp_literal(value: dt.datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def review_latest_versions(reviews: DataFrame) -> DataFrame:
    """One row per review: its latest version (all 28 columns)."""
    return latest_reviews(reviews)


def review_status_summary(reviews: DataFrame, statuses: DataFrame) -> DataFrame:
    """Active current reviews per seeded status, plus one 'Unknown' row; zeros kept."""
    current = latest_reviews(reviews, "is_active", "dsr_status_id", "dsr_closure_date").where(is_active("is_active"))
    seeded = F.broadcast(statuses.select(F.col("dsr_status_id").alias("sid"), F.col("dsr_status").alias("name")))
    labelled = current.join(seeded, F.col("dsr_status_id") == F.col("sid"), "left")
    counts = labelled.groupBy(F.col("sid").alias("status_id")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("dsr_closure_date").alias("closed")
    )
    # every seeded status plus the unknown bucket (NULL id), zero when absent
    spark = reviews.sparkSession
    buckets = spark.createDataFrame(
        [(i + 1, n) for i, n in enumerate(STATUS_NAMES)] + [(None, "Unknown")],
        "status_id bigint, status string",
    )
    joined = F.broadcast(buckets).join(counts, buckets["status_id"].eqNullSafe(counts["status_id"]), "left")
    return joined.select(
        buckets["status_id"], "status",
        F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("reviews"),
        F.coalesce(F.col("closed"), F.lit(0)).cast("long").alias("closed"),
    )


def reviewer_workload(reviews: DataFrame) -> DataFrame:
    """Per reviewer and creation year: active current reviews, approved, still open."""
    current = latest_reviews(reviews, "is_active", "dsr_reviewer_id", "audit_created_date_time", "dsr_status_id", "dsr_closure_date").where(is_active("is_active"))
    return current.groupBy(
        "dsr_reviewer_id", F.year("audit_created_date_time").cast("int").alias("year")
    ).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("dsr_status_id").isin(list(APPROVED_STATUS_IDS)), 1)).alias("approved"),
        F.count(F.when(F.col("dsr_closure_date").isNull(), 1)).alias("open"),
    )


def deployment_delay_quantiles(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of deployment delay in days per target year.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    about ``1/accuracy``), so a huge year costs memory independent of its size.
    """
    current = latest_reviews(reviews, "target_deployment_date", "actual_deployment_date").where(
        F.col("target_deployment_date").isNotNull() & F.col("actual_deployment_date").isNotNull()
    )
    delay = fractional_days_between("target_deployment_date", "actual_deployment_date")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (
        current.groupBy(F.year("target_deployment_date").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("reviews"), q.alias("q"))
        .select("year", "reviews", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def stale_reviews(reviews: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Active, unclosed current reviews not updated within ``days`` before ``as_of``."""
    current = latest_reviews(reviews, "is_active", "dsr_closure_date", "updated_date_time", "dsr_status_id")
    cutoff = F.timestamp_add("DAY", F.lit(-days), timestamp_literal(as_of))
    kept = current.where(
        is_active("is_active")
        & F.col("dsr_closure_date").isNull()
        & (F.col("updated_date_time").isNull() | (F.col("updated_date_time") < cutoff))
    )
    return kept.select(
        "dsr_id", "updated_date_time", "dsr_status_id",
        whole_days_between(F.col("updated_date_time"), timestamp_literal(as_of)).alias("idle_days"),
    )


def submission_review_status(reviews: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per submission: current reviews citing it, whether one is complete, in progress."""
    current = latest_reviews(reviews, "source_id", "dsr_status_id").where(F.col("source_id").isNotNull())
    per_source = current.groupBy(F.col("source_id").alias("sid")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.max((F.col("dsr_status_id") == COMPLETE_STATUS_ID).cast("int")).alias("any_complete"),
    )
    subs = submissions.groupBy("submission_id").agg(
        F.max(code_in("submission_status", IN_PROGRESS_STATUSES).cast("int")).alias("in_prog")
    )
    joined = subs.join(per_source, F.col("submission_id") == F.col("sid"), "left")
    return joined.select(
        "submission_id",
        F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("reviews"),
        yes_no(F.col("any_complete") == 1).alias("complete"),
        yes_no(F.col("in_prog") == 1).alias("in_progress"),
    )


def platform_systems(platforms: DataFrame, ref_records: DataFrame) -> DataFrame:
    """Platform links with the SYSTEM records reached through their IMPL_SYSTEM."""
    impl = records_of(ref_records, "IMPL_SYSTEM").select(
        F.col("record_id").alias("impl_id"), F.col("parent_id").alias("impl_parent")
    )
    systems = records_of(ref_records, "SYSTEM").select(
        F.col("record_id").alias("sys_id"), F.col("name").alias("sys_name")
    )
    return platforms.join(impl, F.col("fact_sys_id") == F.col("impl_id"), "inner").join(
        systems, F.col("impl_parent") == F.col("sys_id"), "inner"
    )


def system_deployments(platforms: DataFrame, ref_records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per system: distinct reviews and models deployed on it, and link rows."""
    reached = platform_systems(platforms.select("dsr_id", "fact_sys_id"), ref_records)
    per_system = reached.groupBy("sys_id").agg(
        F.min("sys_name").alias("system_name"),
        F.count_distinct("dsr_id").alias("reviews"),
        F.count(F.lit(1)).alias("links"),
    )
    review_models_ = reviews.where(F.col("model_id").isNotNull()).select("dsr_id", "model_id").distinct()
    sys_reviews = reached.select("sys_id", "dsr_id").distinct()
    models = (
        sys_reviews.join(review_models_, "dsr_id", "inner")
        .groupBy("sys_id").agg(F.count_distinct("model_id").alias("models"))
    )
    return per_system.join(models, "sys_id", "left").select(
        "sys_id", "system_name", "reviews",
        F.coalesce(F.col("models"), F.lit(0)).cast("long").alias("models"), "links",
    )


def model_review_coverage(
    reviews: DataFrame, children: DataFrame, platforms: DataFrame, ref_records: DataFrame
) -> DataFrame:
    """Per covered model: catalogue name, reviews, platform links and systems."""
    pairs = review_models(reviews, children).where(F.col("model_id").isNotNull())
    links_per_review = platforms.groupBy("dsr_id").agg(F.count(F.lit(1)).alias("links"))
    systems_per_review = (
        platform_systems(platforms.select("dsr_id", "fact_sys_id"), ref_records)
        .select("dsr_id", "sys_id").distinct()
    )
    names = records_of(ref_records, "MODEL").groupBy(F.col("record_id").alias("model_id")).agg(
        F.min("name").alias("name")
    )
    base = pairs.join(links_per_review, "dsr_id", "left").groupBy("model_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.coalesce(F.sum("links"), F.lit(0)).cast("long").alias("platform_links"),
    )
    systems = (
        pairs.join(systems_per_review, "dsr_id", "inner")
        .groupBy("model_id").agg(F.count_distinct("sys_id").alias("systems"))
    )
    return (
        base.join(names, "model_id", "left").join(systems, "model_id", "left")
        .select(
            "model_id", "name", "reviews", "platform_links",
            F.coalesce(F.col("systems"), F.lit(0)).cast("long").alias("systems"),
        )
    )


def review_fanout(report: DataFrame) -> DataFrame:
    """Per review in the report: rows, distinct models (NULL counts once), rows with a platform."""
    return report.groupBy("DsrId").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_distinct(F.struct("ModelId")).alias("models"),
        F.count("ProductionPlatform").alias("platforms"),
    )


#: Statuses that mean the model is deployed.
DEPLOYED_STATUS_IDS = (5, 6, 8)


def review_platform_gaps(reviews: DataFrame, platforms: DataFrame, statuses: DataFrame) -> DataFrame:
    """Active current reviews in a deployed status without an active platform link.

    A deployed model should name where it runs; these reviews record a
    deployment but no active production platform.  ``platform_links`` counts
    their links of any activity, to tell missing links from deactivated ones.
    """
    current = latest_reviews(reviews, "is_active", "dsr_status_id", "actual_deployment_date").where(
        is_active("is_active") & F.col("dsr_status_id").isin(list(DEPLOYED_STATUS_IDS))
    )
    links = platforms.groupBy(F.col("dsr_id").alias("p_dsr")).agg(
        F.count(F.lit(1)).alias("platform_links"),
        F.count(F.when(is_active("is_active"), 1)).alias("active_links"),
    )
    st = F.broadcast(statuses.select(F.col("dsr_status_id").alias("sid"), F.col("dsr_status").alias("status")))
    joined = current.join(links, F.col("dsr_id") == F.col("p_dsr"), "left").join(
        st, F.col("dsr_status_id") == F.col("sid"), "left"
    )
    return joined.where(F.coalesce(F.col("active_links"), F.lit(0)) == 0).select(
        "dsr_id", "dsr_status_id", "status", "actual_deployment_date",
        F.coalesce(F.col("platform_links"), F.lit(0)).cast("long").alias("platform_links"),
    )


def reviewer_turnaround(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per reviewer: how long approval takes on current reviews.

    Counts current reviews with both a submission date and a reviewer
    approval date, and gives the approximate median and 90th percentile of
    days between them (``percentile_approx``: bounded memory per reviewer,
    rank error about ``1/accuracy``) and the exact mean.  Reviews without a
    known reviewer form their own group.
    """
    current = latest_reviews(reviews, "dsr_reviewer_id", "dsr_submission_date", "dsr_reviewer_approval_date").where(
        F.col("dsr_submission_date").isNotNull() & F.col("dsr_reviewer_approval_date").isNotNull()
    )
    days = fractional_days_between("dsr_submission_date", "dsr_reviewer_approval_date")
    q = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return (
        current.groupBy("dsr_reviewer_id")
        .agg(F.count(F.lit(1)).alias("approved_reviews"), F.avg(days).alias("mean_days"), q.alias("q"))
        .select("dsr_reviewer_id", "approved_reviews", "mean_days",
                F.col("q")[0].alias("median_days"), F.col("q")[1].alias("p90_days"))
    )


def review_status_history(reviews: DataFrame) -> DataFrame:
    """Status changes between consecutive versions of each review.

    Versions are ordered by update time (NULL first), then status id, then
    creation time, then title.  One row per version whose status id differs
    from the previous version's (NULL compared as a value), also if a review
    has a huge history; ``days_in_previous`` is the fractional days between the
    two versions' update times.
    """
    order = ["updated_date_time", "dsr_status_id", "audit_created_date_time", "dsr_title"]
    versions = with_previous(
        reviews.select("dsr_id", *order), "dsr_id", order, ["dsr_status_id", "updated_date_time"], "version_no",
        stable_input=True,
    )
    return versions.where("version_no > 1 AND NOT dsr_status_id <=> previous.dsr_status_id").select(
        "dsr_id", "version_no", F.col("previous.dsr_status_id").alias("from_status_id"),
        F.col("dsr_status_id").alias("to_status_id"), F.col("updated_date_time").alias("changed_at"),
        fractional_days_between(F.col("previous.updated_date_time"), F.col("updated_date_time")).alias("days_in_previous"),
    )
