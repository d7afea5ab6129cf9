"""The review report: one row per review, covered model, active association
and platform link, with approval flags.

Plan (the joins that multiply rows all run on ``dsr_id`` and share one hash
partitioning; every lookup happens before the fan-out):

1. pairs: distinct (model, review) from each review's own model and every
   child model linked to it, with the model name;
2. active review versions with their source submission, status name and
   reviewer name;
3. platform links (any activity) with their production platform, resolved
   through implementation system and system;
4. pairs x reviews x active associations, then the association filter
   (association model equals the pair's model or the submission's model),
   then the platform links -- the filter runs before the platform fan-out;
5. gap-free ``view_Id`` by review id, then all other columns, NULLs first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govtables.functions import code_in, is_active, yes_no
from govtables.operators.lookups import records_of
from govtables.operators.numbering import number_rows
from govtables.schemas import IN_PROGRESS_STATUSES, STATUS_NAMES
from govtables.sources.tables import read_table

REPORT_COLUMNS = [
    "view_Id", "DsrId", "EntityType", "EntityId", "ModelId", "ModelName", "IsSource",
    "AssociationDate", "EntityInProgress", "Title", "ProductionPlatform",
    "DeploymentPriorToApproval", "Rationale", "ImplementationTestingDueDate",
    "TargetDeploymentDate", "ActualDeploymentDate", "ReleaseIdentifier", "DsrReviewerName",
    "DsrReviewerApproval", "MRMAcknowledgement", "DSRStatus", "AuditCreationDate",
    "AuditUpdateDate", "AuditClosureDate",
]

#: Status names that mean the reviewer approved, and that MRM acknowledged.
APPROVED_STATUSES = [STATUS_NAMES[5], STATUS_NAMES[7]]
ACKNOWLEDGED_STATUSES = [STATUS_NAMES[7]]


def review_models(reviews: DataFrame, children: DataFrame) -> DataFrame:
    """Distinct (model_id, dsr_id): each review's own model and its child models.

    Activity is ignored; a NULL child gives one pair with a NULL model.
    """
    own = reviews.select("model_id", "dsr_id")
    kids = children.select(F.col("ims_model_number_child").alias("model_id"), "dsr_id")
    return own.unionByName(kids).distinct()


def active_associations(links: DataFrame) -> DataFrame:
    """Active review-to-entity links, repeats kept."""
    return links.where(is_active("is_active")).select(
        "id", "dsr_id", "entity_type", "entity_id", "model_id", "association_date", "is_active"
    )


def production_platforms(platforms: DataFrame, ref_records: DataFrame) -> DataFrame:
    """Each platform link with its implementation system's production platform.

    The implementation system's own platform name applies when its AIT flag is
    ``N``; otherwise (NULL flag included) the name of its system.
    """
    impl = records_of(ref_records, "IMPL_SYSTEM").select(
        F.col("record_id").alias("impl_id"), F.col("parent_id").alias("sys_id"),
        F.col("name").alias("impl_name"), F.col("flag").alias("impl_flag"),
    )
    systems = records_of(ref_records, "SYSTEM").select(
        F.col("record_id").alias("system_id"), F.col("name").alias("system_name")
    )
    joined = platforms.join(impl, F.col("fact_sys_id") == F.col("impl_id"), "left").join(
        systems, F.col("sys_id") == F.col("system_id"), "left"
    )
    return joined.select(
        "id", "dsr_id", "fact_sys_id", "sys_id",
        platform_name(F.col("impl_flag"), F.col("impl_name"), F.col("system_name")).alias("production_platform"),
    )


def platform_name(ait_flag, own_platform, system_name):
    """Non-AIT platform name when the AIT flag is N, else the system name."""
    return F.when(code_in(ait_flag, ["n"]), own_platform).otherwise(system_name)


def review_flags(reviews: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per review version: status name, approval, acknowledgement and active flags."""
    st = F.broadcast(statuses.select(F.col("dsr_status_id").alias("st_id"), F.col("dsr_status").alias("status")))
    joined = reviews.join(st, F.col("dsr_status_id") == F.col("st_id"), "left")
    return joined.select(
        "dsr_id", "updated_date_time", "dsr_status_id", "status",
        yes_no(code_in("status", APPROVED_STATUSES)).alias("approval"),
        yes_no(code_in("status", ACKNOWLEDGED_STATUSES)).alias("acknowledged"),
        yes_no(is_active("is_active")).alias("active"),
    )


def build_review_report(
    reviews: DataFrame,
    children: DataFrame,
    links: DataFrame,
    platforms: DataFrame,
    submissions: DataFrame,
    people: DataFrame,
    ref_records: DataFrame,
    statuses: DataFrame,
    numbered: bool = True,
) -> DataFrame:
    """The denormalised review report (see module docstring)."""
    # Each dimension is joined to the smallest relation it describes, before
    # the fan-out: model names onto the pairs, submission, status and reviewer
    # onto the review versions, implementation system and system onto the
    # platform links.  The joins that multiply rows then all run on dsr_id and
    # share one hash partitioning; wide fanned-out rows are never re-shuffled
    # for a lookup.  Matches multiply rows exactly as joining later would.
    models = records_of(ref_records, "MODEL").select(
        F.col("record_id").alias("m_id"), F.col("name").alias("ModelName")
    )
    pairs = (
        review_models(reviews, children).withColumnRenamed("model_id", "pair_model")
        .join(models, F.col("pair_model") == F.col("m_id"), "left").drop("m_id")
    )

    subs = submissions.select(
        F.col("submission_id").alias("sub_id"), F.col("model_id").alias("sub_model"),
        F.col("submission_status").alias("sub_status"),
    )
    active_reviews = reviews.where(is_active("is_active")).select(
        "dsr_id", "source_id", "dsr_status_id", "dsr_reviewer_id",
        F.col("dsr_title").alias("Title"),
        F.col("deployment_prior_to_approval").alias("DeploymentPriorToApproval"),
        F.col("rationale").alias("Rationale"),
        F.col("impl_testing_due_date").alias("ImplementationTestingDueDate"),
        F.col("target_deployment_date").alias("TargetDeploymentDate"),
        F.col("actual_deployment_date").alias("ActualDeploymentDate"),
        F.col("release_identifier").alias("ReleaseIdentifier"),
        F.col("audit_created_date_time").alias("AuditCreationDate"),
        F.col("updated_date_time").alias("AuditUpdateDate"),
        F.col("dsr_closure_date").alias("AuditClosureDate"),
    )
    reviewers = people.select(F.col("user_id").alias("reviewer_id"), F.col("full_name").alias("DsrReviewerName"))
    # eight seeded rows: a fixed, proven-small broadcast
    st = F.broadcast(statuses.select(F.col("dsr_status_id").alias("st_id"), F.col("dsr_status").alias("DSRStatus")))
    reviews_full = (
        active_reviews.join(subs, F.col("source_id") == F.col("sub_id"), "left")
        .join(st, F.col("dsr_status_id") == F.col("st_id"), "left")
        .join(reviewers, F.col("dsr_reviewer_id") == F.col("reviewer_id"), "left")
    )

    assoc = active_associations(links).select(
        "dsr_id", F.col("entity_type").alias("EntityType"), F.col("entity_id").alias("EntityId"),
        F.col("model_id").alias("link_model"), F.col("association_date").alias("AssociationDate"),
    )
    covered = (
        pairs.join(reviews_full, "dsr_id", "inner")
        .join(assoc, "dsr_id", "inner")
        .where((F.col("link_model") == F.col("pair_model")) | (F.col("link_model") == F.col("sub_model")))
    )

    impl = records_of(ref_records, "IMPL_SYSTEM").select(
        F.col("record_id").alias("impl_id"), F.col("parent_id").alias("impl_sys"),
        F.col("name").alias("impl_name"), F.col("flag").alias("impl_flag"),
    )
    systems = records_of(ref_records, "SYSTEM").select(
        F.col("record_id").alias("system_id"), F.col("name").alias("system_name")
    )
    platform_names = (
        platforms.select("dsr_id", "fact_sys_id")
        .join(impl, F.col("fact_sys_id") == F.col("impl_id"), "left")
        .join(systems, F.col("impl_sys") == F.col("system_id"), "left")
        .select("dsr_id", platform_name(F.col("impl_flag"), F.col("impl_name"), F.col("system_name"))
                .alias("ProductionPlatform"))
    )
    wide = covered.join(platform_names, "dsr_id", "left")
    report = wide.select(
        F.col("dsr_id").alias("DsrId"), "EntityType", "EntityId",
        F.col("pair_model").alias("ModelId"), "ModelName",
        yes_no((F.col("sub_model") == F.col("pair_model")) & (F.col("sub_id") == F.col("EntityId"))).alias("IsSource"),
        "AssociationDate",
        yes_no(code_in("sub_status", IN_PROGRESS_STATUSES)).alias("EntityInProgress"),
        "Title",
        "ProductionPlatform",
        "DeploymentPriorToApproval", "Rationale", "ImplementationTestingDueDate",
        "TargetDeploymentDate", "ActualDeploymentDate", "ReleaseIdentifier", "DsrReviewerName",
        yes_no(code_in("DSRStatus", APPROVED_STATUSES)).alias("DsrReviewerApproval"),
        yes_no(code_in("DSRStatus", ACKNOWLEDGED_STATUSES)).alias("MRMAcknowledgement"),
        "DSRStatus", "AuditCreationDate", "AuditUpdateDate", "AuditClosureDate",
    )
    if not numbered:
        return report
    ordered = number_rows(report, order_by=REPORT_COLUMNS[1:], name="view_Id")
    return ordered.select(*REPORT_COLUMNS)


def review_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = ["reviews", "review_children", "review_links", "review_platforms", "submissions", "people", "ref_records"]
    return {n: read_table(spark, root, n) for n in names}

