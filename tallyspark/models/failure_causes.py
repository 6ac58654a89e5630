"""Group failed days by the stage and type of their order count mismatches.

Each failed comparison is classified by symptom. Days with the same symptoms at the same stages
form a cluster, so cluster names are descriptive and stable across runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.logic import case_when
from tallyspark.functions.sql_text import columns, with_sql_columns
from tallyspark.functions.tolerance import DEFAULT_TOLERANCE, Tolerance
from tallyspark.operators.steps import build_step_trace
from tallyspark.sources.schemas import SYSTEM_DAY_KEY

# Inclusive thresholds on the ratio of a stage's count to the previous stage's count.
EMPTY_RATIO_THRESHOLD = 0.1
DOUBLED_RATIO_THRESHOLD = 1.8

LIKELY_CAUSES = {
    "offline": "a table cannot be read",
    "empty": "the day's load did not run",
    "short": "the load is partial or running late",
    "doubled": "the day was loaded twice, or the stage before lost it",
    "surplus": "repeated or stale rows were kept",
}

_SYMPTOM_SQL = f"""
    CASE
        WHEN sent IS NULL OR arrived IS NULL THEN 'offline'
        WHEN arrived <= {EMPTY_RATIO_THRESHOLD} * sent THEN 'empty'
        WHEN arrived < sent THEN 'short'
        WHEN arrived >= {DOUBLED_RATIO_THRESHOLD} * sent THEN 'doubled'
        ELSE 'surplus'
    END"""


def diagnose(
    verdicts: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return each failed day's symptom `pattern` and the likely cause of its first symptom."""
    failed_steps = with_sql_columns(
        build_step_trace(verdicts, tolerance).filter("NOT passed"), symptom=_SYMPTOM_SQL
    )
    sorted_findings = (
        "sort_array(collect_list(struct(step_no, stage || ' ' || symptom AS finding)))"
    )
    return failed_steps.groupBy(SYSTEM_DAY_KEY).agg(
        *columns(
            pattern=f"array_join({sorted_findings}.finding, ' + ')",
            first_stage="min_by(stage, step_no)",
            first_gap="min_by(try_subtract(arrived, sent), step_no)",
        ),
        case_when(F.min_by("symptom", "step_no"), LIKELY_CAUSES).alias("likely_cause"),
    )


def with_cluster_sizes(diagnoses: DataFrame) -> DataFrame:
    """Add the number of days and tenants that share each row's pattern."""
    cluster_sizes = diagnoses.groupBy("pattern").agg(
        F.count("*").alias("cluster_days"),
        F.count_distinct("client_id").alias("cluster_tenants"),
    )
    # Broadcast because the join key is skewed and there are at most 6^5 patterns (five stages,
    # each with one of five symptoms or none).
    return diagnoses.join(F.broadcast(cluster_sizes), "pattern").select(
        *diagnoses.columns, "cluster_days", "cluster_tenants"
    )
