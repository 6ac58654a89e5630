"""Break verdicts down into one count comparison per pipeline stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.logic import case_when
from tallyspark.functions.tolerance import (
    DEFAULT_TOLERANCE,
    MIN_RATIO_PCT,
    Tolerance,
    abs_difference,
    strict_greatest,
    ratio_pct,
)
from tallyspark.operators.checks import ERROR
from tallyspark.scope import FLAGGED, IDLIST
from tallyspark.sources.schemas import SYSTEM_DAY_KEY

# Comparison rules: tolerance in both directions, tolerance on shortfalls only, or a minimum ratio.
TWO_SIDED = "two_sided"
SHORTFALL = "shortfall"
RATIO = "ratio"

# (stage, source count, target count, rule or NULL), in pipeline order.
_STEPS = (
    (
        "drops",
        "api_count",
        "drop_total",
        f"if(crm_name = '{IDLIST}', '{SHORTFALL}', NULL)",
    ),
    (
        "staging",
        "api_total",
        "staged_count",
        f"if(crm_name = '{FLAGGED}', '{RATIO}', NULL)",
    ),
    (
        "warehouse",
        "coalesce(drop_non_test, api_count)",
        "db_count",
        f"if(crm_name = '{FLAGGED}', '{RATIO}', if(step_failed IS NULL, '{TWO_SIDED}', NULL))",
    ),
    ("analytics", "wh_count", "an_count", f"'{TWO_SIDED}'"),
    ("enriched", "an_count", "enriched_count", f"'{TWO_SIDED}'"),
)


def build_step_trace(
    verdicts: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Unpivot full verdicts to one row per comparison, with its counts, threshold and result.

    A day passes if all of its rows pass. ERROR days produce no rows because nothing was compared.
    """
    stack_args = ", ".join(
        f"{step_no}, '{stage}', {rule}, {source}, {target}"
        for step_no, (stage, source, target, rule) in enumerate(_STEPS, start=1)
    )
    comparisons = verdicts.filter(F.col("status") != ERROR).selectExpr(
        *SYSTEM_DAY_KEY,
        f"stack({len(_STEPS)}, {stack_args}) AS (step_no, stage, rule, sent, arrived)",
    )
    source, target = F.col("sent"), F.col("arrived")
    volume = case_when("rule", {TWO_SIDED: strict_greatest(source, target)}, source)
    shortfall = strict_greatest(source, target) - target
    max_loss_pct = 100.0 - MIN_RATIO_PCT
    pass_conditions = {
        TWO_SIDED: tolerance.agree(source, target),
        SHORTFALL: tolerance.keeps_up(source, target),
        RATIO: ratio_pct(target, source) >= MIN_RATIO_PCT,
    }
    return comparisons.filter("rule IS NOT NULL").withColumns(
        {
            "difference": case_when(
                "rule", {TWO_SIDED: abs_difference(source, target)}, shortfall
            ),
            "allowed": case_when(
                "rule", {RATIO: source * max_loss_pct / 100}, tolerance.allowed(volume)
            ),
            "allowed_pct": case_when(
                "rule", {RATIO: max_loss_pct}, tolerance.allowed_pct(volume)
            ),
            "passed": case_when("rule", pass_conditions),
        }
    )
