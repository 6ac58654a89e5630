"""Jobs must produce the same results when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyspark.jobs import ingest, maintenance
from tallyspark.operators import lineage
from tests.compare import collect_rows
from tests.made_up import TODAY, days_ago


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it yields all its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made to fail")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def merge_twice(tables, out):
    ingest.merge_drop_snapshots(tables["order_drops"], days_ago(8), out)
    return ingest.merge_drop_snapshots(tables["order_drops"], TODAY, out)


def link_orders(tables, _out):
    return lineage.group_linked_orders(tables["wh_orders"], tables["order_drops"])


@pytest.mark.parametrize(
    "job", [maintenance.publish_snapshot, merge_twice, link_orders]
)
def test_task_retries_do_not_change_job_output(hostile, out, job):
    flaky_inputs = {
        name: fail_first_task_attempt(hostile[name])
        for name in ("wh_orders", "order_drops")
    }
    retried_df = job(hostile.with_overrides(**flaky_inputs), out / "retried")
    assert collect_rows(retried_df) == collect_rows(job(hostile, out / "smooth"))
