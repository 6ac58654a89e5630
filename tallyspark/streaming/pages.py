"""Streaming job that parses each API response once, on arrival.

Response bodies are the most expensive input of a verification run, and a daily run over a 30-day
window would parse each one 30 times. This job stores the few per-page metrics that the counts need.
"""

from pyspark.sql import DataFrame

from tallyspark.operators.alignment import PAGE_FACTS
from tallyspark.operators.api_counts import parse_count_pages
from tallyspark.operators.paging import PAGE_KEYS, get_latest_fetches
from tallyspark.sinks.folder import Folder
from tallyspark.sinks.table import StoredTable, create_empty_df
from tallyspark.sources.tables import Tables
from tallyspark.streaming.batch_log import BatchLog
from tallyspark.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def keep_page_facts(
    tables: Tables, out: Folder, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain `page_facts`: the count metrics from the latest fetch of each page."""
    calls_df = tables.stream("api_pages", pace.files_per_batch)
    table = StoredTable(out / PAGE_FACTS, ["sale_date"])
    page_log = BatchLog(table, PAGE_KEYS, _get_latest_pages, pace.fold_after)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        page_log.add(parse_count_pages(batch_df), batch_id)

    run_stream(calls_df, "append", write_batch, table, pace)
    return page_log.read_or(
        parse_count_pages(create_empty_df(tables.spark, calls_df.schema))
    )


def with_stored_page_facts(tables: Tables, out: Folder) -> Tables:
    """Process any new API calls and return `tables` with the stored page facts as an override."""
    return tables.with_overrides(**{PAGE_FACTS: keep_page_facts(tables, out)})


def _get_latest_pages(pages: DataFrame) -> DataFrame:
    return get_latest_fetches(pages, pages.drop(*PAGE_KEYS, "fetch_id").columns).select(
        pages.columns
    )
