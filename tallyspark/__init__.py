"""Multi-tenant order reconciliation, feed freshness monitoring and revenue billing on Spark."""

from tallyspark.plans.period import Period
from tallyspark.scope import DateRange, Scope
from tallyspark.session import build_session
from tallyspark.sinks.folder import Folder
from tallyspark.sinks.table import StoredTable
from tallyspark.sources.tables import Tables

__all__ = [
    "DateRange",
    "Folder",
    "Period",
    "Scope",
    "StoredTable",
    "Tables",
    "build_session",
]
