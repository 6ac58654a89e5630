"""Explicit schemas for all input tables. Schema inference is never used."""

SCHEMAS = {
    "tenants": """
        client_id bigint, client_name string, is_active boolean, is_deleted boolean,
        offline_tables array<string>""",
    "crm_credentials": "credential_id bigint, client_id bigint, crm_id bigint, crm_name string",
    "tenant_status": "client_id bigint, timezone string, data_verified boolean",
    "api_pages": """
        fetch_id bigint, client_id bigint, crm_name string, sale_date date, attempt int,
        request string, page_no int, http_status int, fetched_at timestamp_ntz, body string""",
    "order_drops": """
        client_id bigint, feed string, snapshot_date date, file_name string, row_no int,
        order_id string, transaction_id string, date_of_sale string, is_test string,
        bill_email string""",
    "wh_orders": """
        client_id bigint, order_id string, line_no int, ancestor_order_id string,
        date_of_sale date, order_total decimal(18,2), is_approved boolean, is_test boolean,
        is_exclude boolean, is_test_actual string, start_date date, end_date date,
        loaded_at timestamp_ntz""",
    "wh_transactions": """
        client_id bigint, crm_name string, transaction_id string, order_id string,
        txn_type string, amount decimal(18,2), date_created timestamp_ntz, end_date date""",
    "an_orders": """
        client_id bigint, order_id string, line_no int, date_of_sale date,
        order_total decimal(18,2), is_test int, is_exclude int, start_date date, end_date date,
        synced_at timestamp_ntz""",
    "an_enriched": """
        client_id bigint, order_id string, date_of_sale date, report_date date, kind string,
        row_kind string, refund_type string, is_approved boolean, is_test int, is_exclude int,
        order_total decimal(18,2), built_at timestamp_ntz""",
    "dispute_events": """
        dispute_id bigint, feed string, client_id bigint, order_id string, event_date date,
        source string, amount decimal(18,2), received_at timestamp_ntz""",
    "billing_objects": "object_id string, object_type string, client_id bigint, body string",
    "board_records": """
        record_id string, view_position bigint, client_id bigint, new_pricing_model boolean,
        revenue decimal(18,2), price_tier int, last_payment_date date, notes string""",
}

# Feeds in order_drops: a day's initial export, and later updates to any day.
INITIAL = "initial"
UPDATED = "updated"

# Join keys for each reconciliation grain. An order ID is unique only within its tenant.
TENANT_DAY_KEY = ["client_id", "sale_date"]
SYSTEM_DAY_KEY = ["client_id", "crm_name", "sale_date"]
ORDER = ["client_id", "order_id"]
ORDER_DAY_KEY = ["client_id", "sale_date", "order_id"]
LINE_KEY = ["client_id", "order_id", "line_no"]
LINE_VERSION_KEY = [*LINE_KEY, "start_date"]

# Decimal types for monetary amounts and their sums.
MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"
