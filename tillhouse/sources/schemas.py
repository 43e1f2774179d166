"""Declared schemas of the order system's documents and the bonus system's tables."""

RESTAURANT_DOCS_SCHEMA = """
    _id string, update_ts timestamp_ntz, name string,
    menu array<struct<_id string, name string, price decimal(19,5), category string>>,
    polled_ts timestamp_ntz
"""
USER_DOCS_SCHEMA = "_id string, update_ts timestamp_ntz, login string, name string, phone string, polled_ts timestamp_ntz"
ORDER_DOCS_SCHEMA = """
    _id string, update_ts timestamp_ntz, date string, final_status string,
    restaurant struct<id string>, user struct<id string>, cost decimal(19,5),
    order_items array<struct<id string, name string, price decimal(19,5), quantity int>>,
    statuses array<struct<status string, status_ts timestamp_ntz>>,
    note string, polled_ts timestamp_ntz
"""
DOC_EXPORT_SCHEMA = "line_id bigint, collection_name string, json_text string"

OUTBOX_SCHEMA = (
    "id bigint, event_ts timestamp_ntz, event_type string, event_value string"
)
BONUS_USERS_SCHEMA = "id bigint, order_user_id string"
BONUS_RANKS_SCHEMA = "id bigint, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)"
WF_SETTINGS_SCHEMA = "id bigint, workflow_key string, workflow_settings string"

# Default values for amount columns missing from a ranks source.
RANK_DEFAULTS = {"bonus_percent": 0, "min_payment_threshold": 0}
