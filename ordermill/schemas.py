"""Column orders, rule codes, feature names and labels shared by the jobs."""

from __future__ import annotations

# Columns of the customer and product dimensions, in output order.
CUSTOMER_COLUMNS = ["customer_id", "name", "age", "city", "signup_date"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "subcategory", "price", "cost"]

# The eight order columns as delivered, in file order.
ORDER_FEED_COLUMNS = [
    "order_id", "customer_id", "product_id", "order_date",
    "quantity", "price", "discount", "payment_method",
]

# Order columns after dedup; the survivor of an order_id is the first row in
# ascending order of these columns with NULLs last.
ORDER_TIEBREAK = [
    "customer_id", "product_id", "order_date", "quantity",
    "price", "discount", "payment_method",
]

# The order fact (and staging) columns, in fixed order.
FACT_COLUMNS = [
    "order_id", "customer_id", "product_id", "order_date", "quantity", "price",
    "discount", "gross_amount", "net_amount", "payment_method", "etl_loaded_at",
]

# Columns compared when an upsert decides whether a matched row changed.
FACT_VALUE_COLUMNS = ["product_id", "order_date", "quantity", "price", "discount", "payment_method"]

FACT_KEYS = ["order_id", "customer_id"]

# Quality rule codes in the order they are joined into rejection_reason.
RULE_CODES = [
    "NULL_ORDER_ID",
    "NULL_CUSTOMER_ID",
    "NULL_PRODUCT_ID",
    "NULL_ORDER_DATE",
    "INVALID_QUANTITY",
    "INVALID_PRICE",
    "DUPLICATE_ORDER_ID",
]

REASON_SEPARATOR = ", "

EVENT_COLUMNS = [
    "event_id", "event_ts", "customer_id", "session_id", "event_type",
    "product_id", "device", "props", "source_file",
]
# Survivor order for events sharing an event_id.
EVENT_TIEBREAK = [
    "source_file", "event_ts", "customer_id", "session_id",
    "event_type", "product_id", "device", "props",
]

# Segmentation features, in the order the model expects.
FEATURES = [
    "age",
    "total_orders",
    "total_units",
    "total_spend",
    "average_order_value",
    "customer_lifetime_days",
    "recency_days",
]

# Segment labels by cluster number, as clusters are numbered after training
# (by mean spend: highest 1, middle 0, lowest 2).
DEFAULT_SEGMENT_LABELS = {
    1: "High-Value Customers",
    0: "Regular Customers",
    2: "Emerging Customers",
}
UNKNOWN_SEGMENT = "Unknown"
