"""Explicit schemas for every table that is read or written. Schema inference is never used."""

INVOICE_LINES = (
    "invoice_no string, stock_code string, description string, quantity int, invoice_date string, "
    "unit_price decimal(18,4), customer_id bigint, country string"
)
INVOICE_FEED = f"message_id bigint, sent_at timestamp_ntz, {INVOICE_LINES}"
INVOICE_EXPORTS = "line_id bigint, file_name string, raw_line binary"
PRODUCT_CATALOG = "stock_code string, product_type string, brand string"
SEGMENT_CENTRES = "cluster_id bigint, segment string, recency_z double, frequency_z double, monetary_z double"
STRATEGY_RULES = "rule_no bigint, keyword string, strategy string"

CLEAN_LINES = (
    "invoice_no string, stock_code string, description string, quantity int, invoice_ts timestamp_ntz, "
    "unit_price decimal(18,4), customer_id bigint, country string, total_amount decimal(29,4)"
)
CLEAN_MESSAGES = f"message_id bigint, {CLEAN_LINES}"
MALFORMED_RECORDS = "file_name string, record string"
QUARANTINE = "line_id bigint, file_name string, reason string, record string"
CUSTOMER_FEATURES = "customer_id bigint, recency bigint, frequency bigint, monetary double, morning_ratio double, night_ratio double"
CUSTOMER_SEGMENTS = f"{CUSTOMER_FEATURES}, cluster_id bigint, segment string"
MONTHLY_RFM = (
    "customer_id bigint, recency bigint, frequency bigint, monetary double, month date"
)
PRODUCT_FEATURES = (
    "stock_code string, purchase_frequency bigint, avg_order_quantity double"
)
ITEMSETS = "items array<string>, freq bigint, n_baskets bigint"
ITEMSET_FILE = "items string, freq bigint, n_baskets bigint, support double"
SEGMENT_STRATEGIES = (
    "cluster_id bigint, segment string, repurchase_rate double, strategy string"
)
AUDIENCES = "customer_id bigint, cluster_id bigint, strategy string, segment string"
PREDICTIONS = "customer_id bigint, label int, prediction int, probability double"
FORECAST = "customer_id bigint, probability double"
