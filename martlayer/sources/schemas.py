"""Declared column layouts of the source tables that arrive as tab-separated text.

Column order is the order of the fields in a landing line (the load day
``dt`` is not part of the line). Time columns are text in
'yyyy-MM-dd HH:mm:ss' and are validated as real times by the typed ingest.
"""

from __future__ import annotations

ORDER_INFO = [
    ("order_id", "bigint"), ("order_no", "string"), ("user_id", "bigint"),
    ("total_amount", "decimal(12,2)"), ("pay_amount", "decimal(12,2)"),
    ("freight_amount", "decimal(10,2)"), ("discount_amount", "decimal(10,2)"),
    ("coupon_id", "bigint"), ("order_status", "tinyint"), ("payment_method", "string"),
    ("payment_time", "string"), ("delivery_time", "string"), ("receive_time", "string"),
    ("receiver_name", "string"), ("receiver_phone", "string"), ("receiver_address", "string"),
    ("order_remark", "string"), ("create_time", "string"), ("update_time", "string"),
]

ORDER_DETAIL = [
    ("detail_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"),
    ("product_price", "decimal(10,2)"), ("product_quantity", "int"),
    ("total_amount", "decimal(12,2)"), ("create_time", "string"),
]

PAYMENT_INFO = [
    ("pay_id", "bigint"), ("order_id", "bigint"), ("pay_amount", "decimal(12,2)"),
    ("payment_method", "string"), ("payment_status", "tinyint"), ("transaction_id", "string"),
    ("pay_time", "string"), ("create_time", "string"), ("update_time", "string"),
]

# Source table name → (columns, time columns checked as real times).
LAYOUTS = {
    "order_info": (ORDER_INFO, {"payment_time", "delivery_time", "receive_time",
                                "create_time", "update_time"}),
    "order_detail": (ORDER_DETAIL, {"create_time"}),
    "payment_info": (PAYMENT_INFO, {"pay_time", "create_time", "update_time"}),
}


def ods_name(source_table: str) -> str:
    """Warehouse name of a source table: order_info → ods_order_info."""
    return f"ods_{source_table}"
