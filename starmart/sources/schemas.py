"""Declared schemas of the eleven raw extracts, in column order."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _TS, _D, _I, _DT = T.StringType(), T.TimestampNTZType(), T.DoubleType(), T.IntegerType(), T.DateType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "order_headers": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S), ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS), ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ),
    "order_items": _schema(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _TS), ("price", _D), ("freight_value", _D),
    ),
    "payments": _schema(
        ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S), ("payment_installments", _I),
        ("payment_value", _D),
    ),
    "reviews": _schema(
        ("review_id", _S), ("order_id", _S), ("review_score", _I), ("review_comment_title", _S),
        ("review_comment_message", _S), ("review_creation_date", _TS), ("review_answer_timestamp", _TS),
    ),
    "customers": _schema(
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _S), ("customer_city", _S),
        ("customer_state", _S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", _S), ("geolocation_lat", _D), ("geolocation_lng", _D),
        ("geolocation_city", _S), ("geolocation_state", _S),
    ),
    "products": _schema(
        ("product_id", _S), ("product_category_name", _S), ("product_name_lenght", _D),
        ("product_description_lenght", _D), ("product_photos_qty", _D), ("product_weight_g", _D),
        ("product_length_cm", _D), ("product_height_cm", _D), ("product_width_cm", _D),
    ),
    "sellers": _schema(("seller_id", _S), ("seller_zip_code_prefix", _S), ("seller_city", _S), ("seller_state", _S)),
    "category_names": _schema(("product_category_name", _S), ("product_category_name_english", _S)),
    "inflation": _schema(("period", _S), ("monthly_pct", _D)),
    "rate_payloads": _schema(
        ("window_start", _DT), ("window_end", _DT), ("fetched_at", _TS), ("http_status", _I), ("body", _S),
    ),
}
