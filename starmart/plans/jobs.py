"""Jobs: one function per warehouse table, audit and report, each taking ``(spark, extracts_root)``.

Table jobs build their table from the raw extracts in ``extracts_root`` and publish it; fact jobs build
against the published dimensions. Reports read the published tables of the application's warehouse
(built on first use), and audits read the staged tables, before any narrowing cast.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import audits as A
from starmart.plans import backlog as B
from starmart.plans import comparison as CO
from starmart.plans import customers as C
from starmart.plans import dimensions as D
from starmart.plans import extract_loads as E
from starmart.plans import facts as FF
from starmart.plans import features as FE
from starmart.plans import history as H
from starmart.plans import incremental as I
from starmart.plans import marketplace as M
from starmart.plans import models as ML
from starmart.plans import orders as O
from starmart.plans import recommendations as RE
from starmart.plans import regions as G
from starmart.plans import reports as R
from starmart.plans import sales as SL
from starmart.plans import validation as V
from starmart.plans import warehouse as WH
from starmart.plans.schema import DIMENSIONS, FACTS, conform, ddl
from starmart.session import scratch_root
from starmart.sources.extracts import Extracts
from starmart.sources.rate_feed import quarantined_payloads
from starmart.streaming import jobs as S


def _x(spark: SparkSession, root: str) -> Extracts:
    return Extracts(spark, root)


def _ten(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {n: tables[n] for n in (*DIMENSIONS, *FACTS)}


# -- tables ----------------------------------------------------------------------------------------
def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return WH.publish_table(spark, root, "dim_customer")


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return WH.publish_table(spark, root, "dim_product")


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    return WH.publish_table(spark, root, "dim_location")


def dim_seller(spark: SparkSession, root: str) -> DataFrame:
    return WH.publish_table(spark, root, "dim_seller")


def dim_order_status(spark: SparkSession, root: str) -> DataFrame:
    return WH.publish_table(spark, root, "dim_order_status")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return WH.publish_table(spark, root, "dim_date")


def dim_fx_rate(spark: SparkSession, root: str) -> DataFrame:
    return WH.publish_table(spark, root, "dim_fx_rate")


def fact_order_item(spark: SparkSession, root: str) -> DataFrame:
    return WH.publish_table(spark, root, "fact_order_item")


def fact_payment(spark: SparkSession, root: str) -> DataFrame:
    return WH.publish_table(spark, root, "fact_payment")


def fact_review(spark: SparkSession, root: str) -> DataFrame:
    return WH.publish_table(spark, root, "fact_review")


def monthly_price_index(spark: SparkSession, root: str) -> DataFrame:
    return D.monthly_price_index(_x(spark, root).table("inflation", positioned=False))


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of this application's warehouse, which reports then read; rows published per table."""
    return WH.refresh_session_warehouse(spark, root)


def _applied_extracts(spark: SparkSession, root: str, first_day: str) -> E.ExtractWarehouse:
    x, wh = _x(spark, root), E.ExtractWarehouse(spark, scratch_root(spark, "extract-warehouse", root))
    wh.first_load(x, x.table("order_headers", positioned=False).where(F.col("order_purchase_timestamp") < F.lit(first_day).cast("timestamp_ntz")))
    wh.apply_extracts(x, x.table("order_extracts", positioned=False))
    return wh


def warehouse_incremental_refresh(spark: SparkSession, root: str, first_day: str = "2018-07-01") -> DataFrame:
    """Load the orders purchased before ``first_day``, then apply each order extract; totals after every extract.

    A further call goes on after the last applied extract.
    """
    return _applied_extracts(spark, root, first_day).extract_report()


def warehouse_compare(spark: SparkSession, root: str, first_day: str = "2018-07-01") -> DataFrame:
    """What all order extracts together changed in the tables of the first load; see ``comparison.compare_versions``."""
    wh = _applied_extracts(spark, root, first_day)
    first, *_, last = wh.versions()
    return CO.compare_versions(_ten(wh.tables(first)), _ten(wh.tables(last)), scratch_root(spark, "comparison", root, uuid.uuid4().hex))


def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    return WH.publish_result(spark, root, "dim_customer_history", H.dimension_history(_x(spark, root).table("customer_extracts")))


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    return H.order_status_history(_x(spark, root).table("order_extracts"))


# -- audits ----------------------------------------------------------------------------------------
def audit_not_null(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_not_null(_ten(WH.staged_tables(spark, root)))


def audit_domain(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_domain(_ten(WH.staged_tables(spark, root)))


def audit_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_primary_key(_ten(WH.staged_tables(spark, root)))


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_foreign_keys(_ten(WH.staged_tables(spark, root)))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.table_profile(_ten(WH.published_tables(spark, root)))


def lookup_rejects(spark: SparkSession, root: str) -> DataFrame:
    rejects = FF.lookup_rejects(_x(spark, root), WH.published_dimensions(spark, root))
    return WH.publish_result(spark, root, "lookup_rejects", rejects)


def lookup_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.lookup_reject_summary(FF.lookup_rejects(_x(spark, root), WH.published_dimensions(spark, root)))


def payment_dedup_loss(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    every = FF.fact_payment(x.payments, x.table("order_headers", positioned=False), WH.published_dimensions(spark, root), dedupe=False)
    return R.payment_dedup_loss(WH.published_tables(spark, root, (PAYS, "dim_date")), every)


def business_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return R.business_id_conflicts(WH.published_tables(spark, root, ("dim_customer", "dim_product", "dim_seller")))


def source_validation(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    quarantine = WH.publish_result(spark, root, "source_quarantine", V.quarantine_rows(x))
    return WH.publish_result(spark, root, "source_validation", V.rule_counts(x, quarantine))


# -- rate feed -------------------------------------------------------------------------------------
def rate_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    payloads = _x(spark, root).table("rate_payloads", positioned=False)
    WH.publish_result(spark, root, "rate_quarantine", quarantined_payloads(payloads))
    return WH.publish_result(spark, root, "rate_quotes", O.rate_feed_quotes(payloads))


def rate_request_windows(spark: SparkSession, root: str) -> DataFrame:
    return O.rate_request_windows(_x(spark, root).table("rate_payloads", positioned=False))


def rate_feed_backfill(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return O.rate_feed_backfill(x.table("order_headers", positioned=False), x.table("rate_payloads", positioned=False))


def fact_payment_all_rows(spark: SparkSession, root: str) -> DataFrame:
    """The payment fact without projection de-duplication: one row per payment row and customer record."""
    x = _x(spark, root)
    rows = FF.fact_payment(x.payments, x.table("order_headers", positioned=False), WH.published_dimensions(spark, root), dedupe=False)
    return conform(rows, "fact_payment")


def order_rate_asof(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return O.order_rate_asof(x.table("order_headers", positioned=False), x.table("rate_payloads", positioned=False))


# -- orders and persons ----------------------------------------------------------------------------
def order_delivery_measures(spark: SparkSession, root: str) -> DataFrame:
    return O.order_delivery_measures(_x(spark, root).table("order_headers", positioned=False))


def order_lifecycle_times(spark: SparkSession, root: str) -> DataFrame:
    return O.order_lifecycle_times(_x(spark, root).table("order_headers", positioned=False))


def order_features_asof(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    features = FE.order_features_asof(x.table("order_headers", positioned=False), x.table("order_items", positioned=False), x.customers, x.table("reviews", positioned=False))
    return WH.publish_result(spark, root, "order_features", features)


def late_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    orders, lines = x.table("order_headers", positioned=False), x.table("order_items", positioned=False)
    examples = ML.delivery_examples(orders, lines, order_features_asof(spark, root), x.customers, x.sellers)
    return ML.late_delivery_model(WH.publish_result(spark, root, "delivery_examples", examples))


def review_text_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return ML.review_text_sentiment(_x(spark, root).table("reviews", positioned=False))


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    sold = ML.daily_category_lines(x.table("order_headers", positioned=False), x.table("order_items", positioned=False), x.table("products", positioned=False))
    return ML.demand_forecast(WH.publish_result(spark, root, "daily_category_lines", sold))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Five products for every person, learnt from all purchases and reviews."""
    x = _x(spark, root)
    bought = RE.purchases(x.table("order_headers", positioned=False), x.order_items, x.customers, x.table("reviews", positioned=False))
    return RE.product_recommendations(bought)


def delivery_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return B.delivery_backlog_daily(x.table("order_headers", positioned=False), x.customers)


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    return O.order_status_funnel(_x(spark, root).table("order_headers", positioned=False))


def repeated_review_ids(spark: SparkSession, root: str) -> DataFrame:
    return O.repeated_review_ids(_x(spark, root).reviews)


def order_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return O.order_payment_reconciliation(x.table("order_headers", positioned=False), x.order_items, x.table("payments", positioned=False))


def repeat_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return C.repeat_customer_rate(x.table("order_headers", positioned=False), x.customers)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return C.customer_cohort_retention(x.table("order_headers", positioned=False), x.customers)


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return C.customer_rfm(x.table("order_headers", positioned=False), x.customers, x.table("payments", positioned=False))


def delivery_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return C.delivery_time_percentiles(x.table("order_headers", positioned=False), x.customers)


def approx_delivery_quantiles(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return C.approx_delivery_quantiles(x.table("order_headers", positioned=False), x.customers)


def approx_daily_buyers(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return C.approx_daily_buyers(x.table("order_headers", positioned=False), x.customers)


def customer_location_match(spark: SparkSession, root: str) -> DataFrame:
    t = WH.published_dimensions(spark, root)
    return C.customer_location_match(t.dim_customer, t.dim_location)


def location_match_normalized(spark: SparkSession, root: str) -> DataFrame:
    t = WH.published_dimensions(spark, root)
    return C.location_match_normalized(t.dim_customer, t.dim_location)


def location_clusters(spark: SparkSession, root: str) -> DataFrame:
    return G.location_clusters(WH.published_dimensions(spark, root).dim_location)


# -- marketplace -----------------------------------------------------------------------------------
def seller_product_components(spark: SparkSession, root: str) -> DataFrame:
    return M.seller_product_components(_x(spark, root).table("order_items", positioned=False))


def heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    return M.heavy_hitter_products(_x(spark, root).table("order_items", positioned=False))


# -- warehouse reports -----------------------------------------------------------------------------
def _report(fn, *tables: str):
    """A job running report ``fn`` over the published ``tables`` (built first when missing)."""

    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(WH.published_tables(spark, root, tables))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


ITEMS, PAYS, REVIEWS = "fact_order_item", "fact_payment", "fact_review"

payments_by_quarter_type = _report(R.payments_by_quarter_type, PAYS, "dim_date")
seller_late_delivery_rate = _report(R.seller_late_delivery_rate, ITEMS, "dim_seller")
delay_vs_review_score = _report(R.delay_vs_review_score, ITEMS, REVIEWS)
seller_rating_summary = _report(R.seller_rating_summary, ITEMS, "dim_seller", REVIEWS)
review_response_by_month = _report(R.review_response_by_month, REVIEWS, "dim_date")
seller_monthly_scorecard = _report(R.seller_monthly_scorecard, ITEMS, "dim_seller", "dim_date", REVIEWS)
monthly_revenue_by_state = _report(R.monthly_revenue_by_state, ITEMS, "dim_date", "dim_customer")
category_sales_ranking = _report(R.category_sales_ranking, ITEMS, "dim_date", "dim_product")
top_sellers_by_revenue = _report(R.top_sellers_by_revenue, ITEMS, "dim_seller")
real_vs_nominal_revenue = _report(R.real_vs_nominal_revenue, ITEMS, "dim_date")
running_revenue_by_month = _report(R.running_revenue_by_month, ITEMS, "dim_date")
fx_exposure_monthly = _report(R.fx_exposure_monthly, "dim_fx_rate", PAYS, "dim_date")
payment_mix_by_installments = _report(R.payment_mix_by_installments, PAYS)
freight_share_by_route = _report(R.freight_share_by_route, ITEMS, "dim_seller", "dim_customer")
sales_cube = _report(SL.sales_cube, ITEMS, "dim_date", "dim_customer", "dim_product")
like_for_like_price_index = _report(SL.like_for_like_price_index, ITEMS, "dim_date", "dim_product", WH.PRICE_INDEX)
zip_centroids = _report(R.zip_centroids, "dim_location")


def seller_customer_distance(spark: SparkSession, root: str) -> DataFrame:
    tables = WH.published_tables(spark, root, (ITEMS, "dim_seller", "dim_customer", "dim_location"))
    return R.seller_customer_distance(tables, _x(spark, root).table("order_headers", positioned=False))


# -- streams ---------------------------------------------------------------------------------------
def _stream_out(spark: SparkSession, root: str, name: str) -> str:
    """A stream's own folder: a further call goes on from its checkpoint."""
    return scratch_root(spark, "streams", root, name)


def review_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    return S.review_dedup(spark, root, _stream_out(spark, root, "review_stream_dedup"))


def late_delivery_stream(spark: SparkSession, root: str) -> DataFrame:
    return S.late_delivery_alerts(spark, root, _stream_out(spark, root, "late_delivery_stream"))


def order_item_stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    orders = _x(spark, root).table("order_headers", positioned=False)
    return S.daily_line_revenue(spark, root, orders, _stream_out(spark, root, "order_item_stream_daily_revenue"))


def rate_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    return S.rate_upsert(spark, root, _stream_out(spark, root, "rate_stream_upsert"))


# -- incremental loads -----------------------------------------------------------------------------
def fact_order_item_incremental(spark: SparkSession, root: str, days_per_job: int = 92) -> DataFrame:
    """The order-line fact appended one purchase day at a time (days committed in date order).

    A further call goes on after the last committed day.
    """
    x = _x(spark, root)
    work = scratch_root(spark, "incremental", root)
    cands = I.stage_candidates(
        x.order_items, x.table("order_headers", positioned=False), WH.published_dimensions(spark, root), f"{work}/_candidates"
    )
    table = I.DailyFactTable(spark, f"{work}/fact_order_item")
    out = I.run_daily_batches(table, cands, days_per_job=days_per_job)
    return out if out is not None else spark.createDataFrame([], ddl("fact_order_item"))
