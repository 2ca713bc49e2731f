"""A warehouse that order extracts keep current, building only what their orders touch.

The order states and the three facts are stored by load and month. An extract's orders are compared with the states
before it; the rows of those that are new or changed are built anew and added in folders of their own, beside a list
of the orders and reviews whose earlier rows they replace. Readers leave replaced rows out, which only concerns the
months that have any. One manifest per extract then lists the folders that make up all tables. It is a single small
file, so readers see all ten tables of an extract or none, and a run that stops before it leaves unused folders and
nothing else. Folders never change, so the tables can be read as they were after any extract.

Rows keep their surrogate keys as long as they stay; new ones get higher keys.

Tables that grow with the data are joined by merging, never by sending one side to all executors: each of many loads
would pass it through Spark's driver.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans import dimensions as D
from starmart.plans import facts as FF
from starmart.plans.schema import DIMENSIONS, FACTS, conform, ddl, primary_key
from starmart.plans.warehouse import DIMENSION_BUILDERS, PRICE_INDEX, dimensions_from, run_parallel
from starmart.session import read_if_present, written
from starmart.sources.extracts import Extracts
from starmart.sources.schemas import EXTRACT_SCHEMAS

ORDERS = "order_states"
ORDER_COLUMNS = EXTRACT_SCHEMAS["order_headers"].names
# Dimensions that order states can change; the others stay as the first load built them.
FROM_ORDERS = {"dim_order_status": "status", "dim_date": "cal_date"}
# Tables whose rows later loads replace, with the column that tells which.
REPLACED_BY = {ORDERS: "order_id", "fact_order_item": "order_id", "fact_payment": "order_id", "fact_review": "review_id"}
MANIFEST = "number int, extract_date date, orders_changed bigint, table_name string, load string, month date, rows bigint, last_key bigint, replaced boolean"


class Part(NamedTuple):
    """One folder of a table: a month of a load, or all of a dimension. Later loads have ``replaced`` some of its rows or none."""

    load: str
    month: dt.date | None
    rows: int
    last_key: int
    replaced: bool = False


@dataclasses.dataclass
class Version:
    """The tables after the first load (number 0, without a date) or after one extract."""

    number: int
    extract_date: dt.date | None
    orders_changed: int
    parts: dict[str, list[Part]]

    def loads(self) -> list[str]:
        """Loads that added orders, oldest first; their names rise."""
        return sorted({p.load for p in self.parts[ORDERS]})


class Involved(NamedTuple):
    """What each extract of a run needs, found once for all of them and told apart by ``extract_date``.

    ``changed`` has the new states of orders, ``reviews`` all reviews of ``reviewed`` orders: those that share a review
    id with a changed one. ``replaced_reviews`` are the ids on changed orders.
    """

    changed: DataFrame
    order_items: DataFrame
    payments: DataFrame
    replaced_reviews: DataFrame
    reviewed: DataFrame
    reviews: DataFrame
    customers: DataFrame
    locations: DataFrame


def _of(rows: DataFrame, others: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is found in ``others``."""
    return rows.join(others.select(column).hint("merge"), column, "left_semi")


def _each(rows: DataFrame, days: DataFrame, column: str) -> DataFrame:
    """``rows`` with each ``extract_date`` that ``days`` has for their ``column``."""
    return rows.join(days.select(column, "extract_date").distinct().hint("merge"), column)


def _month(day: str) -> Column:
    return F.trunc(day, "month")


def _per_day(orders: DataFrame, n: Column) -> DataFrame:
    return orders.select("order_status", F.to_date("order_purchase_timestamp").alias("order_purchase_timestamp"), n.alias("n"))


def _counted(rows: DataFrame) -> DataFrame:
    """Number of orders per status and purchase day, without zeros."""
    return written(rows.groupBy("order_status", "order_purchase_timestamp").agg(F.sum("n").alias("n")).where("n > 0"), "orders-per-day")


class ExtractWarehouse:
    """The ten tables under ``root``, as of the first load and of every extract applied since."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[Version]:
        """All published versions, oldest first; a manifest has a row per table and month."""
        found = read_if_present(self.spark, f"{self.root}/_manifests", MANIFEST)
        versions: dict[int, Version] = {}
        for number, date, changed, table, *part in found.select(*(c.split()[0] for c in MANIFEST.split(", "))).collect() if found is not None else ():
            version = versions.setdefault(number, Version(number, date, changed, {}))
            version.parts.setdefault(table, [])
            if part[0] is not None:
                version.parts[table].append(Part(*part))
        return [versions[n] for n in sorted(versions)]

    def _publish(self, version: Version) -> None:
        rows = [
            (version.number, version.extract_date, version.orders_changed, table, *part)
            for table, parts in version.parts.items()
            for part in parts or [(None,) * 5]
        ]
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(f"{self.root}/_manifests/batch={uuid.uuid4().hex}")

    def _schema(self, name: str) -> str:
        if name == PRICE_INDEX:
            return "period date, pct double, cpi double, base_cpi double"
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EXTRACT_SCHEMAS["order_headers"]) if name == ORDERS else ddl(name)

    def _folders(self, name: str, parts: Sequence[Part]) -> DataFrame:
        """All rows in folders of a table, with the columns ``load`` and ``part_month`` that name them."""
        schema = f"{self._schema(name)}, load string, part_month date"
        if not parts:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/{name}/load={p.load}" + (f"/part_month={p.month}" if p.month else "") for p in parts]
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*paths)

    def _until(self, name: str, version: Version) -> DataFrame:
        """Rows of all loads up to ``version``, with ``until``: the first of these loads that replaces them, or null."""
        parts, column = version.parts[name], REPLACED_BY.get(name)
        rows = self._folders(name, [p for p in parts if not p.replaced]).withColumn("until", F.lit(None).cast("string"))
        old = [p for p in parts if p.replaced]
        if not old:
            return rows
        folder = f"{self.root}/replaced/{column}"
        told = self.spark.read.schema(f"{column} string, load string").option("basePath", folder).parquet(*(f"{folder}/load={n}" for n in version.loads()[1:]))
        loads = told.groupBy(column).agg(F.collect_set("load").alias("loads"))
        until = F.array_min(F.filter("loads", lambda load: load > F.col("load")))
        return rows.unionByName(self._folders(name, old).join(loads.hint("merge"), column, "left").withColumn("until", until).drop("loads"))

    def read(self, name: str, version: Version) -> DataFrame:
        """A table as of ``version``."""
        return self._until(name, version).where(F.col("until").isNull()).select(*(c.split()[0] for c in self._schema(name).split(", ")))

    def tables(self, version: Version | None = None) -> dict[str, DataFrame]:
        """The ten tables and the price index after ``version``, the latest by default."""
        version = version or self.versions()[-1]
        return {n: self.read(n, version) for n in (*DIMENSIONS, PRICE_INDEX, *FACTS)}

    def _write(self, name: str, load: str, rows: DataFrame, by_month: bool = True) -> list[Part]:
        path = f"{self.root}/{name}/load={load}"
        (rows.write.partitionBy("part_month") if by_month else rows.write).parquet(path)
        key = F.lit(0) if name in (ORDERS, PRICE_INDEX) else F.max(primary_key(name))
        back = self.spark.read.schema(f"{self._schema(name)}, part_month date").parquet(path)
        counts = back.groupBy("part_month").agg(F.count(F.lit(1)), key.cast("long")).collect()
        return [Part(load, *count) for count in counts]

    def _add(self, name: str, load: str, before: list[Part], rows: DataFrame, months: set[dt.date]) -> list[Part]:
        """Write the rows that a load adds; it replaces earlier ones in ``months`` only."""
        return [p._replace(replaced=p.replaced or p.month in months) for p in before] + self._write(name, load, rows)

    # -- loads ------------------------------------------------------------------------------------
    def first_load(self, x: Extracts, orders: DataFrame, fx_window: tuple[str, str] = D.FX_WINDOW) -> None:
        """Build all tables from ``orders`` and the other extracts in ``x``, unless that was done before."""
        if self.versions():
            return
        load = self._name(0)
        fixed = [n for n in (*DIMENSIONS, PRICE_INDEX) if n not in FROM_ORDERS]

        def build(name: str) -> list[Part]:
            table = DIMENSION_BUILDERS[name](x, fx_window)
            return self._write(name, load, table if name == PRICE_INDEX else conform(table, name), by_month=False)

        version = Version(0, None, 0, run_parallel({n: (lambda n=n: build(n)) for n in fixed}))
        version.parts[ORDERS] = self._write(ORDERS, load, orders.select(*ORDER_COLUMNS, _month("order_purchase_timestamp").alias("part_month")))
        states = self.read(ORDERS, version)
        dims = self._dimensions(x, fx_window, load, version, _counted(_per_day(states, F.lit(1))))
        version.parts |= run_parallel({
            "fact_order_item": lambda: self._add_fact("fact_order_item", load, [], FF.fact_order_item(x.order_items, states, dims), dims, set()),
            "fact_payment": lambda: self._add_fact("fact_payment", load, [], FF.fact_payment(x.payments, states, dims), dims, set()),
            "fact_review": lambda: self._add_fact("fact_review", load, [], FF.fact_review(x.reviews, states, dims), dims, set()),
        })
        version.orders_changed = sum(p.rows for p in version.parts[ORDERS])
        self._publish(version)

    def apply_extracts(self, x: Extracts, extracts: DataFrame, fx_window: tuple[str, str] = D.FX_WINDOW, stop_after: int | None = None) -> None:
        """Apply the extracts in ``extracts`` that are younger than the last applied one, by ascending ``extract_date``.

        Repeated rows and file order don't matter. ``stop_after`` ends the run after so many extracts; a later call goes on.
        """
        last = self.versions()[-1]
        young = extracts if last.extract_date is None else extracts.where(F.col("extract_date") > last.extract_date)
        days = [day for day, in young.select("extract_date").distinct().orderBy("extract_date").collect()][:stop_after]
        if days:
            involved = self._involved(x, young.where(F.col("extract_date") <= days[-1]), last)
            orders = _counted(_per_day(self.read(ORDERS, last), F.lit(1)))
            for day in days:
                orders = self._apply(x, fx_window, involved, day, orders)

    def _involved(self, x: Extracts, extracts: DataFrame, before: Version) -> Involved:
        # A review id may stand on several orders, and its first known one counts. So all orders with a review id of
        # an extract's order take part, with all their reviews, which are counted per order.
        ids = written(extracts.select("order_id").distinct(), "extracted-orders")
        reviews = x.reviews.select("ord", "review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp")
        near = _of(reviews.select("review_id", "order_id"), _of(reviews, ids, "order_id"), "review_id")
        near = written(near.select("order_id").unionByName(ids).distinct(), "near-orders")
        reviews = written(_of(reviews, near, "order_id"), "near-reviews")

        state = F.struct(*ORDER_COLUMNS[1:])
        known = _of(self.read(ORDERS, before), near, "order_id").select("order_id", F.lit(None).cast("date").alias("extract_date"), state.alias("state"))
        states = known.unionByName(extracts.groupBy("order_id", "extract_date").agg(F.max(state).alias("state")))
        states = states.withColumn("earlier", F.lag("state").over(Window.partitionBy("order_id").orderBy("extract_date")))
        states = written(states.where(F.col("extract_date").isNull() | ~F.col("state").eqNullSafe(F.col("earlier"))), "near-states")
        changed = states.where(F.col("extract_date").isNotNull()).select("order_id", "extract_date", "state.*", "earlier")

        replaced = written(_each(reviews, changed, "order_id").select("review_id", "extract_date").distinct(), "replaced-reviews")
        asked = _each(reviews.select("review_id", "order_id"), replaced, "review_id").select("order_id", F.col("extract_date").alias("day")).distinct()
        latest = F.max(F.struct("extract_date", "state.customer_id"))["customer_id"].alias("customer_id")
        until = F.col("extract_date").isNull() | (F.col("extract_date") <= F.col("day"))
        reviewed = states.select("order_id", "extract_date", "state").join(asked.hint("merge"), "order_id").where(until).groupBy("order_id", "day").agg(latest)
        reviewed = written(reviewed.withColumnRenamed("day", "extract_date"), "reviewed-orders")
        buyers = changed.select("customer_id", "extract_date").unionByName(reviewed.select("customer_id", "extract_date"))
        dims = {n: self.read(n, before) for n in ("dim_customer", "dim_location")}
        return Involved(changed=changed, replaced_reviews=replaced, reviewed=reviewed, **run_parallel({
            "order_items": lambda: written(_each(x.order_items, changed, "order_id"), "extracts-lines"),
            "payments": lambda: written(_each(x.payments, changed, "order_id"), "extracts-payments"),
            "reviews": lambda: written(_each(reviews, reviewed, "order_id"), "extracts-reviews"),
            "customers": lambda: written(_each(dims["dim_customer"], buyers, "customer_id"), "extracts-customers"),
            "locations": lambda: written(FF.first_locations(dims["dim_location"]), "first-locations"),
        }))

    def _apply(self, x: Extracts, fx_window: tuple[str, str], involved: Involved, day: dt.date, orders: DataFrame) -> DataFrame:
        """Apply one extract; ``orders`` counts them per status and day before it, the result after it."""
        before = self.versions()[-1]
        load = self._name(before.number + 1)
        own = Involved(*(f if n == "locations" else f.where(F.col("extract_date") == day).drop("extract_date") for n, f in involved._asdict().items()))
        news = own.changed.select(*ORDER_COLUMNS)
        earlier = own.changed.where(F.col("earlier").isNotNull()).select("earlier.*")
        months = {m for m, in earlier.select(_month("order_purchase_timestamp")).distinct().collect()}
        touched = {m for m, in own.reviews.select(_month("review_creation_date")).distinct().collect()}
        version = Version(before.number + 1, day, own.changed.count(), dict(before.parts))
        self._write_replaced(load, news, "order_id")
        self._write_replaced(load, own.replaced_reviews, "review_id")
        version.parts[ORDERS] = self._add(ORDERS, load, before.parts[ORDERS], news.withColumn("part_month", _month("order_purchase_timestamp")), months)
        orders = _counted(orders.unionByName(_per_day(news, F.lit(1))).unionByName(_per_day(earlier, F.lit(-1))))
        dims = self._dimensions(x, fx_window, load, version, orders)
        dims = dataclasses.replace(dims, dim_location=own.locations, dim_customer=own.customers.hint("merge"))

        def add(name: str, rows: DataFrame, months: set[dt.date]) -> list[Part]:
            return self._add_fact(name, load, before.parts[name], rows, dims, months)

        version.parts |= run_parallel({
            "fact_order_item": lambda: add("fact_order_item", FF.fact_order_item(own.order_items, news, dims), months),
            "fact_payment": lambda: add("fact_payment", FF.fact_payment(own.payments, news, dims), months),
            "fact_review": lambda: add("fact_review", _of(FF.fact_review(own.reviews, own.reviewed, dims), own.replaced_reviews, "review_id"), touched),
        })
        self._publish(version)
        return orders

    def _name(self, number: int) -> str:
        return f"{number:06d}-{uuid.uuid4().hex}"

    def _write_replaced(self, load: str, rows: DataFrame, column: str) -> None:
        """Write which orders or reviews a load builds anew."""
        rows.select(column).write.parquet(f"{self.root}/replaced/{column}/load={load}")

    def _dimensions(self, x: Extracts, fx_window: tuple[str, str], load: str, version: Version, orders: DataFrame) -> FF.Dimensions:
        """Bring the dimensions that follow the orders up to date in ``version``; returns all of them."""
        build = {"dim_order_status": lambda: D.dim_order_status(orders), "dim_date": lambda: D.dim_date(orders, x.table("reviews", positioned=False))}
        version.parts |= run_parallel({n: (lambda n=n: self._keyed_as_before(n, load, version.parts.get(n, []), build[n]())) for n in build})
        tables = {n: self.read(n, version) for n in (*DIMENSIONS, PRICE_INDEX)}
        tables |= {n: tables[n].hint("merge") for n in ("dim_customer", "dim_product", "dim_location")}
        return dimensions_from(tables, fx_window)

    def _add_fact(self, name: str, load: str, before: list[Part], rows: DataFrame, dims: FF.Dimensions, months: set[dt.date]) -> list[Part]:
        """Add a fact's new rows, with keys above all earlier ones."""
        key, highest = primary_key(name), max((p.last_key for p in before), default=0)
        calendar = dims.dim_date.select("time_sk", _month("cal_date").alias("part_month"))
        rows = conform(rows.withColumn(key, F.col(key) + highest), name).join(F.broadcast(calendar), "time_sk")
        return self._add(name, load, before, rows.select(*(c.split()[0] for c in ddl(name).split(", ")), "part_month"), months)

    def _keyed_as_before(self, name: str, load: str, before: list[Part], rows: DataFrame) -> list[Part]:
        """Write a dimension as small as a calendar or a vocabulary; rows known before keep their keys."""
        key, natural = primary_key(name), FROM_ORDERS[name]
        if before:
            known = self._folders(name, before).select(natural, F.col(key).alias("_known"))
            fresh = F.row_number().over(Window.partitionBy(F.col("_known").isNull()).orderBy(natural)) + max(p.last_key for p in before)
            rows = rows.join(known, natural, "left").withColumn(key, F.coalesce("_known", fresh))
        return self._write(name, load, conform(rows, name), by_month=False)

    # -- report -----------------------------------------------------------------------------------
    def extract_report(self) -> DataFrame:
        """One row per applied extract, from the tables as they were after it.

        Each row is read once, however many versions it belongs to: from its load until the one that replaces it.
        """
        versions = [v for v in self.versions() if v.extract_date is not None]
        sums = {
            "fact_order_item": {"lines": F.count(F.lit(1)), "revenue": F.sum("price"), "delivered_lines": F.count_if("is_delivered"), "late_lines": F.count_if("is_late")},
            "fact_payment": {"payments": F.count(F.lit(1)), "paid": F.sum("amount")},
            "fact_review": {"reviews": F.count(F.lit(1))},
        }
        rows = [(v.extract_date, v.orders_changed, max(v.loads(), default="")) for v in versions]
        dated = self.spark.createDataFrame(rows, "extract_date date, orders_changed bigint, last_load string")
        report = dated.drop("last_load")
        for name, measures in sums.items() if versions else ():
            each = self._until(name, versions[-1]).groupBy("load", "until").agg(*(c.alias(n) for n, c in measures.items()))
            held = (F.col("load") <= F.col("last_load")) & (F.col("until").isNull() | (F.col("until") > F.col("last_load")))
            total = each.join(F.broadcast(dated), held).groupBy("extract_date").agg(*(F.sum(n).alias(n) for n in measures))
            report = report.join(total, "extract_date", "left")
        kinds = {n: "decimal(22,2)" if n in ("revenue", "paid") else "bigint" for own in sums.values() for n in own}
        found = [F.coalesce(n, F.lit(0)) if n in report.columns else F.lit(0) for n in kinds]
        return report.select("extract_date", "orders_changed", *(c.cast(kind).alias(n) for c, (n, kind) in zip(found, kinds.items(), strict=True)))
