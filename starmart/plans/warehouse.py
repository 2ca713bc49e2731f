"""Staging, auditing and publishing the ten warehouse tables.

A refresh builds every table into a staging folder of its run, audits the staged tables, and only then
publishes: each table is written with its declared types into a new versioned folder, and the versions
are recorded in an append-only log (dimensions first, then facts). Readers resolve a table to its latest
published version, so a published table never changes under a reader, nothing is deleted, and a refresh
stopped at any point leaves the previous versions in place.

The log also records every completed staging write. Restarting a refresh with the same ``run_id``
skips the tables its log already holds; the builders are deterministic, so the result is the same as
one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.operators import audits as A
from starmart.plans import dimensions as D
from starmart.plans import facts as FF
from starmart.plans.schema import DIMENSIONS, FACTS, FOREIGN_KEYS, TABLES, conform
from starmart.session import read_if_present, scratch_root
from starmart.sources.extracts import Extracts

PRICE_INDEX = "price_index"
AUDITS = ("audit_not_null", "audit_domain", "audit_primary_key", "audit_foreign_keys")
LOG_SCHEMA = "kind string, table_name string, run_id string, path string, rows bigint, logged_at timestamp_ntz"

# Independent tables are written as concurrent Spark jobs; small jobs then share the executors instead
# of running one after another.
PARALLEL_JOBS = 8
_LOG_LOCK = threading.Lock()


def run_parallel(tasks: dict[str, Callable[[], object]], workers: int = PARALLEL_JOBS) -> dict[str, object]:
    """Run independent job-submitting callables on a thread pool; results by name, errors re-raised."""
    if len(tasks) <= 1 or workers <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# Log entries read or written by this process, per warehouse root. Every ``Warehouse`` object of a
# root shares them, so a refresh and a reader in the same process agree without re-reading the log.
_LOGS: dict[str, list[tuple]] = {}
_READS: dict[tuple[str, str], DataFrame] = {}


class Warehouse:
    """Versioned Parquet tables under ``root`` with an append-only log of staged and published versions.

    ``new=True`` declares a root this process has just created (no log to read yet).
    """

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        if new:
            _LOGS.setdefault(self.root, [])

    # -- paths ------------------------------------------------------------------------------------
    def staged_path(self, run_id: str, name: str) -> str:
        return f"{self.root}/staging/{run_id}/{name}"

    def version_path(self, name: str, run_id: str) -> str:
        return f"{self.root}/tables/{name}/version={run_id}"

    def audit_path(self, run_id: str, name: str) -> str:
        return f"{self.root}/audits/{run_id}/{name}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    # -- log --------------------------------------------------------------------------------------
    def log(self) -> list[tuple]:
        """All log entries ``(kind, table_name, run_id, path, rows, logged_at)``; read once per process."""
        if self.root not in _LOGS:
            _LOGS[self.root] = self.reload()
        return _LOGS[self.root]

    def reload(self) -> list[tuple]:
        """Read the log from storage, picking up entries written by other processes."""
        log = read_if_present(self.spark, self.log_path, LOG_SCHEMA)
        entries = [] if log is None else [tuple(r) for r in log.select(*[f.split()[0] for f in LOG_SCHEMA.split(", ")]).collect()]
        _LOGS[self.root] = entries
        return entries

    def record(self, entries: list[tuple[str, str, str, str, int]]) -> None:
        """Append entries ``(kind, table_name, run_id, path, rows)`` to the log in one small write."""
        at = _now()
        rows = [(*e, at) for e in entries]
        # Every append gets its own folder, so concurrent writers never share a commit directory.
        batch = f"{self.log_path}/batch={uuid.uuid4().hex}"
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(batch)
        with _LOG_LOCK:
            self.log().extend(rows)

    def logged(self, kind: str, name: str, run_id: str) -> tuple | None:
        for e in self.log():
            if e[0] == kind and e[1] == name and e[2] == run_id:
                return e
        return None

    # -- io ---------------------------------------------------------------------------------------
    def read(self, path: str) -> DataFrame:
        """Read a staged or published folder. Folders never change once written (each run and version
        has its own), so the DataFrame is kept and reused for later reads of the same path."""
        key = (self.spark.sparkContext.applicationId, path)
        if key not in _READS:
            _READS[key] = self.spark.read.parquet(path)
        return _READS[key]

    def _write(self, df: DataFrame, path: str) -> int:
        """Write ``df`` to a folder of this run; the row count is observed in the same pass."""
        obs = Observation()
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        return int(obs.get["rows"])

    def stage(self, run_id: str, name: str, build: Callable[[], DataFrame] | DataFrame) -> DataFrame:
        """Stage a table for ``run_id`` unless the log shows it was staged already; returns the staged rows.

        ``build`` is called only when the table still has to be staged (building a keyed table already
        runs jobs, since its rows are checkpointed before numbering).
        """
        path = self.staged_path(run_id, name)
        if self.logged("staged", name, run_id) is None:
            rows = self._write(build() if callable(build) else build, path)
            self.record([("staged", name, run_id, path, rows)])
        return self.read(path)

    def keep_result(self, run_id: str, name: str, df: DataFrame) -> DataFrame:
        path = self.audit_path(run_id, name)
        if self.logged("audit", name, run_id) is None:
            rows = self._write(df, path)
            self.record([("audit", name, run_id, path, rows)])
        return self.read(path)

    def stage_many(self, run_id: str, builders: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        """Stage independent tables concurrently; each is logged as soon as it is written."""
        return run_parallel({n: (lambda n=n, b=b: self.stage(run_id, n, b)) for n, b in builders.items()})

    def publish_many(self, tables: dict[str, DataFrame], run_id: str) -> dict[str, int]:
        """Write declared-type versions of ``tables`` concurrently, then record them all in one log append."""
        counts: dict[str, int] = {}
        todo = {}
        for name, staged in tables.items():
            done = self.logged("published", name, run_id)
            if done is not None:
                counts[name] = done[4]
            else:
                out = conform(staged, name) if name in TABLES else staged
                todo[name] = (lambda out=out, name=name: self._write(out, self.version_path(name, run_id)))
        written = run_parallel(todo)
        counts.update(written)
        if written:
            self.record([("published", n, run_id, self.version_path(n, run_id), written[n]) for n in written])
        return counts

    def publish(self, name: str, staged: DataFrame, run_id: str) -> int:
        return self.publish_many({name: staged}, run_id)[name]

    # -- catalog ----------------------------------------------------------------------------------
    def current(self) -> dict[str, tuple[str, int]]:
        """Latest published ``(path, rows)`` per table."""
        latest: dict[str, tuple] = {}
        for kind, name, _run, path, rows, at in self.log():
            if kind == "published" and (name not in latest or at >= latest[name][2]):
                latest[name] = (path, rows, at)
        return {n: (v[0], v[1]) for n, v in latest.items()}

    def table(self, name: str) -> DataFrame:
        cur = self.current()
        if name not in cur:
            raise KeyError(f"table {name} is not published under {self.root}")
        return self.read(cur[name][0])

    def register_views(self, names=None) -> list[str]:
        """Expose the latest published version of each table as a temporary view of the session, so
        ``spark.sql("SELECT ... FROM fact_order_item JOIN dim_date USING (time_sk)")`` works."""
        cur = self.current()
        names = list(cur) if names is None else list(names)
        for n in names:
            self.read(cur[n][0]).createOrReplaceTempView(n)
        return names

    def tables(self, names) -> dict[str, DataFrame]:
        cur = self.current()
        missing = [n for n in names if n not in cur]
        if missing:
            raise KeyError(f"tables {missing} are not published under {self.root}")
        return {n: self.read(cur[n][0]) for n in names}


# ---------------------------------------------------------------------------------------------------
# Builders keyed by table name.

DimensionBuilder = Callable[[Extracts, tuple[str, str]], DataFrame]

DIMENSION_BUILDERS: dict[str, DimensionBuilder] = {
    "dim_customer": lambda x, w: D.dim_customer(x.customers),
    "dim_product": lambda x, w: D.dim_product(x.products, x.table("category_names", positioned=False)),
    "dim_location": lambda x, w: D.dim_location(x.geolocation),
    "dim_fx_rate": lambda x, w: D.dim_fx_rate(x.table("rate_payloads", positioned=False), *w),
    "dim_date": lambda x, w: D.dim_date(x.table("order_headers", positioned=False), x.table("reviews", positioned=False)),
    "dim_seller": lambda x, w: D.dim_seller(x.sellers),
    "dim_order_status": lambda x, w: D.dim_order_status(x.table("order_headers", positioned=False)),
    PRICE_INDEX: lambda x, w: D.monthly_price_index(x.table("inflation", positioned=False)),
}


def build_fact(name: str, x: Extracts, dims: FF.Dimensions) -> DataFrame:
    orders = x.table("order_headers", positioned=False)
    if name == "fact_order_item":
        return FF.fact_order_item(x.order_items, orders, dims)
    if name == "fact_payment":
        return FF.fact_payment(x.payments, orders, dims)
    if name == "fact_review":
        return FF.fact_review(x.reviews, orders, dims)
    raise KeyError(name)


def dimensions_from(tables: dict[str, DataFrame], fx_window: tuple[str, str]) -> FF.Dimensions:
    return FF.Dimensions(
        **{n: tables.get(n) for n in DIMENSIONS},
        price_index=tables.get(PRICE_INDEX),
        fx_days=D.window_days(*fx_window),
    )


def with_dependencies(names) -> tuple[str, ...]:
    """``names`` plus the dimensions and price index their facts look up, dimensions first."""
    wanted = set(names)
    for n in names:
        wanted.update(FF.FACT_DEPENDENCIES.get(n, ()))
    return tuple(n for n in (*DIMENSIONS, PRICE_INDEX, *FACTS) if n in wanted)


def stage_all(
    wh: Warehouse, run_id: str, x: Extracts, fx_window: tuple[str, str], names=None
) -> dict[str, DataFrame]:
    """Stage the dimensions and the price index, then the facts built from the staged dimensions.

    ``names`` limits staging to those tables and what their facts look up (all tables by default).
    """
    wanted = with_dependencies(names if names is not None else (*DIMENSIONS, PRICE_INDEX, *FACTS))
    staged = wh.stage_many(
        run_id, {n: (lambda n=n: DIMENSION_BUILDERS[n](x, fx_window)) for n in wanted if n not in FACTS}
    )
    dims = dimensions_from(staged, fx_window)
    staged.update(wh.stage_many(run_id, {n: (lambda n=n: build_fact(n, x, dims)) for n in wanted if n in FACTS}))
    return staged


def run_audits(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "audit_not_null": A.audit_not_null(tables),
        "audit_domain": A.audit_domain(tables),
        "audit_primary_key": A.audit_primary_key(tables),
        "audit_foreign_keys": A.audit_foreign_keys(tables),
    }


def refresh(
    spark: SparkSession,
    extracts_root: str,
    warehouse_root: str,
    run_id: str | None = None,
    fx_window: tuple[str, str] = D.FX_WINDOW,
    audit: bool = True,
) -> DataFrame:
    """Full refresh: stage seven dimensions, then three facts; audit; publish all of them at once.

    Facts are built from the staged dimensions, which are exactly the rows that get published. Audit
    results are kept under ``audits/<run_id>``; violations are reported, not blocking. One log entry
    publishes all tables after every one is written in its declared types, so a failure before it leaves
    the previous tables in force. Returns ``table_name, rows`` of the published tables.
    """
    run_id = run_id or new_run_id()
    wh = Warehouse(spark, warehouse_root)
    x = Extracts(spark, extracts_root)

    staged = stage_all(wh, run_id, x, fx_window)
    if audit:
        ten = {n: staged[n] for n in (*DIMENSIONS, *FACTS)}
        run_parallel({n: (lambda n=n, r=r: wh.keep_result(run_id, n, r)) for n, r in run_audits(ten).items()})

    rows = wh.publish_many({n: staged[n] for n in (*DIMENSIONS, PRICE_INDEX, *FACTS)}, run_id)
    return spark.createDataFrame(
        [(n, rows[n]) for n in (*DIMENSIONS, *FACTS)], "table_name string, rows bigint"
    )


def audit_results(spark: SparkSession, warehouse_root: str, run_id: str, name: str) -> DataFrame:
    """Audit results kept by a refresh run."""
    entry = Warehouse(spark, warehouse_root).logged("audit", name, run_id)
    if entry is None:
        raise KeyError(f"no {name} results for run {run_id} under {warehouse_root}")
    return spark.read.parquet(entry[3])


# ---------------------------------------------------------------------------------------------------
# A warehouse per application and extract folder, for jobs and reports that read built tables.

_SESSION_RUNS: dict[tuple[str, str], tuple[Warehouse, str]] = {}


def session_warehouse(spark: SparkSession, extracts_root: str) -> tuple[Warehouse, str]:
    """The warehouse and staging run this application uses for ``extracts_root``.

    The folder lies under the checkpoint root and is named by application id, so a new application
    never reads tables staged by another one.
    """
    key = (spark.sparkContext.applicationId, extracts_root)
    if key not in _SESSION_RUNS:
        _SESSION_RUNS[key] = (Warehouse(spark, scratch_root(spark, "warehouse", extracts_root), new=True), new_run_id())
    return _SESSION_RUNS[key]


def refresh_session_warehouse(spark: SparkSession, extracts_root: str) -> DataFrame:
    """Full refresh of this application's warehouse, so that later reports and audits see the refreshed tables."""
    wh, _ = session_warehouse(spark, extracts_root)
    run_id = new_run_id()
    published = refresh(spark, extracts_root, wh.root, run_id)
    _SESSION_RUNS[(spark.sparkContext.applicationId, extracts_root)] = (wh, run_id)
    return published


def staged_tables(
    spark: SparkSession, extracts_root: str, fx_window: tuple[str, str] = D.FX_WINDOW, names=None
) -> dict[str, DataFrame]:
    """Staged tables (wide types), staging on first use: ``names`` and what they depend on, or all."""
    wh, run_id = session_warehouse(spark, extracts_root)
    return stage_all(wh, run_id, Extracts(spark, extracts_root), fx_window, names)


def published_tables(spark: SparkSession, extracts_root: str, names=None) -> dict[str, DataFrame]:
    """Published tables of the session warehouse: ``names`` and what they depend on (all by default).

    Missing ones are published first, dimensions before facts: from their staged rows if there are any, else as
    they are built, without a staged copy.
    """
    wh, run_id = session_warehouse(spark, extracts_root)
    wanted = with_dependencies(names if names is not None else (*DIMENSIONS, PRICE_INDEX, *FACTS))
    cur = wh.current()
    missing = [n for n in wanted if n not in cur]
    if missing:
        x = Extracts(spark, extracts_root)

        def publish(names: list[str], build: Callable[[str], DataFrame]) -> None:
            rows = lambda n: wh.read(wh.staged_path(run_id, n)) if wh.logged("staged", n, run_id) else build(n)
            wh.publish_many(run_parallel({n: (lambda n=n: rows(n)) for n in names}), run_id)

        publish([n for n in missing if n not in FACTS], lambda n: DIMENSION_BUILDERS[n](x, D.FX_WINDOW))
        dims = dimensions_from(wh.tables([n for n in wanted if n not in FACTS]), D.FX_WINDOW)
        publish([n for n in missing if n in FACTS], lambda n: build_fact(n, x, dims))
    return wh.tables(wanted)


def published_dimensions(spark: SparkSession, extracts_root: str, fx_window: tuple[str, str] = D.FX_WINDOW) -> FF.Dimensions:
    """Published dimensions and price index; missing ones are built and published first."""
    wh, run_id = session_warehouse(spark, extracts_root)
    names = (*DIMENSIONS, PRICE_INDEX)
    cur = wh.current()
    missing = [n for n in names if n not in cur]
    if missing:
        x = Extracts(spark, extracts_root)
        wh.publish_many({n: DIMENSION_BUILDERS[n](x, fx_window) for n in missing}, run_id)
    return dimensions_from(wh.tables(names), fx_window)


def publish_table(spark: SparkSession, extracts_root: str, name: str) -> DataFrame:
    """Build one table from the extracts, publish it as a new version, and return the published table.

    Facts are built against the published dimensions, so their keys reference exactly those rows.
    """
    wh, _ = session_warehouse(spark, extracts_root)
    x = Extracts(spark, extracts_root)
    if name in FACTS:
        df = build_fact(name, x, published_dimensions(spark, extracts_root))
    else:
        df = DIMENSION_BUILDERS[name](x, D.FX_WINDOW)
    wh.publish(name, df, new_run_id())
    return wh.table(name)


def publish_result(spark: SparkSession, extracts_root: str, name: str, df: DataFrame) -> DataFrame:
    """Write a derived result (report, audit, reject list) as a table beside the warehouse tables."""
    wh, _ = session_warehouse(spark, extracts_root)
    wh.publish(name, df, new_run_id())
    return wh.table(name)


# ---------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the audits and the profile, generated from the declared schemas over the
# table CTEs of ``facts.FACT_CTES_SQL``.

SQL_TABLE_NAMES = {
    "dim_customer": "d_customer",
    "dim_product": "d_product",
    "dim_location": "d_location",
    "dim_fx_rate": "d_fx",
    "dim_date": "d_date",
    "dim_seller": "d_seller",
    "dim_order_status": "d_status",
    "fact_order_item": "f_item",
    "fact_payment": "f_payment",
    "fact_review": "f_review",
}


def _audit_sql() -> dict[str, str]:
    not_null, domain, pk, fk, profile = [], [], [], [], []
    for t in (*DIMENSIONS, *FACTS):
        v = SQL_TABLE_NAMES[t]
        spec = TABLES[t]
        for c in spec:
            if not c.nullable:
                not_null.append(f"SELECT '{t}' AS table_name, '{c.name}' AS column_name, "
                                f"count(*) FILTER (WHERE {c.name} IS NULL) AS violations FROM {v}")
            if c.max_length is not None:
                domain.append(f"SELECT '{t}' AS table_name, '{c.name}' AS column_name, 'length' AS rule, "
                              f"count(*) FILTER (WHERE length({c.name}) > {c.max_length}) AS violations FROM {v}")
            if c.int_range is not None:
                lo, hi = c.int_range
                domain.append(f"SELECT '{t}', '{c.name}', 'range', "
                              f"count(*) FILTER (WHERE {c.name} < {lo} OR {c.name} > {hi}) FROM {v}")
            if c.abs_below is not None:
                domain.append(f"SELECT '{t}', '{c.name}', 'range', "
                              f"count(*) FILTER (WHERE abs(CAST({c.name} AS DOUBLE)) >= {c.abs_below!r}) FROM {v}")
        for i, c in enumerate(spec):
            profile.append(f"SELECT '{t}' AS table_name, '{c.name}' AS column_name, {i + 1} AS ordinal, "
                           f"'{c.type}' AS data_type, count(*) AS rows, count({c.name}) AS non_null FROM {v}")
        k = spec[0].name
        pk.append(
            f"SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) FILTER (WHERE {k} IS NULL) AS null_keys, "
            f"(SELECT count(*) FROM (SELECT {k} FROM {v} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) AS duplicate_keys, "
            f"count(*) FILTER (WHERE {k} < 1 OR {k} > (SELECT count(*) FROM {v})) AS out_of_range FROM {v}"
        )
    for fact, col, dim in FOREIGN_KEYS:
        k = TABLES[dim][0].name
        fk.append(
            f"SELECT '{fact}' AS fact_table, '{col}' AS column_name, '{dim}' AS dim_table, count(*) AS orphans "
            f"FROM {SQL_TABLE_NAMES[fact]} f WHERE f.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {SQL_TABLE_NAMES[dim]} d WHERE d.{k} = f.{col})"
        )
    join = "\nUNION ALL\n".join
    return {
        "audit_not_null": FF.FACT_CTES_SQL + join(not_null),
        "audit_domain": FF.FACT_CTES_SQL + join(domain),
        "audit_primary_key": FF.FACT_CTES_SQL + join(pk),
        "audit_foreign_keys": FF.FACT_CTES_SQL + join(fk),
        "table_profile": FF.FACT_CTES_SQL + join(profile),
    }


_AUDIT_SQL = _audit_sql()
AUDIT_NOT_NULL_SQL = _AUDIT_SQL["audit_not_null"]
AUDIT_DOMAIN_SQL = _AUDIT_SQL["audit_domain"]
AUDIT_PRIMARY_KEY_SQL = _AUDIT_SQL["audit_primary_key"]
AUDIT_FOREIGN_KEYS_SQL = _AUDIT_SQL["audit_foreign_keys"]
TABLE_PROFILE_SQL = _AUDIT_SQL["table_profile"]

WAREHOUSE_REFRESH_SQL = FF.FACT_CTES_SQL + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {SQL_TABLE_NAMES[t]}" for t in (*DIMENSIONS, *FACTS)
)
