"""Validation of the raw extracts against declared rules, with a quarantine of failing rows.

Rules: ``null`` for every column; ``repeated`` (column ``*``) for rows equal in every column to an
earlier row; ``zip_format`` (not exactly five ASCII digits) and ``state_format`` (not exactly two ASCII
upper-case letters); ``orphan`` for references to other extracts; ``range`` for scores and amounts.
Nulls break only the ``null`` rule. All counting rules of a table are one aggregate over one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.schemas import EXTRACT_SCHEMAS

GROWING_TABLES = (
    "order_items",
    "order_headers",
    "payments",
    "reviews",
    "customers",
    "products",
    "sellers",
    "geolocation",
)

ZIP_COLUMNS = {
    "customers": "customer_zip_code_prefix",
    "sellers": "seller_zip_code_prefix",
    "geolocation": "geolocation_zip_code_prefix",
}
STATE_COLUMNS = {"customers": "customer_state", "sellers": "seller_state", "geolocation": "geolocation_state"}

# (table, column, referenced table, referenced column)
ORPHAN_RULES = (
    ("order_items", "order_id", "order_headers", "order_id"),
    ("payments", "order_id", "order_headers", "order_id"),
    ("reviews", "order_id", "order_headers", "order_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
)

RANGE_RULES = {
    "reviews": {"review_score": lambda c: (c < 1) | (c > 5)},
    "order_items": {"price": lambda c: c < 0, "freight_value": lambda c: c < 0},
    "payments": {"payment_value": lambda c: c < 0},
}


def _row_rules(table: str, columns: list[str]) -> list[tuple[str, str, F.Column]]:
    """(rule, column, breaks) for rules that look at one row."""
    rules = [("null", c, F.col(c).isNull()) for c in columns]
    if table in ZIP_COLUMNS:
        c = ZIP_COLUMNS[table]
        rules.append(("zip_format", c, ~(F.col(c).rlike("^[0-9]{5}$") & (F.length(c) == 5))))
    if table in STATE_COLUMNS:
        c = STATE_COLUMNS[table]
        rules.append(("state_format", c, ~(F.col(c).rlike("^[A-Z]{2}$") & (F.length(c) == 2))))
    for c, test in RANGE_RULES.get(table, {}).items():
        rules.append(("range", c, test(F.col(c))))
    return rules


def _repeated_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows equal in every column to an earlier row (by ``ord``); nulls compare equal."""
    firsts = df.groupBy(*columns).agg(F.min("ord").alias("_first"))
    a, b = df.alias("a"), firsts.alias("b")
    cond = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in columns]
    return a.join(b, cond).where(F.col("a.ord") > F.col("b._first")).select("a.*")


def _orphans(extracts, table: str, column: str, ref: str, ref_col: str) -> DataFrame:
    keys = extracts.table(ref, positioned=False).select(F.col(ref_col).alias(column)).where(F.col(column).isNotNull()).distinct()
    return extracts.table(table).where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def rule_list(extracts) -> list[tuple[str, str, str]]:
    """Every (table, rule, column) that validation reports, including rules with no violations."""
    out = []
    for table in GROWING_TABLES:
        columns = EXTRACT_SCHEMAS[table].names
        out += [(table, rule, col) for rule, col, _ in _row_rules(table, columns)]
        out.append((table, "repeated", "*"))
    out += [(t, "orphan", c) for t, c, _, _ in ORPHAN_RULES]
    return out


def null_counts(extracts) -> DataFrame:
    """Null counts of every column of the growing extracts, one scan per table."""
    parts = []
    for table in GROWING_TABLES:
        df = extracts.table(table, positioned=False)
        cols = EXTRACT_SCHEMAS[table].names
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("bad_rows")) for c in cols])
        parts.append(agg.select(F.explode(arr).alias("s")).select(
            F.lit(table).alias("table_name"), F.lit("null").alias("rule"), "s.column_name", "s.bad_rows"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_rows(extracts) -> DataFrame:
    """Rows breaking a rule other than ``null``: ``table_name, rule, column_name, row_index, record``."""
    quarantine = []
    for table in GROWING_TABLES:
        df = extracts.table(table)
        columns = [c for c in df.columns if c != "ord"]
        record = F.to_json(F.struct(*[F.col(c) for c in columns]))
        row_rules = [(rule, col, cond) for rule, col, cond in _row_rules(table, columns) if rule != "null"]
        if row_rules:
            # One scan: every row carries the list of rules it breaks, exploded into quarantine rows.
            broken = F.filter(
                F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
                          for rule, col, cond in row_rules]),
                lambda x: x.isNotNull(),
            )
            quarantine.append(
                df.select(F.col("ord").alias("row_index"), record.alias("record"), F.explode(broken).alias("_b")).select(
                    F.lit(table).alias("table_name"), "_b.rule", "_b.column_name", "row_index", "record"
                )
            )
        quarantine.append(
            _repeated_rows(df, columns).select(
                F.lit(table).alias("table_name"), F.lit("repeated").alias("rule"), F.lit("*").alias("column_name"),
                F.col("ord").alias("row_index"), record.alias("record"),
            )
        )
    for table, column, ref, ref_col in ORPHAN_RULES:
        orphans = _orphans(extracts, table, column, ref, ref_col)
        cols = [c for c in orphans.columns if c != "ord"]
        quarantine.append(
            orphans.select(
                F.lit(table).alias("table_name"), F.lit("orphan").alias("rule"), F.lit(column).alias("column_name"),
                F.col("ord").alias("row_index"), F.to_json(F.struct(*[F.col(c) for c in cols])).alias("record"),
            )
        )
    out = quarantine[0]
    for q in quarantine[1:]:
        out = out.unionByName(q)
    return out


def rule_counts(extracts, quarantine: DataFrame) -> DataFrame:
    """``table_name, rule, column_name, bad_rows`` for every rule: nulls counted directly, the other
    rules counted from the quarantine (pass the written quarantine to avoid recomputing it)."""
    spark = quarantine.sparkSession
    expected = spark.createDataFrame(
        [r for r in rule_list(extracts) if r[1] != "null"], "table_name string, rule string, column_name string"
    )
    found = quarantine.groupBy("table_name", "rule", "column_name").agg(F.count(F.lit(1)).alias("bad_rows"))
    others = expected.join(found, ["table_name", "rule", "column_name"], "left").select(
        "table_name", "rule", "column_name", F.coalesce(F.col("bad_rows"), F.lit(0)).cast("bigint").alias("bad_rows")
    )
    return null_counts(extracts).unionByName(others)


def validate_extracts(extracts) -> tuple[DataFrame, DataFrame]:
    """``(counts, quarantine)`` for the growing extracts of an ``Extracts`` folder (both lazy)."""
    quarantine = quarantine_rows(extracts)
    return rule_counts(extracts, quarantine), quarantine


# ---------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), generated from the rules above and the declared extract schemas.

def _validation_sql() -> str:
    ranges = {
        ("reviews", "review_score"): "review_score < 1 OR review_score > 5",
        ("order_items", "price"): "price < 0",
        ("order_items", "freight_value"): "freight_value < 0",
        ("payments", "payment_value"): "payment_value < 0",
    }
    parts = []
    for t in GROWING_TABLES:
        cols = EXTRACT_SCHEMAS[t].names
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, 'null' AS rule, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS bad_rows FROM {t}")
        if t in ZIP_COLUMNS:
            c = ZIP_COLUMNS[t]
            parts.append(f"SELECT '{t}', 'zip_format', '{c}', count(*) FILTER (WHERE NOT regexp_full_match({c}, '[0-9]{{5}}')) FROM {t}")
        if t in STATE_COLUMNS:
            c = STATE_COLUMNS[t]
            parts.append(f"SELECT '{t}', 'state_format', '{c}', count(*) FILTER (WHERE NOT regexp_full_match({c}, '[A-Z]{{2}}')) FROM {t}")
        for (rt, c), cond in ranges.items():
            if rt == t:
                parts.append(f"SELECT '{t}', 'range', '{c}', count(*) FILTER (WHERE {cond}) FROM {t}")
        parts.append(f"SELECT '{t}', 'repeated', '*', (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))")
    for t, c, ref, rc in ORPHAN_RULES:
        parts.append(f"SELECT '{t}', 'orphan', '{c}', count(*) FROM {t} x WHERE x.{c} IS NOT NULL "
                     f"AND NOT EXISTS (SELECT 1 FROM {ref} r WHERE r.{rc} = x.{c})")
    return "\nUNION ALL\n".join(parts)


SOURCE_VALIDATION_SQL = _validation_sql()
