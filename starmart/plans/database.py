"""Loading published tables into a relational database.

``table_ddl`` and ``foreign_key_ddl`` give the declared schema (types, nullability, primary key on the
first column, the twelve foreign keys to be added after loading). ``append_jdbc`` appends a table in
batches through Spark's JDBC writer; each task opens its own connection, so the load is parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.plans.schema import DIMENSIONS, FACTS, FOREIGN_KEYS, TABLES, conform

# Declared type names in the target database for the Spark types used by the tables.
SQL_TYPES = {
    "int": "INT",
    "bigint": "BIGINT",
    "smallint": "SMALLINT",
    "tinyint": "TINYINT",
    "double": "FLOAT",
    "date": "DATE",
    "boolean": "BIT",
    "decimal(12,2)": "DECIMAL(12, 2)",
    "decimal(10,6)": "DECIMAL(10, 6)",
    "decimal(8,2)": "DECIMAL(8, 2)",
}


def _sql_type(col) -> str:
    if col.type == "string":
        return f"VARCHAR({col.max_length})" if col.max_length else "VARCHAR(MAX)"
    return SQL_TYPES[col.type]


def table_ddl(table: str, schema: str = "dbo") -> str:
    """``CREATE TABLE`` with declared types, nullability and the first column as primary key."""
    cols = TABLES[table]
    lines = []
    for i, c in enumerate(cols):
        null = "NULL" if c.nullable else "NOT NULL"
        pk = " PRIMARY KEY" if i == 0 else ""
        lines.append(f"    {c.name} {_sql_type(c)} {null}{pk}")
    return f"CREATE TABLE {schema}.{table} (\n" + ",\n".join(lines) + "\n)"


def foreign_key_ddl(schema: str = "dbo") -> list[str]:
    """The declared references, as statements to run after all tables are loaded."""
    out = []
    for fact, col, dim in FOREIGN_KEYS:
        key = TABLES[dim][0].name
        out.append(
            f"ALTER TABLE {schema}.{fact} ADD CONSTRAINT fk_{fact}_{col} FOREIGN KEY ({col}) "
            f"REFERENCES {schema}.{dim}({key})"
        )
    return out


def load_order() -> tuple[str, ...]:
    """Dimensions before facts, so foreign keys can be declared once everything is loaded."""
    return (*DIMENSIONS, *FACTS)


def append_jdbc(df: DataFrame, table: str, url: str, properties: dict[str, str], batch_size: int = 1000) -> None:
    """Append a table's declared columns in batches of ``batch_size`` rows per insert round trip."""
    props = {**properties, "batchsize": str(batch_size)}
    conform(df, table).write.jdbc(url, table, mode="append", properties=props)
