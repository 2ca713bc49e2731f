from starmart.plans.database import foreign_key_ddl, load_order, table_ddl


def test_ddl_declares_types_nullability_and_primary_key():
    ddl = table_ddl("fact_review")
    assert ddl.splitlines()[1].strip() == "review_sk BIGINT NOT NULL PRIMARY KEY,"
    assert "response_hours DECIMAL(8, 2) NULL" in ddl
    assert "review_id VARCHAR(64) NOT NULL" in ddl


def test_twelve_foreign_keys_and_dimensions_first():
    fks = foreign_key_ddl()
    assert len(fks) == 12
    assert any("fact_order_item" in f and "REFERENCES dbo.dim_location(geo_sk)" in f for f in fks)
    order = load_order()
    assert order.index("dim_order_status") < order.index("fact_order_item")
