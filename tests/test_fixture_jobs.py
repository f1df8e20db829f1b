"""Jobs on the hand-written edge-case exports (tests/fixtures.py)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import write_fixture
from tillwise.plans import auditing, modelling, publishing, reporting


@pytest.fixture(scope="module")
def fx(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ledger(spark, fx):
    assert rows(auditing.sales_cleaning_ledger(spark, fx)) == [(14, 2, 1, 11, 2)]


def test_null_counts(spark, fx):
    got = dict(rows(auditing.sales_null_counts(spark, fx)))
    assert (got["txn_date"], got["quantity"], got["unit_price"], got["customer_type"]) == (1, 1, 1, 3)


def test_orphan_keys(spark, fx):
    assert sorted(rows(auditing.cross_table_orphan_keys(spark, fx))) == [("product_id", "P-9"), ("store_id", "S-9")]


def test_key_conflicts(spark, fx):
    got = sorted(rows(auditing.inventory_key_conflicts(spark, fx)))
    assert got == [("P-3", "category", 2), ("P-3", "stock_on_hand", 2)]


def test_dim_product_takes_column_maxima(spark, fx):
    p3 = auditing.build_dim_product(spark, fx).where(F.col("product_id") == "P-3").collect()[0]
    assert (p3["category"], p3["stock_on_hand"]) == ("Stationery", 12)


def test_fact_and_rejects_partition_clean_sales(spark, fx):
    fact = sorted(r["transaction_id"] for r in modelling.build_fact_sales(spark, fx).collect())
    assert fact == ["T1", "T2", "T3", "T4", "T5", "T6", "T7"]
    rejects = {r["transaction_id"]: r["reasons"] for r in modelling.fact_rejects_with_reasons(spark, fx).collect()}
    assert rejects == {
        "T8": ["unknown_store_id"],
        "T9": ["null_store_id"],
        "T10": ["null_txn_date"],
        "T11": ["unknown_product_id"],
    }


def test_excluded_count_ignores_null_keys(spark, fx):
    assert rows(modelling.excluded_sales_count(spark, fx)) == [(2,)]


def test_reports(spark, fx):
    assert rows(reporting.revenue_by_store(spark, fx)) == [
        ("Web", None, 2, Decimal("10.00"), Decimal("5.00")),
        ("North", "Avon", 2, Decimal("2.01"), Decimal("1.01")),
    ]
    assert rows(reporting.revenue_by_category(spark, fx)) == [
        ("Home Care", 1, Decimal("10.00")),
        ("Stationery", 1, Decimal("1.01")),
        ("Drinks", 1, Decimal("1.00")),
        ("Grains", 1, Decimal("0.00")),
    ]
    assert sorted(rows(reporting.revenue_by_channel(spark, fx))) == [
        ("In-Store", 1, Decimal("1.00")),
        ("Online", 3, Decimal("11.01")),
    ]
    assert [r[0] for r in rows(reporting.negative_quantity_review(spark, fx))] == ["T4", "T6"]
    assert [(r[0], r[2]) for r in rows(reporting.low_stock_alert(spark, fx))] == [("P-4", 0), ("P-1", 5)]
    assert rows(reporting.unusable_row_count(spark, fx)) == [(2,)]


def test_labels_and_formats(spark, fx):
    labels = {(r[0], r[2]): r[1] for r in rows(auditing.sales_label_variants(spark, fx))}
    assert labels[("payment_method", "gcash")] == "GCash"
    assert labels[("customer_type", "walk-in")] == "Walk-In"
    assert labels[("payment_method", " cash ")] == "Cash"
    formats = dict(rows(auditing.sales_date_format_profile(spark, fx)))
    assert formats == {"iso": 8, "month_first": 1, "day_month_name": 1, "unparsed": 1}


def test_case_variant_copy_survives_dedup_and_breaks_key(spark, tmp_path):
    import datetime as dt

    extra = [("T1", "2024-03-05", "S-1", "P-1", "1", "1.00", "Card", "in-store", "walk-in", "exports/b.csv", 2, dt.datetime(2024, 3, 21))]
    folder = write_fixture(spark, str(tmp_path), extra)
    assert rows(auditing.case_variant_duplicates(spark, folder)) == [("exports/a.csv", 2, "T1", 2)]
    assert ("fact_sales", "T1", 2) in rows(modelling.primary_key_violations(spark, folder))


def test_fail_mode_writes_nothing(spark, fx):
    got = dict(rows(publishing.model_build_fail_mode(spark, fx)))
    assert got == {"null_store_id": 1, "null_txn_date": 1, "unknown_product_id": 1, "unknown_store_id": 1}


def test_publish_is_repeatable(spark, fx, tmp_path):
    store = publishing.ModelStore(spark, str(tmp_path / "model"))
    f = publishing.RetailFrames(spark, fx)
    publishing.publish_model(f, store, str(tmp_path / "w1"))
    first = {n: sorted(rows(store.read(n))) for n in publishing.MODEL_TABLE_NAMES}
    publishing.publish_model(f, store, str(tmp_path / "w2"))
    second = {n: sorted(rows(store.read(n))) for n in publishing.MODEL_TABLE_NAMES}
    assert first == second
    assert len(first["fact_sales"]) == 7


def test_exports_round_trip(spark, fx, tmp_path):
    out = publishing.write_exports(spark, publishing.clean_tables(publishing.RetailFrames(spark, fx)), str(tmp_path))
    assert dict(rows(out)) == {"stores": 3, "inventory": 5, "sales": 11}


def test_append_missing_is_idempotent(spark, fx, tmp_path):
    inv = publishing.RetailFrames(spark, fx).clean_inventory
    target = str(tmp_path / "stg_product")
    inv.where(F.col("stock_on_hand").isNotNull()).write.parquet(target)
    assert publishing.append_missing(spark, target, inv, "product_id") == 5
    assert publishing.append_missing(spark, target, inv, "product_id") == 5


def test_approx_distinct_profile_is_within_five_percent(spark, small_dir):
    exact = auditing.clean_sales_export(spark, small_dir)
    got = {r["column_name"]: r for r in auditing.approx_distinct_profile(spark, small_dir).collect()}
    for c in auditing.SALES_CLEAN_VALUE_COLUMNS:
        n = exact.where(F.col(c).isNotNull()).count()
        d = exact.select(c).where(F.col(c).isNotNull()).distinct().count()
        assert got[c]["non_null_rows"] == n
        assert abs(got[c]["approx_distinct"] - d) <= 0.05 * d


def test_model_tables_are_declared_with_types_and_required_columns(spark, small_dir):
    rows = {(r["table_name"], r["column_name"]): (r["position"], r["data_type"], r["required"])
            for r in publishing.create_model_tables(spark, small_dir).collect()}
    assert rows[("fact_sales", "txn_date")] == (2, "date", True)
    assert rows[("stg_sales", "txn_date")] == (2, "date", False)
    assert rows[("dim_product", "unit_cost")] == (6, "decimal(10,2)", False)
    assert rows[("dim_store", "store_name")] == (2, "string", True)
    assert rows[("fact_sales", "flag_negative_quantity")] == (10, "boolean", False)
    assert len(rows) == 42


def test_clean_exports_round_trip_on_real_tables(spark, small_dir):
    written = dict(rows(publishing.write_clean_exports(spark, small_dir)))
    f = publishing.RetailFrames(spark, small_dir)
    assert written == {"stores": f.clean_stores.count(), "inventory": f.clean_inventory.count(), "sales": f.clean_sales.count()}


def test_staging_loads_keep_every_row(spark, small_dir):
    got = {r["table_name"]: (r["source_rows"], r["loaded_rows"]) for r in publishing.load_staging_dimensions(spark, small_dir).collect()}
    f = publishing.RetailFrames(spark, small_dir)
    assert got == {"stg_store": (f.clean_stores.count(),) * 2, "stg_product": (f.clean_inventory.count(),) * 2}


def test_price_quantiles_are_actual_prices_within_rank_error(spark, small_dir):
    import bisect

    out = reporting.approx_price_quantiles_by_category(spark, small_dir).collect()
    f = publishing.RetailFrames(spark, small_dir)
    joined = f.usable.join(f.accepted_products.select("product_id", "category"), "product_id")
    prices = {}
    for r in joined.select("category", "unit_price").collect():
        prices.setdefault(r["category"], []).append(float(r["unit_price"]))
    assert {r["category"] for r in out} == set(prices)
    for r in out:
        values = sorted(prices[r["category"]])
        n = len(values)
        assert r["rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in values
            lo, hi = bisect.bisect_left(values, got) + 1, bisect.bisect_right(values, got)
            # some rank the value holds is within 0.01 n of q n
            assert lo - 1 - 0.01 * n <= q * n <= hi + 0.01 * n
