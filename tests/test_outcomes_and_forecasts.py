"""Line outcomes, margins, demand forecasts and attribute histories; all rows are made up."""

import datetime as dt
from datetime import date
from decimal import Decimal

import pytest

from tests.fixtures import write_fixture
from tillwise.operators import forecast
from tillwise.plans import deciding, modelling, reporting
from tillwise.plans.history import DimensionHistory


def test_every_line_has_one_outcome(spark, tmp_path):
    later = dt.datetime(2024, 3, 21)
    t1 = ("T1", "2024-03-05", "S-1", "P-1", "1", "1.00", "CARD", "in-store", "walk-in")
    # T1 comes again in a later file, where one line was read twice.
    extra = [(*t1, "exports/b.csv", 2, later), (*t1, "exports/b.csv", 2, later)]
    # One line without an id, and two different sales under one id.
    extra.append((None, "2024-03-05", "S-1", "P-1", "1", "1.00", "Card", "Online", None, "exports/b.csv", 3, later))
    extra += [("T20", "2024-03-05", "S-1", "P-1", n, "1.00", "Card", "Online", None, "exports/b.csv", int(n), later) for n in "45"]
    found = modelling.sales_line_outcomes(spark, write_fixture(spark, str(tmp_path), extra)).collect()
    a, b = "exports/a.csv", "exports/b.csv"
    usable, first = lambda line: (a, line, "usable", None, None, []), (a, 2)
    assert sorted(map(tuple, found)) == [
        usable(2),
        (a, 3, "repeat", *first, []),
        (a, 4, "blank", None, None, []),
        (a, 5, "blank", None, None, []),
        usable(6),
        usable(7),
        (a, 8, "unusable", None, None, ["negative_quantity"]),
        (a, 9, "unusable", None, None, ["missing_quantity"]),
        (a, 10, "unusable", None, None, ["missing_price", "negative_quantity"]),
        usable(11),
        (a, 12, "rejected", None, None, ["unknown_store_id"]),
        (a, 13, "rejected", None, None, ["null_store_id"]),
        (a, 14, "rejected", None, None, ["null_txn_date"]),
        (a, 15, "rejected", None, None, ["unknown_product_id"]),
        (b, 2, "repeat", *first, []),
        (b, 2, "repeat", *first, []),
        (b, 3, "rejected", None, None, ["null_transaction_id"]),
        (b, 4, "rejected", None, None, ["duplicate_transaction_id"]),
        (b, 5, "rejected", None, None, ["duplicate_transaction_id"]),
    ]


def test_rows_under_one_name_keep_one_first_line(spark, tmp_path):
    """A file that was delivered twice under its name and time leaves one line and one repeat."""
    row = ("T30", "2024-03-05", "S-1", "P-1", "1", "1.00", "Card", "Online", None, "exports/c.csv", 2, dt.datetime(2024, 3, 22))
    found = modelling.sales_line_outcomes(spark, write_fixture(spark, str(tmp_path), [row, row])).where("source_file = 'exports/c.csv'")
    assert sorted(r["outcome"] for r in found.collect()) == ["repeat", "usable"]


def test_margin_leaves_out_unknown_costs(spark, tmp_path):
    from tillwise.operators.reports import margin_by_store_category

    money = Decimal
    usable = spark.createDataFrame(
        [("S", "A", 2, money("3.00"), money("6.00")), ("S", "A", 1, money("1.00"), money("1.00")), ("S", "B", 1, money("5.00"), money("5.00")),
         ("S", "C", 1, money("4.00"), money("4.00")), ("S", "D", 0, money("4.00"), money("0.00"))],
        "store_id string, product_id string, quantity int, unit_price decimal(10,2), line_revenue decimal(38,2)",
    )
    products = spark.createDataFrame(
        [("A", "Tea", money("2.00")), ("B", "Tea", None), ("C", None, None), ("D", "Pens", money("1.00"))],
        "product_id string, category string, unit_cost decimal(10,2)",
    )
    found = {row[1]: tuple(row)[2:] for row in margin_by_store_category(usable, products).collect()}
    zero = money("0.00")
    assert found == {
        "Tea": (3, money("12.00"), money("5.00"), money("6.00"), money("1.00"), pytest.approx(1 / 7), 1),
        None: (1, money("4.00"), money("4.00"), zero, zero, None, 0),
        "Pens": (1, zero, zero, zero, zero, None, 0),
    }


def test_margins_add_up_to_revenue_by_category(spark, small_dir):
    found, totals = reporting.margin_by_store_category(spark, small_dir).collect(), {}
    for row in found:
        assert row["gross_revenue"] == row["uncosted_revenue"] + row["cost"] + row["margin"]
        totals[row["category"]] = totals.get(row["category"], 0) + row["gross_revenue"]
    assert totals == {row["category"]: row["gross_revenue"] for row in reporting.revenue_by_category(spark, small_dir).collect()}


def test_forecast_looks_as_far_back_as_served_best(spark):
    """Products that sell 0 and 10 units by turns: the mean of many periods beats the last one."""
    products = spark.createDataFrame([("A",), ("B",), ("never sold",)], "product_id string")
    latest = date(2025, 12, 31)
    sales = [(name, latest - dt.timedelta(days=28 * n + 3), 10) for n in range(12) for name in "AB"[n % 2]]
    daily = spark.createDataFrame([*sales, ("A", latest - dt.timedelta(days=28 * 12 - 1), 0), ("A", latest, 0)], "product_id string, txn_date date, units long")
    units = forecast.units_by_period(products, daily, latest)
    assert forecast.best_method(units, 1, 12) != "last"
    found = {row["product_id"]: tuple(row)[1:] for row in forecast.demand_forecast(units, 12).collect()}
    assert found["never sold"] == (0, 0.0, 0.0)
    assert found["A"][0] == 10 and found["B"][0] == 0
    assert abs(found["A"][1] - 10) + abs(found["B"][1] - 0) < 20


@pytest.mark.parametrize("known", [0, 1, 2])
def test_forecast_from_a_short_history_repeats_the_last_period(spark, known):
    units = spark.createDataFrame([("A", [4, 3, *[0] * 12])], "product_id string, units array<bigint>")
    assert [tuple(row) for row in forecast.demand_forecast(units, known).collect()][0][:3] == ("A", 4, 3.0)


def test_forecast_beats_repeating_the_last_period(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        found = deciding.product_demand_forecast(spark, folder).collect()
        fact = modelling.build_fact_sales(spark, folder).where("not flag_negative_quantity and quantity is not null").collect()
        latest = modelling.build_fact_sales(spark, folder).agg({"txn_date": "max"}).first()[0]
        periods = [{}, {}]
        for row in fact:
            if (n := (latest - row["txn_date"]).days // 28) < 2:
                periods[n][row["product_id"]] = periods[n].get(row["product_id"], 0) + row["quantity"]
        error = naive = 0
        for row in found:
            assert row["actual_units"] == periods[0].get(row["product_id"], 0)
            assert 0 <= row["backtest_units"] < float("inf") and 0 <= row["next_units"] < float("inf")
            error += abs(row["backtest_units"] - row["actual_units"])
            naive += abs(periods[1].get(row["product_id"], 0) - row["actual_units"])
        assert len(found) == len({row["product_id"] for row in found}) and error <= naive


JANUARY, JULY, OCTOBER = date(2025, 1, 1), date(2025, 7, 1), date(2025, 10, 1)


@pytest.fixture
def snapshot(spark):
    return lambda *rows: spark.createDataFrame(rows, "id string, label string, stock int")


def test_history_keeps_spans_of_equal_values(spark, tmp_path, snapshot):
    history = DimensionHistory(spark, str(tmp_path), "id", ["label"])
    taken = {
        JANUARY: [("same", "a", 1), ("changed", None, 1), ("returns", "r", 1), ("left", "l", 1)],
        JULY: [("same", "a", 2), ("changed", "A", 1), ("new", None, 1)],
        OCTOBER: [("same", "a", 3), ("changed", None, 1), ("returns", "r", 1), ("new", None, 5)],
    }
    for day, rows in taken.items():
        assert history.take_in(snapshot(*rows), day)
        before = sorted(map(str, history.read().collect()))
        assert not history.take_in(snapshot(*rows), day)
        assert sorted(map(str, history.read().collect())) == before
    assert sorted(map(tuple, history.read().collect()), key=str) == sorted(
        [
            ("same", JANUARY, None, "a"),
            ("changed", JANUARY, JULY, None),
            ("changed", JULY, OCTOBER, "A"),
            ("changed", OCTOBER, None, None),
            ("returns", JANUARY, JULY, "r"),
            ("returns", OCTOBER, None, "r"),
            ("left", JANUARY, JULY, "l"),
            ("new", JULY, None, None),
        ],
        key=str,
    )
    for day, rows in taken.items():
        assert sorted(map(tuple, history.as_of(day).collect()), key=str) == sorted((row[:2] for row in rows), key=str)


def test_history_refuses_unclear_snapshots(spark, tmp_path, snapshot):
    history = DimensionHistory(spark, str(tmp_path), "id", ["label"])
    history.take_in(snapshot(("a", "x", 1)), JULY)
    with pytest.raises(ValueError, match="comes after"):
        history.take_in(snapshot(("a", "x", 1)), JANUARY)
    for rows in ([("a", "x", 1), ("a", "y", 1)], [(None, "x", 1)]):
        with pytest.raises(ValueError, match="several rows"):
            history.take_in(snapshot(*rows), OCTOBER)
    assert history.read().count() == 1
    history.take_in(snapshot(("a", "x", 1)).limit(0), OCTOBER)
    assert list(map(tuple, history.read().collect())) == [("a", JULY, OCTOBER, "x")]
