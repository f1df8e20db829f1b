"""Refreshes by month, reports kept by differences, and changes between versions; all sales are made up."""

from datetime import date
from decimal import Decimal

import pytest

from tillwise.contracts import FACT_SALES
from tillwise.operators.differences import table_changes


def sale(number, month, store="S1", product="P1", quantity=1, channel="Online"):
    return (f"T{number}", date(2025, month, 5), store, product, quantity, Decimal("2.50"), "Cash", channel, None, quantity is not None and quantity < 0)


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(rows, FACT_SALES.schema)


FIRST = [sale(1, 1), sale(2, 1, "S2"), sale(3, 2, channel=None), sale(4, 3, "S2", "P2", 4), sale(5, 4, quantity=None)]
# T1 proved repeated, T6 came late, T4 was corrected, T5's quantity is known now.
SECOND = [sale(2, 1, "S2"), sale(3, 2, channel=None), sale(6, 3, product="P2", quantity=2), sale(4, 3, "S2", "P2", 3), sale(5, 4, quantity=1)]


def test_changes_between_versions(frame):
    changes = lambda old, new: {(row[0], row[1], *row[2]) for row in table_changes(frame(old), frame(new), "transaction_id").collect()}
    changed = {("T4", "changed", "quantity"), ("T5", "changed", "quantity")}
    assert changes(FIRST, SECOND) == changed | {("T1", "removed"), ("T6", "added")}
    assert changes(SECOND, FIRST) == changed | {("T1", "added"), ("T6", "removed")}
    assert changes(FIRST, list(reversed(FIRST))) == set() and changes([], FIRST[:1]) == {("T1", "added")}
