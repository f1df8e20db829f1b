"""Hand-written exports, landed file by file; all sales here are made up."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillwise.contracts import RAW_SCHEMAS
from tillwise.plans.auditing import cleaning_ledger
from tillwise.plans.frames import RetailFrames
from tillwise.streaming.ingest import SalesIngest


def sale(line, number, product="P1", store="S1", quantity="1", file="a.csv", day=2):
    texts = (f"T{number}", "2025-06-01", store, product, quantity, "2.50", "Cash", "Online", "Member") if number else (None,) * 9
    return (*texts, file, line, datetime(2025, 6, day))


@pytest.fixture
def stream(spark, tmp_path):
    """A stream over a landing folder, and a function that lands a file in it."""
    keys = lambda name, *values: spark.createDataFrame([(value,) for value in values], f"{name} string")
    ingest = SalesIngest(spark, str(tmp_path / "landing"), str(tmp_path / "out"), store_ids=keys("store_id", "S1"), product_ids=keys("product_id", "P1"))
    ingest.keys = keys

    def land(rows):
        spark.createDataFrame(rows, RAW_SCHEMAS["sales_transactions"]).coalesce(1).write.mode("append").parquet(ingest.landing)
        ingest.run()

    return ingest, land


def lines(df):
    return sorted((row["source_file"], row["line_number"]) for row in df.collect())


def test_rejected_sales_enter_once_their_product_is_back(stream):
    ingest, land = stream
    land([sale(2, 1), sale(3, 2, "P2"), sale(4, 3, "P2", quantity="5"), sale(5, 4, "P3"), sale(6, 5, "P2")])
    # T2 comes again with a known product and enters; T3 comes again and stays out.
    land([sale(2, 2, file="b.csv", day=3), sale(3, 3, "P2", quantity="6", file="b.csv", day=3), sale(4, 6, store="S9", file="b.csv", day=3)])
    assert lines(ingest.fact()) == [("a.csv", 2), ("b.csv", 2)]
    before = ingest.fact().collect()

    assert ingest.replay_rejects(ingest.store_ids, ingest.keys("product_id", "P1", "P2")) == 2
    fact = ingest.fact()
    assert lines(fact.where("replayed")) == [("a.csv", 4), ("a.csv", 6)]  # the first landed row of T3, and T5
    assert sorted(fact.where("not replayed").collect()) == sorted(before)
    rejects = {(row["source_file"], row["line_number"]): row["reasons"] for row in ingest.fact_rejects().collect()}
    assert rejects == {
        ("a.csv", 3): ["duplicate_transaction_id"],
        ("a.csv", 5): ["unknown_product_id"],
        ("b.csv", 3): ["duplicate_transaction_id"],
        ("b.csv", 4): ["unknown_store_id"],
    }
    assert sorted(lines(fact) + list(rejects)) == lines(ingest.clean_sales())

    assert ingest.replay_rejects(ingest.store_ids, ingest.product_ids) == 0
    assert sorted(ingest.fact().collect()) == sorted(fact.collect()) and ingest.fact_rejects().count() == 4

    # The stream goes on: replayed ids are taken, and the new products are known.
    land([sale(2, 5, quantity="9", file="c.csv", day=4), sale(3, 7, "P2", file="c.csv", day=4)])
    assert lines(ingest.fact()) == lines(fact) + [("c.csv", 3)]
    assert ingest.fact_rejects().where("source_file = 'c.csv'").first()["reasons"] == ["duplicate_transaction_id"]


def test_a_stopped_replay_changes_nothing(stream, monkeypatch):
    ingest, land = stream
    land([sale(2, 1, "P2")])
    settle = SalesIngest._settle

    def stop(self, *args):
        settle(self, *args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(SalesIngest, "_settle", stop)
    with pytest.raises(RuntimeError):
        ingest.replay_rejects(ingest.store_ids, ingest.keys("product_id", "P2"))
    monkeypatch.undo()
    assert ingest.fact().count() == 0 and ingest.fact_rejects().count() == 1
    assert ingest.replay_rejects(ingest.store_ids, ingest.product_ids) == 1
    assert ingest.fact().count() == 1 and ingest.fact_rejects().count() == 0


def test_repeats_are_found_in_state_not_in_earlier_output(stream, spark):
    """A file that repeats all earlier rows adds none, and its batch reads no earlier clean row."""
    ingest, land = stream
    rows = [sale(n, n) for n in range(2, 30)] + [sale(n, None) for n in range(30, 33)]
    land(rows + [sale(40, 2)])
    again = [(*row[:9], "b.csv", row[10], datetime(2025, 6, 5)) for row in rows]
    read = []
    history = SalesIngest._history
    ingest._history = lambda table, batch: read.append(table) or history(ingest, table, batch)
    land(again + [sale(50, 99, file="b.csv", day=5)])
    assert "clean_sales" not in read and "seen" not in read
    assert lines(ingest.clean_sales()) == [("a.csv", n) for n in range(2, 30)] + [("b.csv", 50)]
    assert ingest.ledger_total().first().asDict() == {"raw_rows": 64, "blank_rows": 6, "duplicate_rows": 29, "clean_rows": 29, "negative_rows": 0}


def test_very_long_negative_quantities_are_counted_by_both_ledgers(stream, spark):
    ingest, land = stream
    rows = [sale(2, 1, quantity="-100000000000000000000"), sale(3, 2, quantity="-0.4"), sale(4, 3, quantity="-3"), sale(5, 4, quantity="0"), sale(6, 5)]
    land(rows)
    frames = RetailFrames(spark, "")
    frames.raw_sales = spark.createDataFrame(rows, RAW_SCHEMAS["sales_transactions"])
    ledger = cleaning_ledger(frames).first()
    assert frames.clean_sales.where("flag_negative_quantity").count() == ledger["negative_rows"] == 3
    assert ingest.ledger_total().first() == ledger


def test_the_state_has_one_part_for_each_core(stream, spark, tmp_path):
    """However many tasks other shuffles have, since each batch opens and saves every part."""
    ingest, land = stream
    tasks, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(tasks)
    spark.conf.set(tasks, str(cores + 3))
    try:
        land([sale(2, 1), sale(3, 2)])
        assert spark.conf.get(tasks) == str(cores + 3)
    finally:
        spark.conf.set(tasks, before)
    parts = [path.name for path in (tmp_path / "out" / "_checkpoint" / "state" / "0").iterdir() if path.name.isdigit()]
    assert len(parts) == cores
    assert lines(ingest.clean_sales()) == [("a.csv", 2), ("a.csv", 3)]


def test_the_state_holds_hashes_instead_of_texts(stream, spark, tmp_path):
    """Values of a fixed width are aggregated by hashing; texts made Spark sort each batch."""
    ingest, _ = stream
    ingest.landing = str(tmp_path / "export files %41")
    seen, process = [], ingest.process_batch
    ingest.process_batch = lambda batch, n: (seen.append(dict(batch.dtypes)), process(batch, n)) and None
    for rows in ([sale(3, 1), sale(2, 1), sale(4, None)], [sale(2, 1, file="b.csv", day=3), sale(3, 2, file="b.csv", day=3)]):
        spark.createDataFrame(rows, RAW_SCHEMAS["sales_transactions"]).coalesce(1).write.mode("append").parquet(ingest.landing)
        ingest.run()
    assert len(seen) == 2 and [name for name, kind in seen[0].items() if kind == "string"] == ["file"]
    assert lines(ingest.clean_sales()) == [("a.csv", 2), ("b.csv", 3)]
    assert ingest.ledger_total().first().asDict() == {"raw_rows": 5, "blank_rows": 1, "duplicate_rows": 2, "clean_rows": 2, "negative_rows": 0}
