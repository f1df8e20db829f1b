"""Streaming sales ingest: clean each landed export file once, exactly once.

The landing folder is read as a file stream with the declared raw schema; files
are taken oldest first, a bounded number per micro-batch:

1. missing-value markers become NULL and blank rows are dropped (counted);
2. repeats are dropped, whichever file they came in: Spark's state store keeps a 128-bit hash of
   each distinct row and when it was seen, so a batch looks up its own rows only and costs
   the same however long the history is;
3. the batch's files are read again, and only rows whose hash repeats are compared; the new
   rows are cleaned and written, with a ledger row, null counts, store-day revenue partials
   and appended fact rows.

Every output of batch ``n`` is written to its own ``batch_id=n`` folder with
overwrite, and reads of earlier history exclude folders at or after ``n``. A batch
replayed after a stop (Spark replays the last uncommitted batch from the
checkpoint) therefore rewrites exactly what it wrote before: no row is lost or
doubled, and files already committed are never read again.

Rejected rows wait until a repaired dimension lets them in: ``replay_rejects`` appends those
that now pass and takes them out of the rejects.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.contracts import CLEAN_SALES_COLUMNS, LANDING_ORDER, RAW_SCHEMAS, SALES_BUSINESS_COLUMNS
from tillwise.operators import model
from tillwise.operators.cleaning import first_copies, row_hash
from tillwise.operators.repeats import marks, split_by_marks
from tillwise.operators.reports import REVENUE, line_revenue
from tillwise.plans import cleaning
from tillwise.session import join_path

NULL_COUNT_COLUMNS = [
    "transaction_id",
    "txn_date",
    "store_id",
    "product_id",
    "quantity",
    "unit_price",
    "payment_method",
    "channel",
    "customer_type",
]
# A store-day stays open for rows landing less than this many days after it starts.
STORE_DAY_OPEN_DAYS = 8


def _utc_midnight_micros(date_col: Column) -> Column:
    return F.unix_date(date_col).cast("long") * F.lit(86_400_000_000)


def _row_key() -> dict[str, Column]:
    """Two independent hashes of a row's content: together they name it."""
    return {"hash": row_hash(SALES_BUSINESS_COLUMNS), "hash2": row_hash(SALES_BUSINESS_COLUMNS, F.lit("second"))}


# State is kept on each executor's disk and its changes in the checkpoint, so that neither
# memory nor the cost of a batch grows with the number of distinct rows.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Replay:
    """What one replay wrote, and the last batch whose rejects it took."""

    upto: int
    folder: str

    @property
    def fact(self) -> str:
        return join_path(self.folder, "fact_sales")

    @property
    def rejects(self) -> str:
        return join_path(self.folder, "fact_rejects")


@dataclass
class SalesIngest:
    """Streaming clean-sales ingest from ``landing`` into tables under ``output``.

    ``store_ids`` and ``product_ids`` (accepted dimension keys, one row each) enable
    the incremental fact append; without them only the clean tables are kept.
    ``state_partitions`` splits the state of the distinct rows, by default one part for each
    core. Every batch opens and saves each part, and a checkpoint keeps the number it began with.
    """

    spark: SparkSession
    landing: str
    output: str
    files_per_trigger: int = 1
    store_ids: DataFrame | None = None
    product_ids: DataFrame | None = None
    on_step: Callable[[int, str], None] | None = None
    state_partitions: int | None = None

    def path(self, table: str) -> str:
        return join_path(self.output, table)

    @property
    def checkpoint(self) -> str:
        return join_path(self.output, "_checkpoint")

    def _step(self, batch_id: int, name: str) -> None:
        if self.on_step:
            self.on_step(batch_id, name)

    def _history(self, table: str, batch_id: int) -> DataFrame | None:
        """Rows that batches before ``batch_id`` wrote to ``table`` (None before the first)."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return None
        done = [
            s.getPath().getName()
            for s in fs.listStatus(p)
            if s.getPath().getName().startswith("batch_id=") and int(s.getPath().getName()[9:]) < batch_id
        ]
        if not done:
            return None
        paths = [join_path(self.path(table), d) for d in sorted(done)]
        return self.spark.read.option("basePath", self.path(table)).parquet(*paths)

    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(join_path(self.path(table), f"batch_id={batch_id}"))

    def _new_rows(self, raw: DataFrame, repeats: DataFrame) -> DataFrame:
        """The rows of a batch that no earlier batch held, each once with its first landed copy."""
        rows = cleaning.nulled_sales(raw).where(~F.col("blank")).drop("blank")
        columns, order = list(SALES_BUSINESS_COLUMNS), list(LANDING_ORDER)
        single, others = split_by_marks(rows, columns, marks(repeats.select("hash")))
        others = others.withColumns(_row_key()).join(repeats, ["hash", "hash2"], "left")
        seen = F.coalesce(F.col("first_seen") < F.col("last_seen"), F.lit(False))
        return single.unionByName(first_copies(others.where(~seen), columns, order).drop("copies"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        # Of the hashes only those on more than one row matter, and these are few. Stored, as the state is to be asked once.
        self._write(batch.where(F.col("file").isNotNull() | (F.col("copies") > 1)), "repeats", batch_id)
        noted = spark.read.parquet(join_path(self.path("repeats"), f"batch_id={batch_id}"))
        files = noted.where("file is not null").select("file", "blank", "copies", "newest").collect()  # one or two rows for each file
        raw_rows = sum(row["copies"] for row in files)
        blank_rows = sum(row["copies"] for row in files if row["blank"])
        newest = max((row["newest"] for row in files), default=None)
        landed_files = spark.read.schema(RAW_SCHEMAS["sales_transactions"]).parquet(self.landing)
        raw = landed_files.where(F.col("_metadata.file_path").isin(sorted({row["file"] for row in files})))
        new = self._new_rows(raw, noted.where("file is null").select("hash", "hash2", "first_seen", "last_seen"))
        self._step(batch_id, "dedup")
        self._write(cleaning.standardise_sales(new), "clean_sales", batch_id)
        self._step(batch_id, "clean")
        clean = spark.read.parquet(join_path(self.path("clean_sales"), f"batch_id={batch_id}"))

        # Store-day revenue counts rows while their day is open.
        opens = _utc_midnight_micros(F.col("txn_date"))
        landed = F.unix_micros("exported_at")
        eligible = (
            ~F.col("flag_negative_quantity")
            & F.col("quantity").isNotNull()
            & F.col("unit_price").isNotNull()
            & F.col("store_id").isNotNull()
            & F.col("txn_date").isNotNull()
        )
        on_time = landed < opens + F.lit(STORE_DAY_OPEN_DAYS * 86_400_000_000)
        # Ledger row and null counts of this batch.
        kept = clean.agg(
            F.count(F.lit(1)).alias("clean_rows"),
            F.count_if("flag_negative_quantity").cast("bigint").alias("negative_rows"),
            F.count_if(eligible & ~on_time).cast("bigint").alias("too_late_rows"),
            *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"null_{c}") for c in NULL_COUNT_COLUMNS],
        )
        ledger = kept.withColumns(
            {
                "batch": F.lit(batch_id).cast("long"),
                "raw_rows": F.lit(raw_rows).cast("long"),
                "blank_rows": F.lit(blank_rows).cast("long"),
                "duplicate_rows": F.lit(raw_rows - blank_rows).cast("long") - F.col("clean_rows"),
                "max_exported_at": F.lit(newest).cast("timestamp"),
            }
        )
        self._write(ledger, "ledger", batch_id)
        partials = (
            clean.where(eligible & on_time)
            .groupBy("store_id", "txn_date")
            .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum(line_revenue()).cast(REVENUE).alias("gross_revenue"))
        )
        self._write(partials, "store_day_partials", batch_id)
        self._close_store_days(batch_id)
        if self.store_ids is not None and self.product_ids is not None:
            self._append_fact(clean, batch_id)
        self._step(batch_id, "done")

    def _close_store_days(self, batch_id: int) -> None:
        """Emit store-days whose window has passed the newest landing time, each once."""
        spark = self.spark
        ledger = spark.read.parquet(self.path("ledger")).where(F.col("batch_id") <= batch_id)
        newest = ledger.agg(F.max("max_exported_at").alias("wm")).collect()[0]["wm"]
        partials = spark.read.parquet(self.path("store_day_partials")).where(F.col("batch_id") <= batch_id)
        closes = _utc_midnight_micros(F.col("txn_date")) + F.lit(STORE_DAY_OPEN_DAYS * 86_400_000_000)
        totals = partials.groupBy("store_id", "txn_date").agg(
            F.sum("transaction_count").cast("bigint").alias("transaction_count"),
            F.sum("gross_revenue").cast(REVENUE).alias("gross_revenue"),
        )
        if newest is None:
            closed = totals.limit(0)
        else:
            closed = totals.where(closes <= F.unix_micros(F.lit(newest).cast("timestamp")))
        earlier = self._history("closed_store_days", batch_id)
        if earlier is not None:
            closed = closed.join(earlier.select("store_id", "txn_date"), ["store_id", "txn_date"], "left_anti")
        self._write(closed, "closed_store_days", batch_id)

    def _append_fact(self, clean: DataFrame, batch_id: int) -> None:
        """Append the rows that pass every rule; all others are rejects.

        Ids that a replay appended count from the batch after it on.
        """
        earlier = [self._history("fact_sales", batch_id), *(self.spark.read.parquet(r.fact) for r in self._replays() if r.upto < batch_id)]
        rows = clean.select(*CLEAN_SALES_COLUMNS, "exported_at")
        self._settle(rows, [df for df in earlier if df is not None], *(join_path(self.path(t), f"batch_id={batch_id}") for t in ("fact_sales", "fact_rejects")))

    def _settle(self, rows: DataFrame, earlier: list[DataFrame], fact: str, rejects: str) -> None:
        """Write the rows that enter the fact to ``fact`` and all others, with every reason, to ``rejects``.

        A row enters if it passes every rule and no row of ``earlier`` has its id; of an id's
        rows only the first landed one does. An id counts as repeated only for rows that
        landed after the one appended.
        """
        checked = model.checked_sales(rows, self.store_ids, self.product_ids)
        checked = checked.withColumn("reasons", F.array_remove("reasons", "duplicate_transaction_id"))
        if earlier:
            known = reduce(DataFrame.union, [df.select("transaction_id") for df in earlier])
            taken = known.join(rows.select("transaction_id"), "transaction_id", "left_semi")
            taken = taken.select("transaction_id", F.lit(True).alias("_taken"))
            checked = checked.join(taken, "transaction_id", "left").withColumn("_taken", F.coalesce("_taken", F.lit(False)))
        else:
            checked = checked.withColumn("_taken", F.lit(False))

        checked = checked.persist()
        try:
            self._write_settled(checked, fact, rejects)
        finally:
            checked.unpersist()

    def _write_settled(self, checked: DataFrame, fact: str, rejects: str) -> None:
        others = [c for c in CLEAN_SALES_COLUMNS if c not in LANDING_ORDER]
        passed = checked.where((F.size("reasons") == 0) & ~F.col("_taken"))
        first = passed.groupBy("transaction_id").agg(F.min(F.struct(*LANDING_ORDER, *others)).alias("row")).select("row.*")
        first.select(*CLEAN_SALES_COLUMNS, "exported_at").write.mode("overwrite").parquet(fact)

        appended = self.spark.read.parquet(fact).select("transaction_id", F.struct(*LANDING_ORDER).alias("_appended"))
        repeated = F.col("_taken") | F.coalesce(F.struct(*LANDING_ORDER) > F.col("_appended"), F.lit(False))
        with_repeat = F.array_sort(F.array_append("reasons", F.lit("duplicate_transaction_id")))
        rest = checked.join(appended, "transaction_id", "left").select(
            *CLEAN_SALES_COLUMNS, "exported_at", F.when(repeated, with_repeat).otherwise(F.col("reasons")).alias("reasons")
        )
        rest.where(F.size("reasons") > 0).write.mode("overwrite").parquet(rejects)

    # ------------------------------------------------------------- replays
    def _names(self, *parts: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(join_path(self.output, *parts))
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []

    def _replays(self) -> list[Replay]:
        """Finished replays, oldest first."""
        folders = [name for name in self._names("replays") if "done" in self._names("replays", name)]
        return [Replay(int(name.split("-")[1]), self.path(join_path("replays", name))) for name in folders]

    def replay_rejects(self, store_ids: DataFrame, product_ids: DataFrame) -> int:
        """Judge all waiting rejects again by repaired dimension keys; returns how many sales were appended.

        Rows already in the fact stay as they are. The appended rows and the remaining rejects
        of a replay lie in a folder of their own and count once it is marked as done, so a
        replay that was stopped changes nothing and the next one starts over. Run it while the
        stream is stopped; rejects of a batch that the stream did not finish wait for the next
        replay. Later batches check against the new keys.
        """
        self.store_ids, self.product_ids = store_ids, product_ids
        batches = [int(name) for name in self._names("_checkpoint", "commits") if name.isdigit()]
        if not batches:
            return 0
        upto = max(batches)
        number = len(self._replays()) + 1
        replay = Replay(upto, self.path(join_path("replays", f"{number:06d}-{upto}")))
        earlier = [df for df in (self._history("fact_sales", upto + 1), *(self.spark.read.parquet(r.fact) for r in self._replays())) if df is not None]
        self._settle(self._rejects(upto).drop("reasons"), earlier, replay.fact, replay.rejects)
        appended = self.spark.read.parquet(replay.fact).count()
        jvm = self.spark.sparkContext._jvm
        done = jvm.org.apache.hadoop.fs.Path(join_path(replay.folder, "done"))
        done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(done, True).close()
        return appended

    def _rejects(self, upto: int | None = None) -> DataFrame:
        """Rejected rows that wait: those the last replay left, and those of later batches."""
        replays = self._replays()
        rows = self.spark.read.parquet(self.path("fact_rejects"))
        if upto is not None:
            rows = rows.where(F.col("batch_id") <= upto)
        if replays:
            rows = rows.where(F.col("batch_id") > replays[-1].upto)
        rows = rows.drop("batch_id")
        return rows.unionByName(self.spark.read.parquet(replays[-1].rejects)) if replays else rows

    def _seen_rows(self, raw: DataFrame) -> DataFrame:
        """For each distinct row that a batch holds, its copies so far and the batches that first and last held it.

        The time of a batch is kept with its offsets, so a repeated batch sees the same one. Further
        rows, named by ``file``, count what the batch read. All values have a fixed width, so that
        Spark aggregates them by hashing.
        """
        rows = cleaning.nulled_sales(raw.select("*", F.col("_metadata.file_path").alias("path"))).withColumns(_row_key())
        none = F.lit(None)
        count = F.struct(F.col("path").alias("file"), "blank", none.cast("long").alias("hash"), none.cast("long").alias("hash2"))
        row = F.struct(none.cast("string").alias("file"), none.cast("boolean").alias("blank"), "hash", "hash2")
        keyed = rows.select("exported_at", F.current_timestamp().alias("time"), F.explode(F.when(F.col("blank"), F.array(count)).otherwise(F.array(count, row))).alias("key"))
        return keyed.select("key.*", "exported_at", "time").groupBy("file", "blank", "hash", "hash2").agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("exported_at").alias("newest"),
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
        )

    def run(self) -> None:
        """Process every file landed so far, then stop; a later call resumes from the checkpoint."""
        raw = (
            self.spark.readStream.schema(RAW_SCHEMAS["sales_transactions"])
            .option("maxFilesPerTrigger", self.files_per_trigger)
            .parquet(self.landing)
        )
        partitions = "spark.sql.shuffle.partitions"
        conf = STATE_CONF | {
            partitions: str(self.state_partitions or self.spark.sparkContext.defaultParallelism),
            # The other jobs of a batch are split as they were.
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": self.spark.conf.get(partitions),
        }
        before = {key: self.spark.conf.get(key, None) for key in conf}
        for key, value in conf.items():
            self.spark.conf.set(key, value)
        try:
            query = (
                self._seen_rows(raw)
                .writeStream.outputMode("update")
                .foreachBatch(self.process_batch)
                .option("checkpointLocation", self.checkpoint)
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()
        finally:
            for key, value in before.items():
                self.spark.conf.unset(key) if value is None else self.spark.conf.set(key, value)

    # ------------------------------------------------------------- results
    def clean_sales(self) -> DataFrame:
        return self.spark.read.parquet(self.path("clean_sales")).select(*CLEAN_SALES_COLUMNS)

    def ledger(self) -> DataFrame:
        """Running ledger per batch: cumulative counts after each batch."""
        df = self.spark.read.parquet(self.path("ledger"))
        w = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cols = ["raw_rows", "blank_rows", "duplicate_rows", "clean_rows", "negative_rows", "too_late_rows"]
        return df.select("batch", *[F.sum(c).over(w).cast("bigint").alias(c) for c in cols])

    def ledger_total(self) -> DataFrame:
        df = self.spark.read.parquet(self.path("ledger"))
        cols = ["raw_rows", "blank_rows", "duplicate_rows", "clean_rows", "negative_rows"]
        return df.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])

    def null_counts(self) -> DataFrame:
        df = self.spark.read.parquet(self.path("ledger"))
        wide = df.agg(
            F.sum("clean_rows").cast("bigint").alias("clean_rows"),
            *[F.sum(f"null_{c}").cast("bigint").alias(c) for c in NULL_COUNT_COLUMNS],
        )
        return wide.unpivot(["clean_rows"], NULL_COUNT_COLUMNS, "column_name", "null_count").select(
            "column_name", "null_count", "clean_rows"
        )

    def store_day_revenue(self) -> DataFrame:
        """Daily revenue per store over everything landed, open days included."""
        partials = self.spark.read.parquet(self.path("store_day_partials"))
        return partials.groupBy("store_id", "txn_date").agg(
            F.sum("transaction_count").cast("bigint").alias("transaction_count"),
            F.sum("gross_revenue").cast(REVENUE).alias("gross_revenue"),
        )

    def closed_store_days(self) -> DataFrame:
        """Store-days as emitted when they closed, with the batch that closed them."""
        days = self.spark.read.parquet(self.path("closed_store_days"))
        return days.select("store_id", "txn_date", "transaction_count", "gross_revenue", F.col("batch_id").cast("long"))

    def fact(self) -> DataFrame:
        """All appended rows; ``replayed`` tells those that a replay brought in."""
        batches = self.spark.read.parquet(self.path("fact_sales")).select(*CLEAN_SALES_COLUMNS, F.lit(False).alias("replayed"))
        replays = [self.spark.read.parquet(r.fact).select(*CLEAN_SALES_COLUMNS, F.lit(True).alias("replayed")) for r in self._replays()]
        return reduce(DataFrame.union, replays, batches)

    def fact_rejects(self) -> DataFrame:
        """Clean rows that are not in the fact, with all reasons."""
        return self._rejects().select("source_file", "line_number", "transaction_id", "reasons")
