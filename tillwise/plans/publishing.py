"""Writing jobs: clean CSV exports, staging loads, the checked model publish and the full run.

Writes are safe to repeat. Clean exports and staging tables are replaced whole.
The model is published as a new version folder holding ``dim_store``,
``dim_product``, ``fact_sales`` and the rejects; a ``_PUBLISHED`` marker is written
last, and readers take the newest marked version. A run stopped anywhere therefore
leaves either the previous model or the new one visible, never a fact without the
dimensions it was checked against, and the next run needs no clean-up.

All model checks run before the first model write: the checked candidates (every
row with its reasons) are materialised once under the run folder, which also cuts
the lineage, and the violation summary is read from them.
"""

from __future__ import annotations

import hashlib
import itertools
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwise.contracts import (
    CLEAN_SALES_COLUMNS,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    PRODUCT_COLUMNS,
    RAW_SCHEMAS,
    STG_PRODUCT,
    STG_SALES,
    STG_STORE,
    STORE_COLUMNS,
    TableContract,
)
from tillwise.operators import model, reports, validation
from tillwise.operators.audit import duplicate_key_rows, null_counts
from tillwise.operators.heavy_keys import heavy_keys
from tillwise.operators.repeats import rows_with_keys
from tillwise.plans.frames import RetailFrames, checked_by_faults
from tillwise.session import join_path, new_run_dir
from tillwise.sources.catalog import create_tables, describe_tables
from tillwise.sources.exports import read_csv_export_text, retype, write_csv_export
from tillwise.sources.raw import malformed_lines, raw_table_path

LOG = logging.getLogger("tillwise")
ON_VIOLATION = ("fail", "quarantine")
MODEL_TABLE_NAMES = ("dim_store", "dim_product", "fact_sales")
PUBLISHED_MARKER = "_PUBLISHED"


class ModelBuildError(RuntimeError):
    """The model checks failed with ``on_violation='fail'``; nothing was written."""

    def __init__(self, violations: DataFrame, summary: list[tuple[str, int]]):
        self.violations = violations
        self.summary = summary
        super().__init__(f"model checks failed: {summary}")


class LoadMismatchError(RuntimeError):
    """A load wrote a different number of rows than its source holds."""


# ------------------------------------------------------------------ file system
def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete an intermediate folder that the calling job made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


# ------------------------------------------------------------------ clean exports
EXPORT_TABLES = {
    "stores": (STORE_COLUMNS, STG_STORE),
    "inventory": (PRODUCT_COLUMNS, STG_PRODUCT),
    "sales": (tuple(STG_SALES.column_names), STG_SALES),
}


def clean_tables(f: RetailFrames) -> dict[str, DataFrame]:
    return {
        "stores": f.clean_stores,
        "inventory": f.clean_inventory,
        "sales": f.clean_sales.select(*STG_SALES.column_names),
    }


def write_exports(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table as a headered CSV folder and check that it reads back to the same rows.

    The check compares the multiset fingerprint (row count and order-independent row
    hashes) of the rows, taken while they are written, with that of the re-typed read-back.
    """
    rows = []
    for name, df in tables.items():
        path = join_path(folder, name)
        written = Observation()
        write_csv_export(df.observe(written, *validation.fingerprint_aggregates(df.columns)), path)
        back = retype(read_csv_export_text(spark, path, df.columns), df.schema)
        fp_src, fp_back = written.get, validation.multiset_fingerprint(back).collect()[0].asDict()
        if fp_src != fp_back:
            raise LoadMismatchError(f"export {name} does not read back to its source: {fp_src} != {fp_back}")
        rows.append((name, int(fp_back["row_count"])))
    return spark.createDataFrame(rows, "export_name string, rows_written bigint")


# ------------------------------------------------------------------ staging
def load_staging(spark: SparkSession, csv_path: str, contract: TableContract, table_path: str) -> tuple[int, int]:
    """Load a clean CSV export by position into a staging table, replacing its contents.

    Empty fields load as NULL and a missing flag as its default. Returns the data
    lines read and the rows in the table afterwards; a difference raises.
    """
    text = read_csv_export_text(spark, csv_path, contract.column_names)
    typed = retype(text, contract.schema)
    for col, default in contract.defaults.items():
        typed = typed.withColumn(col, F.coalesce(F.col(col), F.lit(default)))
    typed.write.mode("overwrite").parquet(table_path)
    source_rows = text.count()
    loaded_rows = spark.read.parquet(table_path).count()
    if source_rows != loaded_rows:
        raise LoadMismatchError(f"{contract.name}: {source_rows} data lines but {loaded_rows} rows loaded")
    return source_rows, loaded_rows


def reload_table(df: DataFrame, table_path: str) -> int:
    """Replace a table's whole contents with a batch read from its own source."""
    df.write.mode("overwrite").parquet(table_path)
    return df.sparkSession.read.parquet(table_path).count()


def append_missing(spark: SparkSession, target_path: str, patch: DataFrame, key: str) -> int:
    """Append the patch rows whose key occurs on no target row; never rewrite the target.

    A NULL key counts as a key. The new rows are computed and materialised before the
    append, so the plan never reads the folder it is writing to. A second run finds
    nothing to add.
    """
    target = spark.read.parquet(target_path)
    keys = target.select(F.col(key).alias("_key")).distinct()
    missing = patch.join(keys, patch[key].eqNullSafe(keys["_key"]), "left_anti").select(*target.columns)
    append_through(missing, target_path, "_patch")
    return spark.read.parquet(target_path).count()


def append_through(rows: DataFrame, target_path: str, suffix: str) -> int:
    """Append rows that are computed from the target itself: store them beside it first, then remove the copy."""
    spark, staged = rows.sparkSession, join_path(target_path + suffix, uuid.uuid4().hex[:12])
    rows.write.parquet(staged)
    appended = spark.read.parquet(staged)
    appended.write.mode("append").parquet(target_path)
    count = appended.count()
    remove_own(spark, staged)
    return count


# ------------------------------------------------------------------ model publish
@dataclass
class ModelStore:
    """Versioned model tables under ``root``: ``root/v=<n>/<table>``, newest marked version wins."""

    spark: SparkSession
    root: str

    def versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith("v="):
                out.append(int(name[2:]))
        return sorted(out)

    def published_version(self) -> int | None:
        marked = [v for v in self.versions() if path_exists(self.spark, join_path(self.version_path(v), PUBLISHED_MARKER))]
        return marked[-1] if marked else None

    def version_path(self, version: int) -> str:
        return join_path(self.root, f"v={version:06d}")

    def table_path(self, name: str, version: int | None = None) -> str:
        version = self.published_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no published model under {self.root}")
        return join_path(self.version_path(version), name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))


@dataclass
class CheckedModel:
    """The checked candidates of one build, materialised under ``folder``."""

    spark: SparkSession
    folder: str
    violations: list[tuple[str, int]] = field(default_factory=list)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(join_path(self.folder, name))


def check_model(f: RetailFrames, folder: str) -> CheckedModel:
    """Materialise the checked stores, products and sales (with reasons) and summarise violations."""
    spark = f.spark
    f.store_checked.write.mode("overwrite").parquet(join_path(folder, "stores"))
    f.product_checked.write.mode("overwrite").parquet(join_path(folder, "products"))
    stores = spark.read.parquet(join_path(folder, "stores"))
    products = spark.read.parquet(join_path(folder, "products"))
    clean = f.stored_clean_sales
    repeated = model.repeated_keys(clean, "transaction_id", "_dup_id")
    sales = checked_by_faults(clean, model.accepted(stores), model.accepted(products), clean, repeated, heavy_keys(clean, "product_id"))
    sales.write.mode("overwrite").parquet(join_path(folder, "sales"))
    checked = CheckedModel(spark, folder)
    summary = model.violation_summary(checked.read("sales"), stores, products)
    checked.violations = sorted((r["rule"], int(r["violating_rows"])) for r in summary.collect())
    return checked


def violations_frame(spark: SparkSession, violations: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(violations, "rule string, violating_rows bigint")


def publish_model(
    f: RetailFrames,
    store: ModelStore,
    work: str,
    on_violation: str = "quarantine",
    on_step: Callable[[str], None] | None = None,
) -> int:
    """Check, then publish dim_store, dim_product and fact_sales (and rejects) as a new version.

    With ``on_violation='fail'`` any violation raises ``ModelBuildError`` before any model
    write. Returns the published version number.
    """
    if on_violation not in ON_VIOLATION:
        raise ValueError(f"on_violation must be one of {ON_VIOLATION}")
    step = on_step or (lambda _s: None)
    step("check")
    checked = check_model(f, join_path(work, "checked"))
    if on_violation == "fail" and checked.violations:
        raise ModelBuildError(violations_frame(f.spark, checked.violations), checked.violations)
    versions = store.versions()
    version = (versions[-1] + 1) if versions else 1
    vpath = store.version_path(version)
    stores, products, sales = checked.read("stores"), checked.read("products"), checked.read("sales")
    step("dimensions")
    model.accepted(stores).select(*DIM_STORE.column_names).write.mode("overwrite").parquet(join_path(vpath, "dim_store"))
    model.accepted(products).select(*DIM_PRODUCT.column_names).write.mode("overwrite").parquet(
        join_path(vpath, "dim_product")
    )
    step("fact")
    model.fact_rows(sales).write.mode("overwrite").parquet(join_path(vpath, "fact_sales"))
    step("rejects")
    model.rejected(sales).select("source_file", "line_number", "transaction_id", "reasons").write.mode(
        "overwrite"
    ).parquet(join_path(vpath, "rejects_sales"))
    model.rejected(stores).write.mode("overwrite").parquet(join_path(vpath, "rejects_store"))
    model.rejected(products).write.mode("overwrite").parquet(join_path(vpath, "rejects_product"))
    step("publish")
    touch(f.spark, join_path(vpath, PUBLISHED_MARKER))
    remove_own(f.spark, checked.folder)
    return version


def published_counts(store: ModelStore) -> DataFrame:
    return validation.table_counts({n: store.read(n) for n in MODEL_TABLE_NAMES}, name_col="table_name")


# ------------------------------------------------------------------ report pack
def report_pack(fact: DataFrame, stores: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The six client reports over published tables."""
    usable = reports.usable_sales(fact)
    return {
        "revenue_by_store": reports.revenue_by_store(usable, stores),
        "revenue_by_category": reports.revenue_by_category(usable, products),
        "revenue_by_channel": reports.revenue_by_channel(usable),
        "negative_quantity_review": reports.negative_quantity_review(fact),
        "low_stock_alert": reports.low_stock(products),
        "unusable_row_count": reports.unusable_count(fact),
    }


def write_reports(spark: SparkSession, pack: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each report as a named table, replacing earlier ones; one row per report with its size."""
    rows = []
    for name, df in pack.items():
        path = join_path(folder, name)
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


# ------------------------------------------------------------------ full run
@dataclass
class RefreshResult:
    outputs: dict[str, str]
    counts: list[tuple[str, int]]
    ledger: list[tuple]
    null_counts: list[tuple]


def input_fingerprint(spark: SparkSession, folder: str) -> str:
    """A short hash that changes when a raw export file is added, removed or written again."""
    tables = []
    for table in RAW_SCHEMAS:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(raw_table_path(spark, folder, table))
        tables.append(validation.multiset_fingerprint(files.select("path", "length", "modificationTime")).collect()[0])
    return hashlib.sha256(repr(tables).encode()).hexdigest()[:16]


class RunProgress:
    """Which tables of a run are complete, so that a stopped run can resume.

    Runs are numbered folders of marker files, named by ``key``. The last run is resumed if
    it has the same key and did not finish; otherwise a new one starts without markers.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str):
        self.spark = spark
        runs = list_children(spark, folder)
        resumes = bool(runs) and runs[-1].endswith(f"-{key}") and not path_exists(spark, join_path(folder, runs[-1], "finished"))
        self.folder = join_path(folder, runs[-1] if resumes else f"{len(runs) + 1:06d}-{key}")
        self.mark("started")

    def has(self, name: str) -> bool:
        return path_exists(self.spark, join_path(self.folder, name))

    def mark(self, name: str) -> None:
        touch(self.spark, join_path(self.folder, name))


@dataclass
class LoadedModel:
    """What a run has loaded and published: its clean tables, the model and where each table lies."""

    clean: MaterializedFrames
    store: ModelStore
    outputs: dict[str, str]
    progress: RunProgress


def load_and_publish(
    spark: SparkSession,
    inputs: str,
    output: str,
    on_violation: str = "quarantine",
    on_step: Callable[[str], None] | None = None,
) -> LoadedModel:
    """Raw exports to clean exports, staging and the published model.

    Lines of CSV exports that do not parse are stored under ``malformed`` with their file
    and text; the run goes on with the others.
    """
    step = on_step or (lambda _s: None)
    outputs: dict[str, str] = {}
    progress = RunProgress(spark, join_path(output, "_runs"), f"{input_fingerprint(spark, inputs)}-{on_violation}")

    # clean tables, materialised once: every later step reads them
    step("clean")
    clean = join_path(output, "clean_tables")
    if not progress.has("clean_tables"):
        f = RetailFrames(spark, inputs, skip_malformed=True)
        set_malformed_aside(spark, inputs, join_path(output, "malformed"))
        f.clean_stores.write.mode("overwrite").parquet(join_path(clean, "stores"))
        f.clean_inventory.write.mode("overwrite").parquet(join_path(clean, "inventory"))
        f.clean_sales_rows.write.mode("overwrite").parquet(join_path(clean, "sales"))
        progress.mark("clean_tables")
    m = MaterializedFrames(spark, inputs, clean)

    # clean exports
    step("clean_exports")
    exports = join_path(output, "clean")
    if not progress.has("clean_exports"):
        write_exports(spark, clean_tables(m), exports)
        progress.mark("clean_exports")
    for name in EXPORT_TABLES:
        outputs[f"clean_{name}"] = "csv:" + join_path(exports, name)

    # staging loads
    step("staging")
    staging = join_path(output, "staging")
    for name, (_cols, contract) in EXPORT_TABLES.items():
        target = join_path(staging, contract.name)
        if not progress.has(contract.name):
            load_staging(spark, outputs[f"clean_{name}"][4:], contract, target)
            progress.mark(contract.name)
        outputs[contract.name] = target

    # model
    step("model")
    store = ModelStore(spark, join_path(output, "model"))
    if not progress.has("model"):
        publish_model(m, store, join_path(output, "work", uuid.uuid4().hex[:12]), on_violation, step)
        progress.mark("model")
    for name in (*MODEL_TABLE_NAMES, "rejects_sales", "rejects_store", "rejects_product"):
        outputs[name] = store.table_path(name)
    return LoadedModel(m, store, outputs, progress)


def set_malformed_aside(spark: SparkSession, inputs: str, folder: str) -> None:
    """Store the lines of each CSV export that do not parse, and log how many there are."""
    for table in RAW_SCHEMAS:
        if raw_table_path(spark, inputs, table).endswith(".csv"):
            path = join_path(folder, table)
            malformed_lines(spark, inputs, table).write.mode("overwrite").parquet(path)
            LOG.info("%s malformed_lines=%d", table, spark.read.parquet(path).count())


def staged_and_model_counts(loaded: LoadedModel) -> DataFrame:
    """Rows of each staging and model table."""
    names = (STG_STORE.name, STG_PRODUCT.name, STG_SALES.name, *MODEL_TABLE_NAMES)
    return validation.table_counts({name: loaded.store.spark.read.parquet(loaded.outputs[name]) for name in names})


def full_refresh(
    spark: SparkSession,
    inputs: str,
    output: str,
    on_violation: str = "quarantine",
    on_step: Callable[[str], None] | None = None,
) -> RefreshResult:
    """Raw exports to clean exports, staging, model, validation and reports, in one call.

    Every call publishes the exports as they are now. Only a run that was stopped is
    resumed: if the last run into ``output`` did not finish and had the same input files
    and ``on_violation``, the tables it completed are kept.
    """
    step = on_step or (lambda _s: None)
    loaded = load_and_publish(spark, inputs, output, on_violation, on_step)
    m, store, outputs = loaded.clean, loaded.store, loaded.outputs
    counts: list[tuple[str, int]] = []

    # validation and reports over the published model
    step("reports")
    fact, stores, products = store.read("fact_sales"), store.read("dim_store"), store.read("dim_product")
    staged_sales = m.clean_sales
    pack = report_pack(fact, stores, products)
    pack.update(
        {
            "table_row_counts": staged_and_model_counts(loaded),
            "staging_store_orphans": validation.orphan_rows(
                staged_sales, m.dim_store, "store_id", ["source_file", "line_number", "transaction_id", "store_id"]
            ),
            "staging_product_orphans": validation.orphan_rows(
                staged_sales, m.dim_product, "product_id", ["source_file", "line_number", "transaction_id", "product_id"]
            ),
            "duplicate_transaction_ids": validation.duplicate_keys(staged_sales, ["transaction_id"]),
            "sales_date_range": reports.date_range(fact),
            "fact_rejects_with_reasons": spark.read.parquet(outputs["rejects_sales"]),
        }
    )
    report_folder = join_path(output, "reports")
    written = write_reports(spark, pack, report_folder)
    for name in pack:
        outputs[name] = join_path(report_folder, name)

    # logs: cleaning ledger and null counts, checked against the materialised tables
    step("ledger")
    from tillwise.plans.auditing import SALES_CLEAN_VALUE_COLUMNS, cleaning_ledger

    ledger = [tuple(r) for r in cleaning_ledger(RetailFrames(spark, inputs, skip_malformed=True)).collect()]
    if ledger and ledger[0][3] != m.clean_sales_rows.count():
        raise LoadMismatchError("cleaning ledger does not reconcile with the clean sales table")
    nulls = [tuple(r) for r in null_counts(m.clean_sales, SALES_CLEAN_VALUE_COLUMNS).collect()]
    raw_rows, blank, duplicate, clean_rows, negative = ledger[0]
    LOG.info(
        "sales raw_rows=%d clean_rows=%d blank=%d exact_repeats=%d negative=%d",
        raw_rows, clean_rows, blank, duplicate, negative,
    )
    LOG.info("sales nulls=%s", dict(nulls))
    inventory_nulls = dict(null_counts(m.clean_inventory, ["stock_on_hand"]).collect())
    repeated = duplicate_key_rows(m.clean_inventory, "product_id").count()
    LOG.info(
        "inventory rows_sharing_id=%d stock_nulls=%d",
        repeated, inventory_nulls["stock_on_hand"],
    )

    counts += [
        ("clean_store_export", m.clean_stores.count()),
        ("clean_inventory_export", m.clean_inventory.count()),
        ("clean_sales_export", m.clean_sales_rows.count()),
        ("write_clean_exports", len(EXPORT_TABLES)),
        ("load_staging_dimensions", 2),
        ("load_staging_sales", spark.read.parquet(outputs["stg_sales"]).count()),
        ("publish_star_schema", len(MODEL_TABLE_NAMES)),
        ("sales_cleaning_ledger", len(ledger)),
        ("sales_null_counts", len(nulls)),
    ]
    counts += [(r["report_name"], int(r["row_count"])) for r in written.collect()]
    loaded.progress.mark("finished")
    return RefreshResult(outputs, counts, ledger, nulls)


class MaterializedFrames(RetailFrames):
    """Clean tables read back from a run's materialised copies instead of recomputed."""

    def __init__(self, spark: SparkSession, inputs: str, clean_folder: str):
        super().__init__(spark, inputs)
        self._clean = clean_folder

    @property
    def clean_stores(self) -> DataFrame:
        return self.spark.read.parquet(join_path(self._clean, "stores"))

    @property
    def clean_inventory(self) -> DataFrame:
        return self.spark.read.parquet(join_path(self._clean, "inventory"))

    @property
    def clean_sales_rows(self) -> DataFrame:
        return self.spark.read.parquet(join_path(self._clean, "sales"))

    @property
    def stored_clean_sales(self) -> DataFrame:
        return self.clean_sales


def read_output(spark: SparkSession, location: str) -> DataFrame:
    """A run output: Parquet, or a CSV export (``csv:`` prefix) read as text with its header."""
    if location.startswith("csv:"):
        return read_csv_export_text(spark, location[4:])
    return spark.read.parquet(location)


def output_fingerprints(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    """(output_name, row_count, rows_hash) per written table; hashes are order-independent."""
    parts = [
        validation.multiset_fingerprint(read_output(spark, loc)).select(
            F.lit(name).alias("output_name"), "row_count", "rows_hash"
        )
        for name, loc in sorted(outputs.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ jobs
def create_model_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the staging and model tables (twice is harmless) and list their columns."""
    run = new_run_dir(spark, "catalog")
    database = "tillwise_" + run.rsplit("-", 1)[-1]
    create_tables(spark, database, join_path(run, "warehouse"))
    create_tables(spark, database, join_path(run, "warehouse"))
    names = [c.name for c in (STG_STORE, STG_PRODUCT, STG_SALES, DIM_STORE, DIM_PRODUCT, FACT_SALES)]
    return describe_tables(spark, database, names)


def write_clean_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three clean tables as CSV exports that read back to the same rows."""
    f = RetailFrames(spark, folder)
    return write_exports(spark, clean_tables(f), join_path(new_run_dir(spark, "exports"), "clean"))


def load_staging_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load the clean sales CSV export into staging by position; return the staged rows."""
    run = new_run_dir(spark, "stg-sales")
    f = RetailFrames(spark, folder)
    write_exports(spark, {"sales": clean_tables(f)["sales"]}, join_path(run, "clean"))
    target = join_path(run, "staging", "stg_sales")
    load_staging(spark, join_path(run, "clean", "sales"), STG_SALES, target)
    return spark.read.parquet(target)


def load_staging_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the clean store and inventory exports into staging and confirm no row was lost."""
    run = new_run_dir(spark, "stg-dims")
    tables = clean_tables(RetailFrames(spark, folder))
    write_exports(spark, {"stores": tables["stores"], "inventory": tables["inventory"]}, join_path(run, "clean"))
    rows = []
    for name, contract in (("stores", STG_STORE), ("inventory", STG_PRODUCT)):
        src, loaded = load_staging(spark, join_path(run, "clean", name), contract, join_path(run, "staging", contract.name))
        rows.append((contract.name, src, loaded))
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, loaded_rows bigint")


def reload_staging_sales(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace the staged sales with the clean sales batch, whatever the table held before.

    The batch is computed from the raw exports, never from the table it replaces.
    Running it twice leaves the same contents.
    """
    target = target or join_path(new_run_dir(spark, "stg-reload"), "stg_sales")
    batch = RetailFrames(spark, folder).clean_sales.select(*STG_SALES.column_names)
    reload_table(batch, target)
    return spark.read.parquet(target)


def publish_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Check and publish the model (quarantine mode) and report the published table sizes."""
    run = new_run_dir(spark, "publish")
    store = ModelStore(spark, join_path(run, "model"))
    publish_model(RetailFrames(spark, folder), store, join_path(run, "work"), "quarantine")
    return published_counts(store)


def model_build_fail_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Build with on_violation 'fail': nothing is written when a rule fails; report what blocked it."""
    run = new_run_dir(spark, "fail-mode")
    store = ModelStore(spark, join_path(run, "model"))
    try:
        publish_model(RetailFrames(spark, folder), store, join_path(run, "work"), "fail")
    except ModelBuildError as err:
        return err.violations
    return violations_frame(spark, [])


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per staging and model table after loading and publishing."""
    return staged_and_model_counts(load_and_publish(spark, folder, new_run_dir(spark, "counts")))


def client_report_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, then write the six client reports as named report tables; one row per report."""
    run = new_run_dir(spark, "reports")
    store = ModelStore(spark, join_path(run, "model"))
    publish_model(RetailFrames(spark, folder), store, join_path(run, "work"), "quarantine")
    pack = report_pack(store.read("fact_sales"), store.read("dim_store"), store.read("dim_product"))
    return write_reports(spark, pack, join_path(run, "reports"))


def full_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job from raw exports to reports; one row per produced table or report."""
    result = full_refresh(spark, folder, new_run_dir(spark, "refresh"))
    return spark.createDataFrame(result.counts, "output_name string, row_count bigint")


def rerun_fingerprints(spark: SparkSession, folder: str, output: str, on_step=None, resume_after: tuple[type[Exception], ...] = ()) -> DataFrame:
    """Run the full job into ``output`` and fingerprint every table written.

    After an exception of the given types the run is resumed; any other one is raised.
    """
    while True:
        try:
            return output_fingerprints(spark, full_refresh(spark, folder, output, on_step=on_step).outputs)
        except resume_after as stop:
            LOG.info("resuming after: %s", stop)


# ------------------------------------------------------------------ repair loop
def repair_until_reconciled(
    spark: SparkSession,
    source: DataFrame,
    target_path: str,
    key: str,
) -> list[tuple[int, int, int, int, int]]:
    """Reconcile a loaded table with its source per key and append lost rows until they match.

    Each round compares row counts per key (NULL-safe); for the keys that differ, the
    rows the source holds more often than the target (a multiset difference, limited
    to those keys) are materialised and appended. The target is never rewritten.
    Returns (round, source_rows, loaded_rows, differing_keys, appended_rows) per round;
    the last round has no differing key. If keys differ but the source has no row to add,
    the target holds rows that its source lacks, and ``LoadMismatchError`` is raised.
    """
    source_rows = source.count()
    rounds = []
    for number in itertools.count(1):
        target = spark.read.parquet(target_path)
        loaded_rows = target.count()
        differing = validation.reconcile_counts(source, target, key).select(key).persist()
        n_keys = differing.count()
        if n_keys == 0:
            differing.unpersist()
            rounds.append((number, source_rows, loaded_rows, 0, 0))
            break
        keys = differing.withColumnRenamed(key, "_k")
        in_keys_src, in_keys_tgt = (
            near.join(keys, near[key].eqNullSafe(keys["_k"]), "left_semi") for _, near in (rows_with_keys(side, differing, key) for side in (source, target))
        )
        lost = in_keys_src.select(*target.columns).exceptAll(in_keys_tgt.select(*target.columns))
        appended = append_through(lost, target_path, "_lost")
        differing.unpersist()
        if not appended:
            raise LoadMismatchError(f"{target_path}: {n_keys} keys have rows that the source lacks")
        rounds.append((number, source_rows, loaded_rows, n_keys, appended))
    return rounds
