"""What became of each line of the sales exports, so that no line vanishes unexplained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.contracts import LANDING_ORDER, SALES_BUSINESS_COLUMNS
from tillwise.operators.cleaning import row_hash
from tillwise.operators.model import reasons_column
from tillwise.operators.repeats import marks, split_by_marks
from tillwise.operators.reports import usable_condition

def _outcome(rows: DataFrame, outcome: Column, reasons: Column | None = None) -> DataFrame:
    """One row per line; ``rows`` may name the line that was ``kept`` in place of a repeat."""
    kept = F.col("kept") if "kept" in rows.columns else F.lit(None).cast("struct<source_file:string,line_number:int>")
    return rows.select(
        "source_file",
        "line_number",
        outcome.alias("outcome"),
        kept["source_file"].alias("kept_source_file"),
        kept["line_number"].alias("kept_line_number"),
        (F.array().cast("array<string>") if reasons is None else reasons).alias("reasons"),
    )


def repeated_lines(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """The lines that repeat another one, each with the line ``kept`` in its place.

    ``distinct`` holds one row per content with its first line and the number of ``copies``.
    Lines may share file and number too: then all but one of them are repeats. Both inputs
    should be stored tables: Spark then splits the join where one content is on very many lines.
    """
    content, line = list(SALES_BUSINESS_COLUMNS), F.struct(*LANDING_ORDER)
    kept = distinct.where("copies > 1").select(
        row_hash(content).alias("_hash"), *(F.col(c).alias(f"_{c}") for c in content), line.alias("kept")
    )
    same = F.col("_h") == F.col("_hash")
    for c in content:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    _, repeating = split_by_marks(lines, content, marks(kept.select(F.col("_hash").alias("hash"))))
    copies = repeating.select(*content, line.alias("line"), row_hash(content).alias("_h")).join(kept, same)
    # A content's own first line is no repeat, but further rows under its very name are.
    names = copies.groupBy("_h", "line", "kept").agg(F.count("*").alias("n"))
    repeats = names.withColumn("n", F.col("n") - (F.col("line") == F.col("kept")).cast("int")).where("n > 0")
    each = F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy")
    return repeats.select("line.source_file", "line.line_number", "kept", each).drop("copy")


def line_outcomes(nulled: DataFrame, distinct: DataFrame, checked: DataFrame) -> DataFrame:
    """One row per export line: blank, repeat, rejected, unusable or usable, with the reasons.

    ``nulled`` are all raw lines with missing-value markers as NULL and a ``blank`` flag,
    ``distinct`` their contents (see ``repeated_lines``), and ``checked`` the clean sales made
    from these, with the model rules that each breaks. The three kinds of line come from
    separate inputs and are never joined by their names.
    """
    faults = reasons_column(
        [
            ("missing_price", F.col("unit_price").isNull()),
            ("missing_quantity", F.col("quantity").isNull()),
            ("negative_quantity", F.col("flag_negative_quantity")),
        ]
    )
    rejected = F.size("reasons") > 0
    outcome = F.when(rejected, "rejected").when(usable_condition(), "usable").otherwise("unusable")
    return (
        _outcome(checked, outcome, F.when(rejected, F.col("reasons")).otherwise(faults))
        .unionByName(_outcome(nulled.where("blank"), F.lit("blank")))
        .unionByName(_outcome(repeated_lines(nulled.where("not blank"), distinct), F.lit("repeat")))
    )
