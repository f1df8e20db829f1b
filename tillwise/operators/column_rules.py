"""Rules of the form "these columns fix that one", discovered from the rows of a table.

Determinants grow by one column at a time. Each step groups the rows by all determinants that
are still open at once. A determinant is given up once it holds, since larger ones say less,
or once its values are all unique, since adding columns only splits its groups further.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_BROKEN = 0.05
RULES = "determinant string, dependent string, counted_rows bigint, broken_rows bigint"


def _measured(rows: DataFrame, rules: list[tuple[tuple[str, ...], str]]) -> dict[int, tuple[int, int]]:
    """Counted and broken rows of each rule, by its number; rules without repeated values are absent."""
    entries = []
    for number, (determinant, dependent) in enumerate(rules):
        complete = F.lit(True)
        for column in (*determinant, dependent):
            complete = complete & F.col(column).isNotNull()
        entry = F.struct(F.lit(number).alias("rule"), F.xxhash64(*determinant).alias("of"), F.xxhash64(dependent).alias("value"))
        entries.append(F.when(complete, entry))
    values = rows.select(F.explode(F.array_compact(F.array(*entries))).alias("e")).groupBy("e.rule", "e.of", "e.value").count()
    groups = values.groupBy("rule", "of").agg(F.sum("count").alias("size"), F.max("count").alias("most")).where(F.col("size") > 1)
    found = groups.groupBy("rule").agg(F.sum("size").alias("counted"), F.sum(F.col("size") - F.col("most")).alias("broken"))
    return {row["rule"]: (row["counted"], row["broken"]) for row in found.collect()}  # one row a rule


def column_rules(df: DataFrame, most_broken: float = MOST_BROKEN) -> DataFrame:
    """``determinant, dependent, counted_rows, broken_rows`` for every smallest rule that holds.

    Repeated rows count once. Rows with a NULL in a column of the rule, and those whose
    determinant values stand on no other row, are not counted. A rule holds if removing at most
    the share ``most_broken`` of the counted rows makes it exact.
    """
    rows, names = df.distinct().persist(), sorted(df.columns)
    holding: list[tuple[str, str, int, int]] = []
    given_up: list[tuple[frozenset[str], str]] = []
    try:
        for size in range(1, len(names)):
            rules = [
                (determinant, dependent)
                for dependent in names
                for determinant in combinations([name for name in names if name != dependent], size)
                if not any(of == dependent and smaller.issubset(determinant) for smaller, of in given_up)
            ]
            if not rules:
                break
            measured = _measured(rows, rules)
            for number, (determinant, dependent) in enumerate(rules):
                counted, broken = measured.get(number, (0, 0))
                if counted and broken <= most_broken * counted:
                    holding.append((",".join(determinant), dependent, counted, broken))
                if not counted or holding and holding[-1][:2] == (",".join(determinant), dependent):
                    given_up.append((frozenset(determinant), dependent))
    finally:
        rows.unpersist()
    return df.sparkSession.createDataFrame(holding, RULES)


def rule_breakers(df: DataFrame, determinant: list[str], dependent: str) -> DataFrame:
    """The distinct rows whose ``dependent`` is not the value that most rows of their determinant have, with that value.

    Of equally frequent values the smallest counts as the usual one.
    """
    rows = df.distinct().dropna(subset=[*determinant, dependent])
    counts = rows.groupBy(*determinant, dependent).count()
    first = F.row_number().over(Window.partitionBy(*determinant).orderBy(F.desc("count"), dependent))
    usual = counts.withColumn("_n", first).where("_n = 1").select(*determinant, F.col(dependent).alias(f"usual_{dependent}"))
    return rows.join(usual, determinant).where(F.col(dependent) != F.col(f"usual_{dependent}"))
