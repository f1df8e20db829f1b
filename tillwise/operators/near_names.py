"""Names that are probably misspellings of each other, found without comparing all pairs.

Two names within two edits become equal once at most two characters are deleted from each.
So every name is indexed by its shortened forms, and only names that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.text import strip_unicode
from tillwise.session import stored

MOST_EDITS = 2


def _shortened(name: Column, start: Column) -> Column:
    """The name without one character, for each place from ``start`` on, and that place."""
    places = F.when(start <= F.length(name), F.sequence(start, F.length(name))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda at: F.struct(F.concat(F.substring(name, 1, at - 1), F.substring(name, at + 1, F.length(name))).alias("name"), at.alias("at")))


def shortened_forms(name: Column) -> Column:
    """Hashes of the name with none, one or two characters deleted."""
    one = _shortened(name, F.lit(1))
    two = F.flatten(F.transform(one, lambda form: _shortened(form["name"], form["at"])["name"]))
    return F.array_distinct(F.transform(F.concat(F.array(name), one["name"], two), lambda form: F.xxhash64(form)))


def near_matching_names(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, name_a, name_b, edits, rows_a, rows_b`` for names of a column that are one or two edits apart.

    Case and outer white space don't count. Names whose digits differ are different things,
    such as two sizes of a product, and don't match. NULL is left out.
    """
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), strip_unicode(F.lower(F.col(c))).alias("name")) for c in columns)))
    names = rows.select(values.alias("value")).select("value.*").where(F.col("name").isNotNull())
    names = names.groupBy("column_name", "name").agg(F.count(F.lit(1)).alias("rows"))
    names = names.withColumn("id", F.monotonically_increasing_id())
    # Few bytes, but hundreds of forms each: spread them over all cores.
    names = stored(names, "names").repartition(rows.sparkSession.sparkContext.defaultParallelism, "id")
    digits = F.regexp_replace("name", "[^0-9]", "")
    forms = names.select("id", "column_name", digits.alias("digits"), F.explode(shortened_forms(F.col("name"))).alias("form"))
    forms = forms.select(F.xxhash64("column_name", "digits", "form").alias("form"), "id")

    # The forms are far larger than the names they come from, so they must not be broadcast.
    a, b = (forms.withColumnRenamed("id", f"id_{side}") for side in "ab")
    pairs = a.join(b.hint("merge"), "form").where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b").distinct()
    for side in "ab":
        named = names.select(F.col("id").alias(f"id_{side}"), F.struct("column_name", "name", "rows").alias(side))
        pairs = pairs.join(named, f"id_{side}")
    # Ids don't follow the names' order.
    pairs = pairs.where("a.column_name = b.column_name").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    pairs = pairs.select("a.column_name", F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), F.col("a.rows").alias("rows_a"), F.col("b.rows").alias("rows_b"))
    same_digits = F.regexp_replace("name_a", "[^0-9]", "") == F.regexp_replace("name_b", "[^0-9]", "")
    pairs = pairs.where(same_digits).withColumn("edits", F.levenshtein("name_a", "name_b", MOST_EDITS))
    return pairs.where(F.col("edits") >= 0).select("column_name", "name_a", "name_b", "edits", "rows_a", "rows_b")
