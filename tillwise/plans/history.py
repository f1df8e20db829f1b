"""The history of a dimension's attributes, kept from successive snapshots.

Each snapshot adds one folder with the rows that it closed and the rows that are open after it.
Closed rows are never read or written again when a later snapshot comes in, so its cost follows
the size of the dimension, not the length of the history.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.plans.publishing import PUBLISHED_MARKER, list_children, path_exists, touch
from tillwise.session import join_path


@dataclass
class DimensionHistory:
    """Spans of equal ``tracked`` values per ``key``, stored under ``root``.

    A span holds from the day of its first snapshot (``valid_from``) to that of the first one
    without it (``valid_to``), and is open (NULL) if the latest snapshot has it. NULL equals
    NULL. A key that leaves and returns gets a new span.
    """

    spark: SparkSession
    root: str
    key: str
    tracked: list[str]

    def _folders(self) -> dict[date, str]:
        """The folder of each snapshot that was taken in completely, oldest first."""
        names = [name for name in list_children(self.spark, self.root) if path_exists(self.spark, join_path(self.root, name, PUBLISHED_MARKER))]
        return {date.fromisoformat(name[:10]): join_path(self.root, name) for name in names}

    def take_in(self, snapshot: DataFrame, day: date) -> bool:
        """Close the spans that ``snapshot`` ends and open new ones; False if that day was taken in before.

        Snapshots come in the order of their days; an earlier one than the latest, or one that
        holds a key twice or has none in a row, raises an error and changes nothing.
        """
        folders = self._folders()
        if day in folders:
            return False
        if folders and day < max(folders):
            raise ValueError(f"the snapshot of {day} comes after that of {max(folders)}")
        now = snapshot.select(self.key, F.struct(*self.tracked).alias("now"))
        if not now.groupBy(self.key).count().where((F.col("count") > 1) | F.col(self.key).isNull()).isEmpty():
            raise ValueError(f"the snapshot of {day} has rows without {self.key} or several rows for one")
        today = F.lit(day)
        if folders:
            before = self.spark.read.parquet(join_path(folders[max(folders)], "open"))
            both = before.select(self.key, "valid_from", F.struct(*self.tracked).alias("before")).join(now, self.key, "full")
        else:
            both = now.select("*", F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast(now.schema["now"].dataType).alias("before"))
        goes_on = F.col("valid_from").isNotNull() & F.col("now").isNotNull() & F.col("before").eqNullSafe(F.col("now"))
        folder = join_path(self.root, f"{day}-{uuid.uuid4().hex[:12]}")
        opened = both.where(F.col("now").isNotNull()).select(self.key, F.when(goes_on, F.col("valid_from")).otherwise(today).alias("valid_from"), "now.*")
        closed = both.where(F.col("valid_from").isNotNull() & ~goes_on).select(self.key, "valid_from", today.alias("valid_to"), "before.*")
        opened.write.parquet(join_path(folder, "open"))
        closed.write.parquet(join_path(folder, "closed"))
        touch(self.spark, join_path(folder, PUBLISHED_MARKER))
        return True

    def read(self) -> DataFrame:
        """All spans, open and closed; there must be a snapshot."""
        folders = self._folders()
        latest = self.spark.read.parquet(join_path(folders[max(folders)], "open")).withColumn("valid_to", F.lit(None).cast("date"))
        closed = self.spark.read.parquet(*(join_path(folder, "closed") for folder in folders.values()))
        return closed.unionByName(latest).select(self.key, "valid_from", "valid_to", *self.tracked)

    def as_of(self, day: date) -> DataFrame:
        """The key and tracked values of every row that held on ``day``."""
        held = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
        return self.read().where(held).select(self.key, *self.tracked)
