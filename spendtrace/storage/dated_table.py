"""A Parquet table that supports overwriting any date range without rewriting other dates.

Each write creates a new folder, partitioned by month and named after the range it replaces. Once
its commit marker exists, it becomes visible and supersedes that range in all earlier folders.
Overwrites are therefore atomic for readers, and a range can be overwritten with no rows. Spark's
dynamic partition overwrite supports neither.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day
from pyspark.sql.types import StructType

from spendtrace.functions.dates import month_start
from spendtrace.session import create_literal_df
from spendtrace.storage.files import (
    list_committed_folders,
    committing_writer,
    new_attempt_path,
)

_MONTH = "month"
_ALL_MONTHS = "all"


class _Commit(NamedTuple):
    number: int
    # The inclusive (start, end) range overwritten, or empty for a full overwrite.
    days: tuple[date, ...]
    folder: str


class DatedTable:
    """A table with a nullable date column and no primary key."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, day: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.day = day

    def exists(self) -> bool:
        """Check whether the table has any commits."""
        return bool(self._writes())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. `replace(read())` compacts earlier commits into one."""
        self._write(_ALL_MONTHS, df)

    def replace_days(self, start: date, end: date, df: DataFrame) -> None:
        """Overwrite the dates `start` to `end` (inclusive) with the rows of `df` in that range."""
        self._write(f"{start}_{end}", df.filter(col(self.day).between(start, end)))

    def read(self) -> DataFrame:
        """Read the current rows, pruning month partitions that were fully overwritten."""
        schema = f"{self.schema}, {_MONTH} date"
        df = create_literal_df(self.spark, [], schema)
        for commit in self._writes():
            new_df = self.spark.read.schema(schema).parquet(commit.folder)
            df = (
                self._outside(df, *commit.days).unionByName(new_df)
                if commit.days
                else new_df
            )
        return df.drop(_MONTH)

    def _outside(self, df: DataFrame, start: date, end: date) -> DataFrame:
        month, day = col(_MONTH), col(self.day)
        partition_filter = month.isNull() | (month < start) | (last_day(month) > end)
        return df.filter(
            partition_filter & (day.isNull() | (day < start) | (day > end))
        )

    def _write(self, date_range: str, df: DataFrame) -> None:
        version = max((commit.number + 1 for commit in self._writes()), default=0)
        partitioned_df = (
            df.to(StructType.fromDDL(self.schema))
            .withColumn(_MONTH, month_start(self.day))
            .hint("rebalance", _MONTH)
        )
        folder = f"{self.folder}/{version:010d}.{date_range}"
        committing_writer(partitioned_df).partitionBy(_MONTH).save(
            new_attempt_path(folder)
        )

    def _writes(self) -> list[_Commit]:
        commits = []
        for folder in list_committed_folders(self.spark, f"{self.folder}/*/*"):
            version, date_range = folder.split("/")[-2].split(".")
            days = (
                ()
                if date_range == _ALL_MONTHS
                else map(date.fromisoformat, date_range.split("_"))
            )
            commits.append(_Commit(int(version), tuple(days), folder))
        return commits
