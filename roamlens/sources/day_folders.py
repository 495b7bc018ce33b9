"""Events stored as Parquet and partitioned by delivery date (`date=YYYY-MM-DD`)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    size,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from roamlens.functions.times import DateRange
from roamlens.sources import files, schemas
from roamlens.sources.sinks import overwrite, overwrite_folders

# Files averaging at least this many rows are not worth compacting with a shuffle.
ROWS_PER_FILE = 10_000

_PARTITION_COLUMN = "date"


@dataclass(frozen=True)
class DatePartitionedTable:
    """A date-partitioned table that exposes each row's partition date as `folder_date`."""

    spark: SparkSession
    path: str
    schema: str = schemas.EVENTS

    def days(self) -> list[date]:
        """List partition dates in ascending order. Raise `InputError` if the table is missing."""
        if not files.exists(self.spark, self.path):
            raise files.InputError(f"no such input: {self.path}")
        return files.list_partition_values(
            self.spark, self.path, _PARTITION_COLUMN, date.fromisoformat
        )

    def period(self) -> DateRange:
        """Return the date range from the first partition to the last."""
        return DateRange.spanning(self.days())

    def missing_days(self, period: DateRange) -> list[date]:
        """List the dates in `period` that have no partition."""
        day_count = (period.last - period.first).days + 1
        return sorted(
            set(map(period.before_end, range(day_count))).difference(self.days())
        )

    def read(self, period: DateRange = DateRange(date.min, date.max)) -> DataFrame:
        """Read only the partitions in `period`, treating missing partitions as empty."""
        partition_names = [
            folder_name(day)
            for day in self.days()
            if period.first <= day <= period.last
        ]
        df = files.read_partitions(
            self.spark, self.path, partition_names, self._stored_schema()
        )
        return df.withColumnRenamed(_PARTITION_COLUMN, "folder_date")

    def as_stored(self) -> DatePartitionedTable:
        """Return the table with the merged schema of its files, so a rewrite drops no columns."""
        if not self.days():
            return self
        stored_df = self.spark.read.option("mergeSchema", True).parquet(self.path)
        return replace(
            self,
            schema=stored_df.withColumnRenamed(
                _PARTITION_COLUMN, "folder_date"
            ).schema.toDDL(),
        )

    def stream(self, last_day: date | None = None) -> DataFrame:
        """Stream the table, optionally up to `last_day`. Each micro-batch reads all new files."""
        reader = self.spark.readStream.schema(self._stored_schema())
        path = self.path
        if last_day:
            path += f"/{{{','.join(folder_name(day) for day in self.days() if day <= last_day)}}}"
        # By default, Spark ignores files that are a week older than the newest one it has seen.
        df = reader.options(basePath=self.path, maxFileAge="36500d").parquet(path)
        return df.withColumnRenamed(_PARTITION_COLUMN, "folder_date")

    def write(self, df: DataFrame, regroup: bool = True) -> DatePartitionedTable:
        """Overwrite the table with `df`, partitioned by `folder_date`."""
        overwrite(
            df.withColumnRenamed("folder_date", _PARTITION_COLUMN),
            self.path,
            _PARTITION_COLUMN,
            regroup=regroup,
        )
        return self

    def replace_days(self, df: DataFrame, emptied: Iterable[date] = ()) -> None:
        """Overwrite the partitions present in `df` and truncate those listed in `emptied`."""
        overwrite_folders(
            df.withColumnRenamed("folder_date", _PARTITION_COLUMN),
            self.path,
            _PARTITION_COLUMN,
        )
        for day in emptied:
            overwrite(
                df.drop("folder_date").limit(0), f"{self.path}/{folder_name(day)}"
            )

    def append(self, df: DataFrame) -> None:
        """Append rows to their date partitions."""
        rebalanced_df = df.withColumnRenamed("folder_date", _PARTITION_COLUMN).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.mode("append").partitionBy(_PARTITION_COLUMN).parquet(
            self.path
        )

    def _stored_schema(self) -> StructType:
        return StructType(
            [
                (
                    StructField(_PARTITION_COLUMN, field.dataType)
                    if field.name == "folder_date"
                    else field
                )
                for field in StructType.fromDDL(self.schema)
            ]
        )


def folder_name(day: date) -> str:
    return f"{_PARTITION_COLUMN}={day}"


def needs_repartition(df: DataFrame) -> bool:
    """Return whether `df` needs a shuffle before a date-partitioned write.

    No shuffle is needed if the scan uses all cores and the write would not create many small
    files: each task holds either only a few dates, as in a table ordered by delivery date, or
    enough rows per date to fill a file. The check reads only `folder_date`.
    """
    task_dates = df.select("folder_date", spark_partition_id().alias("task"))
    rows_per_file = task_dates.groupBy("folder_date", "task").count()
    day_count = size(collect_set("folder_date"))
    task_count = zeroifnull(F.max("task") + 1)
    file_count, row_count, day_count, task_count = rows_per_file.agg(
        count("*"), F.sum("count"), day_count, task_count
    ).first()
    is_fragmented = (
        file_count > 2 * (day_count + task_count)
        and row_count < file_count * ROWS_PER_FILE
    )
    return task_count < df.sparkSession.sparkContext.defaultParallelism or is_fragmented
