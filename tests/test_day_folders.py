"""Tests for the layout of date-partitioned tables."""

from roamlens.sources.day_folders import needs_repartition


def test_skips_repartition_when_output_files_are_large_enough(spark):
    num_partitions = spark.sparkContext.defaultParallelism + 8

    def make_ten_day_df(rows_per_file):
        df = spark.range(
            0, 10 * rows_per_file * num_partitions, numPartitions=num_partitions
        )
        return df.selectExpr("date_from_unix_date(int(id % 10)) AS folder_date")

    assert not needs_repartition(make_ten_day_df(20_000))
    assert needs_repartition(make_ten_day_df(200))
