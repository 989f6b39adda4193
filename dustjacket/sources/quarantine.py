"""Write accepted and quarantined rows separately, in a single pass and a single commit.

The two tables are the ``part=accepted`` and ``part=quarantine`` partitions of the same write.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

PARTITION_COLUMN = "part"


class QuarantineSplit(NamedTuple):
    accepted: DataFrame
    quarantine: DataFrame


def write_with_quarantine(
    df: DataFrame, is_accepted: Column, path: str
) -> QuarantineSplit:
    """Write the accepted and quarantine partitions to a new directory and read them back."""
    labeled = with_partition_column(df, is_accepted)
    labeled.write.parquet(path, partitionBy=PARTITION_COLUMN)
    return split_by_partition(df.sparkSession.read.schema(labeled.schema).parquet(path))


def with_partition_column(df: DataFrame, is_accepted: Column) -> DataFrame:
    """Add the partition column that marks each row as accepted or quarantined."""
    return df.withColumn(
        PARTITION_COLUMN, when(is_accepted, "accepted").otherwise("quarantine")
    )


def split_by_partition(df: DataFrame) -> QuarantineSplit:
    """Split stored rows into accepted and quarantine tables, each read with partition pruning."""
    return QuarantineSplit(
        *(
            df.filter(col(PARTITION_COLUMN) == partition).drop(PARTITION_COLUMN)
            for partition in QuarantineSplit._fields
        )
    )
