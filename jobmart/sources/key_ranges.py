"""Tables partitioned by id range, so that a small batch reads only the relevant partitions of a large table."""

from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, shiftright
from pyspark.sql.types import StructType

from jobmart.sources import filesystem
from jobmart.sources.tables import Table

# Each range covers 2 ** RANGE_BITS consecutive ids. Range numbers wrap around at MOST_RANGES, which bounds the
# partition count even for sparse ids. The layout of existing tables depends on both values.
RANGE_BITS, MOST_RANGES = 20, 4096

_RANGE_COLUMN = "id_range"


class RangePartitionedTable(Table):
    """A Parquet table whose writes are partitioned by ranges of ``id_column`` and sorted by that column.

    Ids mostly increase over time, so a batch touches the latest partition, plus one for each late-arriving row.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        id_column: str,
        schema: str | None = None,
    ):
        super().__init__(spark, location, schema)
        self.id_column = id_column
        self._ranges: set[int] | None = None

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the current rows whose id is in the batch. Files in other partitions are neither listed nor opened."""
        ids_df = batch_df.select(self.id_column)
        pruned_table = copy(self)
        pruned_table._ranges = {
            range_id
            for (range_id,) in ids_df.select(self._range()).distinct().collect()
        }
        return pruned_table.read_or_empty().join(
            ids_df.distinct(), self.id_column, "left_semi"
        )

    def _range(self) -> Column:
        return pmod(shiftright(self.id_column, RANGE_BITS), lit(MOST_RANGES))

    def _save(self, df: DataFrame, folder: str) -> None:
        # Rebalance so that a small range is written as one file and a large one is split across tasks.
        rebalanced_df = df.withColumn(_RANGE_COLUMN, self._range()).hint(
            "rebalance", _RANGE_COLUMN
        )
        rebalanced_df.sortWithinPartitions(
            _RANGE_COLUMN, self.id_column
        ).write.partitionBy(_RANGE_COLUMN).parquet(folder)

    def _load_writes(self, folders: list[str], schema: StructType) -> DataFrame:
        if self._ranges is not None:
            target_partitions = {
                f"{_RANGE_COLUMN}={range_id}" for range_id in self._ranges
            }
            entries = (
                (folder, name)
                for folder in folders
                for name in filesystem.list_entry_names(self.spark, folder)
            )
            folders = [
                f"{folder}/{name}"
                for folder, name in entries
                if name in target_partitions
            ]
        return super()._load_writes(folders, schema)
