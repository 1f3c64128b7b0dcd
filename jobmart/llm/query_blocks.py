"""Block join between any number of query vectors and the rows of an index, with bounded task size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from jobmart.llm.bounded import share

BlockProcessor = Callable[
    [pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]
]

# Composite key that uniquely identifies a row of vectors or of their codes.
KEY_COLUMNS = ["vec_id", "digest"]


class QueryBlocks:
    """Materialised queries, hash-partitioned into blocks. A single block is broadcast; several are cogrouped in tiles.

    Tasks always receive a block in the same order, so a query is identified by its ``query_block`` and position in it.
    """

    def __init__(self, queries: DataFrame, num_blocks: int, block_bytes: int):
        self.queries = queries.withColumn("query_block", _assign_block(num_blocks))
        self.blocks = num_blocks
        self.block_bytes = block_bytes
        self.shared = (
            share(queries.sparkSession, _sort_block(self.queries.toArrow()))
            if num_blocks == 1
            else None
        )

    def meet(
        self,
        df: DataFrame,
        row_bytes: Column,
        process_block: BlockProcessor,
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply ``process_block`` to each block and its rows: matched on ``query_block`` if ``df`` has it, else all."""
        if broadcast_block := self.shared:
            return df.mapInArrow(
                lambda batches: process_block(broadcast_block.value, batches),
                from_arrow_schema(schema),
            )

        def process_tile(block: pa.Table, partition: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                (
                    process_block(_sort_block(block), partition.to_batches())
                    if len(block)
                    else []
                ),
                schema,
            )

        block_cols = [name for name in df.columns if name == "query_block"]
        max_bytes = (
            df.groupBy(block_cols)
            .agg(F.sum(row_bytes).alias("bytes"))
            .agg(F.max("bytes"))
            .first()[0]
        )
        num_partitions = count_blocks(max_bytes or 0, self.block_bytes)
        df = (
            df
            if block_cols
            else df.withColumn("query_block", _explode_block_ids(self.blocks))
        )
        grouped_queries = self.queries.withColumn(
            "part", _explode_block_ids(num_partitions)
        ).groupBy("query_block", "part")
        tiles = grouped_queries.cogroup(
            df.withColumn("part", _assign_block(num_partitions)).groupBy(
                "query_block", "part"
            )
        )
        return tiles.applyInArrow(process_tile, from_arrow_schema(schema))


def count_blocks(total_bytes: int, block_bytes: int) -> int:
    return max(-(-total_bytes // block_bytes), 1)


def _assign_block(num_blocks: int) -> Column:
    return pmod(xxhash64(*KEY_COLUMNS), lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return expr(f"explode(sequence(0L, {num_blocks - 1}L))")


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([(name, "ascending") for name in KEY_COLUMNS])
