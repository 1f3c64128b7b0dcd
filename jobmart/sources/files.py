"""Read text files as DataFrames, either from a directory or from a packed table of paths and contents."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    endswith,
    expr,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substr,
    substring,
    when,
)

from jobmart.functions.paths import decode_path
from jobmart.functions.text import decode_utf8
from jobmart.operators.numbering import index_in_partition
from jobmart.sources import filesystem
from jobmart.sources.history import COMMIT_FOLDER_PATTERN, History
from jobmart.sources.workspace import checkpoint, stage
from jobmart.sources.zones import Zone

# Number of lines per chunk when splitting files from a directory into records.
LINES_PER_CHUNK = 2000

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()


class Dialect(NamedTuple):
    """Rules for splitting text into records.

    ``opener`` is a prefix that puts the ``record`` regex in the same state as an unterminated record would.
    """

    record: str
    opener: str = "x"
    decode: Callable[[str], Column] = decode_utf8

    def cut(self, text: Column) -> Column:
        return regexp_extract_all(text, lit(self.record), 0)


class PackedFiles(NamedTuple):
    """Files stored as table rows (``file_path``, ``file_bytes``), each small enough to fit in a single value."""

    files: DataFrame

    def is_empty(self) -> bool:
        return self.files.isEmpty()

    def lines(self, lone_cr_ends_line: bool = False) -> DataFrame:
        """Return ``file_path``, 1-based ``line_no`` and ``line`` bytes, rebalanced across partitions."""
        # Latin-1 maps bytes to characters one to one, so lines can be split before their encoding is known.
        line_array = split(
            F.decode("file_bytes", "ISO-8859-1"),
            r"\r\n?|\n" if lone_cr_ends_line else r"\r?\n",
        )
        lines_df = self.files.select(
            "file_path", posexplode(line_array).alias("index", "line")
        )
        lines_df = lines_df.selectExpr(
            "file_path", "index + 1L AS line_no", "encode(line, 'ISO-8859-1') AS line"
        )
        return lines_df.hint("rebalance")

    def records(self, dialect: Dialect) -> DataFrame:
        """Return ``file_path``, 0-based ``record_no`` and ``record`` text."""
        start_pos = when(
            startswith("file_bytes", lit(_BYTE_ORDER_MARK)), len(_BYTE_ORDER_MARK) + 1
        ).otherwise(1)
        files_df = self.files.withColumn("file_bytes", substr("file_bytes", start_pos))
        records_df = files_df.select(
            "file_path", posexplode(dialect.cut(dialect.decode("file_bytes")))
        )
        return records_df.selectExpr(
            "file_path", "bigint(pos) AS record_no", "col AS record"
        )


class FolderFiles(NamedTuple):
    """Files under ``location``, found recursively by glob pattern. They are read in splits, so they can be any size.

    Implements the same interface as ``PackedFiles``. Paths are relative to ``root``.
    """

    spark: SparkSession
    root: str
    location: str
    pattern: str

    def is_empty(self) -> bool:
        return self._lines_in_splits("\n").isEmpty()

    def lines(self, lone_cr_ends_line: bool = False) -> DataFrame:
        """Number each line by its position in its split plus the line count of the file's preceding splits."""
        line = col("line")
        without_cr = when(
            endswith(line, lit(b"\r")), substring(line, 1, length(line) - 1)
        ).otherwise(line)
        lines_df = checkpoint(
            self._lines_in_splits(None if lone_cr_ends_line else "\n").withColumn(
                "line", without_cr
            )
        )
        splits_df = lines_df.groupBy("file_path", "split").agg(
            count("*").alias("size"), F.max("index").alias("last")
        )
        cumulative_lines = F.sum("size").over(
            Window.partitionBy("file_path").orderBy("split")
        )
        offsets_df = splits_df.select(
            "file_path", "split", (cumulative_lines - col("last")).alias("shift")
        )
        return lines_df.join(offsets_df, ["file_path", "split"]).selectExpr(
            "file_path", "index + shift AS line_no", "line"
        )

    def records(self, dialect: Dialect) -> DataFrame:
        """Split each chunk of lines into records independently, regrouping only those that span a chunk boundary."""
        chunk_key = struct("split", expr(f"index div {LINES_PER_CHUNK} AS part")).alias(
            "chunk"
        )
        decoded_df = self._lines_in_splits("\n").withColumn(
            "text", dialect.decode("line")
        )
        chunks_df = decoded_df.groupBy("file_path", "file_size", chunk_key).agg(
            array_join(
                sort_array(collect_list(struct("index", "text"))).text, "\n"
            ).alias("text"),
            F.sum(length("line") + 1).alias("bytes"),
        )
        chunks_df = stage(chunks_df)
        chunks_df = chunks_df.join(
            stage(_resolve_chunk_states(chunks_df, dialect)), ["file_path", "chunk"]
        )

        def explode_fragments(df: DataFrame) -> DataFrame:
            text = concat_ws(
                "",
                when(col("entered"), dialect.opener),
                "text",
                when(col("ends_line"), "\n"),
            )
            fragments_df = df.withColumn("pieces", dialect.cut(text)).withColumn(
                "last", size("pieces") - 1
            )
            return fragments_df.select("*", posexplode("pieces")).selectExpr(
                "file_path",
                "records_before + pos - int(entered) AS record_no",
                f"if(entered AND pos = 0, substring(col, {len(dialect.opener) + 1}), col) AS record",
                "if(entered AND pos = 0 OR left_open AND pos = last, chunk, NULL) AS part_in",
            )

        complete_df = (
            explode_fragments(chunks_df).where("part_in IS NULL").drop("part_in")
        )
        partial_df = explode_fragments(chunks_df.where("entered OR left_open")).where(
            "part_in IS NOT NULL"
        )
        merged_record = array_join(
            sort_array(collect_list(struct("part_in", "record"))).record, ""
        )
        return complete_df.union(
            partial_df.groupBy("file_path", "record_no").agg(merged_record)
        )

    def _lines_in_splits(self, separator: str | None) -> DataFrame:
        """Read lines with their split metadata, skipping backups and uncommitted writes of the lake's own tables."""
        reader = self.spark.read.options(
            pathGlobFilter=self.pattern, recursiveFileLookup=True
        )

        def path_relative_to(folder: str) -> Column:
            depth = len(
                [
                    segment
                    for segment in filesystem.qualify_path(self.spark, folder).split(
                        "/"
                    )
                    if segment
                ]
            )
            return regexp_replace(
                decode_path("_metadata.file_path"), rf"^(?:[^/]++/*+){{{depth}}}", ""
            )

        text_df = reader.text(filesystem.escape_glob(self.location), lineSep=separator)
        return text_df.where(
            ~path_relative_to(self.location).rlike(
                f"(^|/){COMMIT_FOLDER_PATTERN.pattern}/"
            )
        ).select(
            path_relative_to(self.root).alias("file_path"),
            "_metadata.file_size",
            col("_metadata.file_block_start").alias("split"),
            index_in_partition().alias("index"),
            col("value").cast("binary").alias("line"),
        )


Files = PackedFiles | FolderFiles


def _resolve_chunk_states(chunks_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Compute whether each chunk starts (``entered``) or ends (``left_open``) mid-record, and its ``records_before``.

    Each chunk is parsed under both possible start states, with a trailing sentinel line "x" that forms its own record
    unless an unterminated record consumes it. A chunk therefore sets, preserves or inverts the parser state, so one
    pass over these small summaries resolves the whole file.
    """
    candidate_parses = [
        dialect.cut(concat(lit(opener), "text", lit("\nx")))
        for opener in ("", dialect.opener)
    ]
    summary_expr = "transform(cuts, cut -> struct(size(cut) AS pieces, element_at(cut, -1) != 'x' AS open))"
    summary_df = (
        chunks_df.withColumn("cuts", array(*candidate_parses))
        .withColumn("cuts", expr(summary_expr))
        .drop("text")
    )
    running_window = (
        "OVER (PARTITION BY file_path ORDER BY chunk ROWS UNBOUNDED PRECEDING)"
    )
    column_exprs = {
        "flipped": f"count_if(cuts[0].open AND NOT cuts[1].open) {running_window} % 2 = 1",
        "fixed": f"last(if(cuts[0].open = cuts[1].open, cuts[0].open != flipped, NULL), true) {running_window}",
        "left_open": "flipped != nvl(fixed, false)",
        "entered": "lag(left_open, 1, false) OVER (PARTITION BY file_path ORDER BY chunk)",
        "begun": "cuts[int(entered)].pieces - int(entered) - int(NOT left_open)",
        "records_before": f"sum(begun) {running_window} - begun",
        "is_last": f"count(*) {running_window} = count(*) OVER (PARTITION BY file_path)",
        # The reader strips both the BOM and the trailing newline, so the latter has to be inferred from the file size.
        "ends_line": f"NOT is_last OR file_size - sum(bytes) {running_window} IN (0, {len(_BYTE_ORDER_MARK)})",
    }
    for name, expression in column_exprs.items():
        summary_df = summary_df.withColumn(name, expr(expression))
    return summary_df.select(
        "file_path", "chunk", "entered", "left_open", "records_before", "ends_line"
    )


def find_entry(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of the direct child of ``folder`` that matches ``name`` case-insensitively, or None."""
    matches = (
        entry
        for entry in filesystem.list_entry_names(spark, folder)
        if entry.lower() == name.lower()
    )
    return next((f"{folder}/{entry}" for entry in matches), None)


def find_files_at(spark: SparkSession, root: str, location: str) -> FolderFiles:
    """Return the part files of the latest committed export at ``location``, falling back to its CSV files."""
    latest_commit = History(spark, location).latest()
    return FolderFiles(
        spark,
        root,
        *(
            (latest_commit.folder, "part-*")
            if latest_commit
            else (location, "*.[cC][sS][vV]")
        ),
    )


def find_handoff_files(spark: SparkSession, folder: str, name: str) -> Files:
    """Find the handoff files called ``name``. Sources in order of precedence: the ``csv_files`` table, an export with
    that name, then a recursive file search. A missing folder yields no files."""
    packed_table = Zone(spark, folder).table("csv_files")
    if packed_table.exists() or not filesystem.exists(spark, folder):
        return PackedFiles(
            packed_table.read_or_empty().where(col("file_path").endswith(f"/{name}"))
        )
    if (export_path := find_entry(spark, folder, name)) and filesystem.is_folder(
        spark, export_path
    ):
        return find_files_at(spark, folder, export_path)
    return FolderFiles(spark, folder, folder, name)


def read_lines(
    spark: SparkSession, folder: str, name: str, lone_cr_ends_line: bool = False
) -> DataFrame:
    """Read the files found by ``find_handoff_files``, skipping headers and empty lines."""
    return (
        find_handoff_files(spark, folder, name)
        .lines(lone_cr_ends_line)
        .where("line_no > 1 AND length(line) > 0")
    )
