"""Converting between text files and tables that hold one row per numbered line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    trim,
    when,
)

from shopstrata.operators.skew import lookup_join
from shopstrata.session import materialize, get_shuffle_partitions
from shopstrata.sources.csv_files import source_file_name

# The default chunk size is a fraction of the average lines per task, clamped to these bounds.
_MIN_LINES_PER_CHUNK = 5_000
_MAX_LINES_PER_CHUNK = 2_000_000
_CHUNKS_PER_TASK = 2


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or flat directory into rows of ``file_name``, ``line_no`` and ``line_text``.

    Large files are read in parallel blocks. Lines are numbered within each block, then offset by
    the line count of the file's preceding blocks.
    """
    block_keys = ["file_name", "block_start"]
    lines_df = materialize(
        spark.read.text(path).select(
            source_file_name(),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets_df = materialize(
        lines_df.groupBy(block_keys)
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(*block_keys, (cumulative_lines - col("last_position")).alias("shift"))
    )
    return lookup_join(
        lines_df, offsets_df, block_keys, "inner", spread_by=["position"]
    ).select(
        "file_name", (col("position") + col("shift")).alias("line_no"), "line_text"
    )


def write_files(
    lines_df: DataFrame, landing_dir: str, lines_per_piece: int | None = None
) -> None:
    """Rebuild CSV files from numbered lines and append them to a landing directory.

    To parallelize large writes, each file becomes a ``file_name=...`` directory of chunks that
    each start with its header. The CSV readers report the chunks under the original file name.
    """
    num_partitions = get_shuffle_partitions(lines_df.sparkSession)
    if lines_per_piece is None:
        target_chunk_size = lines_df.count() // (num_partitions * _CHUNKS_PER_TASK)
        lines_per_piece = min(
            max(target_chunk_size, _MIN_LINES_PER_CHUNK), _MAX_LINES_PER_CHUNK
        )

    is_header = col("line_no") == 1
    chunk_index = greatest(floor((col("line_no") - 2) / lines_per_piece), lit(0))
    # CSV readers skip all whitespace-only lines, but only empty or space-only lines after the
    # header count as blank. Quote the others to preserve them.
    text, quote = col("line_text"), lit('"')
    needs_quoting = text.rlike(r"\A[\x00- ]*\z") & (is_header | (trim(text) != ""))
    lines_df = lines_df.withColumn(
        "line_text", when(needs_quoting, concat(quote, text, quote)).otherwise(text)
    )
    headers_df = (
        lines_df.groupBy("file_name")
        .agg(F.max(chunk_index).alias("last_piece"))
        .join(lines_df.filter(is_header), "file_name")
        .withColumn("piece", explode(sequence(lit(0), "last_piece")))
        .drop("last_piece")
    )
    (
        lines_df.filter(~is_header)
        .withColumn("piece", chunk_index)
        .unionByName(headers_df)
        .repartition(num_partitions, "file_name", "piece")
        .sortWithinPartitions("file_name", "piece", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("file_name", "piece")
        .text(landing_dir)
    )
