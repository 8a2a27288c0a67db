"""CSV readers and writers that pass rows between stages without altering string values."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    regexp_count,
)
from pyspark.sql.types import StructType

from ridetally.functions.parsing import missing_to_null
from ridetally.operators.columns import map_text_columns, normalize_headers
from ridetally.operators.joins import join_lookup
from ridetally.runtime import materialize

# A multiline CSV file is not splittable and is read by a single task, so cap the file size.
ROWS_PER_FILE = 2_000_000

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV files. Null is an empty field, and an empty string is `""`."""
    writer = df.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(path, mode="overwrite", lineSep="\n")


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read `write_csv` output losslessly, failing on mismatched headers or malformed rows."""
    return spark.read.options(**CSV_OPTIONS).csv(
        path,
        schema=schema,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        lineSep="\n",
        # A null marker that matches no value lets Spark distinguish `""` from an empty field.
        nullValue=uuid.uuid4().hex,
    )


def write_and_read_csv(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as CSV and read it back as the next stage would."""
    write_csv(df, path)
    return read_written_csv(df.sparkSession, path, df.schema)


def scan_csv(
    spark: SparkSession,
    path: str,
    line_end: str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read any CSV with a header as string columns with normalized names.

    Empty fields and tokens such as `NA` become null. All files must have the same header. Line
    endings are detected unless `line_end` is given. Files are split across tasks unless values
    contain line breaks. If `multi_line` is None, it is inferred by scanning for unbalanced quotes.
    """
    if multi_line is None:
        quote_count = regexp_count("value", lit('"'))
        multi_line = (
            spark.read.text(path, lineSep=line_end).filter(quote_count % 2 == 1).count()
            > 0
        )
    df = spark.read.options(**CSV_OPTIONS).csv(
        path, enforceSchema=False, multiLine=multi_line, lineSep=line_end
    )
    return map_text_columns(normalize_headers(df), missing_to_null)


def with_file_position(scanned_df: DataFrame) -> DataFrame:
    """Add each row's 1-based `position`, ordered by file name and file offset, in a single scan.

    The rows are not sorted. The only window runs over one row per file block.
    """
    block_cols = {"_file": input_file_name(), "_block": input_file_block_start()}
    index_cols = {**block_cols, "_place": monotonically_increasing_id()}
    indexed_df = materialize(scanned_df.withColumns(index_cols), "scanned")
    block_stats = indexed_df.groupBy(*block_cols).agg(
        count("*").alias("rows"), F.max("_place").alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy(*block_cols)) - col("last")
    joined_df = join_lookup(
        indexed_df,
        block_stats.select(*block_cols, offset.alias("_offset")),
        list(block_cols),
    )
    return joined_df.select(
        *scanned_df.columns, (col("_place") + col("_offset")).alias("position")
    )
