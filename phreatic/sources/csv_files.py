"""Parallel reads of CSV files that can be split safely.

Spark splits a file at line breaks, which is correct only if no cell contains one; its multiline reader uses one
task per file. A parallel scan of the lines determines which files need the multiline reader.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phreatic.sources.files import create_reader

# A complete record has an even number of quotes. Counting alone would let a literal quote, as in 5", balance a
# cell's opening quote, so quotes must also be balanced within each cell.
_CELL_PATTERN = r'(?:(?:"[^"\r]*+")++|[^",\r]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\r?\z"
# The single-line and multiline readers also handle whitespace-only lines differently.
_BLANK_LINE_PATTERN = r"\A(?!\r\z)[\x00-\x20]++\z"


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> list[DataFrame]:
    """Return one DataFrame for the splittable files under ``path``, and a second if any files are unsplittable."""
    unsplittable_files = find_unsplittable_files(spark, path)
    single_line_df = (
        create_reader(spark, schema, "csv")
        .options(**options, multiLine=False)
        .load(path)
    )
    if not unsplittable_files:
        return [single_line_df]
    is_unsplittable = F.col("_metadata.file_path").isin(unsplittable_files)
    return [
        single_line_df.filter(~is_unsplittable),
        create_reader(spark, schema, "csv")
        .options(**options)
        .load(path)
        .filter(is_unsplittable),
    ]


def find_unsplittable_files(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of files containing a line that may not be exactly one record."""
    line = F.col("value")
    ambiguous_lines_df = spark.read.text(path, lineSep="\n").filter(
        ~line.rlike(_COMPLETE_RECORD_PATTERN) | line.rlike(_BLANK_LINE_PATTERN)
    )
    return [
        row.file_path
        for row in ambiguous_lines_df.select("_metadata.file_path").distinct().collect()
    ]
