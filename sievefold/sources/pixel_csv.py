"""Parse labelled images from positional CSV lines containing a digit label followed by pixel values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievefold.functions.columns import require_columns
from sievefold.functions.vectors import has_null, scale_vector
from sievefold.session import repartition_small_input
from sievefold.sources.lines import LINE_COLUMNS, ParsedLines, body_lines

# Each image shows one of ten digits in 28x28 pixels, with values from 0 (background) to 255 (foreground).
NUM_DIGIT_CLASSES = 10
NUM_PIXELS = 784
MAX_PIXEL_VALUE = 255

# Restricting lines to these characters means Spark's cast accepts only digits with optional surrounding spaces.
INTEGER_LINE_PATTERN = r"\A[0-9, ]*+\r?\z"


def parse_pixel_lines(lines_df: DataFrame) -> ParsedLines:
    """Parse numbered lines into `line_id`, `digit` and `pixels` scaled to the range 0 to 1.

    The first line of each file is treated as a header and skipped without parsing.
    """
    require_columns(lines_df, LINE_COLUMNS, "the table of lines")
    numbers = F.col("numbers")
    all_integers = F.col("line_text").rlike(INTEGER_LINE_PATTERN) & ~has_null(numbers)
    rejection_reason = (
        F.when(F.size(numbers) != NUM_PIXELS + 1, f"not {NUM_PIXELS + 1} fields")
        .when(~all_integers, "a field is not an unsigned integer")
        .when(numbers[0] >= NUM_DIGIT_CLASSES, "the label is not a digit")
        .when(
            F.array_max(numbers) > MAX_PIXEL_VALUE, f"a pixel exceeds {MAX_PIXEL_VALUE}"
        )
    )
    split_df = repartition_small_input(body_lines(lines_df)).withColumn(
        "numbers", F.split("line_text", ",").try_cast("array<int>")
    )
    parsed = ParsedLines.divide(
        split_df.withColumn("reason", rejection_reason), ["line_id", "numbers"]
    )
    pixels = scale_vector(F.slice(numbers, 2, NUM_PIXELS), MAX_PIXEL_VALUE)
    images_df = parsed.records.select(
        "line_id", numbers[0].alias("digit"), pixels.alias("pixels")
    )
    return ParsedLines(images_df, parsed.rejected)
