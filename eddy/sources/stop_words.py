"""Stop-word lists read as lines of a file (CRLF endings, leading byte-order mark)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import normalize


def clean_stop_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct normalised words: BOM and line ends removed, [a-zA-Z0-9] kept, lower-cased."""
    raw = F.regexp_replace(F.regexp_replace(F.col(line_col), "^\ufeff", ""), "[\r\n]+$", "")
    return (lines.select(normalize(raw).alias("word"))
            .where(F.col("word") != "")
            .distinct())
