"""Trade files read as text lines: ``yyyy-MM-dd HH:mm:ss,SYMBOL,price,shares``.

Comments (``#``) and lines under two characters are skipped. Every other
line is either a typed trade or a reject with the first failing check as
its reason; a bad line never fails the job. Fields are not trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_SHAPE = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# A decimal number as a string, optionally signed, with an optional exponent.
DOUBLE_SHAPE = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
INTEGER_SHAPE = r"\A[+-]?\d+\z"


def classify_trade_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct (file_name, line_no) with parsed fields and ``reason``.

    ``skipped`` marks comments and blank lines; ``reason`` is null for a
    valid trade and names the first failing check otherwise.
    """
    d = lines.dropDuplicates(["file_name", "line_no"])
    line = F.col("line")
    f = F.split(line, ",", -1)
    date_txt, sym, price_txt, shares_txt = (F.try_element_at(f, F.lit(i)) for i in (1, 2, 3, 4))
    ts = F.when(date_txt.rlike(DATE_SHAPE), F.try_to_timestamp(date_txt, F.lit(DATE_FORMAT)))
    price = F.when(price_txt.rlike(DOUBLE_SHAPE), price_txt.try_cast("double"))
    shares = F.when(shares_txt.rlike(INTEGER_SHAPE), shares_txt.try_cast("bigint"))
    finite = price.isNotNull() & ~F.isnan(price) & (F.abs(price) != F.lit(float("inf")))
    skipped = line.startswith("#") | (F.length(line) < 2)
    reason = (F.when(skipped, F.lit(None))
              .when(F.size(f) < 4, F.lit("short_row"))
              .when(ts.isNull(), F.lit("bad_date"))
              .when(~finite, F.lit("bad_price"))
              .when(shares.isNull(), F.lit("bad_shares")))
    return d.select("file_name", "line_no", "line",
                    skipped.alias("skipped"), reason.alias("reason"),
                    ts.alias("trade_time"), sym.alias("symbol"),
                    price.alias("price"), shares.alias("shares"))


def parse_trades(lines: DataFrame) -> DataFrame:
    """Valid trades: file_name, line_no, trade_time, symbol, price, shares."""
    c = classify_trade_lines(lines)
    return (c.where(~F.col("skipped") & F.col("reason").isNull())
            .select("file_name", "line_no", "trade_time", "symbol", "price", "shares"))


def trade_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither skipped nor valid, with the reason."""
    c = classify_trade_lines(lines)
    return (c.where(~F.col("skipped") & F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))
