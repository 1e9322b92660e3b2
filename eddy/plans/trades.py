"""Trade-file jobs over ``trade_lines``: typed ingest, quarantine, filters, windows and a volume state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import full_match, split_lowercase
from eddy.operators.moves import price_moves
from eddy.operators.requests import request_pieces, requests_for
from eddy.operators.windows import rolling_counts
from eddy.sources.tables import read_table
from eddy.sources.trades import parse_trades, trade_rejects


def trade_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trades: file_name, line_no, trade_time, symbol, price, shares."""
    return parse_trades(read_table(spark, base_dir, "trade_lines"))


def trade_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed trade lines with the first failing check."""
    return trade_rejects(read_table(spark, base_dir, "trade_lines"))


def write_trades(spark: SparkSession, base_dir: str, trades_path: str, rejects_path: str) -> None:
    """Land valid trades and rejects as two tables; bad lines never fail the job."""
    trade_csv_ingest(spark, base_dir).write.mode("overwrite").parquet(trades_path)
    trade_quarantine(spark, base_dir).write.mode("overwrite").parquet(rejects_path)


def chained_regex_filter_trades(spark: SparkSession, base_dir: str, pattern: str = "QZRV") -> DataFrame:
    """Trades whose symbol matches ``pattern`` in full: file_name, line_no, price, shares."""
    t = trade_csv_ingest(spark, base_dir)
    return t.where(full_match(F.col("symbol"), pattern)).select("file_name", "line_no", "price", "shares")


def symbol_rolling_volume(spark: SparkSession, base_dir: str, length_s: int = 300, slide_s: int = 60) -> DataFrame:
    """Trades, volume and VWAP per upper-cased symbol over a sliding window."""
    t = trade_csv_ingest(spark, base_dir).withColumn("symbol", F.upper("symbol"))
    c = rolling_counts(t, "trade_time", ["symbol"], length_s, slide_s,
                       weights={"volume": F.col("shares"), "notional": F.col("price") * F.col("shares")})
    vwap = F.when(F.col("volume") != 0, F.col("notional") / F.col("volume"))
    return c.select("window_end", "symbol", F.col("count").cast("long").alias("trades"),
                    F.col("volume").cast("long"), vwap.alias("vwap"))


def symbol_volumes(trades: DataFrame) -> DataFrame:
    """The volume state: total shares per lower-cased symbol."""
    return (trades.groupBy(F.lower("symbol").alias("symbol"))
            .agg(F.sum("shares").cast("long").alias("volume")))


def stock_volume_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 'stock' request and requested symbol, the stored volume; misses give no row."""
    state = symbol_volumes(trade_csv_ingest(spark, base_dir))
    reqs = requests_for(read_table(spark, base_dir, "rpc_requests"), "stock")
    pieces = request_pieces(reqs, split_lowercase(F.col("args"))).where(F.col("piece") != "")
    return (pieces.join(state, pieces["piece"] == state["symbol"], "inner")
            .select("request_id", "position", "symbol", "volume"))


def trade_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open, high, low and close price, shares and trades of every upper-cased symbol and hour.

    Trades without a price above 0 are left out. Those at the same second
    follow in order of file name and line.
    """
    t = trade_csv_ingest(spark, base_dir).where("price > 0")
    place = F.struct("trade_time", "file_name", "line_no")
    return t.groupBy(F.upper("symbol").alias("symbol"), F.date_trunc("hour", "trade_time").alias("bar_start")).agg(
        F.min_by("price", place).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", place).alias("close"), F.sum("shares").alias("volume"), F.count(F.lit(1)).alias("trades"))


def reported_price_moves(spark: SparkSession, base_dir: str, least: float = 0.05) -> DataFrame:
    """Trades whose price is the share ``least`` or more away from the last reported one of their upper-cased symbol."""
    return price_moves(trade_csv_ingest(spark, base_dir).where("price > 0").withColumn("symbol", F.upper("symbol")), least)


def top_traded_symbols(spark: SparkSession, base_dir: str, length_s: int = 300, slide_s: int = 60,
                       n: int = 5) -> DataFrame:
    """Trending symbols: the ``n`` upper-cased symbols with the most shares in each sliding window.

    Ties are broken by symbol ascending; windows with no trades have no rows.
    """
    from eddy.operators.ranking import top_n_per_group

    t = trade_csv_ingest(spark, base_dir).withColumn("symbol", F.upper("symbol"))
    c = rolling_counts(t, "trade_time", ["symbol"], length_s, slide_s, weights={"volume": F.col("shares")})
    ranked = top_n_per_group(c.withColumn("volume", F.col("volume").cast("long")), ["window_end"],
                             "symbol", "volume", n)
    return ranked.select("window_end", "rank", "symbol", "volume", F.col("count").cast("long").alias("trades"))
