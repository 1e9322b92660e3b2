"""Simple request/reply jobs over ``rpc_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import append_suffix, full_match, split_lowercase
from eddy.operators.requests import request_pieces, requests_for
from eddy.sources.tables import read_table


def request_exclamation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each 'exclaim' request answered with its argument and one exclamation mark."""
    reqs = requests_for(read_table(spark, base_dir, "rpc_requests"), "exclaim")
    return reqs.select("request_id", append_suffix(F.col("args"), "!").alias("result"))


def request_ping_filter(spark: SparkSession, base_dir: str, pattern: str = "ping") -> DataFrame:
    """Per 'ping' request, the lower-cased pieces that match ``pattern`` in full."""
    reqs = requests_for(read_table(spark, base_dir, "rpc_requests"), "ping")
    pieces = request_pieces(reqs, split_lowercase(F.col("args")))
    return (pieces.where(full_match(F.col("piece"), pattern))
            .select("request_id", "position", F.col("piece").alias("reply")))
