"""Data-load logs: parse lines, keep successful loads and summarise them per output file.

A line looks like ``dd-MMM-yyyy HH:mm:ss [LEVEL] [process] logger: payload`` where the
payload is a single-quoted dict with ``ticker_index``, ``ticker``, ``status`` and
``description``; the description names the file the load wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.aggregates import group_value_list

# Layout of one log line: time, level, process, logger and payload.
LOG_LINE_PATTERN = r"^(\d{2}-[A-Za-z]{3}-\d{4} \d{2}:\d{2}:\d{2}) \[([A-Z]+)\] \[([^\]]*)\] ([^:]+): (\{.*\})\s*$"
PAYLOAD_DDL = "ticker_index bigint, ticker string, status string, description string"
FILE_NAME_PATTERN = r"([A-Za-z0-9_.-]+\.(?:csv|json|parquet|txt|xlsx))"


def parse_log_lines(lines: DataFrame, column: str = "value", status: str | None = "SUCCESSFUL") -> DataFrame:
    """Parse log lines; keep lines mentioning ``status`` (all lines when None).

    Output: ``logged_at, level, process, logger, ticker_index, ticker, status,
    description, file_name, parsed``. A kept line that does not match the layout keeps
    its text in ``description`` with ``parsed`` false instead of vanishing.
    """
    c = F.col(column)
    kept = lines.filter(c.contains(status)) if status else lines

    def m(i: int):
        return F.regexp_extract(c, LOG_LINE_PATTERN, i)

    ok = c.rlike(LOG_LINE_PATTERN)
    payload = F.from_json(m(5), PAYLOAD_DDL, {"allowSingleQuotes": "true"})
    parsed = kept.select(
        F.when(ok, F.try_to_timestamp(m(1), F.lit("dd-MMM-yyyy HH:mm:ss"))).alias("logged_at"),
        F.when(ok, m(2)).alias("level"), F.when(ok, m(3)).alias("process"),
        F.when(ok, F.trim(m(4))).alias("logger"), F.when(ok, payload).alias("p"), ok.alias("parsed"), c.alias("__line"))
    return parsed.select(
        "logged_at", "level", "process", "logger", F.col("p.ticker_index").alias("ticker_index"),
        F.col("p.ticker").alias("ticker"), F.col("p.status").alias("status"),
        F.coalesce(F.col("p.description"), F.col("__line")).alias("description"),
        F.regexp_extract(F.col("p.description"), FILE_NAME_PATTERN, 1).alias("file_name"),
        (F.col("parsed") & F.col("p").isNotNull()).alias("parsed"))


def log_file_summary(parsed: DataFrame) -> DataFrame:
    """Per written file: sorted distinct tickers, their number and a comma-joined list."""
    ok = parsed.filter(F.col("parsed") & (F.col("file_name") != ""))
    return group_value_list(ok, ["file_name"], "ticker", ",", name="tickers").select(
        "file_name", "tickers", F.col("tickers_count").alias("ticker_count"),
        F.col("tickers_joined").alias("tickers_joined"))
