"""Reports over daily stock quotes.

Columns: symbol, quote_date (text such as 'Jan 1 2000'), price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelens.functions import dates
from lakelens.operators import aggregates
from lakelens.tables import read_table

QUOTE_SCHEMA = "symbol string, quote_date string, price double"


def _quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_quotes")


def stock_symbol_count(spark: SparkSession, folder: str, symbol: str = "QXRT") -> DataFrame:
    """Number of quote records for one symbol (exact, case-sensitive)."""
    return aggregates.count_rows(_quotes(spark, folder).where(F.col("symbol") == symbol))


def cheapest_stock_quote(spark: SparkSession, folder: str) -> DataFrame:
    """The whole quote with the lowest price; ties by symbol then date text."""
    return aggregates.min_record(_quotes(spark, folder), "price", ("symbol", "quote_date")).select(
        "symbol", "quote_date", "price"
    )


def with_parsed_dates(quotes: DataFrame) -> DataFrame:
    return quotes.select(
        "symbol", "quote_date", "price", dates.parse_quote_date("quote_date").alias("actual_date")
    )


def stock_dates_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes with their 'Jan 1 2000'-style date text turned into dates."""
    return with_parsed_dates(_quotes(spark, folder))


def split_good_quotes(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, quarantine): good rows have symbol, parseable date and price."""
    parsed = quotes.withColumn("date", dates.parse_quote_date("quote_date"))
    ok = F.col("symbol").isNotNull() & F.col("date").isNotNull() & F.col("price").isNotNull()
    good = parsed.where(ok).select("symbol", "date", "price")
    bad = parsed.where(~ok | ok.isNull()).select(*quotes.columns)
    return good, bad


def monthly_returns(quotes: DataFrame) -> DataFrame:
    """Per symbol and month: closing price, lowest and highest price, and return since the last close.

    A day's price is the mean of its distinct prices. Months without a price are
    skipped, so a return may span several. It is null for a symbol's first month and
    after a close of 0. Quotes without a date or a finite price are left out.
    """
    priced = with_parsed_dates(quotes).where("actual_date is not null and price is not null and not isnan(price) and abs(price) != double('infinity')")
    daily = priced.select("symbol", "actual_date", "price").distinct().groupBy("symbol", "actual_date").agg(F.avg("price").alias("price"))
    months = daily.groupBy("symbol", F.trunc("actual_date", "month").alias("month")).agg(
        F.max_by("price", "actual_date").alias("close"), F.min("price").alias("low"), F.max("price").alias("high")
    )
    # One row for each month of a symbol is left, however many quotes it has.
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("month"))
    return months.withColumn("monthly_return", F.try_divide("close", before) - 1)


def stock_monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_returns(_quotes(spark, folder))


# ---- the reports restated in plain SQL over a ``stock_quotes`` view, for checking ----

STOCK_SYMBOL_COUNT_SQL = "SELECT count(*) AS n FROM stock_quotes WHERE symbol = 'QXRT'"
CHEAPEST_STOCK_QUOTE_SQL = """
SELECT symbol, quote_date, price FROM stock_quotes WHERE price IS NOT NULL
ORDER BY price ASC, symbol ASC NULLS LAST, quote_date ASC NULLS LAST LIMIT 1
"""
STOCK_DATES_PARSED_SQL = """
SELECT symbol, quote_date, price,
       CASE WHEN regexp_full_match(quote_date, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2} [0-9]{4}')
            THEN try_strptime(quote_date, '%b %d %Y')::DATE END AS actual_date
FROM stock_quotes
"""
STOCK_MONTHLY_RETURNS_SQL = f"""
WITH d AS (
  SELECT symbol, actual_date, avg(DISTINCT price) AS price FROM ({STOCK_DATES_PARSED_SQL})
  WHERE actual_date IS NOT NULL AND isfinite(price) GROUP BY ALL
), m AS (
  SELECT symbol, date_trunc('month', actual_date)::DATE AS month, arg_max(price, actual_date) AS close, min(price) AS low, max(price) AS high
  FROM d GROUP BY ALL
)
SELECT *, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY month), 0) - 1 AS monthly_return FROM m
"""
