"""Reports over the cars table.

Columns: name, miles_per_gallon, cylinders, displacement, horsepower,
weight_in_lbs, acceleration, year, origin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.functions import text
from lakelens.operators import aggregates, sets
from lakelens.tables import read_table

CAR_COLUMNS = (
    "name",
    "miles_per_gallon",
    "cylinders",
    "displacement",
    "horsepower",
    "weight_in_lbs",
    "acceleration",
    "year",
    "origin",
)
CARS_SCHEMA = (
    "name string, miles_per_gallon double, cylinders bigint, displacement double, "
    "horsepower bigint, weight_in_lbs bigint, acceleration double, year string, origin string"
)
# Brand words the keyword reports look for; they are lower-cased before matching.
DEFAULT_KEYWORDS = ("Kemura", "Brenner-Kraus", "Hollister")
DEFAULT_BRAND_PATTERN = "kemura|ishiro"


def _cars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cars")


def cars_per_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Cars per origin; a missing origin is its own group."""
    return aggregates.group_count(_cars(spark, folder), "origin")


def mean_horsepower_null_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-number mean horsepower, counting missing horsepower as 0."""
    return aggregates.mean_null_as_zero(_cars(spark, folder), "horsepower", "mean_hp")


def car_weight_units(spark: SparkSession, folder: str) -> DataFrame:
    """Projection by name and expression, a derived kilogram weight, a constant, a rename."""
    cars = _cars(spark, folder)
    projected = cars.select(
        "name",
        cars["acceleration"],
        F.col("year"),
        F.expr("HorsePower"),
        "origin",
        "weight_in_lbs",
        (F.col("weight_in_lbs") / 2.2).alias("weight_in_kg"),
        F.lit(47).alias("plain_value"),
    )
    renamed = projected.withColumnRenamed("weight_in_lbs", "weight_in_pounds")
    return renamed.select(
        "name",
        "acceleration",
        "year",
        F.col("horsepower"),
        "origin",
        "weight_in_pounds",
        "weight_in_kg",
        "plain_value",
    ).drop("cylinders", "displacement", "miles_per_gallon")


def powerful_cars_filter(
    spark: SparkSession,
    folder: str,
    origin: str = "USA",
    min_hp: int = 150,
    other_hp: int = 200,
    style: str = "expression",
) -> DataFrame:
    """Cars passing (origin = X and hp > a) or (origin <> X and hp > b).

    ``style`` picks how the predicate is written: 'expression', 'chained'
    (one filter per branch, unioned) or 'sql'. Catalyst plans all three as one
    filter pushed to the scan, and nulls never qualify.
    """
    cars = _cars(spark, folder)
    if style == "expression":
        cond = ((F.col("origin") == origin) & (F.col("horsepower") > min_hp)) | (
            (F.col("origin") != origin) & (F.col("horsepower") > other_hp)
        )
        return cars.where(cond)
    if style == "chained":
        home = cars.where(F.col("origin") == origin).where(F.col("horsepower") > min_hp)
        away = cars.where(F.col("origin") != origin).where(F.col("horsepower") > other_hp)
        return home.unionByName(away)
    if style == "sql":
        return cars.where(
            f"(origin = '{origin}' AND horsepower > {int(min_hp)}) OR "
            f"(origin <> '{origin}' AND horsepower > {int(other_hp)})"
        )
    raise ValueError(f"unknown style {style!r}")


def cars_from_origin_sql(spark: SparkSession, folder: str, origin: str = "USA") -> DataFrame:
    """Cars from one origin, answered in SQL over a registered view."""
    _cars(spark, folder).createOrReplaceTempView("cars")
    return spark.sql("SELECT * FROM cars WHERE origin = :origin", args={"origin": origin})


def car_brand_regex_extract(spark: SparkSession, folder: str, pattern: str = DEFAULT_BRAND_PATTERN) -> DataFrame:
    """Cars whose name matches ``pattern``, with the leftmost match extracted."""
    return (
        _cars(spark, folder)
        .where(text.has_match("name", pattern))
        .select("name", text.first_match("name", pattern).alias("regex_extract"))
    )


def car_brand_regex_replace(
    spark: SparkSession,
    folder: str,
    pattern: str = DEFAULT_BRAND_PATTERN,
    replacement: str = "Import Car",
) -> DataFrame:
    """Cars whose name matches ``pattern``, with every match replaced."""
    return (
        _cars(spark, folder)
        .where(text.has_match("name", pattern))
        .select("name", text.replace_matches("name", pattern, replacement).alias("new_name"))
    )


def car_brand_keywords_regex(
    spark: SparkSession, folder: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Keyword list as one literal alternation; returns the leftmost hit."""
    cars = _cars(spark, folder)
    pattern = text.keyword_alternation(keywords)
    if pattern is None:
        return cars.select("name", F.lit("").alias("hit")).where(F.lit(False))
    return cars.where(F.col("name").rlike(pattern)).select(
        "name", text.keyword_hit("name", keywords).alias("hit")
    )


def car_brand_keywords_contains(
    spark: SparkSession, folder: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Cars whose name contains any keyword as a plain substring."""
    return _cars(spark, folder).where(text.contains_any("name", keywords))


def mileage_lists(cars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two car lists with a mileage map: A (4 or 6 cylinders) and B (6 or 8).

    A's maps are built city first, B's highway first, so equal maps differ in
    insertion order.
    """
    mpg = F.col("miles_per_gallon")
    a = cars.where(F.col("cylinders").isin(4, 6)).select(
        "name",
        F.create_map(F.lit("city"), mpg, F.lit("highway"), mpg * 1.25).alias("miles"),
        "cylinders",
        "origin",
    )
    b = cars.where(F.col("cylinders").isin(6, 8)).select(
        "name",
        F.create_map(F.lit("highway"), mpg * 1.25, F.lit("city"), mpg).alias("miles"),
        "cylinders",
        "origin",
    )
    return a, b


def car_mileage_maps_union_all(spark: SparkSession, folder: str) -> DataFrame:
    a, b = mileage_lists(_cars(spark, folder))
    return sets.union_all(a, b)


def car_mileage_maps_union_distinct(spark: SparkSession, folder: str) -> DataFrame:
    a, b = mileage_lists(_cars(spark, folder))
    return sets.union_distinct(a, b)


def car_mileage_maps_intersect(spark: SparkSession, folder: str) -> DataFrame:
    a, b = mileage_lists(_cars(spark, folder))
    return sets.intersect_distinct(a, b)


def table_from_rows(spark: SparkSession, rows, schema=CARS_SCHEMA, names=None) -> DataFrame:
    """Make a table from caller rows, with a declared schema or just column names.

    With a schema every value is checked against its type; a row of the wrong
    length or a value that does not fit is an error.
    """
    if names is not None:
        return spark.createDataFrame(rows, list(names))
    return spark.createDataFrame(rows, schema, verifySchema=True)


# ---- the reports restated in plain SQL over a ``cars`` view, for checking ----

CARS_PER_ORIGIN_SQL = "SELECT origin, count(*) AS n FROM cars GROUP BY origin"
MEAN_HORSEPOWER_NULL_ZERO_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE (sum(coalesce(horsepower, 0)) // count(*))::DOUBLE END AS mean_hp
FROM cars
"""
CAR_WEIGHT_UNITS_SQL = """
SELECT name, acceleration, year, horsepower, origin, weight_in_lbs AS weight_in_pounds,
       weight_in_lbs / 2.2 AS weight_in_kg, 47::INTEGER AS plain_value
FROM cars
"""
POWERFUL_CARS_FILTER_SQL = """
SELECT * FROM cars
WHERE (origin = 'USA' AND horsepower > 150) OR (origin <> 'USA' AND horsepower > 200)
"""
CARS_FROM_ORIGIN_SQL = "SELECT * FROM cars WHERE origin = 'USA'"
CAR_BRAND_REGEX_EXTRACT_SQL = """
SELECT name, regexp_extract(name, 'kemura|ishiro', 0) AS regex_extract
FROM cars WHERE regexp_matches(name, 'kemura|ishiro')
"""
CAR_BRAND_REGEX_REPLACE_SQL = """
SELECT name, regexp_replace(name, 'kemura|ishiro', 'Import Car', 'g') AS new_name
FROM cars WHERE regexp_matches(name, 'kemura|ishiro')
"""
CAR_BRAND_KEYWORDS_REGEX_SQL = """
SELECT name, regexp_extract(name, 'kemura|brenner\\-kraus|hollister', 0) AS hit
FROM cars WHERE regexp_matches(name, 'kemura|brenner\\-kraus|hollister')
"""
CAR_BRAND_KEYWORDS_CONTAINS_SQL = """
SELECT * FROM cars
WHERE contains(name, 'kemura') OR contains(name, 'brenner-kraus') OR contains(name, 'hollister')
"""
TABLE_FROM_ROWS_SQL = "SELECT * FROM cars"
