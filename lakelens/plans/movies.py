"""Reports over the movies table.

Each job takes a session and the folder holding ``movies.parquet`` and returns
a DataFrame; parameters have the defaults the reports are usually run with.
Columns: title, us_gross, worldwide_gross, us_dvd_sales, production_budget,
release_date, mpaa_rating, running_time_min, distributor, source, major_genre,
creative_type, director, rotten_tomatoes_rating, imdb_rating, imdb_votes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.functions import dates, text
from lakelens.operators import aggregates, nulls, ordering
from lakelens.tables import read_table


def _movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


# ---- counts and aggregates -------------------------------------------------


def movie_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in movies, nulls and repeats included."""
    return aggregates.count_rows(_movies(spark, folder))


def distinct_directors(spark: SparkSession, folder: str, column: str = "director") -> DataFrame:
    """Exact number of distinct non-null directors."""
    return aggregates.count_distinct(_movies(spark, folder), column)


def approx_distinct_directors(
    spark: SparkSession, folder: str, column: str = "director", rsd: float = 0.05
) -> DataFrame:
    """HyperLogLog estimate of the distinct directors at relative error ``rsd``."""
    return aggregates.approx_distinct(_movies(spark, folder), column, rsd)


def rating_mean_stddev(
    spark: SparkSession, folder: str, column: str = "rotten_tomatoes_rating"
) -> DataFrame:
    """Mean and sample standard deviation of a rating over rows that have it."""
    return aggregates.mean_stddev(_movies(spark, folder), column)


def total_gross(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of US plus worldwide gross; a movie missing either adds nothing."""
    return aggregates.sum_of_sum(_movies(spark, folder), "us_gross", "worldwide_gross", "total_gross")


def movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Movies per genre; a missing genre is its own group."""
    return aggregates.group_count(_movies(spark, folder), "major_genre")


def genre_gross_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre, in one grouping: summed US gross and the two mean ratings."""
    return _movies(spark, folder).groupBy("major_genre").agg(
        F.sum("us_gross").alias("us_gross"),
        F.avg("imdb_rating").alias("imdb_rating"),
        F.avg(F.col("rotten_tomatoes_rating").cast("double")).alias("rotten_tomatoes_rating"),
    )


def rating_correlation(spark: SparkSession, folder: str, nulls: str = "zero") -> DataFrame:
    """Pearson correlation of the two ratings; missing ratings read as 0 by default."""
    return aggregates.pearson(
        _movies(spark, folder), "rotten_tomatoes_rating", "imdb_rating", nulls=nulls
    )


def genre_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean IMDB rating per genre from mergeable sums and counts."""
    return aggregates.keyed_mean(
        _movies(spark, folder), "major_genre", "imdb_rating", key_alias="genre"
    ).select("genre", "total", "n", "mean")


def distinct_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct genre values, null once."""
    return _movies(spark, folder).select("major_genre").distinct()


# ---- ordering -------------------------------------------------------------


def movies_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Every movie with its position by IMDB rating, highest first, missing last."""
    rows = _movies(spark, folder).select("title", "imdb_rating")
    order = [F.col("imdb_rating").desc_nulls_last(), F.col("title").asc_nulls_last()]
    return ordering.with_positions(rows, order, "pos").select("title", "imdb_rating", "pos")


def top_grossing_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` movies with the highest worldwide gross, tie-broken by title then US gross."""
    rows = _movies(spark, folder).select("title", "worldwide_gross", "us_gross", "major_genre")
    order = [
        F.col("worldwide_gross").desc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("us_gross").desc_nulls_last(),
    ]
    return ordering.top_k(rows, k, order, "rank").select(
        "rank", "title", "worldwide_gross", "us_gross", "major_genre"
    )


def any_movies(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any ``n`` whole movie rows."""
    return ordering.any_rows(_movies(spark, folder), n)


# ---- flags, filters and nulls ----------------------------------------------


def good_movie_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag dramas rated above 7 as good; split good, bad, and neither for a null flag."""
    flag = (F.col("major_genre") == "Drama") & (F.col("imdb_rating") > 7.0)
    rows = _movies(spark, folder).select("title", flag.alias("good_movie"))
    split = F.when(F.col("good_movie"), F.lit("good")).when(~F.col("good_movie"), F.lit("bad"))
    return rows.withColumn("split", split)


def good_movies(flags: DataFrame) -> DataFrame:
    return flags.where(F.col("good_movie"))


def bad_movies(flags: DataFrame) -> DataFrame:
    return flags.where(~F.col("good_movie"))


def movie_records_conformed(spark: SparkSession, folder: str) -> DataFrame:
    """Movies as (title, genre, rating) records, dropping those missing genre or rating."""
    return (
        _movies(spark, folder)
        .where(F.col("major_genre").isNotNull() & F.col("imdb_rating").isNotNull())
        .select(
            F.col("title").cast("string").alias("title"),
            F.col("major_genre").cast("string").alias("genre"),
            F.col("imdb_rating").cast("double").alias("rating"),
        )
    )


def genre_rating_threshold(
    spark: SparkSession,
    folder: str,
    genre: str = "Drama",
    threshold: float = 6.0,
    null_as_zero: bool = False,
) -> DataFrame:
    """Movies of one genre rated above a threshold."""
    rating = F.col("imdb_rating")
    if null_as_zero:
        rating = F.coalesce(rating, F.lit(0.0))
    return (
        _movies(spark, folder)
        .where((F.col("major_genre") == genre) & (rating > threshold))
        .select("title", "major_genre", "imdb_rating")
    )


def movie_rating_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Rotten Tomatoes rating, falling back to ten times the IMDB rating."""
    fallback = nulls.first_present(
        F.col("rotten_tomatoes_rating").cast("double"), F.col("imdb_rating") * 10
    )
    return _movies(spark, folder).select(
        "title", "rotten_tomatoes_rating", "imdb_rating", fallback.alias("rotten_or_imdb")
    )


def movie_ratings_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Title and both ratings, dropping rows with a null in any of the three."""
    cols = ["title", "imdb_rating", "rotten_tomatoes_rating"]
    return nulls.drop_incomplete(_movies(spark, folder).select(*cols), cols)


def movie_nulls_filled(spark: SparkSession, folder: str) -> DataFrame:
    """All columns, with defaults for missing IMDB and Rotten Tomatoes ratings and director."""
    return nulls.fill_defaults(
        _movies(spark, folder),
        {"imdb_rating": 0.0, "rotten_tomatoes_rating": 10, "director": "Unknown"},
    )


def movie_null_functions(spark: SparkSession, folder: str) -> DataFrame:
    """ifnull, nvl, nullif and nvl2 side by side on the two ratings."""
    r = F.col("rotten_tomatoes_rating").cast("double")
    i = F.col("imdb_rating") * 10
    derived = nulls.null_function_columns(r, i)
    return _movies(spark, folder).select(
        "title",
        "imdb_rating",
        "rotten_tomatoes_rating",
        *[c.cast("double").alias(k) for k, c in derived.items()],
    )


# ---- text, dates and records ----------------------------------------------


def movie_titles_upper(spark: SparkSession, folder: str) -> DataFrame:
    """Titles in upper case."""
    return _movies(spark, folder).select(text.upper_text("title").alias("upper_title"))


def movie_title_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Titles split on spaces and commas: first token, count, and whether 'Love' is one."""
    words = text.split_keep_empty("title")
    return _movies(spark, folder).select(
        "title",
        words.alias("title_words"),
        F.get(words, 0).alias("first_word"),
        F.size(words).alias("n_words"),
        F.array_contains(words, "Love").alias("is_love"),
    ).withColumn("n_words", F.when(F.col("title").isNotNull(), F.col("n_words")))


def title_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per space-separated word of each title, with its 1-based position."""
    rows = _movies(spark, folder).select("title", text.split_on_spaces("title").alias("w"))
    return rows.select("title", F.posexplode("w").alias("pos", "word")).select(
        "title", (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def movie_release_date_clean(spark: SparkSession, folder: str, pivot: int = dates.DEFAULT_PIVOT) -> DataFrame:
    """Release dates cleaned from day-month-year text with a fixed century pivot."""
    return _movies(spark, folder).select(
        "title", "release_date", dates.clean_day_month_year("release_date", pivot).alias("actual_release")
    )


def release_dates_user_function(spark: SparkSession, folder: str) -> DataFrame:
    """The same cleaning through a named SQL function, called from SQL and from table code."""
    name = dates.register_clean_release_date(spark)
    movies = _movies(spark, folder)
    view = "movies_release_dates"
    movies.createOrReplaceTempView(view)
    from_sql = spark.sql(
        f"SELECT title, release_date, {name}(release_date) AS actual_release FROM {view}"
    )
    return from_sql


def release_dates_from_table_code(spark: SparkSession, folder: str) -> DataFrame:
    """Table-code call of the named cleaning function."""
    name = dates.register_clean_release_date(spark)
    return _movies(spark, folder).select(
        "title", "release_date", F.call_function(name, F.col("release_date")).alias("actual_release")
    )


def movie_release_age(
    spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 1, 1)
) -> DataFrame:
    """Age of each movie in years (days / 365) as of a given day."""
    day = F.lit(as_of)
    released = dates.clean_day_month_year("release_date")
    return _movies(spark, folder).select(
        "title",
        released.alias("actual_release"),
        day.alias("today"),
        day.cast("timestamp").alias("now"),
        dates.age_in_years(released, day).alias("movie_age"),
    )


def movie_profit_struct(spark: SparkSession, folder: str) -> DataFrame:
    """US and worldwide gross packed into one record column, with a field read back."""
    rows = _movies(spark, folder).select(
        "title", F.struct("us_gross", "worldwide_gross").alias("profit")
    )
    return rows.select("title", "profit", F.col("profit").getField("us_gross").alias("us_profit"))


def movie_profit_struct_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The same record built with SQL tuple syntax and read with dot syntax."""
    return (
        _movies(spark, folder)
        .selectExpr("title", "named_struct('us_gross', us_gross, 'worldwide_gross', worldwide_gross) AS profit")
        .selectExpr("title", "profit", "profit.us_gross AS us_profit")
    )


# ---- the reports restated in plain SQL over a ``movies`` view, for checking ----

MOVIE_COUNT_SQL = "SELECT count(*) AS n FROM movies"
DISTINCT_DIRECTORS_SQL = "SELECT count(DISTINCT director) AS n FROM movies"
RATING_MEAN_STDDEV_SQL = (
    "SELECT avg(rotten_tomatoes_rating)::DOUBLE AS mean, "
    "stddev_samp(rotten_tomatoes_rating)::DOUBLE AS stddev FROM movies"
)
TOTAL_GROSS_SQL = "SELECT sum(us_gross + worldwide_gross)::BIGINT AS total_gross FROM movies"
MOVIES_PER_GENRE_SQL = "SELECT major_genre, count(*) AS n FROM movies GROUP BY major_genre"
GENRE_GROSS_SUMMARY_SQL = """
SELECT major_genre, sum(us_gross)::BIGINT AS us_gross, avg(imdb_rating) AS imdb_rating,
       avg(rotten_tomatoes_rating)::DOUBLE AS rotten_tomatoes_rating
FROM movies GROUP BY major_genre
"""
RATING_CORRELATION_SQL = """
WITH r AS (
  SELECT coalesce(rotten_tomatoes_rating, 0)::DOUBLE AS x, coalesce(imdb_rating, 0)::DOUBLE AS y
  FROM movies
)
SELECT CASE WHEN count(*) < 2 OR var_samp(x) = 0 OR var_samp(y) = 0 THEN NULL
            ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS corr
FROM r
"""
GENRE_MEAN_RATING_SQL = """
SELECT major_genre AS genre, sum(imdb_rating)::DOUBLE AS total, count(*) AS n,
       (sum(imdb_rating) / count(*))::DOUBLE AS mean
FROM movies WHERE major_genre IS NOT NULL AND imdb_rating IS NOT NULL
GROUP BY major_genre
"""
DISTINCT_GENRES_SQL = "SELECT DISTINCT major_genre FROM movies"
MOVIES_BY_RATING_SQL = """
SELECT title, imdb_rating,
       row_number() OVER (ORDER BY imdb_rating DESC NULLS LAST, title ASC NULLS LAST) AS pos
FROM movies ORDER BY pos
"""
TOP_GROSSING_MOVIES_SQL = """
SELECT (row_number() OVER (ORDER BY worldwide_gross DESC NULLS LAST, title ASC NULLS LAST,
                                    us_gross DESC NULLS LAST))::INTEGER AS rank,
       title, worldwide_gross, us_gross, major_genre
FROM movies
ORDER BY worldwide_gross DESC NULLS LAST, title ASC NULLS LAST, us_gross DESC NULLS LAST
LIMIT 10
"""
GOOD_MOVIE_FLAGS_SQL = """
SELECT title, (major_genre = 'Drama' AND imdb_rating > 7.0) AS good_movie,
       CASE WHEN (major_genre = 'Drama' AND imdb_rating > 7.0) THEN 'good'
            WHEN NOT (major_genre = 'Drama' AND imdb_rating > 7.0) THEN 'bad' END AS split
FROM movies
"""
MOVIE_RECORDS_CONFORMED_SQL = """
SELECT title, major_genre AS genre, imdb_rating AS rating FROM movies
WHERE major_genre IS NOT NULL AND imdb_rating IS NOT NULL
"""
GENRE_RATING_THRESHOLD_SQL = """
SELECT title, major_genre, imdb_rating FROM movies
WHERE major_genre = 'Drama' AND imdb_rating > 6.0
"""
MOVIE_RATING_FALLBACK_SQL = """
SELECT title, rotten_tomatoes_rating, imdb_rating,
       coalesce(rotten_tomatoes_rating::DOUBLE, imdb_rating * 10) AS rotten_or_imdb
FROM movies
"""
MOVIE_RATINGS_COMPLETE_SQL = """
SELECT title, imdb_rating, rotten_tomatoes_rating FROM movies
WHERE title IS NOT NULL AND imdb_rating IS NOT NULL AND rotten_tomatoes_rating IS NOT NULL
"""
MOVIE_NULLS_FILLED_SQL = """
SELECT title, us_gross, worldwide_gross, us_dvd_sales, production_budget, release_date,
       mpaa_rating, running_time_min, distributor, source, major_genre, creative_type,
       coalesce(director, 'Unknown') AS director,
       coalesce(rotten_tomatoes_rating, 10) AS rotten_tomatoes_rating,
       coalesce(imdb_rating, 0.0) AS imdb_rating, imdb_votes
FROM movies
"""
MOVIE_NULL_FUNCTIONS_SQL = """
SELECT title, imdb_rating, rotten_tomatoes_rating,
       coalesce(rotten_tomatoes_rating::DOUBLE, imdb_rating * 10) AS ifnull,
       coalesce(rotten_tomatoes_rating::DOUBLE, imdb_rating * 10) AS nvl,
       nullif(rotten_tomatoes_rating::DOUBLE, imdb_rating * 10) AS nullif,
       CASE WHEN rotten_tomatoes_rating IS NOT NULL THEN imdb_rating * 10 ELSE 0.0 END AS nvl2
FROM movies
"""
TITLE_WORDS_SQL = """
WITH t AS (
  SELECT title,
         CASE WHEN title = '' THEN [''] WHEN rtrim(title, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(title, ' '), ' ') END AS w
  FROM movies WHERE title IS NOT NULL
)
SELECT title, (generate_subscripts(w, 1))::INTEGER AS pos, unnest(w) AS word FROM t
"""
_RELEASE_PARTS = """
SELECT title, release_date,
       regexp_full_match(coalesce(release_date, ''),
         '[0-9]{1,2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec|[0-9]{1,2})-([0-9]{2}|[0-9]{4})') AS shaped,
       string_split(release_date, '-') AS p
FROM movies
"""
MOVIE_RELEASE_DATE_CLEAN_SQL = f"""
WITH s AS ({_RELEASE_PARTS}),
n AS (
  SELECT title, release_date, shaped,
         TRY_CAST(p[1] AS INTEGER) AS d,
         CASE WHEN shaped THEN coalesce(
           CASE p[2] WHEN 'Jan' THEN 1 WHEN 'Feb' THEN 2 WHEN 'Mar' THEN 3 WHEN 'Apr' THEN 4
                     WHEN 'May' THEN 5 WHEN 'Jun' THEN 6 WHEN 'Jul' THEN 7 WHEN 'Aug' THEN 8
                     WHEN 'Sep' THEN 9 WHEN 'Oct' THEN 10 WHEN 'Nov' THEN 11 WHEN 'Dec' THEN 12 END,
           TRY_CAST(p[2] AS INTEGER)) END AS m,
         CASE WHEN length(p[3]) = 4 THEN TRY_CAST(p[3] AS INTEGER)
              WHEN TRY_CAST(p[3] AS INTEGER) >= 24 THEN TRY_CAST(p[3] AS INTEGER) + 1900
              ELSE TRY_CAST(p[3] AS INTEGER) + 2000 END AS y
  FROM s
)
SELECT title, release_date,
       CASE WHEN shaped AND m BETWEEN 1 AND 12
            THEN try_strptime(printf('%04d-%02d-%02d', y, m, d), '%Y-%m-%d')::DATE END AS actual_release
FROM n
"""
RELEASE_DATES_USER_FUNCTION_SQL = MOVIE_RELEASE_DATE_CLEAN_SQL
MOVIE_RELEASE_AGE_SQL = f"""
SELECT title, actual_release, DATE '2024-01-01' AS today, TIMESTAMP '2024-01-01 00:00:00' AS now,
       date_diff('day', actual_release, DATE '2024-01-01') / 365.0 AS movie_age
FROM ({MOVIE_RELEASE_DATE_CLEAN_SQL})
"""
MOVIE_TITLE_TOKENS_SQL = """
SELECT title, string_split_regex(title, '[ ,]') AS title_words,
       string_split_regex(title, '[ ,]')[1] AS first_word,
       len(string_split_regex(title, '[ ,]'))::INTEGER AS n_words,
       list_contains(string_split_regex(title, '[ ,]'), 'Love') AS is_love
FROM movies
"""
