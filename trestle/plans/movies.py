"""Movie analytics jobs over the typed ``movie_catalog`` and ``movie_ratings`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.functions import two_decimals
from trestle.operators import movies as ops
from trestle.operators import recommend
from trestle.plans.sqltext import decimal, has_text, strip
from trestle.session import fresh_dir, intermediate_tables, materialize
from trestle.sources.files import write_report_lines
from trestle.sources.tables import read_table

SEED = 42


def _inputs(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, table_dir, "movie_catalog"), read_table(spark, table_dir, "movie_ratings")


def write_title_report(averages: DataFrame, path: str) -> None:
    """Write 'title<TAB>avg' lines ordered by movieId as text into one file, replacing ``path``."""
    lines = averages.select(
        F.col("movieId").cast("string").alias("key"),
        F.concat_ws("\t", "title", two_decimals("avg_rating")).alias("value"),
    )
    write_report_lines(lines, path)


def movie_avg_rating(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Flagship: mean valid rating per titled catalogue movie to two decimals.

    Also writes the title report to ``out``, by default a fresh folder below the work root.
    """
    movies, ratings = _inputs(spark, table_dir)
    # Stored once, so the report and the returned rows do not recompute the aggregation.
    result = materialize(ops.movie_avg_rating(movies, ratings), "movie-averages")
    write_title_report(result, out or fresh_dir(spark, "movie-avg-report"))
    return result


def valid_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ratings whose text is a finite decimal number, with the rating as a double."""
    return ops.valid_ratings(read_table(spark, table_dir, "movie_ratings"))


def one_title_per_movie(spark: SparkSession, table_dir: str) -> DataFrame:
    """One titled row per catalogue id, with its genres and number of distinct titles."""
    return ops.one_title_per_movie(read_table(spark, table_dir, "movie_catalog"))


def movie_ratings_join(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each valid rating with its movie's title; orphan ratings and unrated movies drop out."""
    return ops.movie_ratings_join(*_inputs(spark, table_dir))


def explode_genres(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per genre token of each catalogue row, with its position."""
    return ops.explode_genres(read_table(spark, table_dir, "movie_catalog"))


def genre_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Occurrences of each genre token over the catalogue."""
    return ops.genre_counts(read_table(spark, table_dir, "movie_catalog"))


def genre_avg_rating(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean valid rating per genre over ratings of titled movies carrying it."""
    return ops.genre_avg_rating(*_inputs(spark, table_dir))


def rating_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row: catalogue ids, rating rows, valid ratings and movies with a mean."""
    return ops.rating_summary(*_inputs(spark, table_dir))


def top_bottom_rated(spark: SparkSession, table_dir: str) -> DataFrame:
    """The three highest- and three lowest-rated movies by unrounded mean."""
    return ops.top_bottom_rated(*_inputs(spark, table_dir), k=3)


def union_tagged_inputs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Catalogue titles and rating texts in one shape, tagged by origin."""
    return ops.union_tagged_inputs(*_inputs(spark, table_dir))


def movie_recommendation_job(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: learn from all ratings and list ten unseen movies for each user.

    Saves the model under ``out/model`` and the list under ``out/recommendations``, replacing earlier ones.
    """
    movies, ratings = _inputs(spark, table_dir)
    out = out or fresh_dir(spark, "recommendations")
    with intermediate_tables(spark):
        model = recommend.train_ratings(materialize(recommend.latest_ratings(ratings), "latest-ratings"), SEED)
        model.save(f"{out}/model")
        recommend.recommend(model, movies, ratings).write.mode("overwrite").parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")


def similar_movies_job(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: for each movie the ten others most often liked by the same people, written to ``out``."""
    out = out or fresh_dir(spark, "similar-movies")
    with intermediate_tables(spark):
        recommend.similar_movies(*_inputs(spark, table_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def rating_model_error(spark: SparkSession, table_dir: str) -> DataFrame:
    """Error of predicted ratings on held-out ones, beside that of always predicting the mean."""
    return recommend.rating_error(read_table(spark, table_dir, "movie_ratings"), SEED)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

_VALID = f"""
  SELECT userId, movieId, {decimal('rating')} AS rating, timestamp
  FROM movie_ratings WHERE {decimal('rating')} IS NOT NULL"""

_TITLES = f"""
  SELECT movieId, min(title) AS title FROM movie_catalog
  WHERE {has_text('title')} GROUP BY movieId"""

_TOTALS = f"""
  SELECT movieId, sum(rating) AS s, count(*) AS n FROM ({_VALID})
  WHERE movieId IS NOT NULL GROUP BY movieId"""

_MEANS = f"""
  SELECT a.movieId, t.title, a.s / a.n AS mean, a.n FROM ({_TOTALS}) a JOIN ({_TITLES}) t USING (movieId)"""

VALID_RATINGS_SQL = _VALID

MOVIE_MEANS_SQL = _MEANS

MEAN_RATING_PER_MOVIE_SQL = f"""
SELECT movieId, title, CAST(printf('%.2f', mean) AS DOUBLE) AS avg_rating, n AS rating_count
FROM ({_MEANS})"""

ONE_TITLE_PER_MOVIE_SQL = f"""
WITH titled AS (SELECT * FROM movie_catalog WHERE {has_text('title')}),
per_title AS (SELECT movieId, title, min(genres) AS genres FROM titled GROUP BY movieId, title)
SELECT movieId, arg_min(title, title) AS title,
       arg_min(genres, title) AS genres, count(*) AS title_variants
FROM per_title GROUP BY movieId"""

RATINGS_WITH_TITLES_SQL = f"""
SELECT v.userId, v.movieId, t.title, v.rating, v.timestamp
FROM ({_VALID}) v JOIN ({_TITLES}) t USING (movieId)"""

GENRE_TOKENS_SQL = f"""
SELECT movieId, CAST(row_number() OVER (PARTITION BY rid ORDER BY pos) AS INTEGER) AS position, genre
FROM (SELECT rid, movieId, {strip('tok')} AS genre, pos FROM (
        SELECT row_number() OVER () AS rid, movieId, genres FROM movie_catalog) c,
      LATERAL (SELECT unnest(string_split(c.genres, '|')) AS tok,
                      generate_subscripts(string_split(c.genres, '|'), 1) AS pos))
WHERE genre <> ''"""

GENRE_COUNTS_SQL = f"""
SELECT genre, count(*) AS movie_count FROM ({GENRE_TOKENS_SQL}) GROUP BY genre"""

GENRE_MEAN_RATING_SQL = f"""
WITH mg AS (SELECT DISTINCT movieId, genre FROM ({GENRE_TOKENS_SQL})),
titled AS (SELECT DISTINCT movieId FROM movie_catalog WHERE {has_text('title')}),
pm AS (SELECT * FROM ({_TOTALS}) JOIN titled USING (movieId))
SELECT genre, sum(n)::BIGINT AS ratings, count(*) AS movies, sum(s) / sum(n) AS avg_rating
FROM pm JOIN mg USING (movieId) GROUP BY genre"""

RATING_SUMMARY_SQL = f"""
SELECT (SELECT count(DISTINCT movieId) FROM movie_catalog) AS movies,
       (SELECT count(*) FROM movie_ratings) AS ratings,
       (SELECT count({decimal('rating')}) FROM movie_ratings) AS valid_ratings,
       (SELECT count(*) FROM ({_MEANS})) AS movies_with_average"""

TOP_BOTTOM_RATED_SQL = f"""
WITH m AS ({_MEANS})
SELECT * FROM (
  SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY mean DESC, movieId) AS INTEGER) AS rank,
         movieId, title, mean AS avg_rating FROM m
  UNION ALL
  SELECT 'bottom', CAST(row_number() OVER (ORDER BY mean ASC, movieId) AS INTEGER),
         movieId, title, mean FROM m)
WHERE rank <= 3"""

TAGGED_UNION_SQL = """
SELECT movieId, 'movie' AS kind, title AS value FROM movie_catalog
UNION ALL
SELECT movieId, 'rating', rating FROM movie_ratings"""

SIMILAR_MOVIES_SQL = f"""
WITH t AS (SELECT movieId, min(title) AS title FROM movie_catalog WHERE {has_text("title")} GROUP BY movieId),
l AS (SELECT userId, movieId FROM ({_VALID}) WHERE movieId IN (SELECT movieId FROM t)
      GROUP BY userId, movieId HAVING arg_max(rating, (coalesce(timestamp, -1), rating)) >= 4),
n AS (SELECT movieId, count(*) AS n FROM l GROUP BY movieId),
p AS (SELECT a.movieId, b.movieId AS similar_id, count(*) AS shared_users
      FROM l a JOIN l b ON a.userId = b.userId AND a.movieId <> b.movieId GROUP BY ALL HAVING count(*) >= 10),
s AS (SELECT p.*, shared_users / (a.n + b.n - shared_users) AS similarity
      FROM p JOIN n a ON a.movieId = p.movieId JOIN n b ON b.movieId = similar_id)
SELECT s.movieId, row_number() OVER (PARTITION BY s.movieId ORDER BY similarity DESC, similar_id)::INT AS rank,
       similar_id, t.title AS similar_title, shared_users, similarity
FROM s JOIN t ON t.movieId = similar_id QUALIFY rank <= 10"""
