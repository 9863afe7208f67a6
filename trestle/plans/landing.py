"""Jobs over the raw export lines (``landing_lines``) and the keyed upserts built on them."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.operators import landing as ops
from trestle.operators import upsert, user_code
from trestle.plans.movies import GENRE_TOKENS_SQL, MOVIE_MEANS_SQL
from trestle.plans.sqltext import decimal, strip
from trestle.session import fresh_dir, materialize
from trestle.sources.files import write_report_lines
from trestle.sources.tables import LANDING_LINES, read_table
from trestle.sources.versioned import VersionedTable


def _lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "landing_lines")


def landing_clean_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw export lines stripped, without blank and header lines."""
    return ops.clean_lines(_lines(spark, table_dir))


def landing_field_count_filter(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned lines with at least three comma-separated fields."""
    return ops.field_count_filter(ops.clean_lines(_lines(spark, table_dir)), ",", 3)


def route_mixed_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each cleaned line classified by shape as a rating or a movie record."""
    return ops.route_mixed_records(ops.clean_lines(_lines(spark, table_dir)))


def parse_movie_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Movie export lines split positionally into key, title and genres."""
    lines = ops.of_files(_lines(spark, table_dir), ops.MOVIE_FILES)
    return ops.parse_movie_lines(ops.clean_lines(lines))


def parse_rating_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rating export lines reduced to movie key and numeric rating."""
    lines = ops.of_files(_lines(spark, table_dir), ops.RATING_FILES)
    return ops.parse_rating_lines(ops.clean_lines(lines))


def partial_genre_count_merge(spark: SparkSession, table_dir: str) -> DataFrame:
    """Genre counts per export file, merged into totals with the number of files."""
    return ops.merge_partial_counts(ops.partial_genre_counts(_lines(spark, table_dir)))


# Whole raw-line jobs: read lines, compute, write a one-file text report.


def run_movie_average_report(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Both exports as one bag of lines -> 'title<TAB>avg' lines ordered by key as text.

    The per-key result is stored once and both the report and the returned rows read it.
    """
    result = materialize(ops.movie_average_lines(lines), "movie-key-averages")
    report = result.select(
        F.col("movie_key").alias("key"), F.concat_ws("\t", "title", "avg_rating").alias("value")
    )
    write_report_lines(report, out)
    return result


def run_genre_count_report(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Movie export lines -> 'genre<TAB>count' lines ordered by genre (result stored once)."""
    result = materialize(ops.genre_count_lines(lines), "genre-counts")
    report = result.select(
        F.col("genre").alias("key"),
        F.concat_ws("\t", "genre", F.col("movie_count").cast("string")).alias("value"),
    )
    write_report_lines(report, out)
    return result


def movie_average_report(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Whole raw-line job: mean rating per movie key, written as a title report."""
    return run_movie_average_report(
        spark, _lines(spark, table_dir), out or fresh_dir(spark, "movie-average-report")
    )


def genre_count_report(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Whole raw-line job: genre token counts, written as a genre report."""
    return run_genre_count_report(
        spark, _lines(spark, table_dir), out or fresh_dir(spark, "genre-count-report")
    )


def read_lines_input(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines from a parquet table of (file_name, line_no, line), or from text files.

    Text files are read as plain lines tagged with their file name; the report jobs
    recognise headers by content, so they need no line numbers (``line_no`` is null).
    """
    if path.endswith(".parquet"):
        return spark.read.schema(LANDING_LINES).parquet(path)
    return spark.read.text(path).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def main(argv: list[str] | None = None) -> None:
    """``python -m trestle.plans.landing {movie-average|genre-count} INPUT OUTPUT``."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("job", choices=["movie-average", "genre-count"])
    parser.add_argument("input", help="landing_lines parquet, or a glob of CSV export files")
    parser.add_argument("output", help="report folder; replaced on every run")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"trestle-{args.job}").getOrCreate()
    lines = read_lines_input(spark, args.input)
    if args.job == "movie-average":
        run_movie_average_report(spark, lines, args.output)
    else:
        run_genre_count_report(spark, lines, args.output)


# Typed ingest with quarantine.


def _ingest(spark: SparkSession, out: str, checked: DataFrame, columns: list[str]) -> DataFrame:
    """Parse once into a stored table, then write the valid rows and the quarantine from it."""
    stored = materialize(checked, "checked-lines")
    valid, quarantine = ops.split_checked(stored, columns)
    valid.write.mode("overwrite").parquet(f"{out}/valid")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/valid")


def movie_lines_ingest(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Typed movie rows from the movie exports; bad lines go to a quarantine table."""
    checked = ops.check_movie_lines(_lines(spark, table_dir))
    return _ingest(spark, out or fresh_dir(spark, "movie-lines"), checked, ops.MOVIE_COLUMNS)


def rating_lines_ingest(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Typed rating rows from the rating exports; bad lines go to a quarantine table."""
    checked = ops.check_rating_lines(_lines(spark, table_dir))
    return _ingest(spark, out or fresh_dir(spark, "rating-lines"), checked, ops.RATING_COLUMNS)


def movie_catalog_upsert(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Merge the valid movie export lines into the catalogue kept at ``out``.

    Lines that an earlier run applied there are passed over, so a rerun changes nothing.
    """
    valid, _ = ops.ingest_movie_lines(_lines(spark, table_dir))
    table = VersionedTable(spark, out or fresh_dir(spark, "movie-catalog"))
    upsert.upsert_catalog_lines(table, valid)
    result = table.latest("catalog")
    if result is None:
        return valid.select(*upsert.CATALOG_COLUMNS[:-1], F.lit(0).cast("bigint").alias("versions")).filter(F.lit(False))
    return result


def rating_average_upsert(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Merge ratings year by year (UTC), null timestamps last, into the totals kept at ``out``.

    A year that has no more ratings than an earlier run applied there is passed over, so a rerun changes
    nothing; ratings that came later to a year are added.
    The ratings are first stored partitioned by batch, so each merge reads only its own
    folder instead of scanning the whole table again. They are range-partitioned for that,
    which keeps a year in few files however many tasks there are.
    """
    tagged = upsert.rating_batches(read_table(spark, table_dir, "movie_ratings"))
    staged_dir = fresh_dir(spark, "rating-batches")
    spread = tagged.repartitionByRange("batch", F.xxhash64("userId", "movieId", "timestamp"))
    spread.write.partitionBy("batch").parquet(staged_dir)
    # Declared schema: the batch folder names stay text ("2015", ..., "none").
    ratings = spark.read.schema(tagged.schema).parquet(staged_dir)
    batches = [r.batch for r in ratings.select("batch").distinct().collect()]
    order = sorted(b for b in batches if b != "none") + (["none"] if "none" in batches or not batches else [])
    table = VersionedTable(spark, out or fresh_dir(spark, "rating-totals"))
    for batch in order:
        upsert.upsert_rating_batch(table, batch, ratings.filter(F.col("batch") == batch))
    totals = table.latest("totals")
    return totals.select(
        "movieId",
        "rating_sum",
        "rating_count",
        (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"),
        "batches",
    )


def user_code_genre_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Genre tokens produced by a user Python row-to-rows step."""
    return user_code.genre_tokens_by_user_code(read_table(spark, table_dir, "movie_catalog"))


def user_code_movie_average(spark: SparkSession, table_dir: str) -> DataFrame:
    """Movie means produced by a user Python reduction per movie."""
    return user_code.movie_average_by_user_code(
        read_table(spark, table_dir, "movie_catalog"), read_table(spark, table_dir, "movie_ratings")
    )


# Reference SQL (DuckDB) for the jobs above.

CLEAN_LINES_SQL = f"""
SELECT file_name, line_no, value FROM (
  SELECT file_name, line_no, {strip('line')} AS value FROM landing_lines)
WHERE value <> '' AND NOT contains(value, 'movieId')"""

FIELD_COUNT_FILTER_SQL = f"""
SELECT file_name, line_no, value, CAST(len(string_split(value, ',')) AS INTEGER) AS field_count
FROM ({CLEAN_LINES_SQL}) WHERE len(string_split(value, ',')) >= 3"""

_SPLIT = f"SELECT file_name, line_no, value, string_split(value, ',') AS p FROM ({CLEAN_LINES_SQL})"
_IS_RATING = "(len(p) = 4 AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[2], '[0-9]+'))"

ROUTED_LINES_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN {_IS_RATING} THEN p[2] ELSE p[1] END AS movie_key,
       CASE WHEN {_IS_RATING} THEN 'rating' ELSE 'movie' END AS kind,
       CASE WHEN {_IS_RATING} THEN p[3] ELSE array_to_string(p[2:len(p) - 1], ',') END AS value
FROM ({_SPLIT}) WHERE {_IS_RATING} OR len(p) >= 3"""

MOVIE_LINE_FIELDS_SQL = f"""
SELECT file_name, line_no, p[1] AS movie_key, array_to_string(p[2:len(p) - 1], ',') AS title,
       p[len(p)] AS genres
FROM ({_SPLIT}) WHERE starts_with(file_name, 'movies_') AND len(p) >= 3"""

RATING_LINE_FIELDS_SQL = f"""
SELECT file_name, line_no, p[2] AS movie_key, {decimal('p[3]')} AS rating
FROM ({_SPLIT}) WHERE starts_with(file_name, 'ratings_') AND {_IS_RATING}
  AND {decimal('p[3]')} IS NOT NULL"""

MEAN_RATING_PER_KEY_SQL = f"""
WITH r AS (SELECT * FROM ({ROUTED_LINES_SQL})),
t AS (SELECT movie_key, min(value) AS title FROM r
      WHERE kind = 'movie' AND {strip('value')} <> '' GROUP BY movie_key),
a AS (SELECT movie_key, sum({decimal('value')}) AS s, count({decimal('value')}) AS n
      FROM r WHERE kind = 'rating' GROUP BY movie_key HAVING count({decimal('value')}) > 0)
SELECT movie_key, title, printf('%.2f', s / n) AS avg_rating FROM a JOIN t USING (movie_key)"""

_LINE_TOKENS = f"""
SELECT file_name, {strip('tok')} AS genre FROM (
  SELECT file_name, unnest(string_split(p[len(p)], '|')) AS tok
  FROM ({_SPLIT}) WHERE starts_with(file_name, 'movies_') AND len(p) >= 3)"""

GENRE_COUNT_LINES_SQL = f"""
SELECT genre, count(*) AS movie_count FROM ({_LINE_TOKENS}) WHERE genre <> '' GROUP BY genre"""

MERGED_GENRE_COUNTS_SQL = f"""
SELECT genre, count(*) AS movie_count, count(DISTINCT file_name) AS files
FROM ({_LINE_TOKENS}) WHERE genre <> '' GROUP BY genre"""

_RATING_BODY = """
SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS p
FROM landing_lines WHERE starts_with(file_name, 'ratings_') AND line_no <> 1"""

_BIG = "(CASE WHEN regexp_full_match({e}, '[0-9]+') THEN TRY_CAST({e} AS BIGINT) END)"

TYPED_RATING_LINES_SQL = f"""
SELECT file_name, line_no, {_BIG.format(e='p[1]')} AS userId, {_BIG.format(e='p[2]')} AS movieId,
       {decimal('p[3]')} AS rating, {_BIG.format(e='p[4]')} AS timestamp
FROM ({_RATING_BODY})
WHERE len(p) = 4 AND {_BIG.format(e='p[1]')} IS NOT NULL AND {_BIG.format(e='p[2]')} IS NOT NULL
  AND {decimal('p[3]')} IS NOT NULL AND {_BIG.format(e='p[4]')} IS NOT NULL"""

RATING_TOTALS_BY_YEAR_SQL = f"""
WITH v AS (
  SELECT movieId, {decimal('rating')} AS r,
         coalesce(CAST(year(make_timestamp(timestamp * 1000000)) AS VARCHAR), 'none') AS b
  FROM movie_ratings WHERE {decimal('rating')} IS NOT NULL AND movieId IS NOT NULL)
SELECT movieId, sum(r) AS rating_sum, count(*) AS rating_count, sum(r) / count(*) AS avg_rating,
       CAST(count(DISTINCT b) AS INTEGER) AS batches
FROM v GROUP BY movieId"""

USER_CODE_GENRE_TOKENS_SQL = GENRE_TOKENS_SQL

USER_CODE_MOVIE_AVERAGE_SQL = f"""
SELECT movieId, title, printf('%.2f', mean) AS avg_text, n AS rating_count FROM ({MOVIE_MEANS_SQL})"""


if __name__ == "__main__":
    main()
