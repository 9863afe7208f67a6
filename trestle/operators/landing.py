"""Raw export lines: cleaning, routing by shape, positional parsing and typed ingest.

The raw exports arrive as one bag of text lines (``file_name, line_no, line``). Two
reading styles are offered:

* positional: split on every comma ignoring quotes, classify lines by their shape,
  and keep keys as text (``'01'`` and ``'1'`` differ). This is what the line-oriented
  report jobs use.
* typed: parse each file kind as CSV with its header order, quotes honoured, and split
  the lines into a typed table and a quarantine with a reason per rejected line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trestle.functions import (
    ascii_digits,
    comma_fields,
    decimal_or_null,
    has_text,
    strip_ws,
    two_decimals,
)
from trestle.operators.movies import genre_tokens

HEADER_MARKER = "movieId"
MOVIE_FILES = "movies_"
RATING_FILES = "ratings_"


def clean_lines(lines: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Strip each line; drop empty lines and any line containing ``marker``.

    The marker test is a plain substring match, so a title containing it is lost too.
    """
    return (
        lines.select("file_name", "line_no", strip_ws("line").alias("value"))
        .filter((F.col("value") != "") & ~F.col("value").contains(marker))
    )


def of_files(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of the files whose name starts with ``prefix``."""
    return lines.filter(F.col("file_name").startswith(prefix))


def field_count_filter(
    clean: DataFrame, sep: str = ",", at_least: int = 3, at_most: int | None = None
) -> DataFrame:
    """Keep lines with at least ``at_least`` (and at most ``at_most``) ``sep`` fields."""
    import re

    n = F.size(F.split("value", re.escape(sep), -1))
    keep = n >= at_least
    if at_most is not None:
        keep = keep & (n <= at_most)
    return clean.withColumn("field_count", n.cast("int")).filter(keep)


def _field(p: Column, i: int) -> Column:
    """0-based field ``i`` of a split line, null when the line has fewer fields."""
    return F.get(p, F.lit(i))


def _last(p: Column) -> Column:
    return F.get(p, F.size(p) - 1)


def _is_rating_shape(p: Column) -> Column:
    return (F.size(p) == 4) & ascii_digits(_field(p, 0)) & ascii_digits(_field(p, 1))


def _middle(p: Column) -> Column:
    """Fields 2..n-1 joined back with commas (quotes kept); null for fewer than 3 fields."""
    return F.when(F.size(p) >= 3, F.array_join(F.slice(p, 2, F.size(p) - 2), ","))


def route_mixed_records(clean: DataFrame) -> DataFrame:
    """Classify each cleaned line as a rating or a movie record by its shape.

    Exactly four fields with the first two made of ASCII digits is a rating (key = field
    2, value = field 3). Any other line of three or more fields is a movie (key = field 1,
    value = the middle fields). Other lines are dropped.
    """
    p = comma_fields("value")
    rating = _is_rating_shape(p)
    return (
        clean.select(
            "file_name",
            "line_no",
            F.when(rating, _field(p, 1)).otherwise(_field(p, 0)).alias("movie_key"),
            F.when(rating, F.lit("rating"))
            .when(F.size(p) >= 3, F.lit("movie"))
            .alias("kind"),
            F.when(rating, _field(p, 2)).otherwise(_middle(p)).alias("value"),
        )
        .filter(F.col("kind").isNotNull())
    )


def parse_movie_lines(clean: DataFrame) -> DataFrame:
    """Positional movie lines: first field id, last field genres, the middle the title."""
    p = comma_fields("value")
    return clean.filter(F.size(p) >= 3).select(
        "file_name",
        "line_no",
        _field(p, 0).alias("movie_key"),
        _middle(p).alias("title"),
        _last(p).alias("genres"),
    )


def parse_rating_lines(clean: DataFrame) -> DataFrame:
    """Rating-shaped lines with a numeric rating: movie key as text and rating as a double."""
    p = comma_fields("value")
    return (
        clean.filter(_is_rating_shape(p))
        .select(
            "file_name",
            "line_no",
            _field(p, 1).alias("movie_key"),
            decimal_or_null(_field(p, 2)).alias("rating"),
        )
        .filter(F.col("rating").isNotNull())
    )


def movie_average_lines(lines: DataFrame) -> DataFrame:
    """Mean rating per movie key over a mixed bag of movie and rating lines.

    Keys stay text. A key needs a non-blank title and at least one numeric rating; the
    mean is rendered with two decimals, half-even on the binary value. Ratings are
    reduced per key before the join, so a hot movie never crosses the shuffle as rows.
    """
    routed = route_mixed_records(clean_lines(lines))
    movie_titles = (
        routed.filter((F.col("kind") == "movie") & has_text("value"))
        .groupBy("movie_key")
        .agg(F.min("value").alias("title"))
    )
    totals = (
        routed.filter(F.col("kind") == "rating")
        .select("movie_key", decimal_or_null("value").alias("rating"))
        .filter(F.col("rating").isNotNull())
        .groupBy("movie_key")
        .agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    return totals.join(movie_titles, "movie_key").select(
        "movie_key", "title", two_decimals(F.col("s") / F.col("n")).alias("avg_rating")
    )


def genre_tokens_of_lines(lines: DataFrame) -> DataFrame:
    """Genre tokens of movie export lines: ``file_name, genre`` per occurrence."""
    clean = clean_lines(of_files(lines, MOVIE_FILES))
    p = comma_fields("value")
    return clean.filter(F.size(p) >= 3).select(
        "file_name", F.explode(genre_tokens(_last(p))).alias("genre")
    )


def genre_count_lines(lines: DataFrame) -> DataFrame:
    """Occurrences of each genre token over the movie export lines."""
    return (
        genre_tokens_of_lines(lines)
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )


def partial_genre_counts(lines: DataFrame) -> DataFrame:
    """Genre counts computed separately for each export file: ``file_name, genre, count``."""
    return (
        genre_tokens_of_lines(lines)
        .groupBy("file_name", "genre")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def merge_partial_counts(partials: DataFrame, key: str = "genre", count: str = "count") -> DataFrame:
    """Sum partial counts per key; a count that is not an integer is skipped.

    ``files`` is the number of partial rows (files) in which the key occurs.
    """
    n = F.col(count).cast("string").try_cast("bigint")
    return (
        partials.select(key, n.alias("n"))
        .filter(F.col("n").isNotNull())
        .groupBy(key)
        .agg(F.sum("n").alias("movie_count"), F.count(F.lit(1)).alias("files"))
    )


def _without_cr(c: str) -> Column:
    return F.regexp_replace(F.col(c), "\r$", "")


def split_checked(checked: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)`` of checked lines: valid rows typed, rejected lines with reason."""
    valid = checked.filter(F.col("reason").isNull()).select(*columns)
    quarantine = checked.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )
    return valid, quarantine


MOVIE_COLUMNS = ["file_name", "line_no", "movieId", "title", "genres"]
RATING_COLUMNS = ["file_name", "line_no", "userId", "movieId", "rating", "timestamp"]


def ingest_movie_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed movie export rows and the quarantine of rejected lines.

    Each line (trailing CR removed, surrounding spaces ignored, header line 1 skipped)
    is parsed as CSV ``movieId,title,genres``: quoted fields may hold commas and doubled
    quotes. Valid lines have exactly three fields, an ASCII-digit movieId that fits a
    bigint and a non-blank title. Returns ``(valid, quarantine)``; the quarantine holds
    ``file_name, line_no, line, reason``.
    """
    return split_checked(check_movie_lines(lines), MOVIE_COLUMNS)


def check_movie_lines(lines: DataFrame) -> DataFrame:
    """Every movie export line (header excepted) parsed, with ``reason`` null when valid.

    See :func:`ingest_movie_lines` for the rules.
    """
    body = of_files(lines, MOVIE_FILES).filter(F.col("line_no") != 1)
    text = F.trim(_without_cr("line"))
    parsed = body.select(
        "file_name",
        "line_no",
        "line",
        text.alias("text"),
        F.from_csv(
            text,
            "movieId STRING, title STRING, genres STRING, _bad STRING",
            {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad"},
        ).alias("p"),
    )
    movie_id = F.when(ascii_digits("p.movieId"), F.col("p.movieId").try_cast("bigint"))
    reason = (
        F.when(F.col("text") == "", F.lit("blank"))
        .when(F.col("p._bad").isNotNull(), F.lit("field_count"))
        .when(movie_id.isNull(), F.lit("bad_movie_id"))
        .when(~has_text("p.title"), F.lit("blank_title"))
    )
    checked = parsed.select(
        "file_name",
        "line_no",
        "line",
        movie_id.alias("movieId"),
        F.col("p.title").alias("title"),
        F.coalesce(F.col("p.genres"), F.lit("")).alias("genres"),
        reason.alias("reason"),
    )
    return checked


def ingest_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rating export rows and the quarantine of rejected lines.

    Each line (trailing CR removed, header line 1 skipped) is split on commas. Valid lines
    have exactly four fields; userId, movieId and timestamp are ASCII digits fitting a
    bigint and the rating is a finite decimal number. Returns ``(valid, quarantine)``.
    """
    return split_checked(check_rating_lines(lines), RATING_COLUMNS)


def check_rating_lines(lines: DataFrame) -> DataFrame:
    """Every rating export line (header excepted) parsed, with ``reason`` null when valid."""
    body = of_files(lines, RATING_FILES).filter(F.col("line_no") != 1)
    p = comma_fields(_without_cr("line"))

    def big(i: int) -> Column:
        return F.when(ascii_digits(_field(p, i)), _field(p, i).try_cast("bigint"))

    rating = decimal_or_null(_field(p, 2))
    reason = (
        F.when(strip_ws(_without_cr("line")) == "", F.lit("blank"))
        .when(F.size(p) != 4, F.lit("field_count"))
        .when(big(0).isNull(), F.lit("bad_user_id"))
        .when(big(1).isNull(), F.lit("bad_movie_id"))
        .when(rating.isNull(), F.lit("bad_rating"))
        .when(big(3).isNull(), F.lit("bad_timestamp"))
    )
    checked = body.select(
        "file_name",
        "line_no",
        "line",
        big(0).alias("userId"),
        big(1).alias("movieId"),
        rating.alias("rating"),
        big(3).alias("timestamp"),
        reason.alias("reason"),
    )
    return checked
