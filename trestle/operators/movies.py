"""Movie catalogue and rating analytics over typed tables.

The expensive side is always the rating table, which is large and skewed (one movie
can hold a large share of all ratings). Every job therefore aggregates ratings per
movie first, with map-side partial aggregation absorbing the hot key, and only then
joins the much smaller per-movie result to the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trestle.functions import decimal_or_null, has_text, strip_ws, two_decimals
from trestle.operators.joins import salted_join


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating text is a finite decimal number, with the rating as a double.

    No range check and no de-duplication: ``'10'`` and ``'-1.0'`` count, repeats stay.
    """
    return (
        ratings.withColumn("rating", decimal_or_null("rating"))
        .filter(F.col("rating").isNotNull())
        .select("userId", "movieId", "rating", "timestamp")
    )


def genre_tokens(genres: Column | str) -> Column:
    """The genre list as an array: split on '|', tokens stripped, empty tokens dropped.

    Case is kept and repeated tokens stay; a null list gives null.
    """
    g = F.col(genres) if isinstance(genres, str) else genres
    parts = F.split(g, r"\|", -1)
    return F.filter(F.transform(parts, lambda t: strip_ws(t)), lambda t: t != "")


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row per genre token of each catalogue row: movieId, 1-based position, genre."""
    return movies.select(
        "movieId", F.posexplode(genre_tokens("genres")).alias("pos", "genre")
    ).select("movieId", (F.col("pos") + 1).cast("int").alias("position"), "genre")


def genre_counts(movies: DataFrame) -> DataFrame:
    """Occurrences of each genre token over all catalogue rows (repeats included)."""
    return (
        movies.select(F.explode(genre_tokens("genres")).alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )


def one_title_per_movie(movies: DataFrame) -> DataFrame:
    """Collapse repeated catalogue ids to one titled row per movie.

    Keeps ids with at least one non-blank title. The chosen title is the smallest of the
    id's non-blank titles, stored as is, with the genres of a row carrying it;
    ``title_variants`` counts the distinct non-blank titles.
    """
    per_title = (
        movies.filter(has_text("title"))
        .groupBy("movieId", "title")
        .agg(F.min("genres").alias("genres"))
    )
    return per_title.groupBy("movieId").agg(
        F.min(F.struct("title", "genres")).alias("pick"),
        F.count(F.lit(1)).alias("title_variants"),
    ).select(
        "movieId",
        F.col("pick.title").alias("title"),
        F.col("pick.genres").alias("genres"),
        "title_variants",
    )


def titles(movies: DataFrame) -> DataFrame:
    """movieId and its chosen title (the same one :func:`one_title_per_movie` picks).

    One aggregation, partially applied before the shuffle.
    """
    return movies.filter(has_text("title")).groupBy("movieId").agg(F.min("title").alias("title"))


def movie_ratings_join(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Valid ratings joined to their movie's title; orphans and unrated movies disappear.

    The catalogue is collapsed to one row per id first, so repeated ids never multiply a
    rating. The output is one row per rating, so the join cannot be avoided: a movie
    holding a large share of the ratings is salted over many tasks (see
    :func:`trestle.operators.joins.salted_join`).
    """
    rated = valid_ratings(ratings).filter(F.col("movieId").isNotNull())
    joined = salted_join(rated, titles(movies), "movieId", ["userId", "timestamp", "rating"])
    return joined.select("userId", "movieId", "title", "rating", "timestamp")


def rating_totals(ratings: DataFrame) -> DataFrame:
    """Sum and count of valid ratings per movieId (null ids dropped)."""
    return (
        valid_ratings(ratings)
        .filter(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count"))
    )


def movie_means(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Unrounded mean valid rating per titled catalogue movie, with title and count."""
    return (
        rating_totals(ratings)
        .join(titles(movies), "movieId")
        .select(
            "movieId",
            "title",
            (F.col("rating_sum") / F.col("rating_count")).alias("mean"),
            "rating_count",
        )
    )


def movie_avg_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean valid rating per movie rounded half-even to two decimals, as a double."""
    return movie_means(movies, ratings).select(
        "movieId",
        "title",
        two_decimals("mean").cast("double").alias("avg_rating"),
        "rating_count",
    )


def genre_avg_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean valid rating per genre over ratings of titled movies carrying that genre.

    A movie's genres are the distinct tokens over all catalogue rows of its id; each
    rating counts once per distinct genre of its movie.
    """
    movie_genres = movies.select(
        "movieId", F.explode(genre_tokens("genres")).alias("genre")
    ).distinct()
    titled_ids = movies.filter(has_text("title")).select("movieId").distinct()
    per_movie = rating_totals(ratings).join(titled_ids, "movieId")
    return (
        per_movie.join(movie_genres, "movieId")
        .groupBy("genre")
        .agg(
            F.sum("rating_count").alias("ratings"),
            F.count(F.lit(1)).alias("movies"),
            F.sum("rating_sum").alias("rating_sum"),
        )
        .select(
            "genre",
            "ratings",
            "movies",
            (F.col("rating_sum") / F.col("ratings")).alias("avg_rating"),
        )
    )


def rating_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row: distinct catalogue ids, rating rows, valid rating rows, movies with a mean."""
    catalogue = movies.agg(F.countDistinct("movieId").alias("movies"))
    counts = ratings.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count(decimal_or_null("rating")).alias("valid_ratings"),
    )
    averaged = movie_means(movies, ratings).agg(
        F.count(F.lit(1)).alias("movies_with_average")
    )
    return catalogue.crossJoin(counts).crossJoin(averaged).select(
        "movies", "ratings", "valid_ratings", "movies_with_average"
    )


def top_bottom_rated(movies: DataFrame, ratings: DataFrame, k: int = 3) -> DataFrame:
    """The k highest and k lowest movies by unrounded mean, ties broken by movieId.

    Each side is a top-k: every partition keeps only its best k rows before they are
    merged, so the ranking window afterwards only ever sees k rows.
    """
    means = movie_means(movies, ratings).select(
        "movieId", "title", F.col("mean").alias("avg_rating")
    )
    sides = []
    for side, first in (("top", F.col("avg_rating").desc()), ("bottom", F.col("avg_rating").asc())):
        order = [first, F.col("movieId").asc()]
        best = means.orderBy(*order).limit(k)
        sides.append(
            best.select(
                F.lit(side).alias("side"),
                F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                "movieId",
                "title",
                "avg_rating",
            )
        )
    return sides[0].unionByName(sides[1])


def union_tagged_inputs(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Bag union of catalogue titles and rating texts in one shape, tagged by origin."""
    return movies.select(
        "movieId", F.lit("movie").alias("kind"), F.col("title").alias("value")
    ).unionByName(
        ratings.select("movieId", F.lit("rating").alias("kind"), F.col("rating").alias("value"))
    )
