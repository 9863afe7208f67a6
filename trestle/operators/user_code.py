"""Hooks for user Python code: a row-to-rows step and a per-key reduction.

Both run on Arrow batches in Python workers, which is the slow path compared with the
built-in column expressions used elsewhere; they exist for logic that users want to
keep in plain Python.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trestle.session import ship_package


def python_flat_map(
    df: DataFrame,
    fn: Callable[[dict[str, Any]], Iterable[tuple]],
    schema: T.StructType | str,
) -> DataFrame:
    """Apply ``fn`` to every row (as a dict); it may yield any number of output tuples.

    Runs partition by partition with ``mapInPandas``: no shuffle, and rows travel to and
    from Python in Arrow batches.
    """
    ship_package(df.sparkSession)
    struct = schema if isinstance(schema, T.StructType) else df.sparkSession.createDataFrame([], schema).schema
    names = [f.name for f in struct.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                rec = {k: (None if _is_missing(v) else v) for k, v in rec.items()}
                out.extend(fn(rec))
            yield pd.DataFrame(out, columns=names)

    return df.mapInPandas(run, struct)


def python_group_reduce(
    df: DataFrame,
    keys: list[str],
    fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: T.StructType | str,
) -> DataFrame:
    """Give ``fn`` all rows of one key as an iterator of pandas batches; it yields the output rows.

    Only one batch is in memory at a time, so a key may have any number of rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from fn(batches)

    # Spark picks the batched form by these types, which must be types and not their names.
    run.__annotations__ = {"batches": Iterator[pd.DataFrame], "return": Iterator[pd.DataFrame]}
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInPandas(run, schema)


def _is_missing(v: Any) -> bool:
    try:
        return v is None or bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def split_genres(row: dict[str, Any]) -> Iterable[tuple]:
    """User step for genre tokens: split on '|', strip, drop empty tokens, number them."""
    genres = row["genres"]
    if genres is None:
        return []
    tokens = [t.strip() for t in genres.split("|")]
    return [(row["movieId"], i, t) for i, t in enumerate((t for t in tokens if t), start=1)]


GENRE_TOKEN_SCHEMA = "movieId long, position int, genre string"


def genre_tokens_by_user_code(movies: DataFrame) -> DataFrame:
    """Genre tokens of each catalogue row, produced by the user step :func:`split_genres`."""
    return python_flat_map(movies.select("movieId", "genres"), split_genres, GENRE_TOKEN_SCHEMA)


MOVIE_AVERAGE_SCHEMA = "movieId long, title string, avg_text string, rating_count long"


def average_one_movie(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """User reduction for one movie: its title rows and all its rating rows in, one row out.

    Emits nothing unless the movie has a title and at least one rating. The mean is
    printed with Python's ``'%.2f'``. Equal ratings are counted and then summed exactly, so
    the order of the rows does not matter.
    """
    movie, titles, ratings = None, set(), Counter()
    for rows in batches:
        movie = rows["movieId"].iloc[0]
        titles.update(rows["title"].dropna())
        ratings.update(rows["rating"].dropna().value_counts().to_dict())
    if titles and ratings:
        count = sum(ratings.values())
        mean = math.fsum(value * n for value, n in ratings.items()) / count
        yield pd.DataFrame(
            {"movieId": [int(movie)], "title": [min(titles)], "avg_text": [f"{mean:.2f}"], "rating_count": [count]}
        )


def movie_average_by_user_code(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movie averages where the per-movie step is the user reduction :func:`average_one_movie`.

    The reduction gets every title row and every valid rating of a movie.
    """
    from trestle.functions import has_text
    from trestle.operators.movies import valid_ratings

    title_rows = movies.filter(has_text("title")).select(
        "movieId", "title", F.lit(None).cast("double").alias("rating")
    )
    rating_rows = valid_ratings(ratings).select("movieId", F.lit(None).cast("string").alias("title"), "rating")
    rows = title_rows.unionByName(rating_rows).filter(F.col("movieId").isNotNull())
    return python_group_reduce(rows, ["movieId"], average_one_movie, MOVIE_AVERAGE_SCHEMA)
