import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck
from trestle.plans import movies as pm

CASES = [
    (pm.movie_avg_rating, pm.MEAN_RATING_PER_MOVIE_SQL),
    (pm.valid_ratings, pm.VALID_RATINGS_SQL),
    (pm.one_title_per_movie, pm.ONE_TITLE_PER_MOVIE_SQL),
    (pm.movie_ratings_join, pm.RATINGS_WITH_TITLES_SQL),
    (pm.explode_genres, pm.GENRE_TOKENS_SQL),
    (pm.genre_counts, pm.GENRE_COUNTS_SQL),
    (pm.genre_avg_rating, pm.GENRE_MEAN_RATING_SQL),
    (pm.rating_summary, pm.RATING_SUMMARY_SQL),
    (pm.top_bottom_rated, pm.TOP_BOTTOM_RATED_SQL),
    (pm.union_tagged_inputs, pm.TAGGED_UNION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_movie_jobs_match_reference_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_small_cases(spark):
    from trestle.operators import movies as ops

    # Made-up catalogue and ratings for the test.
    movies = spark.createDataFrame(
        [
            (1, "Alpha (2001)", "Drama|Comedy"),
            (2, "Beta, The (2002)", "Drama"),
            (3, "Unrated (2003)", "(no genres listed)"),
            (4, "Alpha (2001)", "Comedy| Drama |Comedy"),
            (6, "   ", "Drama"),
            (10, "Gamma (2010)", "Action||\tWar"),
            (10, "Gamma (2010)", None),
        ],
        "movieId long, title string, genres string",
    )
    ratings = spark.createDataFrame(
        [
            (1, 1, "3.0", 100),
            (2, 1, "3.0", 101),
            (3, 1, " 3.0 ", 102),
            (4, 1, "3.5", 103),
            (1, 2, "5.0", 104),
            (2, 2, "oops", 105),
            (1, 4, "2.0", 106),
            (1, 6, "4.0", 108),
            (1, 10, "0.5", 109),
            (1, 99, "4.0", 110),
            (1, None, "4.0", 111),
        ],
        "userId long, movieId long, rating string, timestamp long",
    )
    got = {r.movieId: (r.title, r.avg_rating, r.rating_count) for r in ops.movie_avg_rating(movies, ratings).collect()}
    # 3.125 rounds half-even to 3.12; equal titles stay separate rows; blank titles drop.
    assert got == {
        1: ("Alpha (2001)", 3.12, 4),
        2: ("Beta, The (2002)", 5.0, 1),
        4: ("Alpha (2001)", 2.0, 1),
        10: ("Gamma (2010)", 0.5, 1),
    }
    counts = {r.genre: r.movie_count for r in ops.genre_counts(movies).collect()}
    assert counts == {"Drama": 4, "Comedy": 3, "(no genres listed)": 1, "Action": 1, "War": 1}
    tokens = ops.explode_genres(movies).filter(F.col("movieId") == 10).collect()
    assert [(r.position, r.genre) for r in tokens] == [(1, "Action"), (2, "War")]


def test_salted_join_keeps_every_row_of_a_hot_key(spark):
    from trestle.operators.joins import hot_keys, salted_join

    # Made-up rows: key 1 holds most of the big side, key 3 has no partner.
    big = spark.createDataFrame(
        [(1, i, float(i % 7)) for i in range(500)] + [(2, 900, 1.0), (2, 901, 2.0), (3, 902, 3.0)],
        "k long, u long, v double",
    )
    small = spark.createDataFrame([(1, "hot"), (2, "cold")], "k long, name string")
    assert [r.k for r in hot_keys(big, "k", 0.5).collect()] == [1]
    joined = salted_join(big, small, "k", ["u"], salts=8, share=0.5)
    plain = big.join(small, "k")
    cols = ["k", "u", "v", "name"]
    assert sorted(tuple(r) for r in joined.select(*cols).collect()) == sorted(
        tuple(r) for r in plain.select(*cols).collect())
    assert joined.count() == 502
