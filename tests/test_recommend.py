"""Rating predictions and recommendations on made-up tastes, and against a search of all movies."""

import random
from collections import defaultdict

import pytest
from table_checks import assert_same_rows, duck

from trestle.operators import recommend as rec
from trestle.operators.joins import salted_join
from trestle.operators.movies import titles
from trestle.plans import movies as plans
from trestle.sources.tables import read_table

SCHEMA = "userId bigint, movieId bigint, rating string, timestamp bigint"


def test_opposite_tastes_are_learned(spark):
    draw = random.Random(2)
    rows = [
        (user * 10**10, movie * 7 - 5, "5" if (user + movie) % 2 else "1", None)
        for user in range(60)
        for movie in draw.sample(range(60), 20)
    ]
    found = rec.rating_error(spark.createDataFrame(rows, SCHEMA)).first()
    assert found.train_rows + found.test_rows == 1200
    assert found.rmse <= found.baseline_rmse / 2


def test_error_is_near_the_mean_where_nothing_can_be_learned(spark, odd_dir):
    found = rec.rating_error(read_table(spark, odd_dir, "movie_ratings")).first()
    assert found.rmse <= 1.05 * found.baseline_rmse


def test_latest_rating_of_a_pair_holds(spark):
    rows = [(1, 1, "2", 5), (1, 1, "3", None), (1, 1, "4", 9), (1, 1, "oops", 10), (2, None, "4", 1), (2, 1, "1", None)]
    found = rec.latest_ratings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 4.0), (2, 1, 1.0)]


@pytest.fixture(scope="module")
def job(spark, odd_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("recommendations"))
    plans.movie_recommendation_job(spark, odd_dir, out)
    return out, plans.movie_recommendation_job(spark, odd_dir, out).collect()


def test_recommendations_match_a_search_of_all_movies(spark, odd_dir, job):
    out, rows = job
    model = rec.RatingModel.load(spark, f"{out}/model")
    catalogue, ratings = read_table(spark, odd_dir, "movie_catalog"), read_table(spark, odd_dir, "movie_ratings")
    titled = {r.movieId for r in titles(catalogue).collect()}
    parts = {r.movieId: r.movie_part for r in model.movies.collect() if r.movieId in titled}
    tastes = {(r.taste, r.movieId): r.taste_part for r in model.tastes.collect()}
    seen, found = defaultdict(set), defaultdict(list)
    for r in ratings.select("userId", "movieId").collect():
        seen[r.userId].add(r.movieId)
    for r in sorted(rows, key=lambda r: (r.userId, r["rank"])):
        found[r.userId].append((r["rank"], r.movieId))
    users = model.users.collect()
    assert len(users) == len(found)
    for user in users:
        best = sorted((-parts[m] - tastes.get((user.taste, m), 0), m) for m in parts if m not in seen[user.userId])
        assert found[user.userId] == [(k + 1, m) for k, (_, m) in enumerate(best[:10])]


def test_predictions_fall_with_rank_and_cover_unseen_ids(spark, job):
    out, rows = job
    by_user = defaultdict(dict)
    for r in rows:
        by_user[r.userId][r["rank"]] = (-r.predicted_rating, r.movieId)
    assert all([v for _, v in sorted(ranks.items())] == sorted(ranks.values()) for ranks in by_user.values())
    model = rec.RatingModel.load(spark, f"{out}/model")
    pairs = spark.createDataFrame([(-1, -1), (rows[0].userId, -1), (rows[0].userId, rows[0].movieId)], "userId bigint, movieId bigint")
    predicted = {(r.userId, r.movieId): r.predicted_rating for r in rec.predict_ratings(model, pairs).collect()}
    assert abs(predicted[-1, -1] - model.mean) < 1e-5
    assert predicted[rows[0].userId, rows[0].movieId] == rows[0].predicted_rating


def test_no_ratings(spark, odd_dir):
    ratings = spark.createDataFrame([], SCHEMA)
    model = rec.train_ratings(rec.latest_ratings(ratings))
    assert rec.recommend(model, read_table(spark, odd_dir, "movie_catalog"), ratings).count() == 0


def test_similar_movies_equal_sql(spark, small_dir, odd_dir):
    for table_dir in (small_dir, odd_dir):
        assert_same_rows(plans.similar_movies_job(spark, table_dir), duck(table_dir), plans.SIMILAR_MOVIES_SQL)


def test_similar_movies_share_the_likes_of_their_users(spark):
    likes = [(u, m, "5", 1) for u in range(12) for m in (1, 2)] + [(u, 3, "4", 1) for u in range(2, 12)] + [(99, m, "5", 1) for m in range(1, 2000)]
    changed = [(0, 1, "1", 2), (99, 5, "5", 1)]
    catalogue = spark.createDataFrame([(m, f"M{m}", "") for m in range(1, 2000)], "movieId bigint, title string, genres string")
    found = rec.similar_movies(catalogue, spark.createDataFrame(likes + changed, SCHEMA)).collect()
    assert sorted((r.movieId, r["rank"], r.similar_id, r.shared_users, round(r.similarity, 9)) for r in found) == [
        (1, 1, 2, 12, round(12 / 13, 9)),
        (1, 2, 3, 11, round(11 / 12, 9)),
        (2, 1, 1, 12, round(12 / 13, 9)),
        (2, 2, 3, 11, round(11 / 13, 9)),
        (3, 1, 1, 11, round(11 / 12, 9)),
        (3, 2, 2, 11, round(11 / 13, 9)),
    ]


@pytest.mark.parametrize("least_shared", [1, 2, 7, 10])
def test_busy_users_count_for_every_pair(spark, least_shared):
    draw = random.Random(least_shared)
    liked = {u: set(draw.sample(range(40), 38 if u < 9 else draw.randint(1, 12))) for u in range(60)}
    catalogue = spark.createDataFrame([(m, f"M{m}", "") for m in range(40)], "movieId bigint, title string, genres string")
    ratings = spark.createDataFrame([(u, m, "5", 1) for u, own in liked.items() for m in own], SCHEMA)
    found = {(r.movieId, r.similar_id): r.shared_users for r in rec.similar_movies(catalogue, ratings, 40, least_shared).collect()}
    counts = {(a, b): sum({a, b} <= own for own in liked.values()) for a in range(40) for b in range(40) if a != b}
    assert found == {pair: n for pair, n in counts.items() if n >= least_shared}


def test_a_user_who_likes_all_movies_gives_no_pair_of_each_two(spark, monkeypatch):
    joined = []

    def join(*args):
        joined.append(salted_join(*args))
        return joined[-1]

    monkeypatch.setattr(rec, "salted_join", join)
    movies = range(300)
    likes = [(0, m, "5", 1) for m in movies] + [(1 + 10 * m + i, m, "5", 1) for m in movies for i in range(10)]
    catalogue = spark.createDataFrame([(m, f"M{m}", "") for m in movies], "movieId bigint, title string, genres string")
    assert rec.similar_movies(catalogue, spark.createDataFrame(likes, SCHEMA)).count() == 0
    assert joined[0].count() < 10 * len(likes)
