"""What users would rate movies, learned from all ratings, and the best unseen movies for each user.

A prediction is the mean rating, plus what the user and the movie lie above it, plus what users
of the same taste think of the movie. Tastes are groups of users whose factors lie close in a
factorisation of the ratings. So each taste has one ranking of all movies, and a user's best
unseen movies are the first of it that the user hasn't rated: the work grows with users and
ratings, not with users times movies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trestle.operators.joins import salted_join
from trestle.operators.movies import titles, valid_ratings
from trestle.operators.sequence import number_rows
from trestle.session import materialize

TASTES = 4
FACTORS = 6
#: Ratings of one user or movie from which tastes are learned, at most about so many; more add little.
BUSY = 2000
#: Predictions are kept in millionths, so that adding a user's part never makes two of them equal.
UNIT = 1e-6


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One valid rating per user and movie: that with the latest timestamp, a null one being the oldest."""
    known = valid_ratings(ratings).where("userId is not null and movieId is not null")
    last = F.max(F.struct(F.coalesce("timestamp", F.lit(-(1 << 62))).alias("at"), "rating")).alias("last")
    return known.groupBy("userId", "movieId").agg(last).select("userId", "movieId", "last.rating")


@dataclass
class RatingModel:
    """``mean`` of all ratings and three tables, with values in millionths.

    ``users`` has ``userId, taste, user_part``, ``movies`` has ``movieId, movie_part``, and ``tastes``
    has ``taste, movieId, taste_part`` where a taste has rated a movie.
    """

    mean: float
    users: DataFrame
    movies: DataFrame
    tastes: DataFrame
    factors: ALSModel | None
    groups: KMeansModel | None

    def save(self, path: str) -> None:
        """Write the model's parts below ``path``, replacing those of an earlier run."""
        spark = self.users.sparkSession
        spark.createDataFrame([(self.mean,)], "mean double").write.mode("overwrite").parquet(f"{path}/mean")
        for name in ("users", "movies", "tastes"):
            getattr(self, name).write.mode("overwrite").parquet(f"{path}/{name}")
        for name in ("factors", "groups"):
            if getattr(self, name):
                getattr(self, name).write().overwrite().save(f"{path}/{name}")

    @staticmethod
    def load(spark: SparkSession, path: str) -> RatingModel:
        """The tables of a saved model, which is all that predictions need."""
        mean = spark.read.parquet(f"{path}/mean").first()[0]
        return RatingModel(mean, *[spark.read.parquet(f"{path}/{name}") for name in ("users", "movies", "tastes")], None, None)


def _prior(rest: DataFrame, *keys: str) -> float:
    """How many ratings of a group weigh as much as not knowing the group.

    It is the variance of ratings within groups over that between them, so where groups don't
    differ by more than chance, their parts come out near 0.
    """
    n, sums, squares = F.count(F.lit(1)).alias("n"), F.sum("rest").alias("s"), F.sum(F.pow("rest", F.lit(2))).alias("q")
    found = rest.groupBy(*keys).agg(n, sums, squares).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("groups"), F.sum(F.col("s") * F.col("s") / F.col("n")).alias("between"), F.sum("q").alias("all")
    ).first()
    if not found.rows or found.rows == found.groups:
        return 1e9
    within = (found["all"] - found.between) / (found.rows - found.groups)
    between = (found.between - found.groups * within) / found.rows
    return min(within / between, 1e9) if between > 0 else 1e9


def _part(prior: float) -> F.Column:
    """Sum over count plus ``prior``, in millionths."""
    return F.round(F.sum("rest") / (F.count(F.lit(1)) + prior) / UNIT).cast("bigint")


def _user_tastes(rest: DataFrame, seed: int) -> tuple[DataFrame, ALSModel, KMeansModel]:
    """``(userId, taste)`` from a factorisation of what ratings ``rest`` over the parts of user and movie."""
    numbers = {}
    for key in ("userId", "movieId"):
        counted = rest.groupBy(key).agg(F.count(F.lit(1)).alias(f"{key}_n"))
        numbers[key] = materialize(number_rows(counted, [key]).select(key, f"{key}_n", F.col("ordinal").cast("int").alias(f"{key}_no")), "numbers")
    draw = F.pmod(F.xxhash64(F.lit(seed), "userId", "movieId"), F.lit(1 << 20)) / (1 << 20)
    joined = rest.join(numbers["userId"], "userId").join(numbers["movieId"], "movieId")
    sample = joined.where(draw * F.greatest("userId_n", "movieId_n") < BUSY).select("userId_no", "movieId_no", F.col("rest").cast("float").alias("rest"))
    als = ALS(rank=FACTORS, maxIter=8, regParam=0.1, userCol="userId_no", itemCol="movieId_no", ratingCol="rest", seed=seed)
    factors = als.fit(materialize(sample, "taste-sample"))
    vectors = materialize(factors.userFactors.select("id", array_to_vector("features").alias("features")), "user-factors")
    groups = KMeans(k=TASTES, seed=seed, maxIter=20).fit(vectors)
    found = groups.transform(vectors).select(F.col("id").alias("userId_no"), F.col("prediction").alias("taste"))
    return numbers["userId"].join(found, "userId_no").select("userId", "taste"), factors, groups


def train_ratings(ratings: DataFrame, seed: int = 42) -> RatingModel:
    """Fit on ``userId, movieId, rating``, one row per user and movie. Without rows every prediction is 0."""
    spark = ratings.sparkSession
    mean = ratings.agg(F.avg("rating")).first()[0]
    if mean is None:
        none = [spark.createDataFrame([], s) for s in ("userId bigint, taste int, user_part bigint", "movieId bigint, movie_part bigint")]
        return RatingModel(0.0, *none, spark.createDataFrame([], "taste int, movieId bigint, taste_part bigint"), None, None)
    over = ratings.withColumn("rest", F.col("rating") - mean)
    movies = materialize(over.groupBy("movieId").agg(_part(_prior(over, "movieId")).alias("movie_part")), "movie-parts")
    over = over.join(movies, "movieId").withColumn("rest", F.col("rest") - F.col("movie_part") * UNIT)
    users = materialize(over.groupBy("userId").agg(_part(_prior(over, "userId")).alias("user_part")), "user-parts")
    over = over.join(users, "userId").select("userId", "movieId", (F.col("rest") - F.col("user_part") * UNIT).alias("rest"))
    over = materialize(over, "rating-rest")
    learned = held_out(seed + 1, 0.5)
    groups, factors, centres = _user_tastes(over.where(learned), seed)
    users = materialize(users.join(groups, "userId", "left").select("userId", F.coalesce("taste", F.lit(0)).alias("taste"), "user_part"), "user-tastes")
    shared = materialize(over.join(users.select("userId", "taste"), "userId"), "taste-ratings")
    # ratings that the tastes were not learned from tell whether tastes differ in what they think of a movie
    prior = _prior(shared.where(~learned), "taste", "movieId")
    tastes = materialize(shared.groupBy("taste", "movieId").agg(_part(prior).alias("taste_part")), "taste-parts")
    return RatingModel(mean, users, movies, tastes, factors, centres)


def _rating(model: RatingModel, *parts: str) -> F.Column:
    total = F.lit(round(model.mean / UNIT)).cast("bigint")
    for part in parts:
        total = total + F.coalesce(part, F.lit(0))
    return total * UNIT


def predict_ratings(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` of ``userId, movieId`` with ``predicted_rating``, also for users and movies that the model never saw."""
    known = pairs.join(model.users, "userId", "left").join(model.movies, "movieId", "left").join(model.tastes, ["taste", "movieId"], "left")
    return known.select(*pairs.columns, _rating(model, "user_part", "movie_part", "taste_part").alias("predicted_rating"))


def recommend(model: RatingModel, catalogue: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titled movies with the highest predictions for each user of the model, or all if fewer.

    Only movies that the model knows, and that the user has no row for in ``ratings``, valid or not. If the places
    of a user's rated movies in the taste's ranking are ``p1 < p2 < ...``, the j-th free place is j plus the number of
    those with ``p_r - r < j``, so each user needs ``k`` counts and no list of movies.
    """
    known = model.movies.join(titles(catalogue), "movieId")
    listed = known.withColumn("taste", F.explode(F.sequence(F.lit(0), F.lit(TASTES - 1)))).join(model.tastes, ["taste", "movieId"], "left")
    scored = listed.select("taste", "movieId", "title", (F.col("movie_part") + F.coalesce("taste_part", F.lit(0))).alias("part"))
    order = scored.withColumn("falling", -F.col("part"))
    ranked = materialize(number_rows(order, ["falling", "movieId", "taste"], key="taste").withColumnRenamed("key_ordinal", "place"), "rankings")
    seen = ratings.where("movieId is not null").select("userId", "movieId").distinct().join(model.users, "userId")
    places = seen.join(ranked.select("taste", "movieId", "place"), ["taste", "movieId"]).select("userId", "place")
    ahead = number_rows(places, ["place", "userId"], key="userId").withColumn("free", F.col("place") - F.col("key_ordinal"))
    counts = ahead.groupBy("userId").agg(F.array(*[F.count_if(F.col("free") < j) for j in range(1, k + 1)]).alias("taken"))
    wanted = model.users.join(counts, "userId", "left").select(
        "userId", "taste", "user_part", F.posexplode(F.coalesce("taken", F.array_repeat(F.lit(0).cast("bigint"), k))).alias("j", "taken")
    )
    free = wanted.select("userId", "taste", "user_part", (F.col("j") + 1).alias("rank"), (F.col("j") + 1 + F.col("taken")).alias("place"))
    found = free.join(ranked.select("taste", "place", "movieId", "title", "part"), ["taste", "place"])
    return found.select("userId", "rank", "movieId", "title", _rating(model, "user_part", "part").alias("predicted_rating"))


def similar_movies(catalogue: DataFrame, ratings: DataFrame, k: int = 10, least_shared: int = 10, liked: float = 4.0) -> DataFrame:
    """For each titled movie the ``k`` others most often liked by the same users, of those who like either.

    Pairs that fewer than ``least_shared`` users like are left out, and so are movies with fewer likes before pairs
    are made. A user who likes very many movies would give pairs by the square of their number. So the busiest
    likers of each movie, half of ``least_shared``, stand in a list beside it. Users give pairs unless both movies list
    them. Only pairs with enough users by then can reach ``least_shared``, and their lists tell the rest.
    """
    named = titles(catalogue)
    likes = latest_ratings(ratings).where(F.col("rating") >= liked).join(named.select("movieId"), "movieId").select("userId", "movieId")
    likes = materialize(likes, "likes")
    likers = materialize(likes.groupBy("movieId").agg(F.count(F.lit(1)).alias("likers")).where(F.col("likers") >= least_shared), "likers")
    known = materialize(likes.join(likers, "movieId").select("userId", "movieId"), "often-liked")
    listed = least_shared // 2
    sizes = known.groupBy("userId").agg(F.count(F.lit(1)).alias("n"))
    busiest = Window.partitionBy("movieId").orderBy(F.desc("n"), "userId")
    first = known.join(sizes, "userId").withColumn("place", F.row_number().over(busiest)).where(F.col("place") <= listed)
    busy = materialize(first.groupBy("movieId").agg(F.collect_list("userId").alias("busy")), "busiest-likers")
    apart = F.coalesce(F.array_contains("busy", F.col("userId")), F.lit(False)).alias("apart")
    known = materialize(known.join(busy, "movieId", "left").select("userId", "movieId", apart), "marked-likes")
    others = known.select("userId", F.col("movieId").alias("other"), F.col("apart").alias("other_apart"))
    both = salted_join(known.where("not apart").drop("apart"), others, "userId", ["movieId"]).where("movieId < other or other_apart and movieId <> other")
    shared = both.groupBy(F.least("movieId", "other").alias("movieId"), F.greatest("movieId", "other").alias("similar_id")).agg(F.count(F.lit(1)).alias("counted"))
    shared = shared.where(F.col("counted") >= least_shared - listed).join(busy, "movieId", "left")
    shared = shared.join(busy.select(F.col("movieId").alias("similar_id"), F.col("busy").alias("other_busy")), "similar_id", "left")
    in_both = F.when(F.col("busy").isNull() | F.col("other_busy").isNull(), 0).otherwise(F.size(F.array_intersect("busy", "other_busy")))
    shared = shared.select("movieId", "similar_id", (F.col("counted") + in_both).alias("shared_users"))
    shared = materialize(shared.where(F.col("shared_users") >= least_shared), "shared-likes")
    pairs = shared.union(shared.select("similar_id", "movieId", "shared_users"))
    other = likers.join(named, "movieId").select(F.col("movieId").alias("similar_id"), F.col("likers").alias("other_likers"), F.col("title").alias("similar_title"))
    scored = pairs.join(likers, "movieId").join(other, "similar_id").withColumn(
        "similarity", F.col("shared_users") / (F.col("likers") + F.col("other_likers") - F.col("shared_users"))
    )
    best = Window.partitionBy("movieId").orderBy(F.desc("similarity"), "similar_id")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("movieId", "rank", "similar_id", "similar_title", "shared_users", "similarity")


def held_out(seed: int, share: float = 0.2) -> F.Column:
    """Whether a pair of user and movie is kept from training; only the pair and the seed decide."""
    return F.pmod(F.xxhash64(F.lit(seed), "userId", "movieId"), F.lit(1_000_000)) < round(share * 1_000_000)


def rating_error(ratings: DataFrame, seed: int = 42) -> DataFrame:
    """Root mean squared error on held-out ratings, beside that of always predicting the mean. One row."""
    pairs = materialize(latest_ratings(ratings).withColumn("held_out", held_out(seed)), "rating-pairs")
    train, test = pairs.where("not held_out").drop("held_out"), pairs.where("held_out").drop("held_out")
    model = train_ratings(train, seed)
    predicted = predict_ratings(model, test)

    def rmse(value: F.Column) -> F.Column:
        return F.sqrt(F.avg(F.pow(value - F.col("rating"), 2)))

    errors = predicted.agg(
        F.count(F.lit(1)).alias("test_rows"),
        rmse(F.col("predicted_rating")).alias("rmse"),
        rmse(F.lit(model.mean)).alias("baseline_rmse"),
    )
    return errors.select(F.lit(train.count()).cast("bigint").alias("train_rows"), "test_rows", "rmse", "baseline_rmse")
