"""Network-intrusion classification: session validation, feature encoding, a seeded
train/test split, a random-forest model, scoring, accuracy and the verdict log."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trestle.session import materialize

FEATURES = ["duration", "src_bytes", "dst_bytes", "protocol_index"]
REQUIRED = ["duration", "protocol_type", "src_bytes", "dst_bytes", "is_attack"]
SESSION_COLUMNS = ["id", "duration", "protocol_type", "src_bytes", "dst_bytes", "is_attack"]


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """One row per id (repeats of an id are identical copies) with ``usable``:
    all of duration, protocol_type, src_bytes, dst_bytes and is_attack are present."""
    usable = F.lit(True)
    for c in REQUIRED:
        usable = usable & F.col(c).isNotNull()
    return sessions.select(*SESSION_COLUMNS).dropDuplicates(["id"]).withColumn("usable", usable)


def usable_sessions(sessions: DataFrame) -> DataFrame:
    return clean_sessions(sessions).filter("usable").select(*SESSION_COLUMNS)


def protocol_index(sessions: DataFrame) -> DataFrame:
    """Category index by falling frequency, ties by ascending string; categories as stored.

    The window runs over the per-category counts only (a handful of rows).
    """
    counts = (
        sessions.filter(F.col("protocol_type").isNotNull())
        .groupBy("protocol_type")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    order = Window.orderBy(F.col("sessions").desc(), F.col("protocol_type").asc())
    return counts.select(
        "protocol_type", "sessions", (F.row_number().over(order) - 1).cast("int").alias("protocol_index")
    )


def session_features(sessions: DataFrame) -> DataFrame:
    """``[duration, src_bytes, dst_bytes, protocol_index]`` as doubles for each complete row."""
    complete = sessions.filter(
        F.col("duration").isNotNull()
        & F.col("protocol_type").isNotNull()
        & F.col("src_bytes").isNotNull()
        & F.col("dst_bytes").isNotNull()
    )
    index = protocol_index(sessions).select("protocol_type", "protocol_index")
    # The index table has one row per category; Spark broadcasts it by measured size.
    joined = complete.join(index, "protocol_type")
    return joined.select(
        "id",
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        "is_attack",
    )


def split_side(id_col: str = "id", seed: int = 42, train: float = 0.8) -> F.Column:
    """'train' or 'test' from a hash of (seed, id): repeatable at any partitioning or order."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1_000_000))
    return F.when(bucket < int(round(train * 1_000_000)), F.lit("train")).otherwise(F.lit("test"))


def split_sessions(sessions: DataFrame, seed: int = 42, train: float = 0.8) -> DataFrame:
    """One row per distinct id with its side."""
    return sessions.select("id").distinct().select("id", split_side("id", seed, train).alias("side"))


def forest_pipeline(trees: int = 50, seed: int = 42, bins: int = 32, depth: int = 5) -> Pipeline:
    """Protocol indexer (unseen categories get their own index), feature assembler and a
    random forest on ``is_attack``; other forest settings are Spark's defaults.

    For deep trees, each row's node in each tree is kept from level to level. Otherwise every level sends each
    row down all trees from the root again, and the last levels take most of the time. The trees are the same.
    """
    return Pipeline(
        stages=[
            StringIndexer(
                inputCol="protocol_type",
                outputCol="protocol_index",
                stringOrderType="frequencyDesc",
                handleInvalid="keep",
            ),
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            RandomForestClassifier(
                labelCol="is_attack",
                featuresCol="features",
                numTrees=trees,
                maxDepth=depth,
                seed=seed,
                maxBins=bins,
                cacheNodeIds=depth > 5,
                checkpointInterval=-1,
            ),
        ]
    )


def train_forest(training: DataFrame, trees: int = 50, seed: int = 42, depth: int = 5) -> PipelineModel:
    """Fit the forest, with a bin for every protocol and one for unseen ones."""
    protocols = training.select("protocol_type").distinct().count()
    return forest_pipeline(trees, seed, max(32, protocols + 1), depth).fit(training)


def cross_validated(training: DataFrame, depths: Sequence[int], folds: int = 5, seed: int = 42) -> dict[int, int]:
    """Training rows that forests of each depth score correctly, each row by a forest fitted without its fold.

    The fold follows from id and seed. Several forests are fitted at a time, since each leaves task slots idle; the deepest
    come first, so that no long fit is left to run alone at the end.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), F.lit("fold"), "id"), F.lit(folds))
    rows = materialize(training.withColumn("fold", fold), "folds")

    def right(case: tuple[int, int]) -> int:
        depth, own = case
        fitted, left = rows.where(F.col("fold") != own), rows.where(F.col("fold") == own)
        if fitted.isEmpty() or left.isEmpty():
            return 0
        return score(train_forest(fitted, seed=seed, depth=depth), left).where("prediction = is_attack").count()

    cases = [(depth, own) for depth in sorted(depths, reverse=True) for own in range(folds)]
    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(right, cases))
    return {depth: sum(n for (d, _), n in zip(cases, found, strict=True) if d == depth) for depth in depths}


def model_summary(spark: SparkSession, model: PipelineModel, train_rows: int) -> DataFrame:
    """One row describing the fitted forest."""
    forest = model.stages[-1]
    return spark.createDataFrame(
        [(len(forest.trees), forest.numFeatures, train_rows, forest.numClasses)],
        "trees int, feature_count int, train_rows bigint, classes int",
    )


def score(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """id, prediction (1 attack, 0 normal) and the stored label for each session."""
    return model.transform(sessions).select(
        "id", F.col("prediction").cast("int").alias("prediction"), "is_attack"
    )


def attack_probabilities(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """``sessions`` with ``attack_probability``, 0 to 1, for rows with all model inputs.

    A model that was fitted on normal sessions only gives 0.
    """
    complete = sessions.dropna(subset=[c for c in REQUIRED if c != "is_attack"])
    probability = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return model.transform(complete).select(*sessions.columns, probability.alias("attack_probability"))


def threshold_report(scored: DataFrame) -> DataFrame:
    """Precision and recall at alarm thresholds of 10 to 90 %, from one pass over the scores."""
    attack = F.col("is_attack") == 1
    rows = []
    for pct in range(10, 100, 10):
        flagged = F.col("attack_probability") > pct / 100
        rows.append(
            F.struct(
                F.lit(pct).alias("threshold_pct"),
                F.count(F.lit(1)).alias("test_rows"),
                F.count_if(attack).alias("attacks"),
                F.count_if(flagged).alias("flagged"),
                F.count_if(flagged & attack).alias("caught"),
            )
        )
    counts = scored.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
    return counts.withColumns(
        {"precision": F.try_divide("caught", "flagged"), "recall": F.try_divide("caught", "attacks")}
    )


def accuracy(scored: DataFrame) -> DataFrame:
    """One row: test_rows, accuracy, accuracy_pct and the majority-class rate."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("is_attack")).cast("double")).alias("accuracy"),
        F.avg(F.col("is_attack").cast("double")).alias("_rate"),
    )
    return agg.select(
        "test_rows",
        "accuracy",
        (F.col("accuracy") * 100).alias("accuracy_pct"),
        F.greatest(F.col("_rate"), 1 - F.col("_rate")).alias("majority_rate"),
    )


def verdict_lines(scored: DataFrame) -> DataFrame:
    """id, threat_detected and the log line 'SessionID: <id> | ThreatDetected: True|False'."""
    detected = F.col("prediction") == 1
    return scored.select(
        "id",
        detected.alias("threat_detected"),
        F.concat(
            F.lit("SessionID: "),
            F.col("id").cast("string"),
            F.lit(" | ThreatDetected: "),
            F.when(detected, F.lit("True")).otherwise(F.lit("False")),
        ).alias("line"),
    )


#: Groups that a table of sessions is divided into, and the least share of rows that makes a group usual.
GROUPS, USUAL_SHARE = 8, 0.02


def unusual_sessions(sessions: DataFrame, seed: int = 42) -> DataFrame:
    """``id`` and ``outlier_score`` of each complete session: its distance from the nearest usual group.

    Groups are learned without labels from the orders of magnitude of the numbers and from the protocol. Groups of
    few rows don't count as usual, so unusual sessions that resemble each other still lie far away.
    """
    inputs = ["duration", "protocol_type", "src_bytes", "dst_bytes"]
    rows = sessions.select("id", *inputs).dropDuplicates(["id"]).dropna(subset=inputs)
    sizes = [F.signum(c) * F.log1p(F.abs(F.col(c).cast("double"))) for c in inputs if c != "protocol_type"]
    rows = materialize(rows.select("id", "protocol_type", *[v.alias(f"size_{i}") for i, v in enumerate(sizes)]), "sizes")
    if rows.isEmpty():
        return rows.select("id", F.lit(0.0).alias("outlier_score"))
    encode = Pipeline(
        stages=[
            StringIndexer(inputCol="protocol_type", outputCol="protocol"),
            OneHotEncoder(inputCol="protocol", outputCol="protocol_flags", dropLast=False),
            VectorAssembler(inputCols=["size_0", "size_1", "size_2", "protocol_flags"], outputCol="features"),
        ]
    )
    points = materialize(encode.fit(rows).transform(rows).select("id", "features"), "session-points")
    model = KMeans(k=GROUPS, seed=seed, maxIter=40).fit(points)
    counts = {r.prediction: r["count"] for r in model.transform(points).groupBy("prediction").count().collect()}
    usual = [model.clusterCenters()[k] for k, n in counts.items() if n >= USUAL_SHARE * sum(counts.values())]
    values = vector_to_array("features")
    distances = [
        F.sqrt(F.aggregate(F.zip_with(values, F.lit(centre.tolist()), lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, b: a + b))
        for centre in usual
    ]
    return points.select("id", (F.least(*distances) if len(distances) > 1 else distances[0]).alias("outlier_score"))
