"""Intrusion classifier jobs over ``net_sessions`` and the whole job as a command."""

from __future__ import annotations

import argparse
import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.operators import intrusion as ops
from trestle.session import fresh_dir, intermediate_tables, materialize
from trestle.sources.files import ingest_csv, scan_csv_typed, write_text_sharded
from trestle.sources.tables import NET_SESSIONS, read_table

SEED = 42
DEPTHS = (2, 5, 10)


def _sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "net_sessions")


def read_sessions(spark: SparkSession, path: str, form: str = "parquet") -> DataFrame:
    """Sessions from ``parquet``, or from headed ``csv`` by column name, with the declared schema."""
    if form == "csv":
        return scan_csv_typed(spark, path, NET_SESSIONS)
    return spark.read.schema(NET_SESSIONS).parquet(path)


def ingest_sessions(spark: SparkSession, path: str | list[str], out: str | None = None) -> DataFrame:
    """Sessions of CSV exports, whatever the column order of each; lines that can't be used go to ``out/quarantine``."""
    return ingest_csv(spark, path, NET_SESSIONS, ["id"], out or fresh_dir(spark, "session-exports"))


def _sides(usable: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    side = ops.split_side("id", seed)
    return usable.filter(side == "train"), usable.filter(side == "test")


def stage_usable(sessions: DataFrame) -> DataFrame:
    """Usable, de-duplicated sessions written once as a table.

    Fitting reads its input several times (indexer, split finding, bagging); starting
    from the stored rows avoids repeating the de-duplication shuffle for each pass.
    """
    return materialize(ops.usable_sessions(sessions), "usable-sessions")


def fit_and_save(spark: SparkSession, usable: DataFrame, out: str, seed: int = SEED):
    """Fit indexer + forest on the train side of ``usable`` and save them under ``out/model``."""
    train, _ = _sides(usable, seed)
    model = ops.train_forest(train, trees=50, seed=seed)
    model.write().overwrite().save(f"{out}/model")
    return model, train


def score_test_side(spark: SparkSession, sessions: DataFrame, out: str, seed: int = SEED) -> DataFrame:
    """Fit, save, score the usable test side with the saved model and write the scores.

    Scores are read back from the written table, which cuts the lineage: the metrics and
    the log are computed from it without refitting or rescoring.
    """
    usable = stage_usable(sessions)
    fit_and_save(spark, usable, out, seed)
    _, test = _sides(usable, seed)
    saved = PipelineModel.load(f"{out}/model")
    ops.score(saved, test).write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def run_intrusion_job(spark: SparkSession, sessions: DataFrame, out: str, seed: int = SEED) -> DataFrame:
    """Encode, split, fit, score, evaluate and write the verdict log (at most 10 files).

    Writes ``out/model``, ``out/scores``, ``out/metrics`` (one JSON row) and
    ``out/threat_report_logs``; every part is replaced on a rerun.
    """
    scored = score_test_side(spark, sessions, out, seed)
    metrics = ops.accuracy(scored)
    metrics.coalesce(1).write.mode("overwrite").json(f"{out}/metrics")
    verdicts = ops.verdict_lines(scored)
    write_text_sharded(verdicts.select(F.col("line").alias("value")), f"{out}/threat_report_logs", 10)
    return verdicts


def intrusion_detection_job(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Whole classifier job; returns one verdict per test-side session."""
    return run_intrusion_job(spark, _sessions(spark, table_dir), out or fresh_dir(spark, "intrusion"))


def session_clean(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """All distinct sessions with ``usable``; unusable ones also go to a quarantine table."""
    cleaned = materialize(ops.clean_sessions(_sessions(spark, table_dir)), "sessions-clean")
    cleaned.filter(~F.col("usable")).write.mode("overwrite").parquet(out or fresh_dir(spark, "sessions-quarantine"))
    return cleaned


def protocol_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """Protocol categories indexed by falling frequency, ties alphabetical."""
    return ops.protocol_index(_sessions(spark, table_dir))


def session_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Feature vector [duration, src_bytes, dst_bytes, protocol index] per complete row."""
    return ops.session_features(_sessions(spark, table_dir))


def session_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train or test side of each distinct id, from a seeded hash of the id."""
    return ops.split_sessions(_sessions(spark, table_dir), SEED)


def attack_rate_by_protocol(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sessions, attacks and attack share per protocol category."""
    rows = _sessions(spark, table_dir).distinct().filter(F.col("is_attack").isNotNull())
    return rows.groupBy("protocol_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("is_attack") == 1, 1)).alias("attacks"),
        (F.count(F.when(F.col("is_attack") == 1, 1)) / F.count(F.lit(1))).alias("attack_rate"),
    )


def attack_forest_train(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Fit and save the model; one row describing it."""
    usable = stage_usable(_sessions(spark, table_dir))
    model, train = fit_and_save(spark, usable, out or fresh_dir(spark, "forest"), SEED)
    return ops.model_summary(spark, model, train.count())


def session_scoring(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Predicted attack (1) or not (0) for each usable test-side session."""
    return score_test_side(spark, _sessions(spark, table_dir), out or fresh_dir(spark, "scoring"), SEED)


def attack_model_accuracy(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Held-out accuracy beside the majority-class rate."""
    scored = score_test_side(spark, _sessions(spark, table_dir), out or fresh_dir(spark, "accuracy"), SEED)
    return ops.accuracy(scored)


def threat_log_shards(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Verdict lines of the scored sessions, written over at most ten files."""
    out = out or fresh_dir(spark, "threat-log")
    scored = score_test_side(spark, _sessions(spark, table_dir), out, SEED)
    lines = ops.verdict_lines(scored).select("id", "line")
    write_text_sharded(lines.select(F.col("line").alias("value")), f"{out}/threat_report_logs", 10)
    return lines


def score_with_saved_model(spark: SparkSession, sessions: DataFrame, model: str, log: str) -> DataFrame:
    """Score every session once with the model saved at ``model``; nothing is fitted.

    Sessions need no label; those without one of the model's inputs are left out. The
    verdict log at ``log`` is replaced.
    """
    distinct = sessions.select(*ops.SESSION_COLUMNS).dropDuplicates(["id"])
    scored = ops.attack_probabilities(PipelineModel.load(model), distinct).withColumn(
        "threat_detected", F.col("attack_probability") > 0.5
    )
    stored = materialize(scored.select("id", "attack_probability", "threat_detected"), "saved-model-scores")
    verdicts = ops.verdict_lines(stored.withColumn("prediction", F.col("threat_detected").cast("int")))
    write_text_sharded(verdicts.select(F.col("line").alias("value")), log, 10)
    return stored


def saved_model_scoring_job(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Save a model under ``out``, then score all sessions with the saved copy and log the verdicts."""
    out = out or fresh_dir(spark, "saved-model")
    attack_forest_train(spark, table_dir, out)
    return score_with_saved_model(spark, _sessions(spark, table_dir), f"{out}/model", f"{out}/threat_report_logs")


def attack_threshold_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Precision and recall on held-out sessions at several alarm thresholds."""
    usable = stage_usable(_sessions(spark, table_dir))
    model, _ = fit_and_save(spark, usable, fresh_dir(spark, "thresholds"))
    return ops.threshold_report(ops.attack_probabilities(model, _sides(usable, SEED)[1]))


def attack_model_tuning_job(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: choose the forest's depth by cross-validation, refit it on all training sessions and save it under ``out/model``.

    One row per depth; the test side has no part in the choice.
    """
    out = out or fresh_dir(spark, "tuning")
    with intermediate_tables(spark):
        train, test = (materialize(side, "side") for side in _sides(stage_usable(_sessions(spark, table_dir)), SEED))
        rows, tests = train.count(), test.count()
        right = ops.cross_validated(train, DEPTHS, seed=SEED)
        best = max(DEPTHS, key=lambda depth: (right[depth], -depth))
        accuracy = None
        if rows:
            model = ops.train_forest(train, seed=SEED, depth=best)
            model.write().overwrite().save(f"{out}/model")
            accuracy = ops.accuracy(ops.score(model, test)).first().accuracy
    found = [(d, rows, tests, right[d] / rows if rows else None, d == best, accuracy if d == best else None) for d in DEPTHS]
    return spark.createDataFrame(found, "max_depth int, cv_rows bigint, test_rows bigint, cv_accuracy double, chosen boolean, test_accuracy double")


def session_outliers(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far each session lies from the usual kinds of session, learned without labels."""
    return ops.unusual_sessions(_sessions(spark, table_dir), SEED)


def main(argv: list[str] | None = None) -> None:
    """``python -m trestle.plans.intrusion INPUT OUTPUT [--format csv] [--seed N]``: the whole job."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("input", help="sessions as parquet or headed CSV")
    parser.add_argument("output", help="folder for model, scores, metrics and the verdict log")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--seed", type=int, default=SEED)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("trestle-intrusion").getOrCreate()
    run_intrusion_job(spark, read_sessions(spark, args.input, args.format), args.output, args.seed)
    metrics = spark.read.json(f"{args.output}/metrics").first().asDict()
    print(json.dumps(metrics))


# Reference SQL (DuckDB).

SESSION_CLEAN_SQL = """
SELECT DISTINCT id, duration, protocol_type, src_bytes, dst_bytes, is_attack,
       (duration IS NOT NULL AND protocol_type IS NOT NULL AND src_bytes IS NOT NULL
        AND dst_bytes IS NOT NULL AND is_attack IS NOT NULL) AS usable
FROM net_sessions"""

PROTOCOL_INDEX_SQL = """
SELECT protocol_type, count(*) AS sessions,
       CAST(row_number() OVER (ORDER BY count(*) DESC, protocol_type) - 1 AS INTEGER) AS protocol_index
FROM net_sessions WHERE protocol_type IS NOT NULL GROUP BY protocol_type"""

ATTACK_RATE_SQL = """
SELECT protocol_type, count(*) AS sessions, count(*) FILTER (WHERE is_attack = 1) AS attacks,
       count(*) FILTER (WHERE is_attack = 1) / count(*) AS attack_rate
FROM (SELECT DISTINCT * FROM net_sessions) WHERE is_attack IS NOT NULL GROUP BY protocol_type"""

SESSION_FEATURES_SQL = f"""
SELECT s.id, [CAST(s.duration AS DOUBLE), CAST(s.src_bytes AS DOUBLE), CAST(s.dst_bytes AS DOUBLE),
              CAST(p.protocol_index AS DOUBLE)] AS features, s.is_attack
FROM net_sessions s JOIN ({PROTOCOL_INDEX_SQL}) p USING (protocol_type)
WHERE s.duration IS NOT NULL AND s.src_bytes IS NOT NULL AND s.dst_bytes IS NOT NULL"""


if __name__ == "__main__":
    main()
