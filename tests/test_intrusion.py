import glob
import math
import random

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_root, duck
from trestle.operators import intrusion as ops
from trestle.plans import intrusion as pi
from trestle.sources.tables import read_table

SQL_CASES = [
    (pi.session_clean, pi.SESSION_CLEAN_SQL),
    (pi.protocol_index, pi.PROTOCOL_INDEX_SQL),
    (pi.attack_rate_by_protocol, pi.ATTACK_RATE_SQL),
    (pi.session_features, pi.SESSION_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_session_jobs_match_reference_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_split_is_repeatable_and_about_80_20(spark, odd_dir):
    sessions = pi._sessions(spark, odd_dir)
    a = {r.id: r.side for r in ops.split_sessions(sessions, 42).collect()}
    b = {r.id: r.side for r in ops.split_sessions(sessions.repartition(7, "dst_bytes"), 42).collect()}
    c = {r.id: r.side for r in ops.split_sessions(sessions, 43).collect()}
    assert a == b
    assert a != c
    n = len(a)
    test_share = sum(1 for s in a.values() if s == "test") / n
    assert abs(test_share - 0.2) <= 3 * math.sqrt(0.2 * 0.8 / n)


def test_model_meets_quality_bar_and_log_matches(spark, tmp_path):
    table_dir = str(data_root() / "sf0.1")
    out = str(tmp_path / "job")
    verdicts = pi.run_intrusion_job(spark, pi._sessions(spark, table_dir), out, seed=42)
    metrics = spark.read.json(f"{out}/metrics").first()
    assert metrics.test_rows >= 1000
    assert metrics.accuracy >= 0.90
    assert metrics.accuracy >= metrics.majority_rate + 0.05
    files = glob.glob(f"{out}/threat_report_logs/part-*")
    assert 1 <= len(files) <= 10
    logged = sorted(line.rstrip("\n") for f in files for line in open(f))
    assert logged == sorted(r.line for r in verdicts.collect())
    sizes = [sum(1 for _ in open(f)) for f in files]
    assert max(sizes) - min(sizes) <= 1 + 0.05 * max(sizes)
    # A rerun replaces the log instead of adding to it.
    pi.run_intrusion_job(spark, pi._sessions(spark, table_dir), out, seed=42)
    again = sorted(line.rstrip("\n") for f in glob.glob(f"{out}/threat_report_logs/part-*") for line in open(f))
    assert again == logged


def test_noise_label_does_not_beat_majority(spark, odd_dir):
    sessions = pi._sessions(spark, odd_dir).withColumn(
        "is_attack", (F.pmod(F.xxhash64("id", F.lit(5)), 5) == 0).cast("int")
    )
    usable = ops.usable_sessions(sessions)
    side = ops.split_side("id", 42)
    model = ops.train_forest(usable.filter(side == "train"))
    m = ops.accuracy(ops.score(model, usable.filter(side == "test"))).first()
    assert m.accuracy <= m.majority_rate + 0.05


def test_model_summary(spark, odd_dir):
    row = pi.attack_forest_train(spark, odd_dir).first()
    assert (row.trees, row.feature_count, row.classes) == (50, 4, 2)
    usable = ops.usable_sessions(pi._sessions(spark, odd_dir))
    assert row.train_rows == usable.filter(ops.split_side("id", 42) == "train").count()


def test_unusual_sessions_score_higher_than_all_groups(spark):
    draw = random.Random(5)
    groups = [("TCP", 40, 900, 30_000), ("UDP", 400, 20_000, 500), ("TCP", 900, 45_000, 45_000)]
    rows = []
    for i in range(3000):
        kind, *centre = groups[i % 3]
        rows.append([i, kind, *[round(c * draw.uniform(0.96, 1.04)) for c in centre]])
    for row in rows[:30]:
        row[2 + row[0] % 3] = (900, 45_000, 45_000)[row[0] % 3] * 15
    sessions = spark.createDataFrame(rows + rows[:9] + [[9999, None, 1, 1, 1]], "id bigint, protocol_type string, duration int, src_bytes int, dst_bytes int")
    scores = {r.id: r.outlier_score for r in ops.unusual_sessions(sessions).collect()}
    assert len(scores) == 3000
    assert min(scores[i] for i in range(30)) > max(scores[i] for i in range(30, 3000))
    assert ops.unusual_sessions(sessions.limit(0)).count() == 0


def test_depth_is_chosen_on_training_rows_and_the_forest_can_be_loaded(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(pi, "DEPTHS", (1, 5))
    rows = pi.attack_model_tuning_job(spark, odd_dir, str(tmp_path)).collect()
    usable = duck(odd_dir).execute(f"SELECT count(*) FROM ({pi.SESSION_CLEAN_SQL}) WHERE usable").fetchone()[0]
    assert all(r.cv_rows + r.test_rows == usable for r in rows)
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].cv_accuracy == max(r.cv_accuracy for r in rows)
    assert chosen[0].test_accuracy > 0.85 and all(r.test_accuracy is None for r in rows if not r.chosen)
    sessions = read_table(spark, odd_dir, "net_sessions").drop("is_attack").withColumn("is_attack", F.lit(None).cast("int"))
    assert pi.score_with_saved_model(spark, sessions, f"{tmp_path}/model", f"{tmp_path}/log").count() > usable / 2


def test_deep_forests_keep_the_node_of_each_row_and_grow_the_same_trees(spark):
    draw = random.Random(3)
    rows = [(i, draw.randrange(900), draw.choice(["TCP", "UDP", "ICMP"]), draw.randrange(50_000), draw.randrange(50_000)) for i in range(2000)]
    sessions = spark.createDataFrame(
        [(*r, int((r[1] * 50 + r[3] > r[4]) != (draw.random() < 0.1))) for r in rows],
        "id bigint, duration int, protocol_type string, src_bytes int, dst_bytes int, is_attack int",
    ).repartition(3, "id").cache()
    kept, plain = ops.forest_pipeline(trees=5, depth=10), ops.forest_pipeline(trees=5, depth=10)
    assert kept.getStages()[-1].getCacheNodeIds()
    plain.getStages()[-1].setCacheNodeIds(False)
    trees = [[t.toDebugString.split("\n", 1)[1] for t in p.fit(sessions).stages[-1].trees] for p in (kept, plain)]
    assert trees[0] == trees[1] and "If" in trees[0][0]
