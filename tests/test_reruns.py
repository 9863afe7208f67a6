"""Jobs run twice over the same folder: reports are replaced and upserts stay as they are."""

from table_checks import as_bag, assert_same_rows, duck
from trestle.plans import intrusion, landing, telemetry


def test_upserts_keep_their_table(spark, odd_dir, tmp_path):
    for job in (landing.movie_catalog_upsert, landing.rating_average_upsert):
        out = str(tmp_path / job.__name__)
        first = as_bag(job(spark, odd_dir, out).collect())
        assert first and as_bag(job(spark, odd_dir, out).collect()) == first


def test_a_year_that_has_grown_replaces_its_share(spark, tmp_path):
    table, out = str(tmp_path / "tables"), str(tmp_path / "totals")
    schema = "userId bigint, movieId bigint, rating string, timestamp bigint"
    rows = [(1, 7, "3", 1_600_000_000), (2, 7, "5", 1_630_000_000), (3, 8, "1", None)]
    late = [(4, 7, "4", 1_600_000_001), (5, 9, "2", 1_600_000_002), (6, 8, "x", None)]
    for more in ([], late, late):
        spark.createDataFrame(rows + more, schema).write.mode("overwrite").parquet(f"{table}/movie_ratings.parquet")
        found = landing.rating_average_upsert(spark, table, out).select("movieId", "rating_sum", "rating_count", "batches").collect()
        expected = [(7, 12.0, 3, 2), (8, 1.0, 1, 1), (9, 2.0, 1, 1)] if more else [(7, 8.0, 2, 2), (8, 1.0, 1, 1)]
        assert sorted(map(tuple, found)) == expected


def test_ingest_is_replaced(spark, odd_dir, tmp_path):
    out = str(tmp_path / "lines")
    first = landing.rating_lines_ingest(spark, odd_dir, out).count()
    assert landing.rating_lines_ingest(spark, odd_dir, out).count() == first
    assert spark.read.parquet(f"{out}/valid").count() == first


def test_saved_model_scores_unlabelled_sessions(spark, small_dir, tmp_path):
    out = str(tmp_path / "model")
    first = as_bag(intrusion.saved_model_scoring_job(spark, small_dir, out).collect())
    # made-up sessions: no label, a protocol that the model has not seen, a missing input
    rows = [(1, 5, "TCP", 200, 300, None), (2, 5, "QUIC", 200, 300, 1), (3, None, "TCP", 200, 300, 0)]
    sessions = spark.createDataFrame(rows, "id long, duration int, protocol_type string, src_bytes int, dst_bytes int, is_attack int")
    log = f"{out}/threat_report_logs"
    scored = intrusion.score_with_saved_model(spark, sessions, f"{out}/model", log).collect()
    assert first and {r.id for r in scored} == {1, 2} and all(0 <= r.attack_probability <= 1 for r in scored)
    assert spark.read.text(log).count() == 2


def test_threshold_report(spark, small_dir):
    rows = intrusion.attack_threshold_report(spark, small_dir).orderBy("threshold_pct").collect()
    assert [r.threshold_pct for r in rows] == list(range(10, 100, 10))
    assert all(a.flagged >= b.flagged and a.caught >= b.caught for a, b in zip(rows, rows[1:]))


def test_unique_readings(spark, small_dir):
    assert_same_rows(telemetry.telemetry_unique_readings(spark, small_dir), duck(small_dir), telemetry.UNIQUE_READINGS_SQL)
