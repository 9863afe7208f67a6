import csv

import duckdb
import pandas as pd
import pytest

from table_checks import assert_same_rows, duck
from trestle.plans import landing as pl
from trestle.session import setting

SQL_CASES = [
    (pl.landing_clean_lines, pl.CLEAN_LINES_SQL),
    (pl.landing_field_count_filter, pl.FIELD_COUNT_FILTER_SQL),
    (pl.route_mixed_records, pl.ROUTED_LINES_SQL),
    (pl.parse_movie_lines, pl.MOVIE_LINE_FIELDS_SQL),
    (pl.parse_rating_lines, pl.RATING_LINE_FIELDS_SQL),
    (pl.movie_average_report, pl.MEAN_RATING_PER_KEY_SQL),
    (pl.genre_count_report, pl.GENRE_COUNT_LINES_SQL),
    (pl.partial_genre_count_merge, pl.MERGED_GENRE_COUNTS_SQL),
    (pl.rating_lines_ingest, pl.TYPED_RATING_LINES_SQL),
    (pl.rating_average_upsert, pl.RATING_TOTALS_BY_YEAR_SQL),
    (pl.user_code_genre_tokens, pl.USER_CODE_GENRE_TOKENS_SQL),
    (pl.user_code_movie_average, pl.USER_CODE_MOVIE_AVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_line_jobs_match_reference_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def _python_movie_lines(table_dir):
    """Brute force: parse every movie export line with Python's csv module."""
    rows = duckdb.sql(
        f"SELECT file_name, line_no, line FROM '{table_dir}/landing_lines.parquet' "
        "WHERE starts_with(file_name, 'movies_') AND line_no <> 1"
    ).fetchall()
    valid = []
    for file_name, line_no, line in rows:
        text = line.removesuffix("\r").strip(" ")
        if not text:
            continue
        fields = next(csv.reader([text]))
        if len(fields) != 3 or not (fields[0].isascii() and fields[0].isdigit()):
            continue
        if int(fields[0]) >= 2**63 or not fields[1].strip():
            continue
        valid.append((file_name, line_no, int(fields[0]), fields[1], fields[2]))
    return valid


def test_movie_lines_ingest_matches_python_csv(spark, odd_dir):
    got = sorted(tuple(r) for r in pl.movie_lines_ingest(spark, odd_dir).collect())
    assert got == sorted(_python_movie_lines(odd_dir))


def test_movie_catalog_upsert_keeps_last_line(spark, odd_dir):
    lines = sorted(_python_movie_lines(odd_dir), key=lambda r: (r[0], r[1]))
    want = {}
    for file_name, line_no, movie_id, title, genres in lines:
        versions = want.get(movie_id, (0,))[-1] + 1
        want[movie_id] = (title, genres, file_name, line_no, versions)
    got = {r.movieId: (r.title, r.genres, r.file_name, r.line_no, r.versions)
           for r in pl.movie_catalog_upsert(spark, odd_dir).collect()}
    assert got == want


def test_upsert_replay_is_a_no_op(spark, tmp_path):
    from trestle.operators import upsert
    from trestle.sources.versioned import VersionedTable

    lines = spark.createDataFrame(
        [
            ("movies_a.csv", 2, 7, "First", "Drama"),
            ("movies_a.csv", 3, 7, "Second", "Comedy"),
            ("movies_b.csv", 2, 8, "Other", ""),
        ],
        "file_name string, line_no long, movieId long, title string, genres string",
    )
    table = VersionedTable(spark, str(tmp_path / "catalog"))
    upsert.upsert_catalog_lines(table, lines.filter("file_name = 'movies_b.csv'"))
    upsert.upsert_catalog_lines(table, lines)
    v = upsert.upsert_catalog_lines(table, lines)
    assert v == 2
    got = {r.movieId: (r.title, r.versions) for r in table.latest("catalog").collect()}
    assert got == {7: ("Second", 2), 8: ("Other", 1)}


# Made-up export lines for the test, one file of each kind, with awkward rows.
MOVIE_LINES = [
    "movieId,title,genres",
    "1,Alpha (2001),Drama|Comedy",
    '2,"Beta, The (2002)",Drama',
    "3,Unrated (2003),(no genres listed)",
    "4,Alpha (2001),Comedy| Drama |Comedy",
    "5,The movieId Story (2005),Horror",
    "6,,Drama",
    "",
    "7,too short",
    "10,Gamma (2010),Action",
]
RATING_LINES = [
    "userId,movieId,rating,timestamp",
    "1,1,3.0,100",
    "2,1,3.0,101",
    "3,1,3.0,102",
    "4,1,3.5,103",
    "1,2,5.0,104",
    "2,2,oops,105",
    "1,4,2.0,106",
    "1,5,4.0,107",
    "1,6,4.0,108",
    "1,10,0.5,109",
    "1,99,4.0,110",
]


def _lines(spark):
    rows = [("movies_export_000.csv", i + 1, l + "\r") for i, l in enumerate(MOVIE_LINES)]
    rows += [("ratings_export_000_00.csv", i + 1, l) for i, l in enumerate(RATING_LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_raw_line_report_small_case(spark, tmp_path):
    out = str(tmp_path / "report")
    result = pl.run_movie_average_report(spark, _lines(spark), out)
    got = {r.movie_key: (r.title, r.avg_rating) for r in result.collect()}
    assert got == {
        "1": ("Alpha (2001)", "3.12"),
        "10": ("Gamma (2010)", "0.50"),
        "2": ('"Beta, The (2002)"', "5.00"),
        "4": ("Alpha (2001)", "2.00"),
    }
    report = open(next(p for p in (tmp_path / "report").iterdir() if p.name.startswith("part-"))).read()
    assert report.splitlines() == [
        "Alpha (2001)\t3.12", "Gamma (2010)\t0.50", '"Beta, The (2002)"\t5.00', "Alpha (2001)\t2.00"]


def test_raw_genre_counts_small_case(spark, tmp_path):
    result = pl.run_genre_count_report(spark, _lines(spark), str(tmp_path / "genres"))
    assert {r.genre: r.movie_count for r in result.collect()} == {
        "(no genres listed)": 1, "Action": 1, "Comedy": 3, "Drama": 4}


def test_typed_ingest_small_case(spark):
    from trestle.operators import landing as ops

    valid, bad = ops.ingest_movie_lines(_lines(spark))
    assert sorted((r.movieId, r.title) for r in valid.collect()) == [
        (1, "Alpha (2001)"), (2, "Beta, The (2002)"), (3, "Unrated (2003)"), (4, "Alpha (2001)"),
        (5, "The movieId Story (2005)"), (10, "Gamma (2010)")]
    assert {r.line_no: r.reason for r in bad.collect()} == {7: "blank_title", 8: "blank", 9: "field_count"}
    rvalid, rbad = ops.ingest_rating_lines(_lines(spark))
    assert rvalid.count() == 10
    assert {r.line_no: r.reason for r in rbad.collect()} == {7: "bad_rating"}


def test_rating_upsert_small_case(spark, tmp_path):
    # Made-up ratings: two years, a repeat inside a year, a bad text and no null timestamp.
    rows = [(1, 1, "4.0", 1500000000), (1, 1, "4.0", 1500000000), (2, 1, "3.0", 1600000000),
            (3, 2, "oops", 1600000001), (3, None, "5.0", 1600000002)]
    spark.createDataFrame(rows, "userId long, movieId long, rating string, timestamp long").write.parquet(
        str(tmp_path / "movie_ratings.parquet"))
    got = [tuple(r) for r in pl.rating_average_upsert(spark, str(tmp_path)).collect()]
    assert got == [(1, 11.0, 3, 11.0 / 3, 2)]


def test_user_reduction_gets_every_row_of_a_key_in_batches(spark):
    from trestle.operators.user_code import python_group_reduce

    def count(batches):
        sizes = [len(rows) for rows in batches]
        yield pd.DataFrame({"n": [sum(sizes)], "largest": [max(sizes)]})

    rows = spark.range(25_000).selectExpr("id % 1 AS key", "id")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1000"):
        n, largest = python_group_reduce(rows, ["key"], count, "n long, largest long").first()
    assert n == 25_000
    assert largest <= 1000
