import glob
import gzip
import os

from trestle.plans import intrusion
from trestle.sources import files
from trestle.sources.tables import NET_SESSIONS
from trestle.sources.versioned import VersionedTable


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    rows = [
        ("CAR_1", "Ring, North", 80, "2026-05-04 06:00:00"),
        ('CAR_"2"', "Line\nBreak", 12, "2026-05-04 06:00:01"),
        (None, "Plain", None, "2026-05-04 06:00:02"),
    ]
    df = spark.createDataFrame(rows, "Vehicle_ID string, Highway_ID string, Speed_KMH int, Timestamp string")
    out = str(tmp_path / "csv")
    files.write_csv(df, out)
    back = files.read_csv_text(spark, out, ["Vehicle_ID", "Highway_ID", "Speed_KMH", "Timestamp"])
    got = [(r.Vehicle_ID, r.Highway_ID, r.Speed_KMH, r.Timestamp) for r in back.collect()]
    want = [(a, b, None if c is None else str(c), d) for a, b, c, d in rows]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    for part in glob.glob(f"{out}/part-*.csv"):
        assert open(part).readline().rstrip("\n") == "Vehicle_ID,Highway_ID,Speed_KMH,Timestamp"


def test_typed_csv_reads_columns_by_name(spark, tmp_path):
    path = tmp_path / "sessions.csv"
    # Columns deliberately out of order; one value does not fit its type.
    path.write_text("is_attack,id,protocol_type,duration,src_bytes,dst_bytes\n1,7,TCP,5,100,200\n0,8,\"U,DP\",x,1,2\n")
    df = files.scan_csv_typed(spark, str(path), NET_SESSIONS)
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(7, 5, "TCP", 100, 200, 1), (8, None, "U,DP", 1, 2, 0)]
    assert df.schema == NET_SESSIONS


def test_csv_files_are_read_by_their_own_headers(spark, tmp_path):
    # made-up exports: another column order, an extra column, CR LF ends, compression, and bad lines
    folder = tmp_path / "exports %20"
    folder.mkdir()
    (folder / "a.csv").write_text('id,duration,protocol_type,src_bytes,dst_bytes,is_attack\n1,5,"T\nCP",10,20,0\n2,5,TCP,10,20\n3,5,TCP,10,20,0,9\n')
    (folder / "b.csv").write_bytes(b'src_bytes,note,id,duration,protocol_type,dst_bytes,is_attack\r\n10,hm,4,5," ""U"", \x22,20,\r\n7,,,5,,8,1\r\n')
    (folder / "c.csv.gz").write_bytes(gzip.compress(b'protocol_type,id\n"",6\n,7\n'))
    (folder / "d.csv").write_text("id,duration\n8,1.5\n9,99999999999\n")
    (folder / "e.csv").write_text("")
    out = str(tmp_path / "out")
    found = intrusion.ingest_sessions(spark, str(folder), out)
    expected = [(1, 5, "T\nCP", 10, 20, 0), (4, 5, ' "U", ', 10, 20, None), (6, None, "", None, None, None), (7, *[None] * 5)]
    assert sorted(map(tuple, found.collect())) == expected
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert all(os.path.basename(r.file)[0] in "abd" for r in bad)
    assert sorted(r.reason for r in bad) == ["bad_duration", "bad_duration", "field_count", "field_count", "missing_id"]
    assert "2,5,TCP,10,20" in [r.line for r in bad]


def test_report_is_one_file_sorted_as_text(spark, tmp_path):
    lines = spark.createDataFrame([("2", "b"), ("10", "j"), ("1", "a")], "key string, value string")
    out = str(tmp_path / "report")
    files.write_report_lines(lines, out)
    parts = glob.glob(f"{out}/part-*")
    assert len(parts) == 1
    assert open(parts[0]).read().splitlines() == ["a", "j", "b"]
    files.write_report_lines(lines.limit(1), out)
    assert len(open(glob.glob(f"{out}/part-*")[0]).read().splitlines()) == 1


def test_sharded_text_uses_at_most_n_files(spark, tmp_path):
    lines = spark.range(1000).selectExpr("cast(id as string) as value")
    out = str(tmp_path / "shards")
    files.write_text_sharded(lines, out, 10)
    parts = [p for p in glob.glob(f"{out}/part-*") if os.path.getsize(p) > 0]
    assert 1 <= len(parts) <= 10
    sizes = [len(open(p).read().splitlines()) for p in parts]
    assert sum(sizes) == 1000 and max(sizes) - min(sizes) <= 0.05 * max(sizes)


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.latest("rows") is None
    table.commit({"rows": spark.range(3)})
    # A half-written version that never reached the commit log.
    spark.range(10).write.parquet(str(tmp_path / "t" / "v00000002" / "rows"))
    assert table.versions() == [1]
    assert table.latest("rows").count() == 3
    assert table.commit({"rows": spark.range(5)}) == 2
    assert table.latest("rows").count() == 5


def test_text_and_inferred_csv_scans(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.csv").write_text("id,speed\n1,80\n2,95\n")
    (folder / "b.csv").write_text("id,speed\n3,70\n")
    lines = files.scan_text_lines(spark, str(folder / "*.csv"))
    assert sorted(r.value for r in lines.collect()) == sorted(
        ["id,speed", "1,80", "2,95", "id,speed", "3,70"])
    inferred = files.scan_csv_inferred(spark, str(folder / "*.csv"))
    assert dict(inferred.dtypes) == {"id": "int", "speed": "int"}
    assert inferred.count() == 3
