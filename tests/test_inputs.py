"""Inputs that differ in layout or detail from the usual tables."""

import shutil

import pytest

from trestle.operators.intrusion import train_forest
from trestle.operators.telemetry import telemetry_decode
from trestle.sources.files import read_csv_text, write_csv


def test_a_message_is_exactly_one_json_object(spark):
    # made-up payloads
    cases = {
        '{"Speed_KMH": 5}': (True, 5),
        ' {"Speed_KMH": 5} \n': (True, 5),
        '{"Speed_KMH": 5, "Speed_KMH": 6}': (True, 6),
        '{"Speed_KMH": 5} junk': (False, None),
        '{"Speed_KMH": 5}{"Speed_KMH": 6}': (False, None),
        '{"Speed_KMH": 5}, {"Speed_KMH": 6}': (False, None),
        '{"Speed_KMH": 5}, "end"] junk': (False, None),
        "[1]": (False, None),
        "": (False, None),
    }
    rows = [(i, bytearray(text.encode())) for i, text in enumerate(cases)]
    found = telemetry_decode(spark.createDataFrame(rows, "msg_id bigint, value binary")).orderBy("msg_id").collect()
    assert [(r.parse_ok, r.Speed_KMH) for r in found] == list(cases.values())
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false") == "false"


def test_csv_keeps_outer_spaces_empty_text_and_null(spark, tmp_path):
    rows = [(" a ", "1"), ("", "2"), (None, "3"), ('say "x", y', "4"), ("a\nb", "5")]
    write_csv(spark.createDataFrame(rows, "t string, n string"), str(tmp_path / "out"))
    back = read_csv_text(spark, str(tmp_path / "out"), ["t", "n"]).collect()
    kept = {r.n: r.t for r in back}
    assert {n: kept[n] for _, n in rows if n != "3"} == {n: t for t, n in rows if n != "3"}
    assert not kept["3"]


def test_forest_takes_many_protocols(spark):
    rows = [(i, i % 7, f"P{i % 40}", i, 2 * i, i % 2) for i in range(400)]
    schema = "id bigint, duration int, protocol_type string, src_bytes int, dst_bytes int, is_attack int"
    assert len(train_forest(spark.createDataFrame(rows, schema), trees=2).stages[-1].trees) == 2
