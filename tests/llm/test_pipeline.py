"""The whole pipeline on a small made-up corpus with odd rows."""

import random

from corpus_pipeline import STAGES, run

OWN = ("score", "spans", "redacted", "row", "copies", "mix", "n_ip", "_x")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{c} string" for c in OWN)


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    draw = random.Random(4)
    words = [f"{a}{b}" for a in ("the", "cat", "sat", "there", "with", "them", "over") for b in ("", "s", "ing", "ed", "er", "ly")]
    text = lambda n=80: " ".join(draw.choices(words, k=n))
    item = text(30)
    bad = ["### " * 60 + f"$$ {i} ||" for i in range(30)]
    good = [text() for _ in range(40)]
    near = good[0].rsplit(" ", 1)[0] + " end"
    # ids are missing or shared, and the phone number is made up
    odd = [(None, "Call 212-555-0142 " + text()), (None, text() + " " + item), (7, text()), (7, text() + " " + item), (900, near), (None, None), (901, "")]
    rows = [*enumerate([*good, *bad]), *odd]
    table = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    table("documents", [(i, t, "en", f"s{k % 3}", len(t or ""), *OWN) for k, (i, t) in enumerate(rows)], SCHEMA)
    table("labels", [(i, int(i < 40), 0) for i in range(70)], "doc_id bigint, quality int, toxic int")
    table("benchmark", [(1, item), (2, None)], "item_id bigint, text string")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    found = docs.collect()
    texts = {r.text for r in found}
    assert texts - {""} >= set(good) | {odd[2][1]}
    assert not texts & {*bad, near} and not any(item in (t or "") for t in texts)
    assert odd[0][1].replace("212-555-0142", "[phone]") in texts
    assert all(r[c] == c for r in found for c in OWN)
    assert all(r.n_chars == len(r.text or "") for r in found)
    mixed = run(spark, str(tmp_path)).collect()
    assert mixed and {r.text for r in mixed} <= texts
    assert all(r[c] == c for r in mixed for c in OWN) and {r.copy for r in mixed} <= {1, 2, 3}
