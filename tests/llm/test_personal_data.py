"""Base spans against the plain patterns, and lists of made-up numbers."""

import random
import re

import pytest

from trestle.llm.personal_data import SpanModel, base_spans, best_set, document_personal_data, luhn, redacted

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def test_base_spans_match_the_plain_patterns():
    draw = random.Random(6)
    for _ in range(20_000):
        text = "".join(draw.choices(["0", "4", "25", "1", ".", "-", " ", "+", "@", "a", "(", ")", "é", "0000", "4111111111111111"], k=draw.randint(0, 30)))
        plain = [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if fits(kind, m[0])]
        assert base_spans(text) == plain, text


@pytest.fixture(scope="module")
def model():
    return SpanModel()


# all numbers and addresses here are made up
NUMBERS = ["212-555-0142", "212-555-0199", "646-555-0100", "646-555-0177"]


@pytest.mark.parametrize("gap", [" ", ", ", " / ", "\n"])
@pytest.mark.parametrize("form", ["{0}-{1}-{2}", "({0}) {1}-{2}", "{0} {1} {2}", "{0}.{1}.{2}", "+1 {0} {1} {2}"])
def test_every_number_of_a_list_is_redacted(model, gap, form):
    values = [form.format(*number.split("-")) for number in NUMBERS]
    text = f"Ask {gap.join(values)} today"
    assert redacted(text, model.spans(text)[1]) == f"Ask {gap.join(['[phone]'] * 4)} today"


@pytest.mark.parametrize("text", ["2024-01-02 2024-01-03 2024-01-04", "12 13 14 15 16 17 18 19 20", "id 123-45-6789 123-45-6780", "1234-5678-9012 3456-7890-1234"])
def test_lists_of_other_numbers_stay(model, text):
    assert model.spans(text)[1] == []


def test_best_set_matches_all_subsets():
    draw = random.Random(1)
    for _ in range(300):
        spans = [("phone", a := draw.randrange(12), a + draw.randint(1, 6)) for _ in range(draw.randint(0, 7))]
        gains = [draw.random() for _ in spans]
        best = 0.0
        for chosen in range(1 << len(spans)):
            own = sorted((spans[i][1:], gains[i]) for i in range(len(spans)) if chosen >> i & 1)
            if all(a[0][1] <= b[0][0] for a, b in zip(own, own[1:], strict=False)):
                best = max(best, sum(g for _, g in own))
        found = best_set(spans, gains)
        assert all(a[2] <= b[1] for a, b in zip(found[::-1], found[-2::-1], strict=False))
        assert sum(max(g for s, g in zip(spans, gains, strict=True) if s == f) for f in found) >= best - 1e-9


def test_counts_of_documents_are_those_of_the_base_spans(spark, tmp_path):
    # the numbers and the address are made up
    texts = ["Ask 212-555-0142 212-555-0199 646-555-0100 today", "mail ann@example.org or +1 212 555 0142, 212-555-0199", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert rows[0].spans.count("phone:") == 3
    for doc_id, text in enumerate(texts):
        kinds = [kind for kind, _, _ in base_spans(text or "")]
        assert [rows[doc_id][f"n_{kind}"] for kind in PLAIN] == [kinds.count(kind) for kind in PLAIN]
