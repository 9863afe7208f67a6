"""Corpus operators against brute force, exact libraries or planted cases, on small made-up texts."""

import math
import os
import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import distinct_documents
from trestle.llm import archives, language, main_text, quality
from trestle.llm.decontamination import leaks
from trestle.llm.mixing import mix_sources, source_targets, word_count
from trestle.llm.near_duplicates import near_duplicates
from trestle.llm.personal_data import SpanModel, personal_data
from trestle.llm.text_rules import divergence, text_rules
from trestle.llm.token_counts import VOCABULARY, BpeCounter, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, spans int, mix int, score string"


def documents(spark, texts):
    """Rows with extra columns whose names clash with what the operators add."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, 1, 2, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(draw.choices(words, k=draw.choice([3, 20, 60, 90]))) for _ in range(25)]
    made = [None, "", " \n\t", "one", "One", "a b c d", "x" * 50_000, "é 😀 " * 30, *base]
    for text in base[:12]:
        for changes in (1, 2, 3):
            copy = text.split()
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            made.append(" ".join(copy))
    return made + base[:5]


def shingles(text):
    words = [w.lower() for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == root
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_near_copies_without_ids_are_linked(spark):
    words = [f"w{i}" for i in range(60)]
    near, other = " ".join([*words[:-1], "x"]), " ".join(f"v{i}" for i in range(60))
    rows = [(None, " ".join(words)), (None, near), (3, near), (None, other), (None, other), (3, other), (9, " ".join(words))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 3)] * 4 + [(3, 3)] * 2 + [(9, 3)]


def test_only_near_copies_leave_the_corpus(spark):
    one, two, three, four = (" ".join(f"{c}{i}" for i in range(30)) for c in "abcd")
    rows = [(None, one), (None, two), (5, three), (5, four), (6, three), (None, four), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in distinct_documents(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, one), (None, two), (5, three), (5, four)], key=str)


def test_token_counts_match_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    more = [*texts[:9], "a<|endoftext|>b", "aaaa" * 99, " it's  so\n\n "]
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in more], add_special_tokens=False)]
    found = {r.doc_id: r.n_tokens for r in token_counts(documents(spark, more), path).collect()}
    assert [found[i] for i in range(len(more))] == expected


def test_long_unbroken_texts_are_counted_soon():
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        counter = BpeCounter(file.read())
    draw = random.Random(1)
    made = ["".join(draw.choices(letters, k=100_000)) for letters in ("abcdefghijklmnopqrstuvwxyz", "a", "0123", "éß中", "ab")]
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(made, add_special_tokens=False)]
    begin = time.monotonic()
    assert counter.counts(made) == expected
    assert time.monotonic() - begin < 20


def test_text_rules_match_plain_counts(spark, texts):
    found = {r.doc_id: r for r in text_rules(documents(spark, [*texts, "a b c a b c\nx\nx\n\n#| x"])).collect()}
    for i, text in enumerate([*texts, "a b c a b c\nx\nx\n\n#| x"]):
        words = WORD.findall(text or "")
        runs = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        covered = {k + j for k in range(len(words) - 2) for j in range(3) if runs[tuple(words[k : k + 3])] > 1}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert (found[len(texts)].n_dup_lines, found[len(texts)].n_symbols) == (1, 2)


def test_text_rules_keep_ordinary_texts_of_any_language(spark):
    draw = random.Random(7)
    common = {"xx": ["zu", "ka", "mi", "to", "re", "so"], "yy": ["ul", "im", "ep", "on", "ar", "es"]}

    def text(own, size=150):
        return " ".join(draw.choice(own) if draw.random() < 0.5 else "".join(draw.choices("abdefgiklmnoprstuz", k=6)) for _ in range(size)) + "."

    rows = [(None, text(own), lang) for lang, own in common.items() for _ in range(40)]
    odd = {1: text(common["xx"]), 2: text(common["yy"]), 3: text(["zz#"]), 4: text(["qu"]), 5: text(common["xx"], 49), 6: " ".join(["zu ka mi"] * 60), 7: None, 8: "SHOUT " * 3 + text(["HEY"]).upper()}
    docs = spark.createDataFrame([*rows, *((i, t, None) for i, t in odd.items())], "doc_id int, text string, lang string")
    found = {r.doc_id: r for r in text_rules(docs).where("doc_id is not null").collect()}
    assert {i: r.base_failed for i, r in found.items()} == {i: i in (5, 6, 7) for i in odd}
    assert {i for i, r in found.items() if r.kept} == {1, 2}
    shares = [Counter(t.split())["zu"] / len(t.split()) for _, t, lang in rows if lang == "xx"]
    assert 0.05 < sum(shares) / 40 < 0.12 and found[1].word_distance < 0.25 < found[4].word_distance
    assert text_rules(docs.limit(0)).count() == 0


def test_distance_matches_its_definition(spark):
    counts, reference = [3, 0, 5, 2], [0.1, 0.2, 0.7, 0.0]
    shares = [c / 10 for c in counts]
    middle = [(p + q) / 2 for p, q in zip(shares, reference, strict=True)]
    spread = lambda part: sum(p * math.log2(p / m) for p, m in zip(part, middle, strict=True) if p)
    row = spark.createDataFrame([(counts,)], "c array<bigint>").select(divergence("c", reference).alias("d")).first()
    assert row.d == pytest.approx(math.sqrt((spread(shares) + spread(reference)) / 2))


def test_leaks_are_found_with_changed_words(spark):
    item = [f"q{i}" for i in range(30)]
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    made = ["x " * 40 + " ".join(item), "y " * 9 + " ".join(changed), "z " * 99, None, " ".join(item[:5])]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in leaks(documents(spark, made), benchmark).collect()} == {(0, 7), (1, 7)}


def test_short_items_are_found_as_exact_copies(spark):
    made = ["so: What is two, plus two? " + "x " * 30, "what is two plus three", "Yes!", "yes it is", "who wrote hamlet then", "a who wrote", "", None]
    items = [(1, "what is two plus two"), (2, "yes"), (3, "Who wrote Hamlet?"), (4, ""), (5, None)]
    found = leaks(documents(spark, made), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id, r.matched, r.first_word) for r in found} == {(0, 1, 5, 1), (2, 2, 1, 0), (4, 3, 3, 0)}


def test_leaks_are_found_wherever_the_changed_words_lie(spark):
    short, long = [f"q{i}" for i in range(15)], [f"p{i}" for i in range(40)]
    made = [" ".join("other" if i in places else w for i, w in enumerate(short)) for places in combinations(range(15), 3)]
    made += [" ".join("other" if i % step == at else w for i, w in enumerate(long)) for step in range(5, 9) for at in range(step)]
    benchmark = spark.createDataFrame([(1, " ".join(short)), (2, " ".join(long))], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in leaks(documents(spark, made), benchmark).collect()}
    assert found == {(i, 1 if i < 455 else 2) for i in range(len(made))}


def test_personal_data_in_a_row_is_added_and_redacted(spark):
    # made-up data; the card number is a public test number
    card = "4111111111111111"
    made = [f"pay {card} {card} now", "mail a.b@example.com or 192.0.2.7", "no 4111111111111112 here", None]
    found = {r.doc_id: r for r in personal_data(documents(spark, made), keep=True).collect()}
    assert found[0].redacted == "pay [card] [card] now" and found[0].base_spans == ""
    assert found[1].spans == "email:5:20,ip:24:33"
    assert (found[2].spans, found[3].spans, found[3].redacted) == ("", "", None)


def test_phones_without_plus_and_spelled_out_emails_are_found():
    # made-up numbers and addresses
    model = SpanModel()
    for value in ("(212) 555-0142", "212-555-0142", "jo.doe (at) example.com", "name [at] example [dot] com", "name (at) example.com"):
        text = f"Please ask {value} about it"
        assert [text[a:b] for _, a, b in model.spans(text)[1]] == [value]
    for text in ("Look at example.com for more", "on 2024-01-02 10.30 we met", "order 2125550142 came", "ISBN 978-0-13-468599-1"):
        assert model.spans(text)[1] == []


def test_long_runs_of_digits_end_soon():
    assert SpanModel().spans("9" * 50_000 + "a" * 50_000 + "@")[0] == []


def test_targets_match_a_plain_version(spark):
    draw = random.Random(9)
    for names in (["a"], ["b", None, "é", "a"], [f"host{i}" for i in range(400)], []):
        sizes = {name: draw.choice([0, 1, 10, 1000, 50_000]) for name in names}
        order = sorted(sizes, key=lambda name: (name is None, name or ""))
        weight = {name: i % 3 + 1 for i, name in enumerate(order)}
        target, capped = {}, set()
        while True:
            rest = sum(sizes.values()) - 3 * sum(sizes[n] for n in capped)
            free = [n for n in order if n not in capped]
            target = {n: rest * weight[n] / sum(weight[f] for f in free) for n in free} | {n: 3 * sizes[n] for n in capped}
            over = {n for n in free if target[n] > 3 * sizes[n]}
            if not over:
                break
            capped |= over
        sources = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
        found = {r.source: r.target for r in source_targets(sources).collect()}
        assert found == pytest.approx(target)


def test_mix_meets_targets(spark):
    made = [" ".join(["w"] * (i % 7)) for i in range(900)]
    docs = documents(spark, made).withColumns({name: F.lit("own") for name in ("copies", "target", "_size", "source_size", "words")})
    mixed = mix_sources(docs, word_count())
    assert mixed.columns == [c for c in docs.columns if c != "mix"] + ["mix"]
    taken = Counter()
    for r in mixed.select("source", "mix.*", F.col("copies").alias("own")).collect():
        taken[r.source, r.target] += r["size"] * r.copies
        assert r.own == "own"
    assert all(abs(words - target) < 20 for (_, target), words in taken.items())


def test_quality_and_language_tell_unlike_texts_apart(spark):
    draw = random.Random(2)
    plain = [" ".join(draw.choices(["the", "cat", "sat", "there", "with", "them"], k=60)) for _ in range(60)]
    noisy = [" ".join(w + "###" for w in draw.choices(["katze", "und", "der", "sitzt", "nicht"], k=60)) for _ in range(60)]
    model = quality.CompressionClassifier([t.encode() for t in plain], [t.encode() for t in noisy])
    good, bad, _ = model.scores([plain[0].encode(), noisy[0].encode(), b""])
    assert good > 0.5 > bad
    rows = [(t, "en") for t in plain] + [(t, "de") for t in noisy]
    chain = language.train(spark.createDataFrame(rows, "text string, lang string"))
    found = language.languages(documents(spark, [plain[1], noisy[1], "12 34", None]), chain).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und"]


def test_main_text_of_an_unseen_layout(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=x>Home</a></nav>"
        "<article><h1>Head &amp; all</h1><p>First  one.<p>Second <b>one</b>.</article><div class=comments>I agree</div></body>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None)], "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in main_text.page_texts(pages, main_text.train(pages)).collect()}
    assert found == {1: "Head & all\nFirst one.\nSecond one.", 2: ""}


def test_icons_and_custom_elements_leave_the_text_after_them():
    page = "<svg class='a>b' /><svg/><p>One<svg-icon></svg-icon><template-card>Two</template-card><svg><title>no</title></svg><p>Three"
    assert [text for text, _, _ in main_text.blocks(page)] == ["One", "Two", "Three"]


def test_page_vectors_do_not_depend_on_earlier_pages(monkeypatch):
    page = [("Text.", ("div", ".zebra"), 0.0)]
    monkeypatch.setattr(main_text, "_CELLS", {})
    fresh = main_text.vectors(page)
    monkeypatch.setattr(main_text, "_CELLS", {f".x{i}": 0 for i in range(100_000)})
    assert (main_text.vectors(page) == fresh).all()


def test_every_word_of_a_long_block_counts():
    one, other = ([("word " * 100 + last, ("p",), 0.0)] for last in ("cat", "dog"))
    assert (main_text.vectors(one) != main_text.vectors(other)).any()


def test_long_pages_pass_through_in_parts(monkeypatch):
    texts = ["one two three four five six seven eight nine ten"]
    made = [main_text.layout(random.Random(k), texts)[0] for k in range(30)] + [[], [("Cell.", ("td",), 0.0), ("x", ("nav",), 1.0)] * 700]
    model = main_text.BlockLabeller()
    whole = [model.predict(*main_text.padded([main_text.vectors(page)]))[0][0] for page in made if page]
    for part in (64, 1000, 8192):
        monkeypatch.setattr(main_text, "PART", part)
        found = [row for row in model.chances(made) if len(row)]
        assert all(np.allclose(a, b, atol=1e-5) for a, b in zip(found, whole, strict=True))


def test_arc_versions_and_warc_lengths():
    body = b"HTTP/1.1 200 OK\r\nX-N: 3\r\n\r\nWARC/1.0\r\n\r\nx"
    names = b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
    arc = b"filedesc://a 0.0.0.0 20100101000000 text/plain 200 - - 0 a %d\n%s\n" % (len(names), names)
    arc += b"http://a/ 192.0.2.1 20100102030405 text/html 404 - - 0 a %d\n%s\n" % (len(body), body)
    ((fields, found),) = archives.arc_records(arc)
    assert (fields["Result-code"], found) == ("404", body)
    warc = b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
    assert [block for _, block in archives.warc_records(warc * 2)] == [body, body]
