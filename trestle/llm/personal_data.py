"""Personal data in text: email addresses, IP addresses, payment cards and phone numbers.

Fixed patterns find the *base* spans. They miss what stands too close together, such as two
card numbers in a row, which read as one number that is too long, phone numbers without a
plus sign and email addresses that are spelled out. So wide generators also propose every
plausible part of a run of digits, with overlaps, and every name "at" a domain; boosted trees
score each proposal by its format and by what stands around it. Of those above their kind's
threshold, the set without overlaps that scores best as a whole is added where nothing has been found
yet, so that every number of a list is found and not only the likeliest.

The trees learn from made-up numbers in made-up surroundings, so no personal data is kept.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trestle.llm.boosting import BoostedTrees
from trestle.session import ship_package
from trestle.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98  # of the added spans of a kind, on examples kept from training

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_RUN = re.compile(r"[0-9][\x20().0-9-]{4,}[0-9]")
_GROUP = re.compile(r"[0-9]+")
_AT = re.compile(r"(?:[Aa][Tt]|@)(?![A-Za-z0-9-])")
_HOST = re.compile(
    r"\s{0,2}[\])}>]?\s{0,2}[a-z0-9-]++(?:(?:\.|\s{0,2}[\[({<]\s?(?:dot|\.)\s?[\])}>]\s{0,2}|\s{1,2}dot\s{1,2})[a-z0-9-]++)+", re.I
)
_DOT = re.compile(r"[\s\[({<](?:dot|\.)[\s\])}>]", re.I)
_CUE = re.compile(r"(?:phone|tel|call|mobile|cell|fax|dial|mail|contact|write to)\W{0,3}\Z", re.I)

_ONE_DIGIT = str.maketrans("123456789", "000000000")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(_GROUP.findall(text))


def valid(kind: str, text: str) -> bool:
    """Whether a match of the kind's pattern has a possible value."""
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))
    if kind == "card":
        digits = _digits(text)
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Email addresses, sought from each @ so that long texts without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield start, free
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind's pattern that have a possible value."""
    spans = [("email", a, b) for a, b in _emails(text)]
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return spans


def _spelled_emails(text: str) -> Iterator[tuple[int, int]]:
    """Every name before a lone "at" or @, in brackets or not, with a domain behind it."""
    free, found = 0, _AT.search(text)
    while found:
        at, end = found.span()
        host = None
        if at > free and not text[at - 1].isalnum() and text[at - 1] not in "._%+-":
            host = _HOST.match(text, end)
        if host:
            stop = at
            while stop > free and at - stop < 5 and text[stop - 1] in " \t\n[({<":
                stop -= 1
            start = stop
            while start > free and not _NOT_LOCAL.match(text, start - 1):
                start -= 1
            if start < stop:
                end = free = host.end()
                yield start, end
        found = _AT.search(text, end)


def proposals(text: str) -> Iterator[Span]:
    """Every spelled-out email address and part of a run of digits that has the format of some kind, overlaps included.

    A number has at most 19 digits, so the proposals grow with the run and not its square.
    """
    for start, end in _spelled_emails(text):
        yield "email", start, end
    for run in _RUN.finditer(text):
        groups = [(m.start() + run.start(), m.end() + run.start()) for m in _GROUP.finditer(run[0])]
        for i, (start, _) in enumerate(groups):
            size, gaps = 0, set()
            for j in range(i, len(groups)):
                end = groups[j][1]
                size += end - groups[j][0]
                if size > 19:
                    break
                if j > i:
                    gaps.add(text[groups[j - 1][1] : groups[j][0]])
                if size >= 13 and gaps <= {" ", "-"}:
                    yield "card", start, end
                if j == i + 3 and gaps == {"."}:
                    yield "ip", start, end
                if 9 <= size <= 15:
                    first = start - (text[start - 1 : start] == "(" and ")" in text[start:end])
                    yield "phone", first - (text[first - 1 : first] == "+"), end


def best_set(spans: list[Span], gains: list[float]) -> list[Span]:
    """The spans without overlaps that gain most together. Of equal sets the one that ends first."""
    order = sorted(range(len(spans)), key=lambda i: (spans[i][2], spans[i]))
    ends = [spans[i][2] for i in order]
    total, take = [0.0], []
    for k, i in enumerate(order):
        before = bisect_right(ends, spans[i][1], 0, k)
        take.append(before if total[before] + gains[i] > total[k] else None)
        total.append(max(total[k], total[before] + gains[i]))
    chosen, k = [], len(order)
    while k:
        before = take[k - 1]
        if before is not None:
            chosen.append(spans[order[k - 1]])
        k = k - 1 if before is None else before
    return chosen


def _shape(text: str) -> str:
    return text.translate(_ONE_DIGIT)


def features(text: str, span: Span) -> list[float]:
    """Format and surroundings of a proposal as numbers."""
    kind, start, end = span
    body = text[start:end]
    groups = _GROUP.findall(body)
    sizes = [len(g) for g in groups] or [0]
    name = re.match(r"[^\s[({<]*", body)[0] if kind == "email" else ""
    before, after = text[max(start - 1, 0) : start], text[end : end + 1]
    beyond = text[end + 1 : end + 2]
    size, shape = end - start, _shape(body)
    twins = [_shape(text[max(start - gap - size, 0) : start - gap]) == shape for gap in (1, 2, 3) if start > gap]
    twins_after = [_shape(text[end + gap : end + gap + size]) == shape for gap in (1, 2, 3)]
    return [
        float(KINDS.index(kind)),
        float(sum(sizes)),
        float(len(sizes)),
        float(max(sizes)),
        float(min(sizes)),
        float(sizes[-1]),
        float(len(set(sizes[:-1])) <= 1),
        float(body.count("(") == body.count(")")),
        float(len(set(re.findall(r"[^0-9+]", body)))),
        float(before.isalnum() or before in {".", "-"} and start > 1 and text[start - 2].isdigit()),
        float(after.isalnum() or after in {".", "-", "("} and beyond.isdigit()),
        float(after == " " and beyond.isdigit()),
        float(before == " " and start > 1 and text[start - 2].isdigit()),
        float(body[0] == "+"),
        float(sizes[0]),
        float(sizes[-2] if len(sizes) > 1 else 0),
        float(_CUE.search(text[max(start - 12, 0) : start]) is not None),
        float(body[len(name) :].lstrip()[:1] in {"[", "(", "{", "<"}),
        float(_DOT.search(body) is not None),
        float(not name.isalpha()),
        float(any(twins)),
        float(any(twins_after)),
    ]


def _examples(count: int = 16_000) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of proposals in made-up lines with known numbers."""
    draw = random.Random(7)
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))

    def card() -> str:
        digits = number(15)
        digits += next(d for d in "0123456789" if luhn(digits + d))
        gap = draw.choice(["", "", " ", "-"])
        return gap.join(digits[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        gap = draw.choice([" ", "-", "."])
        area = draw.choice(["({})", "{}"]).format(number(3))
        return f"+{draw.randint(1, 99)}{draw.choice([' ', gap])}{area}{draw.choice([' ', gap])}{number(3)}{gap}{number(4)}"

    def local_form() -> Callable[[], str]:
        gap = draw.choice(["-", "-", ".", " ", ""])
        bracket, after = draw.random() < 0.5, draw.choice([" ", " ", "-", ""])
        country = draw.choice(["", "", "", "1" + (gap or " ")])
        last = gap or "-" * bracket
        return lambda: country + (f"({number(3)}){after}" if bracket else number(3) + gap) + number(3) + last + number(4)

    def phone_form() -> Callable[[], str]:
        return local_form() if draw.random() < 0.5 else phone

    letters = lambda low, high: "".join(draw.choices("abcdefghijklmnoprstuvwy", k=draw.randint(low, high)))

    def email() -> str:
        name = letters(2, 9) + draw.choice(["", "", "." + letters(2, 9), "_" + letters(1, 5), number(2)])
        at = draw.choice([" (at) ", " [at] ", "(at)", "[at]", " at ", " AT ", " @ ", " {at} ", " <at> "])
        dot = draw.choice([".", ".", " dot ", " [dot] ", "(dot)", " DOT "])
        return name + at + dot.join([letters(3, 10), *[letters(3, 8)] * (draw.random() < 0.2), draw.choice(["com", "org", "net", "edu", "de"])])

    address = lambda: ".".join(str(draw.randint(0, 255)) for _ in range(4))
    cues = {"phone": ["call ", "phone: ", "Tel. ", "fax "], "email": ["mail ", "email: ", "contact "], None: ["order ", "no. ", "id: ", "ISBN "]}
    decoys = (
        lambda: number(draw.randint(5, 24)),
        lambda: ".".join(number(draw.randint(1, 4)) for _ in range(draw.randint(3, 7))),
        lambda: " ".join(number(draw.randint(1, 4)) for _ in range(draw.randint(3, 12))),
        lambda: f"20{number(2)}-{number(2)}-{number(2)}",
        lambda: "x" + number(16) + "f",
        lambda: number(draw.choice([9, 10, 10, 11])),
        lambda: "-".join(map(number, draw.choice([(3, 2, 4), (1, 3, 5, 1), (3, 1, 2, 6, 1), (4, 4, 4), (4, 2, 2, 2)]))),
        lambda: draw.choice([" ", "-"]).join(number(4) for _ in range(4)),
        lambda: f"20{number(2)}-{number(2)}-{number(2)} {number(2)}.{number(2)}",
        lambda: f"{letters(2, 9)} {draw.choice(['at', 'at', 'At', '@'])} {letters(3, 10)}.{draw.choice(['com', 'org', 'net', letters(2, 6)])}",
        lambda: f"{letters(2, 9)} at {letters(3, 10)}.{draw.choice(['com', 'org', 'net', letters(2, 6)])}",
    )
    rows, labels = [], []
    while len(rows) < count:
        line, truth = "word ", set()
        for _ in range(draw.randint(1, 4)):
            kind = draw.choice(["card", "phone", "ip", "email", None, None])
            make = {"card": card, "phone": phone_form(), "ip": address, "email": email}.get(kind, draw.choice(decoys))
            if draw.random() < 0.3:
                line += draw.choice(cues.get(kind, [""]))
            gap = draw.choice([" ", " ", " ", ", ", " / ", "; ", " and ", "\n"])
            for left in range(draw.choice([1, 1, 1, 2, 3, 5]), 0, -1):
                value = make()
                if kind:
                    truth.add((kind, len(line), len(line) + len(value)))
                line += value + (gap if left > 1 else draw.choice([" ", " ", " ", ", ", " and ", ".\n", "### "]))
        for span in (s for s in proposals(line) if valid(s[0], line[s[1] : s[2]])):
            rows.append(features(line, span))
            labels.append(float(span in truth))
    return np.array(rows), np.array(labels)


class SpanModel:
    """Boosted trees and the threshold of each kind."""

    def __init__(self):
        x, y = _examples()
        cut = len(x) * 2 // 3
        self.trees = BoostedTrees().fit(x[:cut], y[:cut])
        scores = self.trees.predict(x[cut:])
        self.threshold = {}
        for code, kind in enumerate(KINDS):
            own = x[cut:, 0] == code
            order = np.argsort(-scores[own])
            right = np.cumsum(y[cut:][own][order]) / np.arange(1, own.sum() + 1)
            good = np.flatnonzero(right >= PRECISION)
            self.threshold[kind] = max(0.5, float(scores[own][order][good[-1]])) if len(good) else 2.0

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Base spans, and all spans, both by kind and place."""
        base = base_spans(text)
        order = lambda s: (KINDS.index(s[0]), s[1])
        every, free = list(base), [s for s in proposals(text) if valid(s[0], text[s[1] : s[2]])]
        if free:
            taken = bytearray(len(text))
            for _, start, end in base:
                taken[start:end] = b"\1" * (end - start)
            free = [s for s in free if 1 not in taken[s[1] : s[2]]]
        if free:
            scores = self.trees.predict(np.array([features(text, s) for s in free])).tolist()
            likely = [(s, p) for s, p in zip(free, scores, strict=True) if p >= self.threshold[s[0]]]
            every += best_set([s for s, _ in likely], [p for _, p in likely])
        return sorted(base, key=order), sorted(every, key=order)


def joined(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, parted by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with each stretch of found data replaced by its kind in square brackets."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


FOUND = (*(f"n_{k}" for k in KINDS), "base_spans", "spans", "redacted")


def personal_data(docs: DataFrame, keep: bool = False) -> DataFrame:
    """Personal data of every row of ``docs``, which needs ``doc_id`` and ``text``.

    Returns ``doc_id``, the number of spans of each kind (``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``), ``base_spans``, ``spans`` and ``redacted``, the text without the data. With
    ``keep``, all columns of ``docs`` come along; those with the names above are replaced.
    Offsets count code points and ends are exclusive. A null text counts as empty, keeps a
    null ``redacted`` and has no spans; repeated rows are handled one by one.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(SpanModel())
    texts = docs.drop(*FOUND) if keep else docs.select("doc_id", "text")
    fields = [f for f in texts.schema.fields if keep or f.name != "text"]
    kept = [f.name for f in fields]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = part.column("text").to_pylist()
                found = [model.value.spans(t or "") for t in texts]
                counts = [pa.array([sum(s[0] == k for s in every) for _, every in found], pa.int64()) for k in KINDS]
                base = pa.array([joined(b) for b, _ in found], pa.string())
                spans = pa.array([joined(e) for _, e in found], pa.string())
                clean = pa.array([redacted(t, e) if e else t for t, (_, e) in zip(texts, found, strict=True)], pa.string())
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), *counts, base, spans, clean], [*kept, *FOUND])

    kinds = [T.LongType()] * len(KINDS) + [T.StringType()] * 3
    added = [T.StructField(name, kind) for name, kind in zip(FOUND, kinds, strict=True)]
    return texts.mapInArrow(find, T.StructType([*fields, *added]))


def document_personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of the base spans.

    The counts leave out what the trees added, so they depend on the fixed patterns only.
    """
    found = personal_data(spark.read.parquet(table_path(table_dir, "documents")))
    counts = [F.regexp_count("base_spans", F.lit(f"{k}:")).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")
