"""Main text of web pages by a recurrent labeller over their blocks.

A page is a sequence of blocks: stretches of text between block-level tags. A bidirectional
LSTM reads each block's tag path and words as hashed vectors, from both ends of the page,
and gives the probability that the block belongs to the article. What surrounds a block so
counts as much as the block itself.

The network learns from made-up layouts, in which it is known what is article and what is
menu, header, footer, sidebar, notice, advert, form or comment, filled with words of a bounded
sample of the pages.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.llm.sampling import sampled_texts
from trestle.session import ship_package
from trestle.sources.tables import table_path

SAMPLE_PAGES = 200
PATH_SIZE, WORD_SIZE = 96, 24
INPUT = PATH_SIZE + WORD_SIZE + 4
HIDDEN = 20
LAYOUTS, STEPS = 1200, 250
MANY = 300  # more blocks than made-up pages have; longer pages count as this long
PART = 8192  # blocks, padding included, that pass through the network at once

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|noscript|template|svg)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>",
    re.S | re.I,
)
_NAME = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())
_SPACE = re.compile(r"\s+")

Block = tuple[str, tuple[str, ...], float]


def blocks(page: str) -> list[Block]:
    """Text, tag path and share of linked characters of every block with text, in page order.

    Text is decoded and its white space is one space. The path holds the open block-level
    tags, each with the words of its class, id and role.
    """
    found, stack, parts = [], [], []
    linked = total = 0
    in_link = False

    def flush() -> None:
        nonlocal parts, linked, total
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            path = tuple(w for _, words in stack for w in words)
            found.append((text, path, linked / max(total, 1)))
        parts, linked, total = [], 0, 0

    def add(piece: str) -> None:
        nonlocal linked, total
        parts.append(piece)
        total += len(piece)
        linked += len(piece) * in_link

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            add(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not token[2]
        elif tag == "br":
            parts.append(" ")
        elif tag not in _INLINE:
            flush()
            if token[2]:
                if any(name == tag for name, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
            elif tag not in _VOID:
                if stack and stack[-1][0] in _CLOSED_BY_BLOCK:
                    stack.pop()
                names = " ".join("".join(m) for m in _NAME.findall(token[4]))
                stack.append((tag, (tag, *("." + w for w in re.findall(r"[a-z]+", names.lower())))))
    if at < len(page):
        add(page[at:])
    flush()
    return found


_CELLS: dict[str, int] = {}


def _cell(word: str, size: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % size


def vectors(page: list[Block], size: int | None = None) -> np.ndarray:
    """Input of the network: hashed tag path, hashed words and four sizes for each block.

    ``size`` is the number of blocks of the whole page, if these are a part of it.
    """
    rows = np.zeros((len(page), INPUT), np.float32)
    for row, (text, path, linked) in zip(rows, page, strict=True):
        for word in path:
            cell = _CELLS.get(word)
            if cell is None:
                cell = _cell(word, PATH_SIZE)
                if len(_CELLS) < 100_000:
                    _CELLS[word] = cell
            row[cell] = 1.0
        cells = [_cell(word, WORD_SIZE) for word in text.split(" ")]
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = np.bincount(cells, minlength=WORD_SIZE) / len(cells)
        row[-4:] = linked, np.log1p(len(text)) / 8, text[-1] in ".!?\"'", min(size or len(page), MANY) / 100
    return rows


class BlockLabeller:
    """One LSTM layer in each direction and a logistic output."""

    def __init__(self):
        draw = np.random.default_rng(11)
        self.gates = [draw.normal(0, 0.15, (INPUT + HIDDEN + 1, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
        for gate in self.gates:
            gate[-1, HIDDEN : 2 * HIDDEN] = 1.0
        self.out = draw.normal(0, 0.15, 2 * HIDDEN + 1).astype(np.float32)

    def _pass(self, x: np.ndarray, real: np.ndarray, gate: np.ndarray, keep: bool = False, state: tuple | None = None):
        """Hidden states of one direction over pages x blocks; states past a page's end stay zero.

        ``state`` is what an earlier part of the same pages left behind.
        """
        h, c = state or [np.zeros((len(x), HIDDEN), np.float32)] * 2
        states, memory = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        entered = x @ gate[:INPUT] + gate[-1]
        for t in range(x.shape[1]):
            z = entered[:, t] + h @ gate[INPUT:-1]
            s = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN]))
            i, f, o = s[:, :HIDDEN], s[:, HIDDEN : 2 * HIDDEN], s[:, 2 * HIDDEN :]
            g = np.tanh(z[:, 3 * HIDDEN :])
            before, h0 = c, h
            on = real[:, t, None]
            c = (f * c + i * g) * on
            h = o * np.tanh(c) * on
            states[:, t] = h
            if keep:
                memory.append((i, f, o, g, before, c, h0, on))
        return states, memory if keep else (h, c)

    def _flipped(self, x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each page's blocks in reverse order, with the padding still behind them."""
        order = sizes[:, None] - 1 - np.arange(x.shape[1])
        return np.take_along_axis(x, np.where(order < 0, np.arange(x.shape[1]), order)[:, :, None], axis=1)

    def predict(self, x: np.ndarray, sizes: np.ndarray, keep: bool = False):
        """Probability of each block to be article text, and what training needs."""
        real = (np.arange(x.shape[1]) < sizes[:, None]).astype(np.float32)
        back = self._flipped(x, sizes)
        a, first = self._pass(x, real, self.gates[0], keep)
        b, second = self._pass(back, real, self.gates[1], keep)
        both = np.concatenate([a, self._flipped(b, sizes)], axis=2)
        return 1 / (1 + np.exp(-(both @ self.out[:-1] + self.out[-1]))), (both, back, real, first, second)

    def chances(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """Probability of each block of each page to be article text.

        The pages pass through in parts of about ``PART`` blocks, first from the front and then from the back, so only the
        states of all blocks are held at once, not their inputs.
        """
        sizes = np.array([len(page) for page in pages])
        width = max(min(PART // len(pages), sizes.max()), 1)
        starts = range(0, max(sizes.max(), 1), width)
        states = np.zeros((len(pages), len(starts) * width, 2 * HIDDEN), np.float32)
        x, at = None, -1
        for way, order in ((0, starts), (1, starts[::-1])):
            state, step = None, (1, -1)[way]
            for low in order:
                if low != at:
                    x, at = np.zeros((len(pages), width, INPUT), np.float32), low
                    for row, page in zip(x, pages, strict=True):
                        if len(page) > low:
                            row[: len(page) - low] = vectors(page[low : low + width], len(page))
                real = (np.arange(low, low + width) < sizes[:, None]).astype(np.float32)
                found, state = self._pass(x[:, ::step], real[:, ::step], self.gates[way], state=state)
                states[:, low : low + width, way * HIDDEN : (way + 1) * HIDDEN] = found[:, ::step]
        chance = 1 / (1 + np.exp(-(states @ self.out[:-1] + self.out[-1])))
        return [row[:size] for row, size in zip(chance, sizes, strict=True)]

    def _slopes(self, x: np.ndarray, memory: list, gate: np.ndarray, above: np.ndarray) -> np.ndarray:
        """Gradient of one direction's gates, back through the blocks."""
        slope = np.zeros_like(gate)
        dh = dc = np.zeros((len(x), HIDDEN), np.float32)
        for t in range(x.shape[1] - 1, -1, -1):
            i, f, o, g, before, c, h0, on = memory[t]
            dh = (dh + above[:, t]) * on
            tanh = np.tanh(c)
            dc = (dc + dh * o * (1 - tanh**2)) * on
            dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g**2)], axis=1)
            slope[:INPUT] += x[:, t].T @ dz
            slope[INPUT:-1] += h0.T @ dz
            slope[-1] += dz.sum(axis=0)
            dh, dc = dz @ gate[INPUT:-1].T, dc * f
        return slope

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> BlockLabeller:
        """Adam steps on the logistic loss over batches of pages."""
        draw = np.random.default_rng(12)
        values = [*self.gates, self.out]
        mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, STEPS + 1):
            part = draw.choice(len(pages), 64)
            x, sizes = padded([pages[i] for i in part])
            y = padded([labels[i][:, None] for i in part])[0][:, :, 0]
            p, (both, back, real, first, second) = self.predict(x, sizes, keep=True)
            error = (p - y) * real / real.sum()
            above = error[:, :, None] * self.out[:-1]
            slopes = [
                self._slopes(x, first, self.gates[0], above[:, :, :HIDDEN]),
                self._slopes(back, second, self.gates[1], self._flipped(above[:, :, HIDDEN:], sizes)),
                np.append(np.einsum("nt,nth->h", error, both), error.sum()),
            ]
            for v, s, m, q in zip(values, slopes, mean, square, strict=True):
                m += 0.1 * (s - m)
                q += 0.01 * (s**2 - q)
                v -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(q / (1 - 0.99**step)) + 1e-7)
        return self


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as one array with zeros behind the shorter ones, and their sizes."""
    sizes = np.array([len(p) for p in pages])
    x = np.zeros((len(pages), max(sizes.max(), 1), pages[0].shape[1]), np.float32)
    for row, page in zip(x, pages, strict=True):
        row[: len(page)] = page
    return x, sizes


#: Elements around the article and how they are commonly named.
AROUND = (
    *("nav", "header", "footer", "aside", "form", "div class=menu", "div class=navbar", "div id=header", "div id=footer", "div class=sidebar"),
    *("div class=ad", "div class=advert", "div class=ads", "div class=banner", "div class=cookie-notice", "div class=notice", "div class=promo"),
    *("div class=comments", "section id=comments", "div class=comment", "div class=related", "div class=share", "div class=breadcrumbs"),
    *("div class=newsletter", "div class=popup", "div class=widget", "ul class=nav", "div role=navigation", "div role=banner", "section class=comments"),
)
ARTICLE = ("article", "main", "article", "div class=content", "div class=article", "div id=content", "div class=post", "section class=entry", "div class=article-body", "div role=main")


def layout(draw: random.Random, texts: list[str]) -> tuple[list[Block], np.ndarray]:
    """A made-up page of given texts as blocks, and which of them are the article."""
    def words(low: int, high: int) -> str:
        source = draw.choice(texts).split(" ")
        at = draw.randrange(len(source))
        return html.escape(" ".join(source[at : at + draw.randint(low, high)]) or "word")

    def element(kind: str, inner: str) -> str:
        name, _, attribute = kind.partition(" ")
        return f"<{name} {attribute}>{inner}</{name}>"

    def around() -> str:
        kind = draw.choice(AROUND)
        if draw.random() < 0.4:
            return element(kind, "<ul>" + "".join(f"<li><a href=x>{mark}{words(1, 3)}</a></li>" for _ in range(draw.randint(1, 8))) + "</ul>")
        inner = [mark + words(1, 40) for _ in range(draw.randint(1, 3))]
        return element(kind, inner[0] if len(inner) == 1 else "".join(f"<p>{t}</p>" for t in inner))

    mark = "\u0001"
    body = f"<h1>{words(3, 12)}</h1>" * (draw.random() < 0.8)
    for _ in range(draw.randint(1, 12)):
        kind = draw.choice(["p", "p", "p", "p", "p", "h2", "blockquote", "li", "td", "pre"])
        body += f"<{kind}>{words(1, 80)}</{kind}>"
        if draw.random() < 0.08:
            body += around()
    page = f"<html><head><title>{mark}{words(2, 12)}</title></head><body>"
    page += "".join(around() for _ in range(draw.randint(0, 4)))
    page += element(draw.choice(ARTICLE), body) + "".join(around() for _ in range(draw.randint(0, 4)))
    found = blocks(page if draw.random() < 0.8 else f"{page}</body></html>")
    label = np.array([mark not in text for text, _, _ in found], np.float32)
    return [(text.replace(mark, "").strip() or "x", path, linked) for text, path, linked in found], label


def train(pages: DataFrame, sample: int = SAMPLE_PAGES) -> BlockLabeller:
    """Learn from made-up layouts with the words of ``sample`` pages, those with the smallest text hashes."""
    drawn = sampled_texts(pages.where("html is not null"), F.substring("html", 1, 20_000), "html", sample)
    texts = [text for page in drawn for text, _, _ in blocks(page)] or ["word"]
    draw = random.Random(13)
    made = [layout(draw, texts) for _ in range(LAYOUTS)]
    return BlockLabeller().fit([vectors(page) for page, _ in made], [label for _, label in made])


def main_texts(pages: list[str | None], model: BlockLabeller) -> list[str]:
    """The article's blocks of every page, joined by line feeds."""
    found = [blocks(page or "") for page in pages]
    texts = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if found[i]), key=lambda i: len(found[i]))
    while order:
        # pages of like sizes together, as many as fit with the longest of them
        count = 1
        while count < min(len(order), 64) and (count + 1) * len(found[order[count]]) <= PART:
            count += 1
        part, order = order[:count], order[count:]
        for i, row in zip(part, model.chances([found[i] for i in part]), strict=True):
            texts[i] = "\n".join(text for (text, _, _), p in zip(found[i], row, strict=True) if p >= 0.5)
    return texts


def page_texts(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    The text is empty for a null or empty page, and for one without an article. Rows that
    repeat are handled one by one.
    """
    ship_package(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = main_texts(part.column("html").to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    found = pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {id_type}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def page_main_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(table_path(table_dir, "pages"))
    return page_texts(pages, train(pages))
