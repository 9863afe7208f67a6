"""Language of texts by a linear-chain conditional random field over their words.

Each word gets a score per language from its affixes, its letter trigrams and itself as a
lexicon entry; learned transitions say how readily the language changes between neighbours.
Forward-backward passes turn both into the probability of each language at each word, so a
text that switches languages is labelled word by word, and their mean names the text's main
language. Everything runs on arrays of bytes; no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.llm.quality import held_out
from trestle.llm.sampling import samples_by_group
from trestle.llm.words import mix, word_places
from trestle.session import ship_package
from trestle.sources.tables import table_path

UNKNOWN = "und"
DOCS_PER_LANGUAGE = 400
CHARS_PER_DOC = 4_000
TABLE = 1 << 16  # feature ids are 16-bit hashes
RUN = 64  # words in one chain; longer texts are several chains that hand on their state
WHOLE, PIECE = 10, 8  # a word of more than WHOLE bytes counts as several words of about PIECE bytes
EPOCHS = 4


def features(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Ids of the features of every word: affixes, leading trigrams and the word itself."""
    padded = np.concatenate([np.zeros(8, np.uint8), data, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    bits = lambda n: np.uint64(8) * np.minimum(lengths, n).astype(np.uint64)
    cut = lambda v, n: v & ((np.uint64(1) << np.uint64(8 * n)) - np.uint64(1))
    whole = np.minimum(lengths, 8).astype(np.uint64) * np.uint64(8)
    # the first and the last eight bytes of a word as one number each, without its neighbours
    head = eight[begins + 8].view(np.uint64).ravel() << (np.uint64(64) - whole) >> (np.uint64(64) - whole)
    tail = eight[begins + lengths].view(np.uint64).ravel()
    values = [cut(head, 2), cut(head, 3), *(tail >> (np.uint64(64) - bits(n)) for n in (1, 2, 3))]
    values += [cut(head >> np.uint64(8 * i), 3) for i in (1, 2, 3, 4)]
    values.append(head ^ mix((tail >> (np.uint64(64) - whole)) + lengths.astype(np.uint64)))
    kinds = (0, 1, 2, 3, 4, 5, 5, 5, 5, 6)
    spread = [(v + np.uint64(k << 56)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48) for v, k in zip(values, kinds, strict=True)]
    return np.column_stack(spread).astype(np.int64)


def pieces(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begins, lengths and text bounds of words, with long ones cut into pieces, so that features see every byte.

    Cuts are moved to where a character begins. Writing without spaces becomes a row of short pieces.
    """
    parts = np.where(lengths > WHOLE, -(-lengths // PIECE), 1)
    first = np.cumsum(parts) - parts
    word = np.repeat(np.arange(len(begins)), parts)
    cuts = begins[word] + (np.arange(len(word)) - first[word]) * lengths[word] // parts[word]
    for _ in range(3):
        inside = (data[np.minimum(cuts, len(data) - 1)] & 0xC0) == 0x80
        inside[first] = False
        cuts = cuts + inside
    ends = np.append(cuts[1:], 0)
    ends[first + parts - 1] = begins + lengths
    return cuts, ends - cuts, np.append(first, len(word))[bounds]


def text_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, begin and length of the words and pieces of all texts, and each text's first."""
    data, begins, lengths, bounds = word_places(column)
    return data, *pieces(data, begins, lengths, bounds)


def chains(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of runs of at most ``RUN`` words within texts (-1 past the end), and each run's text."""
    sizes = np.diff(bounds)
    runs = -(-sizes // RUN)
    owner = np.repeat(np.arange(len(sizes)), runs)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    place = bounds[owner][:, None] + number[:, None] * RUN + np.arange(RUN)
    place[place >= bounds[owner + 1][:, None]] = -1
    return place, owner


class ChainModel:
    """Feature weights and transitions over a list of languages."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((TABLE, len(languages)))
        self.moves = np.eye(len(languages)) * 2.0

    def marginals(self, ids: np.ndarray, real: np.ndarray, joined: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language at each word, and of each change, summed over all chains.

        ``ids`` is chains x words x features, and ``real`` marks words that exist; these stand
        first in their chain. ``joined`` marks chains that go on with the text of the one before. They are passed
        over twice, the second time from the states that their neighbours reached, which a chain's
        length away no longer depend on where these began.
        """
        score = sum(self.weights[ids[:, :, k]] for k in range(ids.shape[2]))
        near = np.exp(score - score.max(axis=2, keepdims=True))
        near[~real] = 1.0
        moves = np.exp(self.moves - self.moves.max()).astype(near.dtype)
        forward, backward = self._passes(near, real, moves, np.ones_like(near[:, 0]), np.ones_like(near[:, 0]))
        if joined is not None and joined.any():
            begin, end = np.ones_like(near[:, 0]), np.ones_like(near[:, 0])
            at = np.flatnonzero(joined)
            begin[at] = forward[at - 1, -1] @ moves
            end[at - 1] = (backward[at, 0] * near[at, 0]) @ moves.T
            forward, backward = self._passes(near, real, moves, begin, end)
        both = forward * backward
        after = backward[:, 1:] * near[:, 1:]
        pairs = forward[:, :-1, :, None] * moves * after[:, :, None, :] if self.learning else np.zeros(0)
        if self.learning:
            pairs /= pairs.sum(axis=(2, 3), keepdims=True)
            pairs = pairs[real[:, 1:]].sum(axis=0)
        return both / both.sum(axis=2, keepdims=True), pairs

    @staticmethod
    def _passes(near: np.ndarray, real: np.ndarray, moves: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward states at each word, from a state before and after each chain."""
        forward, backward = np.empty_like(near), np.empty_like(near)
        now = begin * near[:, 0]
        forward[:, 0] = now / now.sum(axis=1, keepdims=True)
        for t in range(1, near.shape[1]):
            now = (forward[:, t - 1] @ moves) * near[:, t]
            forward[:, t] = now / now.sum(axis=1, keepdims=True)
        backward[:, -1] = end / end.sum(axis=1, keepdims=True)
        for t in range(near.shape[1] - 2, -1, -1):
            now = (backward[:, t + 1] * near[:, t + 1]) @ moves.T
            now /= now.sum(axis=1, keepdims=True)
            backward[:, t] = np.where(real[:, t + 1, None], now, 1.0)
        return forward, backward

    learning = False

    def fit(self, ids: np.ndarray, real: np.ndarray, labels: np.ndarray) -> ChainModel:
        """Adaptive gradient steps on the likelihood of the labelled chains."""
        self.learning = True
        draw = np.random.default_rng(3)
        seen, seen_moves = np.full_like(self.weights, 1e-2), np.full_like(self.moves, 1.0)
        truth = np.eye(len(self.languages))
        for _ in range(EPOCHS):
            for part in np.array_split(draw.permutation(len(ids)), max(len(ids) // 64, 1)):
                found, pairs = self.marginals(ids[part], real[part])
                slope = (truth[labels[part]] - found)[real[part]]
                total = np.zeros_like(self.weights)
                for column in ids[part][real[part]].T:
                    np.add.at(total, column, slope)
                moved = np.einsum("nti,ntj->ij", truth[labels[part][:, :-1]], truth[labels[part][:, 1:]] * real[part][:, 1:, None]) - pairs
                total, moved = total / len(part), moved / len(part)
                seen += total**2
                seen_moves += moved**2
                self.weights += 0.2 * total / np.sqrt(seen)
                self.moves += 0.2 * moved / np.sqrt(seen_moves)
        self.learning = False
        self.weights = self.weights.astype(np.float32)
        return self

    def text_shares(self, column: pa.Array) -> np.ndarray:
        """Share of each language in every text; a text without words has zeros."""
        data, begins, lengths, bounds = text_words(column)
        shares = np.zeros((len(column), len(self.languages)))
        place, owner = chains(bounds)
        for at in range(0, len(place), 1024):
            # one chain more on either side hands its state to the part
            low, high = max(at - 1, 0), min(at + 1025, len(place))
            part, own = place[low:high], slice(at - low, min(at + 1024, high) - low)
            real = part >= 0
            ids = np.zeros((*part.shape, 10), np.int64)
            ids[real] = features(data, begins[part[real]], lengths[part[real]])
            found, _ = self.marginals(ids, real, np.append(False, owner[low + 1 : high] == owner[low : high - 1]))
            np.add.at(shares, owner[low:high][own], (found * real[:, :, None]).sum(axis=1)[own])
        return shares / np.maximum(np.diff(bounds), 1)[:, None]


def train(labelled: DataFrame, sample: int = DOCS_PER_LANGUAGE) -> ChainModel:
    """Learn from ``text`` and non-null ``lang``: at most ``sample`` texts a language, 4,000 characters of each.

    The sample is the texts with the smallest hashes. Half of the chains get their second part
    from another text, so the transitions learn from changes of language.
    """
    known = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    drawn = samples_by_group(known, "lang", F.substring("text", 1, CHARS_PER_DOC), "text", sample)
    names = sorted(drawn)
    texts = [text for name in names for text in drawn[name]]
    codes = [code for code, name in enumerate(names) for _ in drawn[name]]
    model = ChainModel(names)
    if len(names) < 2:
        return model
    data, begins, lengths, bounds = text_words(pa.array(texts, pa.string()))
    place, owner = chains(bounds)
    real = place >= 0
    ids = np.zeros((*place.shape, 10), np.int64)
    ids[real] = features(data, begins[place[real]], lengths[place[real]])
    labels = np.repeat(np.array(codes)[owner][:, None], RUN, axis=1)
    draw = np.random.default_rng(5)
    full = np.flatnonzero(real.all(axis=1))
    for one, other in zip(full[::2], draw.permutation(full), strict=False):
        cut = draw.integers(8, RUN - 8)
        ids[one, cut:], labels[one, cut:] = ids[other, cut:], labels[other, cut:]
    return model.fit(ids, real, labels)


def languages(docs: DataFrame, model: ChainModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its share of the text) for every row of ``docs``.

    Only the text is looked at. A text that is null or has no letter is ``und`` with score 0.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN])
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lettered = part.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
                shares = shared.value.text_shares(part.column("text")) if len(names) > 1 else np.zeros((len(part), 1))
                best = np.where(lettered, shares.argmax(axis=1), len(names) - 1)
                score = np.clip(np.where(lettered, shares.max(axis=1), 0.0), 0.0, 1.0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best].tolist(), pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("lettered"))
    return texts.mapInArrow(label, f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out of training."""
    documents = spark.read.parquet(table_path(table_dir, "documents"))
    model = train(documents.where(~held_out()).select("text", "lang"))
    return languages(documents.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
