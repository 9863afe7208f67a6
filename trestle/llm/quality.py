"""Text quality by compression with dictionaries of good and of bad text.

A zstandard dictionary is built from labelled good texts and another from labelled bad
ones. A text that resembles the good ones compresses better with the good dictionary. This
is done twice: on the text itself and on its shape, in which all letters of a kind are one
letter, so that habits of spacing, case and symbols show in any language. The compressed
sizes over the text's length go through a logistic curve, fitted to labelled texts that are
not in the dictionaries, which weighs them against each other and gives a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trestle.llm.sampling import sampled_texts
from trestle.session import materialize, ship_package
from trestle.sources.tables import table_path

SAMPLE_PER_CLASS = 1500
SAMPLE_TEXT_CHARS = 8_000
DICTIONARY_BYTES = 800_000
BLOCK_BYTES = 1_024
LEVEL = 3


#: Byte table for a text's shape: A for capitals, 0 for digits, a for other letters.
SHAPE = bytes(65 if 65 <= b < 91 else 48 if 48 <= b < 58 else 97 if 97 <= b < 123 or b > 127 else b for b in range(256))


class CompressionClassifier:
    """Dictionaries of both classes and the curve from compressed sizes to probability."""

    def __init__(self, good: list[bytes], bad: list[bytes]):
        self.dictionaries = [
            self._dictionary([view(t) for t in texts[::2]]) for view in self._views() for texts in (bad, good)
        ]
        held = good[1::2] + bad[1::2]
        label = np.array([1.0] * len(good[1::2]) + [0.0] * len(bad[1::2]))
        self._fit(self.evidence(held), label)

    @staticmethod
    def _views() -> tuple[Callable[[bytes], bytes], ...]:
        return (bytes, lambda text: text.translate(SHAPE))

    @staticmethod
    def _dictionary(texts: list[bytes]) -> bytes:
        """The same share of each text, as raw dictionary content."""
        share = max(DICTIONARY_BYTES // max(len(texts), 1), 64)
        return b"\n".join(t[:share] for t in texts)[:DICTIONARY_BYTES].ljust(8)

    def _fit(self, x: np.ndarray, y: np.ndarray) -> None:
        """Logistic curve by Newton steps with a small ridge.

        Both classes weigh the same, so a half lies between them. With one class only, or
        none, every text gets the same score.
        """
        self.mean, self.scale = np.zeros(5), np.ones(5)
        self.weights = np.zeros(6)
        if not len(x) or y.min() == y.max():
            self.weights[5] = 2.0 * y[0] - 1.0 if len(y) else 0.0
            return
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-9
        rows = np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))])
        balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
        for _ in range(60):
            p = self._curve(rows)
            slope = rows.T @ (balance * (y - p)) - 0.05 * self.weights
            bend = (rows * (balance * p * (1 - p))[:, None]).T @ rows + 0.05 * np.eye(6)
            self.weights = self.weights + np.linalg.solve(bend, slope)

    def _curve(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights, -30, 30)))

    def evidence(self, texts: list[bytes]) -> np.ndarray:
        """Compressed bytes per byte of text with each dictionary, a row per text.

        The last column is blocks per byte, which allows for the fixed bytes of a block.
        Each block is compressed by itself, so the dictionaries matter to the end of a long text.
        """
        sizes = np.zeros((len(texts), 5))
        sizes[:, 4] = [-(-len(t) // BLOCK_BYTES) / max(len(t), 1) for t in texts]
        for k, content in enumerate(self.dictionaries):
            view = self._views()[k // 2]
            own = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(level=LEVEL)
            pack = zstandard.ZstdCompressor(dict_data=own, write_content_size=False, write_dict_id=False).compress
            for row, text in enumerate(texts):
                text = view(text)
                blocks = (text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES))
                sizes[row, k] = sum(len(pack(b)) for b in blocks) / max(len(text), 1)
        return sizes

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good."""
        return self._curve(np.column_stack([(self.evidence(texts) - self.mean) / self.scale, np.ones(len(texts))]))


def train(labelled: DataFrame, sample: int = SAMPLE_PER_CLASS) -> CompressionClassifier:
    """Fit on at most ``sample`` texts of each label, of which the first 8,000 characters count.

    ``labelled`` has ``text`` and ``quality`` (1 good, 0 bad); other labels and null texts are
    left out. The sample is the rows with the smallest text hashes, so it is random but fixed.
    """
    drawn = {}
    for label in (1, 0):
        rows = labelled.where((F.col("quality") == label) & (F.length("text") > 0))
        found = sampled_texts(rows, F.substring("text", 1, SAMPLE_TEXT_CHARS), "text", sample)
        drawn[label] = [text.encode() for text in found]
    return CompressionClassifier(drawn[1], drawn[0])


def quality_scores(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """``docs`` with a ``score`` (0 to 1, higher: better) of every whole text.

    A ``score`` column that ``docs`` already has is replaced. A null or empty text
    compresses to nothing and gets the score of that.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(classifier)
    rest = docs.drop("score")
    schema = T.StructType([*rest.schema.fields, T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
            scores = pa.array(model.value.scores(texts), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], schema.names)

    return rest.mapInArrow(score, schema)


def held_out() -> Column:
    """One document in three, by its id, is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def labelled_documents(spark: SparkSession, table_dir: str, sample: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Text and quality label of the documents to learn from, at most ``sample`` texts of each label.

    They are those that :func:`train` would draw from all labelled documents. Only ids and text
    hashes are joined with the labels; texts are fetched for the few hashes chosen.
    """
    labels = spark.read.parquet(table_path(table_dir, "labels")).select("doc_id", "quality")
    documents = (
        spark.read.parquet(table_path(table_dir, "documents"))
        .where(~held_out() & (F.length("text") > 0))
        .select("doc_id", "text", F.xxhash64("text").alias("draw"))
    )
    draws = documents.select("doc_id", "draw").join(labels, "doc_id").select("quality", "draw").distinct()
    good, bad = (draws.where(F.col("quality") == label).orderBy("draw").limit(sample) for label in (1, 0))
    chosen = materialize(good.union(bad), "labelled-sample")
    return documents.join(F.broadcast(chosen), "draw").select("doc_id", "text", "quality")


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was held out of training."""
    documents = spark.read.parquet(table_path(table_dir, "documents")).select("doc_id", "text")
    scored = quality_scores(documents, train(labelled_documents(spark, table_dir)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
