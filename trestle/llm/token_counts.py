"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens, and each distinct pre-token is counted once per batch. New
ones are held together as one ragged numpy array of symbols. In every step all sequences
merge their own lowest-ranked pair at the same time, in all places where it stands, until
none has a known pair; the symbols that are left are the tokens.
"""

from __future__ import annotations

import heapq
import json
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.session import ship_package
from trestle.sources.tables import table_path

PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
STEPS = 48  # merges of a sequence in which whole arrays are compared; few pre-tokens need more
KNOWN = 300_000  # pre-tokens a worker remembers before it starts afresh


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


def every_second(places: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Places where a pair merges: in a run such as "aaaa", whose places are linked, every second one."""
    place = np.arange(len(places))
    first = np.maximum.accumulate(np.where(np.append(False, linked)[: len(places)], 0, place))
    return places[(place - first) % 2 == 0]


class BpeCounter:
    """Counts tokens with the merges of a ``tokenizers`` JSON file given as text."""

    def __init__(self, source: str):
        spec = json.loads(source)
        vocab = spec["model"]["vocab"]
        self.symbol = np.zeros(256, np.int64)
        for char, byte in byte_symbols().items():
            self.symbol[byte] = vocab[char]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.made = np.array([vocab[a + b] for a, b in merges], np.int64)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; pairs that don't merge come last."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.ranks[at], len(self.made))

    def _merge(self, pre_tokens: list[str]) -> np.ndarray:
        """Number of symbols left of each pre-token."""
        parts = [p.encode() for p in pre_tokens]
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        ids = self.symbol[np.frombuffer(b"".join(parts), np.uint8)]
        left = np.zeros(len(parts), np.int64)
        none = len(self.made)
        for _ in range(STEPS):
            if not len(ids):
                return left
            rank = np.append(self._rank(ids[:-1], ids[1:]), none)
            rank[:-1][owner[1:] != owner[:-1]] = none
            heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(heads, len(ids)))
            lowest = np.minimum.reduceat(rank, heads)
            left[owner[heads[lowest == none]]] = lengths[lowest == none]
            lowest = np.repeat(lowest, lengths)
            places = np.flatnonzero((rank == lowest) & (rank < none))
            merged = np.zeros(len(ids), bool)
            merged[every_second(places, np.diff(places) == 1)] = True
            ids[merged] = self.made[rank[merged]]
            keep = (lowest < none) & ~np.append(False, merged[:-1])
            ids, owner = ids[keep], owner[keep]
        return left + self._merge_long(ids, owner, len(parts))

    def _merge_long(self, ids: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
        """The same for sequences that need many steps: each step looks only at places with the lowest rank and their neighbours.

        Places wait under the rank of the pair that begins there. Symbols know the places of their
        neighbours, so nothing moves when one is merged away.
        """
        n, none = len(ids), len(self.made)
        cut = np.append(owner[1:] != owner[:-1], True) if n else np.zeros(0, bool)
        after = np.append(np.where(cut, n, np.arange(1, n + 1)), n)
        before = np.append(np.where(np.append(True, cut[:-1])[:n], n, np.arange(-1, n - 1)), n)
        ids, rank, there = np.append(ids, -1), np.full(n + 1, none), np.ones(n, bool)
        waiting: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def wait(places: np.ndarray) -> None:
            rank[places] = found = self._rank(ids[places], ids[after[places]])
            order = np.argsort(found, kind="stable")
            order = order[: np.searchsorted(found[order], none)]
            edges = np.flatnonzero(np.diff(found[order])) + 1
            for group in np.split(places[order], edges) if len(order) else ():
                low = int(rank[group[0]])
                if low not in waiting:
                    waiting[low] = []
                    heapq.heappush(ranks, low)
                waiting[low].append(group)

        wait(np.arange(n))
        while ranks:
            low = heapq.heappop(ranks)
            places = np.unique(np.concatenate(waiting.pop(low)))
            places = places[rank[places] == low]
            places = every_second(places, after[places[:-1]] == places[1:])
            gone = after[places]
            ids[places], there[gone], rank[gone] = self.made[low], False, none
            after[places] = after[gone]
            before[after[places]] = places
            ahead = before[places]
            wait(np.unique(np.concatenate([places, ahead[ahead < n]])))
        return np.bincount(owner[there], minlength=size)

    def counts(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text. A special string in a text is one token."""
        found = []
        for text in texts:
            text = text or ""
            pieces = self.special.split(text) if self.special else [text]
            tally: Counter[str] = Counter()
            for piece in pieces:
                tally.update(PRE_TOKEN.findall(piece))
            found.append((len(pieces) - 1, tally))
        if len(self.known) > KNOWN:
            self.known.clear()
        fresh = list({p for _, tally in found for p in tally if p not in self.known})
        for at in range(0, len(fresh), 1 << 16):
            part = fresh[at : at + (1 << 16)]
            self.known.update(zip(part, self._merge(part).tolist(), strict=True))
        known = self.known
        return [n + sum(known[p] * k for p, k in tally.items()) for n, tally in found]


def token_counts(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    ``vocabulary`` is the path of a byte-level BPE file for the ``tokenizers`` library,
    read by the caller and sent to the workers. No begin or end tokens are added. A null
    or empty text has 0 tokens; repeated rows and ids are counted row by row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, encoding="utf-8") as file:
        source = spark.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = BpeCounter(source.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                n = pa.array(counter.counts(part.column("text").to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), n], ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return sized.mapInArrow(count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def document_token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return token_counts(
        spark.read.parquet(table_path(table_dir, "documents")), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    )
