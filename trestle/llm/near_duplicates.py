"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct runs of five words, and two documents are linked when
their sets overlap by at least 75 % (intersection over union).

1. Documents with equal sets become one *class*, so copies cost nothing further on.
2. One hash per shingle fills all bins of a class's signature: the high part of the hash
   names the bin and each bin keeps its minimum. An empty bin copies a filled one that its
   own fixed probe sequence finds, so two signatures still agree in a bin as often as
   their sets overlap.
3. Groups of ``ROWS`` bins are band keys. Classes with an equal key share a bucket.
4. In each bucket one member is the hub and the others are compared with it only, so a
   bucket of thousands of near copies costs one comparison for each of them. Links found merge
   classes into components, and buckets that lie in one component are finished.
5. In the other buckets a member may still be linked with another component that its hubs
   did not show. Its overlap with all shingles of that component together bounds its
   overlap with each member; only where the bound allows a link are the members compared.
   Bit tables of the sets give a looser bound first, while the buckets are joined, so most
   of these cases never become rows.
6. Every comparison uses the whole shingle sets.

With 40 bands of 6 bins a pair at exactly 75 % shares a bucket with probability 0.9996,
and a more similar pair with a higher one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.llm.components import components
from trestle.llm.words import mix, odd_weights, shingle_sets
from trestle.session import materialize, ship_package
from trestle.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS = 40
ROWS = 6
MARKS = 16  # 64-bit words in the bit table of a set


@cache
def _probe_order(bins: int) -> np.ndarray:
    """Per bin, all bins in the order in which its probe sequence first comes to them."""
    attempts = np.arange(64 * bins, 0, -1, dtype=np.uint64)  # the earliest last, so that it stays in the table
    orders = []
    for own in np.arange(bins, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15):
        reached = np.full(bins, len(attempts) + 1, np.uint64)
        reached[(mix(own + attempts) % np.uint64(bins)).astype(np.int64)] = attempts
        orders.append(reached.argsort())
    return np.array(orders)


def _signatures(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One-permutation signatures, a row per non-empty sorted set.

    The high part of a hash names its bin, so the first hash of each run of equal bins is
    that bin's minimum. Empty bins copy the first filled bin of their own probe sequence.
    """
    hashes = np.concatenate(sets)
    cell = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    cell += np.repeat(np.arange(len(sets)) * bins, [len(s) for s in sets])
    heads = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    signature = np.zeros(len(sets) * bins, np.uint64)
    filled = np.zeros(len(sets) * bins, bool)
    signature[cell[heads]] = hashes[heads]
    filled[cell[heads]] = True
    signature, filled = signature.reshape(len(sets), bins), filled.reshape(len(sets), bins)
    for bin_no, order in enumerate(_probe_order(bins)):
        empty = np.flatnonzero(~filled[:, bin_no])
        source = order[filled[empty][:, order].argmax(axis=1)]
        signature[empty, bin_no] = signature[empty, source]
    return signature


def _band_keys(sets: list[np.ndarray]) -> list[np.ndarray | None]:
    """Per set one key for each band of its signature; none for an empty set."""
    full = [s for s in sets if len(s)]
    if not full:
        return [None] * len(sets)
    bands = _signatures(full, BANDS * ROWS).reshape(len(full), BANDS, ROWS)
    keys = iter(mix((bands * odd_weights(ROWS, 3)).sum(axis=2, dtype=np.uint64)).view(np.int64))
    return [next(keys) if len(s) else None for s in sets]


def _set_key(shingles: np.ndarray) -> bytes:
    """128-bit name of a shingle set."""
    parts = [mix(shingles + np.uint64(k)).sum(dtype=np.uint64) + np.uint64(len(shingles)) for k in (1, 2)]
    return b"".join(int(p).to_bytes(8, "big") for p in parts)


def _marks(shingles: np.ndarray) -> np.ndarray:
    """Bit table of a set: every shingle sets the bit that the high part of its hash names."""
    bits = np.zeros(MARKS * 64, bool)
    bits[((shingles >> np.uint64(32)) * np.uint64(len(bits)) >> np.uint64(32)).astype(np.int64)] = True
    return np.packbits(bits).view(np.int64)


def _signature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            sets = shingle_sets(part.column("text"), SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("row"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_key(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array(_band_keys(sets), pa.list_(pa.int64())),
                ],
                ["doc_id", "row", "n_shingles", "class", "bands"],
            )


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets of the classes."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            own = list(zip(part.column("class").to_pylist(), shingle_sets(part.column("text"), SHINGLE_WORDS), strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([name for name, _ in own], pa.binary()),
                    pa.array([s.view(np.int64) for _, s in own], pa.list_(pa.int64())),
                    pa.array([_marks(s) for _, s in own], pa.list_(pa.int64())),
                ],
                ["class", "shingles", "marks"],
            )


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets overlap enough."""
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", common.alias("common"), (F.size("sa") + F.size("sb")).alias("total"))
        .where(100 * F.col("common") >= SIMILAR_PERCENT * (F.col("total") - F.col("common")))
        .select("a", "b")
    )


def _fits(size: str, other: str) -> Column:
    """Whether sets of these sizes can overlap enough at all."""
    return 100 * F.least(size, other) >= SIMILAR_PERCENT * F.greatest(size, other)


def _may_overlap(size: str, marks: str, other_size: str, other_marks: str) -> Column:
    """Whether bit tables allow a link. A bit that the other table lacks is a shingle not shared."""
    missing = sum(F.bit_count(F.col(marks)[i].bitwiseAND(F.bitwise_not(F.col(other_marks)[i]))) for i in range(MARKS))
    common = F.col(size) - missing
    return 100 * common >= SIMILAR_PERCENT * (F.col(size) + F.col(other_size) - common)


def _star_pairs(members: DataFrame) -> DataFrame:
    """Pairs of bucket members with their bucket's hub, the one of the smallest component.

    The hub is found by an aggregate, which combines before the shuffle.
    """
    hub = F.min(F.struct("rank", F.xxhash64("class", "band").alias("draw"), "class", "size", "root"))
    hubs = members.groupBy("band", "key").agg(hub.alias("hub")).select(
        "band", "key", *[F.col(f"hub.{c}").alias(f"hub_{c}") for c in ("class", "size", "root")]
    )
    return (
        members.join(hubs, ["band", "key"])
        .where(_fits("size", "hub_size") & (F.col("root") != F.col("hub_root")))
        .select(F.least("class", "hub_class").alias("a"), F.greatest("class", "hub_class").alias("b"))
        .distinct()
    )


def _remaining_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs across components that share a bucket and that the components' shingles allow."""
    members = members.join(sets.select("class", "marks"), "class")
    together = F.array(*[F.bit_or(F.col("marks")[i]) for i in range(MARKS)])
    present = members.groupBy("band", "key", F.col("root").alias("other"), F.col("rank").alias("other_rank")).agg(
        F.min("size").alias("least"), F.max("size").alias("most"), together.alias("other_marks")
    )
    sizes_meet = (100 * F.col("size") >= SIMILAR_PERCENT * F.col("least")) & (100 * F.col("most") >= SIMILAR_PERCENT * F.col("size"))
    outside = (
        members.join(present, ["band", "key"])
        .where(sizes_meet & (F.struct("rank", "root") < F.struct("other_rank", "other")))
        .where(_may_overlap("size", "marks", "least", "other_marks"))
        .select("class", "size", "other")
        .distinct()
    )
    outside = materialize(outside, "outside")
    rooted = members.select("class", "size", "root").distinct()
    targets = rooted.join(outside.select(F.col("other").alias("root")).distinct(), "root")
    pooled = (
        targets.join(sets, "class")
        .select(F.col("root").alias("other"), F.explode("shingles").alias("shingle"))
        .distinct()
    )
    least = targets.groupBy(F.col("root").alias("other")).agg(F.min("size").alias("least_size"))
    overlap = (
        outside.join(sets, "class")
        .select("class", "size", "other", F.explode("shingles").alias("shingle"))
        .join(pooled, ["other", "shingle"])
        .groupBy("class", "size", "other")
        .agg(F.count("*").alias("common"))
    )
    allowed = (
        overlap.join(least, "other")
        .where(100 * F.col("common") >= SIMILAR_PERCENT * (F.col("size") + F.col("least_size") - F.col("common")))
        .select("class", "other")
    )
    inner = members.select(
        "band", "key", *[F.col(c).alias(f"other_{c}") for c in ("class", "size", "marks")], F.col("root").alias("other")
    )
    return (
        members.join(allowed, "class")
        .join(inner, ["band", "key", "other"])
        .where(_fits("size", "other_size"))
        .where(_may_overlap("size", "marks", "other_size", "other_marks"))
        .select(F.least("class", "other_class").alias("a"), F.greatest("class", "other_class").alias("b"))
        .distinct()
    )


def _unfinished(members: DataFrame) -> DataFrame:
    """Members of buckets that still hold more than one component."""
    mixed = (
        members.groupBy("band", "key")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"))
        .where("low <> high")
        .select("band", "key")
    )
    return members.join(mixed, ["band", "key"])


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members with their component so far as ``root`` and its number of classes as ``rank``."""
    counts = roots.groupBy("root").agg(F.count("*").alias("new_rank"))
    named = roots.join(counts, "root").select(F.col("node").alias("class"), F.col("root").alias("new_root"), "new_rank")
    return (
        members.join(named, "class", "left")
        .withColumn("root", F.coalesce("new_root", "class"))
        .withColumn("rank", F.coalesce("new_rank", "rank"))
        .drop("new_root", "new_rank")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the near-duplicate component it belongs to.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_shingles`` (set size), ``component_id`` (smallest ``doc_id`` that links reach, the
    row's own included) and ``kept`` (the row has that id).

    A null or blank text has an empty set and is linked with nothing. Rows that repeat a
    ``doc_id`` are compared like other rows, and all rows with the component's id are kept.
    A null ``doc_id`` never names a component unless no member has an id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # a row is known by 96 bits of its id and text, so that ids may be missing or repeat
    row = F.struct(F.xxhash64("doc_id", "text").alias("a"), F.hash("text", "doc_id").alias("b"))
    texts = docs.select("doc_id", "text", row.alias("row"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    signed = materialize(
        texts.mapInArrow(
            _signature_batches, f"doc_id {id_type}, row struct<a: bigint, b: int>, n_shingles bigint, class binary, bands array<bigint>"
        ),
        "signatures",
    )
    classes = (
        signed.where("class is not null")
        .groupBy("class")
        .agg(F.min("doc_id").alias("first_id"), F.min("row").alias("row"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    )
    # forty rows per class are shuffled here, so they hold nothing that can be added later
    buckets = classes.select("class", "size", F.posexplode("bands").alias("band", "key"))
    shared = buckets.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1").select("band", "key")
    members = materialize(
        buckets.join(shared, ["band", "key"]).withColumns({"root": F.col("class"), "rank": F.lit(1).cast("bigint")}), "buckets"
    )

    candidates = classes.select("class", "row").join(members.select("class").distinct(), "class")
    sets = materialize(
        texts.join(candidates, "row").dropDuplicates(["row"]).select("class", "text").mapInArrow(
            _set_batches, "class binary, shingles array<bigint>, marks array<bigint>"
        ),
        "shingles",
    )
    links = materialize(_similar(_star_pairs(members), sets), "similar")
    roots = components(links)
    left = materialize(_unfinished(_with_roots(members, roots)), "buckets")
    links = _similar(_remaining_pairs(left, sets), sets)
    roots = components(roots.select(F.col("root").alias("a"), F.col("node").alias("b")).union(links))
    named = classes.join(roots, F.col("class") == F.col("node"), "left").select(
        "class", "first_id", F.coalesce("root", "class").alias("root")
    )
    named = materialize(named, "classes")
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = named.join(least, "root").select("class", "component_id")
    component = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        signed.join(labels, "class", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(table_path(table_dir, "documents")))
