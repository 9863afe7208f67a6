import numpy as np

from trestle.llm import near_duplicates
from trestle.llm.words import mix


def test_empty_bins_copy_the_first_filled_one_they_probe():
    draw, bins = np.random.default_rng(5), 12
    sets = [np.unique(draw.integers(0, 2**64, n, dtype=np.uint64)) for n in (1, 2, 3, 9, 60)]
    for row, shingles in zip(near_duplicates._signatures(sets, bins), sets, strict=True):
        least = {}
        for value in map(int, shingles):
            cell = (value >> 32) * bins >> 32
            least[cell] = min(value, least.get(cell, value))
        for bin_no in range(bins):
            source, attempt = bin_no, 0
            while source not in least:
                attempt += 1
                start = (bin_no * 0x9E3779B97F4A7C15 + attempt) % 2**64
                source = int(mix(np.array([start], np.uint64))[0]) % bins
            assert row[bin_no] == least[source]


def test_bucket_rows_hold_no_place_of_their_text(spark, monkeypatch):
    stored, keep = {}, near_duplicates.materialize

    def materialize(df, label):
        stored.setdefault(label, df.columns)
        return keep(df, label)

    monkeypatch.setattr(near_duplicates, "materialize", materialize)
    texts = ["one two three four five six seven", "one two three four five six seven", "", None, "other words of no such kind at all"]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(0, 0), (1, 0), (2, 2), (3, 3), (4, 4)]
    assert set(stored["buckets"]) == {"class", "size", "band", "key", "root", "rank"}
