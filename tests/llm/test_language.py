"""Words and chains of the language operator."""

import numpy as np
import pyarrow as pa

from trestle.llm.language import RUN, ChainModel, features, text_words
from trestle.llm.sampling import samples_by_group


def test_every_letter_of_a_long_word_counts():
    for place in range(60):
        word = "x" * place + "q" + "x" * (60 - place)
        data, begins, lengths, bounds = text_words(pa.array([word, "x" * 61]))
        ids = features(data, begins, lengths)
        assert bounds.tolist() == [0, 8, 16] and (ids[:8] != ids[8:]).any()


def test_long_words_are_cut_between_characters():
    text = "日本語の文章にはスペースがありません abc"
    data, begins, lengths, bounds = text_words(pa.array([text, None, "", "é" * 30]))
    found = [bytes(data[b : b + n]).decode() for b, n in zip(begins, lengths, strict=True)]
    assert "".join(found) == text.replace(" ", "") + "é" * 30
    assert lengths.max() <= 10 and bounds.tolist()[1:4] == [bounds[1]] * 3


def test_chains_hand_on_their_state():
    model = ChainModel(["a", "b"])
    data, begins, lengths, _ = text_words(pa.array(["aa"]))
    model.weights[features(data, begins, lengths)[0, 0], 0] = 6.0  # the word's first two letters
    plain = model.text_shares(pa.array(["zz " * 10]))[0]
    after = model.text_shares(pa.array(["aa " * RUN + "zz " * 10]))[0] * (RUN + 10) - [RUN, 0]
    before = model.text_shares(pa.array(["zz " * RUN + "aa " * 10]))[0] * (RUN + 10) - [10, 0]
    assert np.allclose(plain, 0.5)
    assert after[0] > 5.5 and before[0] > RUN / 2 + 0.5


def test_samples_by_group_are_bounded_and_fixed(spark):
    rows = [(f"t{i % 900}", "en" if i % 3 else "de") for i in range(3000)] + [("x", "fr")]
    found = samples_by_group(spark.createDataFrame(rows, "text string, lang string"), "lang", *["text"] * 2, 50)
    again = samples_by_group(spark.createDataFrame(rows[::-1], "text string, lang string").repartition(7), "lang", *["text"] * 2, 50)
    assert found == again and found["fr"] == ["x"]
    assert all(40 <= len(set(found[g])) == len(found[g]) <= 50 for g in ("en", "de"))
