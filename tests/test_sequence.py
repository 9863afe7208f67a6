import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trestle.operators.sequence import expand_in_order, number_rows, rolling_mean

rows_strategy = st.lists(
    st.tuples(st.integers(0, 10_000), st.sampled_from(["a", "b", "c", None]), st.integers(-50, 50)),
    min_size=1,
    max_size=60,
    unique_by=lambda r: r[0],
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, partitions=st.integers(1, 9))
def test_number_rows_matches_brute_force(spark, rows, partitions):
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    got = {
        r.seq: (r.ordinal, r.key_ordinal, r.prior_max)
        for r in number_rows(df, ["seq"], key="key", prior_max_of="v", partitions=partitions).collect()
    }
    want, seen, top = {}, {}, None
    for m, (seq, key, v) in enumerate(sorted(rows), start=1):
        seen[key] = seen.get(key, 0) + 1
        want[seq] = (m, seen[key], top)
        top = v if top is None else max(top, v)
    assert got == want


def test_later_rows_of_each_key(spark):
    keys = ["a", "b", "a", None, "a", "b", None, "c"]
    df = spark.createDataFrame(list(enumerate(keys)), "seq long, key string")
    found = {r.seq: r.key_later for r in number_rows(df, ["seq"], key="key", partitions=3, later=True).collect()}
    assert found == {i: keys[i + 1 :].count(key) for i, key in enumerate(keys)}


def test_mean_at_the_row_before_reaches_over_blocks(spark):
    speeds = {key: [random.Random(key).randint(0, 200) for _ in range(size)] for key, size in (("a", 40), ("b", 1), ("c", 9))}
    rows = [(key, i, v) for key, values in speeds.items() for i, v in enumerate(values, 1)]
    found = rolling_mean(spark.createDataFrame(rows, "key string, place long, v long"), "key", "place", "v", 4, block=8, previous=True)
    mean = lambda key, i: sum(speeds[key][max(i - 4, 0) : i]) / min(i, 4) if i else None
    assert sorted((r.key, r.place, r.rolling_avg, r.previous_avg) for r in found.collect()) == [
        (key, i, mean(key, i), mean(key, i - 1)) for key, i, _ in rows
    ]


def test_reports_expand_in_order_after_the_only_shuffle(spark, capsys):
    draw = random.Random(3)
    keys = [draw.choice("abcd") for _ in range(997)]
    rows = []
    for i, key in enumerate(keys, 1):
        end = next((j for j in range(i + 1, len(keys) + 1) if keys[j - 1] == key), len(keys) + 1) - 1
        if -(-i // 10) * 10 <= end // 10 * 10:
            rows.append((key, i, i * 7 if i % 10 == 0 else None, -(-i // 10) * 10, end // 10 * 10))
    spans = spark.createDataFrame(rows, "key string, i bigint, stamp bigint, _lo bigint, _hi bigint")
    found = expand_in_order(spans, "key", "stamp", 10, reports=4, lines=50)
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning(_block") == 1
    latest = lambda m, key: max(i for i in range(1, m + 1) if keys[i - 1] == key)
    expected = [(m, key, latest(m, key), m * 7) for m in range(10, 998, 10) for key in sorted(set(keys[:m]))]
    assert [(r.message_count, r.key, r.i, r.stamp) for r in found.collect()] == expected
