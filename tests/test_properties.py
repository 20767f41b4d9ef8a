import brute_ingest as bi
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailyard.functions.frames import add_positions
from mailyard.functions.numbers import rate
from mailyard.functions.text import strip
from mailyard.operators.ingest import phone_invalid, phone_normalized

SETTINGS = dict(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

WHITESPACE = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0        　"


@settings(**SETTINGS)
@given(
    rows=st.lists(st.tuples(st.integers(0, 3), st.integers(-50, 50)), min_size=1, max_size=60, unique=True),
    parts=st.integers(1, 7),
    small=st.sampled_from([0, 5, 1000]),
)
def test_positions_do_not_depend_on_partitioning(spark, rows, parts, small):
    # small=0 sends every group through the range-partitioned path, 5 mixes both paths.
    df = spark.createDataFrame(rows, "g int, k int").repartition(3)
    got = {
        (r.g, r.k): r.position
        for r in add_positions(
            df, [F.col("k").desc()], group_cols=["g"], num_partitions=parts, small_group_rows=small
        ).collect()
    }
    want = {}
    for g in {g for g, _ in rows}:
        for i, k in enumerate(sorted((k for gg, k in rows if gg == g), reverse=True), start=1):
            want[(g, k)] = i
    assert got == want
    flat = {r.k: r.position for r in add_positions(df.where("g = 0"), [F.col("k").asc()], small_group_rows=small).collect()}
    assert flat == {k: i for i, k in enumerate(sorted(k for g, k in rows if g == 0), start=1)}


@settings(**SETTINGS)
@given(texts=st.lists(st.text(alphabet=st.sampled_from(list(WHITESPACE) + list("ab,é@.")), max_size=12), min_size=1, max_size=40))
def test_strip_equals_python_strip(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.s for r in df.select("i", strip(F.col("t")).alias("s")).orderBy("i").collect()]
    assert got == [t.strip() for t in texts]


@settings(**SETTINGS)
@given(pairs=st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**6)), min_size=1, max_size=80))
def test_rate_equals_python_round(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a long, b long")
    got = [r.r for r in df.select("i", rate(F.col("a"), F.col("b")).alias("r")).orderBy("i").collect()]
    assert got == [0.0 if b == 0 else round((a / b) * 100, 2) for a, b in pairs]


@settings(**SETTINGS)
@given(phones=st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("0123456789+-() .\tx１")), max_size=16)), min_size=1, max_size=40))
def test_phone_rules_equal_plain_rule(spark, phones):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(phones)], "i int, p string")
    got = [
        (r.n, r.bad)
        for r in df.select("i", phone_normalized(F.col("p")).alias("n"), phone_invalid(F.col("p")).alias("bad"))
        .orderBy("i")
        .collect()
    ]
    assert got == [bi.phone_norm(p) for p in phones]


@settings(**SETTINGS)
@given(
    rows=st.lists(st.tuples(st.integers(-100, 100), st.integers(0, 1000)), min_size=1, max_size=50, unique_by=lambda r: r[0]),
    parts=st.integers(1, 6),
)
def test_running_total_before(spark, rows, parts):
    from mailyard.functions.frames import running_total_before

    df = spark.createDataFrame(rows, "k int, v long")
    got = {r.k: r.total_before for r in running_total_before(df, [F.col("k").asc()], "v", num_partitions=parts).collect()}
    want, acc = {}, 0
    for k, v in sorted(rows):
        want[k] = acc
        acc += v
    assert got == want
