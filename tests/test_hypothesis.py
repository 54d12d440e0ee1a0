"""Property tests against plain-Python brute force, on random small inputs."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhouse.functions.text import COUNTRY_ALIASES, normalize_country
from tallyhouse.operators.dedupe import keep_version

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from([None, "a", "b", "c"])
# Rows that share key and order value are copies, as the landed tables promise.
rows = st.lists(st.tuples(keys, st.integers(0, 5)), max_size=30)


def brute_keep(data, keep):
    best = {}
    for k, o in data:
        if k not in best or (o > best[k] if keep == "last" else o < best[k]):
            best[k] = o
    return Counter((k, o, f"{k}-{o}") for k, o in best.items())


@SETTINGS
@given(data=rows, keep=st.sampled_from(["first", "last"]))
def test_keep_version_matches_brute_force(spark, data, keep):
    full = [(k, o, f"{k}-{o}") for k, o in data]
    df = spark.createDataFrame(full, "k string, o int, payload string").repartition(3)
    got = Counter(tuple(r) for r in keep_version(df, "k", "o", keep).collect())
    assert got == brute_keep(data, keep)


space = st.sampled_from([" ", "\t", "\n", "\u00a0", "\u2003", "\u3000", "\x1c", "\x1f", "\x0b", "\u2028"])
words = st.sampled_from(["de", "DE", "Germany", "germany", "in", "India", "france", "fr", "Brazil", "", "x y"])
texts = st.builds(lambda a, w, b: a + w + b, st.text(space, max_size=3), words, st.text(space, max_size=3))


def brute_country(value):
    if value is None:
        return "UNKNOWN"
    key = value.strip().lower()
    return COUNTRY_ALIASES.get(key, key.upper())


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), texts), min_size=1, max_size=12))
def test_country_matches_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r.n for r in df.select(normalize_country("c").alias("n")).collect()]
    assert got == [brute_country(v) for v in values]


@SETTINGS
@given(amounts=st.lists(st.decimals(min_value=-99999, max_value=99999, places=3, allow_nan=False,
                                    allow_infinity=False), min_size=1, max_size=15))
def test_conform_rounds_money_half_away_from_zero(spark, amounts):
    from decimal import ROUND_HALF_UP, Decimal

    from tallyhouse import schemas
    from tallyhouse.functions.values import conform

    df = spark.createDataFrame([(str(a),) for a in amounts], "cost_price string")
    got = [r.cost_price for r in conform(df, schemas.RAW_PRODUCTS).collect()]
    assert got == [Decimal(a).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for a in amounts]
