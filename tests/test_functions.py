"""Number parsing, hex words and exact wide arithmetic against Python ints."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lpretain.functions.hexwords import address_of, data_word, int_text, signed_long, uint_text
from lpretain.functions.numbers import read_long
from lpretain.functions.wide import limbs_positive, limbs_to_text, negate_text, to_limbs


def test_read_long_forms(spark):
    rows = [("12",), ("12.0",), ("0x1f",), ("0X10",), (None,), ("",), ("None",), ("nan",), ("1.5",),
            ("0xzz",), ("99999999999999999999",), ("0x8000000000000000",), (" 7 ",), ("-3",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(read_long("v")).collect()]
    assert got == [12, 12, 31, 16, None, None, None, None, None, None, None, None, 7, -3]


def test_words_and_signs(spark):
    ones = "f" * 64
    min_signed = "8" + "0" * 63
    tick = "f" * 58 + "f2764c"
    df = spark.createDataFrame([(ones,), (min_signed,), (tick,), ("",), ("00ff",)], "w string")
    out = df.select(uint_text("w").alias("u"), int_text("w").alias("s"), signed_long(F.col("w")).alias("l")).collect()
    assert out[0]["u"] == str(2**256 - 1) and out[0]["s"] == "-1" and out[0]["l"] == -1
    assert out[1]["s"] == str(-(2**255)) and out[1]["l"] is None
    assert out[2]["l"] == -887220
    assert out[3]["u"] == "0" and out[3]["l"] == 0
    assert out[4]["u"] == "255" and out[4]["l"] == 255


def test_word_past_end_and_cut_short(spark):
    data = "0x" + "00" * 31 + "05" + "abc"
    df = spark.createDataFrame([(data,)], "data string")
    r = df.select(
        uint_text(data_word("data", 0)).alias("w0"), uint_text(data_word("data", 1)).alias("w1"),
        uint_text(data_word("data", 2)).alias("w2"), address_of(data_word("data", 2)).alias("a2"),
    ).first()
    assert (r["w0"], r["w1"], r["w2"], r["a2"]) == ("5", str(0xABC), "0", None)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-(2**256) + 1, max_value=2**256 - 1), min_size=1, max_size=12))
def test_limb_sums_equal_python(spark, values):
    df = spark.createDataFrame([(str(v),) for v in values], "t string")
    hi, mid, lo = to_limbs(F.col("t"))
    agg = df.agg(F.sum(hi).alias("h"), F.sum(mid).alias("m"), F.sum(lo).alias("l"))
    r = agg.select(limbs_to_text(F.col("h"), F.col("m"), F.col("l")).alias("s"),
                   limbs_positive(F.col("h"), F.col("m"), F.col("l")).alias("p")).first()
    assert r["s"] == str(sum(values))
    assert r["p"] == (sum(values) > 0)


def test_limb_edge_cases(spark):
    cases = [[2**128 - 1, -(2**128 - 1)], [10**26, -1], [0], [-(10**52)], [10**52, -(10**52) - 1]]
    for values in cases:
        df = spark.createDataFrame([(str(v),) for v in values], "t string")
        hi, mid, lo = to_limbs(F.col("t"))
        r = df.agg(F.sum(hi).alias("h"), F.sum(mid).alias("m"), F.sum(lo).alias("l")).select(
            limbs_to_text(F.col("h"), F.col("m"), F.col("l"))).first()[0]
        assert r == str(sum(values)), values


def test_negate_text(spark):
    df = spark.createDataFrame([("0",), ("5",), ("-5",), (str(2**256 - 1),)], "t string")
    assert [r[0] for r in df.select(negate_text(F.col("t"))).collect()] == ["0", "-5", "5", str(-(2**256 - 1))]


def test_random_words_roundtrip(spark):
    rng = random.Random(7)
    values = [rng.randrange(0, 2**256) for _ in range(200)]
    df = spark.createDataFrame([(format(v, "064x"),) for v in values], "w string")
    got = df.select(uint_text("w"), int_text("w")).collect()
    for v, (u, s) in zip(values, got):
        assert int(u) == v
        assert int(s) == (v - 2**256 if v >= 2**255 else v)
