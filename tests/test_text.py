"""Tag and summary cleaning, tokens and metadata on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from tagloom.functions import metadata as M
from tagloom.functions import text as X

TAG_CASES = [
    ("Slow Burn", ["Slow_Burn"], ["slow_burn"]),
    ("Hurt/Comfort", ["Hurt_Comfort"], ["hurt_comfort"]),
    ("draco MALFOY", [], []),
    ("Weasley", [], []),
    ("AU", [], []),
    ("Malfoy Manor", ["Manor"], ["manor"]),
    ("Harry Malfoy", ["Harry"], ["harry"]),
    ("The Potters", ["The_Potters"], ["the_potters"]),
    ("Ron Weasley/Luna Lovegood", ["Ron__Luna"], ["ron__luna"]),
    ("Setting - Modern", ["Setting_-_Modern"], ["setting_", "_modern"]),
    ("8th Year", ["8th_Year"], ["th_year"]),
    ("a b c d e f", ["a_b_c_d_e_f"], ["a_b_c_d_e_f"]),
    ("a b c d e f g", [], []),
    ("  Ginny  Weasley　", [], []),
    ("   ", [], []),
    ("Café Crème", ["Café_Crème"], ["caf", "_cr", "me"]),
]


@pytest.mark.parametrize("raw,cleaned,tokens", TAG_CASES)
def test_clean_tags_and_tokens(spark, raw, cleaned, tokens):
    row = spark.createDataFrame([(raw,)], "t string").select(
        X.clean_tags(F.array("t")).alias("c")).select(
        "c", X.tag_tokens(F.col("c")).alias("k")).first()
    assert row["c"] == cleaned
    assert row["k"] == tokens


def test_clean_tags_keeps_order_case_and_repeats(spark):
    row = spark.createDataFrame([("Fluff | angst | Fluff | fluff",)], "t string").select(
        X.clean_tags(X.split_tag_string(F.col("t"))).alias("c")).first()
    assert row["c"] == ["Fluff", "angst", "Fluff", "fluff"]


SUMMARY_CASES = [
    (None, ""),
    ("", ""),
    ("a" * 25, ""),
    ("a" * 25 + "\n", ""),
    ("a" * 26, "a" * 26),
    ("\nShort.\n", "Short."),
    ("I am bad at summaries but give this a try", ""),
    ("  i suck at summaries so just read it please", ""),
    ("Honestly I suck at summaries, so read on", "Honestly I suck at summaries, so read on"),
    ("Nobody could foresee notes arriving by owl", ""),
    ("A long story; what it  says is on the tin really", ""),
    ("  Padded with no-break spaces and long enough ", "Padded with no-break spaces and long enough"),
]


@pytest.mark.parametrize("raw,cleaned", SUMMARY_CASES)
def test_clean_summary(spark, raw, cleaned):
    got = spark.createDataFrame([(raw,)], "s string").select(X.clean_summary(F.col("s"))).first()[0]
    assert got == cleaned


def test_summary_terms(spark):
    got = spark.createDataFrame([("A café, a fox",)], "s string").select(
        X.with_bigrams(X.summary_tokens(F.col("s")))).first()[0]
    assert got == ["café", "fox", "café fox"]


def test_strip_matches_python(spark):
    samples = ["  x  ", "\x1c\x1dy\x1e\x1f", "\x85z ", " \t\n", "no padding"]
    got = [r[0] for r in spark.createDataFrame([(s,) for s in samples], "s string")
           .select(X.strip(F.col("s"))).collect()]
    assert got == [s.strip() for s in samples]


@pytest.mark.parametrize("words,bucket", [(None, 0.0), (0, 0.0), (-5, 0.0), (5000, 0.0), (5001, 1 / 3),
                                          (30000, 1 / 3), (30001, 2 / 3), (100000, 2 / 3), (100001, 1.0)])
def test_length_bucket(spark, words, bucket):
    got = spark.createDataFrame([(words,)], "w int").select(M.length_bucket(F.col("w"))).first()[0]
    assert got == pytest.approx(bucket)


def test_metadata_of_sample_record(spark):
    row = spark.createDataFrame([(5000, True, "General Audiences")], "w int, c boolean, r string").select(
        *M.metadata_columns(F.col("w"), F.col("c"), F.col("r"))).first()
    assert list(row) == [0.0, 1.0, 1.0, 0.0, 0.0, 0.0]


def test_split_commas(spark):
    rows = [("B, C ,",), ("",), (" , ,",), (None,), ("a,A",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(X.split_commas(F.col("t"))).collect()]
    assert got == [["B", "C"], [], [], None, ["a", "A"]]
