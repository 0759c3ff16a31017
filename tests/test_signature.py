"""Message signatures: fixed vectors, and agreement with a plain-Python masker."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from failscope.functions.signature import MASK_RULES, mask, signature
from failscope.functions.text import has_text, message_value, null_if_token

# (input, expected signature, what the vector pins)
VECTORS = [
    ("Timeout after 30 s", "timeout after <num> s", "lower case and numbers"),
    ("Run timeout of 2100000ms exceeded", "run timeout of 2100000ms exceeded", "digits joined to letters stay"),
    ('project="my-app" failed', "project <project> failed", "double-quoted project"),
    ("Project: 'svc' failed", "project <project> failed", "single-quoted project"),
    ("[Project open error dialog]", "[project <project> error dialog]", "eats an ordinary word"),
    ("projection failed", "project <project> failed", "no boundary after the keyword"),
    ("project is up", "project is up", "bare name needs 3 characters"),
    ("run e2e_orders_v2 vs e2e_ab", "run <project> vs e2e_ab", "e2e suffix needs 4 characters"),
    ("project _tmp1 locked", "project <project> locked", "leading underscore"),
    ("id 123e4567-e89b-42d3-a456-426614174000", "id <uuid>", "uuid version 4"),
    ("id 123e4567-e89b-72d3-a456-426614174000", "id <hex>-e89b-72d3-a456-<num>", "uuid version 7 is missed"),
    ("host 999.1.1.1:8080", "host <ip>:<num>", "no range check on addresses"),
    ("delta -3.14", "delta -<num>.<num>", "sign and point stay"),
    ("12345678 DEADBEEF 0xdeadbeef abc1234", "<num> <hex> 0xdeadbeef abc1234", "numbers before hex"),
    ("got 'abc'", "got 'abc'", "short quoted text stays"),
    ("got '7'", "got <str>", "quoted length measured after masking"),
    ("doesn't exist, can't click", "doesn<str>t click", "apostrophes pair up"),
    ("'a' and 'b'", "'a<str>b'", "a closing quote can open a match"),
    ('got "ab\ncd"', 'got "ab cd"', "quotes do not cross a newline"),
    ("a\\\\\\\\b", "a\\\\b", "four backslashes become two"),
    ("\t A \n B ", "a b", "whitespace collapses"),
    (None, "", "null gives empty"),
    ("a b", "a b", "no-break space is whitespace"),
    ("a\u001fb", "a b", "information separators are whitespace"),
    ("é123", "é123", "no boundary after an accented letter"),
    ("code ٤٢", "code <num>", "Arabic-Indic digits are digits"),
]


def test_vectors(spark):
    df = spark.createDataFrame([(i, v[0]) for i, v in enumerate(VECTORS)], "i int, m string")
    got = {r.i: r.s for r in df.select("i", signature("m").alias("s")).collect()}
    for i, (text, expected, why) in enumerate(VECTORS):
        assert got[i] == expected, why
        assert brute.sig(text) == expected, why


def test_rules_are_ordered_and_named():
    names = [n for n, _, _ in MASK_RULES]
    assert names == ["project_token", "e2e_token", "project_name", "uuid", "ip", "number", "hex", "quoted"]


def test_single_mask(spark):
    df = spark.createDataFrame([("x 10.0.0.1 y",)], "m string")
    assert df.select(mask(F.col("m"), "ip")).first()[0] == "x <ip> y"


def test_missing_value_words_and_blank_text(spark):
    # Made-up cells covering every missing-value word and some near misses.
    cells = ["NA", " NA", "na", "None", "", "null", "NULL", "n/a", "#N/A", "ok", " \t ", " ", "x"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    out = df.select(null_if_token("c").alias("n"), has_text("c").alias("t"), message_value("c").alias("m")).collect()
    for cell, row in zip(cells, out):
        assert row.n == brute.clean(cell)
        assert row.m == brute.message(cell)
        assert row.t == (cell.strip() != "")


# Text built from fragments that exercise every mask, plus Unicode digits and spaces.
FRAGMENTS = st.sampled_from(
    [
        "Project", "project=", "'svc'", '"my app"', "e2e_abcd_1", "_tmp1", "123e4567-e89b-42d3-a456-426614174000",
        "10.0.0.1", "42", "DEADBEEF12", "0x1f", "'7'", "don't", "\\\\", "\t", "\n", " ", " ", "٣",
        "é", "ж", "テ", "x", "Error:", ":", "-", ".", "(", ")",
    ]
)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(FRAGMENTS, min_size=0, max_size=12).map("".join), min_size=1, max_size=20))
def test_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    got = [r[0] for r in df.select(signature("m")).collect()]
    assert got == [brute.sig(t) for t in texts]


def test_null_words_by_name_and_by_column_agree(spark):
    # Made-up cells; the column name carries a backtick on purpose.
    cells = ["NA", " NA", "null", "", "x", None, "#N/A N/A", "n/a"]
    df = spark.createDataFrame([(c,) for c in cells], "`odd``name` string")
    by_name = [r[0] for r in df.select(null_if_token("odd`name")).collect()]
    by_col = [r[0] for r in df.select(null_if_token(F.col("`odd``name`"))).collect()]
    assert by_name == by_col == [brute.clean(c) for c in cells]
