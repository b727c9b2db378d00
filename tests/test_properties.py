"""Properties on generated inputs: age parsing and the id pattern against plain rules, table diff against multiset counts."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableforge.functions.text import WHITE_SPACE
from tableforge.operators.compare import table_diff
from tableforge.operators.reshape import parse_years

MAX_LONG = 2**63 - 1
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])

age_texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789-  \t x٣", max_size=8),
    st.from_regex(r"\A[0-9]{1,2}-[0-9]{1,3}\Z"),
    st.integers(min_value=0, max_value=10**20).map(str),
)


def _years(text):
    if text is None:
        return None
    head = text.split("-", 1)[0].strip(WHITE_SPACE)
    if head and all(c in "0123456789" for c in head) and int(head) <= MAX_LONG:
        return int(head)
    return None


@SETTINGS
@given(st.lists(age_texts, max_size=20))
def test_parse_years_follows_the_plain_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, age string")
    got = {r["i"]: r["y"] for r in df.select("i", parse_years(F.col("age")).alias("y")).collect()}
    assert got == {i: _years(t) for i, t in enumerate(texts)}


rows = st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(min_value=0, max_value=2)))


@SETTINGS
@given(st.lists(rows, max_size=12), st.lists(rows, max_size=12))
def test_table_diff_counts_copies_both_ways(spark, expected, actual):
    schema = "name string, n int"
    got = Counter()
    for r in table_diff(spark.createDataFrame(expected, schema), spark.createDataFrame(actual, schema)).collect():
        got[(r["side"], r["name"], r["n"])] += r["copies"]
    want = Counter()
    left, right = Counter(expected), Counter(actual)
    for row in set(left) | set(right):
        if left[row] > right[row]:
            want[("missing", *row)] = left[row] - right[row]
        elif right[row] > left[row]:
            want[("unexpected", *row)] = right[row] - left[row]
    assert got == want


ids = st.one_of(
    st.none(),
    st.from_regex(r"\APLY[0-9]{8}\Z"),
    st.text(alphabet="PLYply0123456789\n ٣", max_size=13),
    st.integers(min_value=0, max_value=10**10).map(lambda n: f"PLY{n:08d}"),
)
