"""The JVM keyword fold equals the plain-Python definition, including odd input."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tvlens.functions.text import fold_keyword, fold_text

# made-up keywords for the test: tone marks, đ, run-together words, odd spaces, emoji, Hangul
SAMPLES = ["Người Phán Xử", "nguoi phan xu", "  ĐẤT   rừng\tphương nam ", "PhimHànQuốc", "", " ",
           " vtv3　", "🔥 hot", "런닝맨", "Łódź", None, "á", "ﬁlm"]


def fold_all(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "k string")
    return [r[0] for r in df.select(fold_keyword("k")).collect()]


def test_fold_matches_python(spark):
    assert fold_all(spark, SAMPLES) == [fold_text(s) for s in SAMPLES]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_fold_property(spark, values):
    assert fold_all(spark, values) == [fold_text(v) for v in values]
