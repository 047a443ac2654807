"""Properties of surrogate keys and history that must hold for any input."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.operators.keys import assign_keys

values = st.lists(st.one_of(st.none(), st.text(alphabet="abcXYZ é", max_size=4)), min_size=0, max_size=30, unique=True)


@settings(max_examples=6, deadline=None)
@given(values=values, parts=st.integers(min_value=1, max_value=9))
def test_keys_equal_row_number_over_the_natural_key(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "k string")
    got = [(r.id, r.k) for r in assign_keys(df, ["k"], "id", num_partitions=parts).orderBy("id").collect()]
    present = sorted(v for v in values if v is not None)
    want = present + ([None] if None in values else [])
    assert got == list(enumerate(want, start=1))
