"""Test fuzzy string matching against a brute-force comparison of all pairs."""

from itertools import product

from streamguard.functions.spelling import normalize_name
from streamguard.operators.similarity import join_within_one_edit
from tests.queries.expectations import edit_distance_within_one
from tests.support import assert_rows_equal, make_dataframe


def test_join_returns_each_pair_within_one_edit_once(spark):
    short_texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("a\0😀", repeat=length)
    ]
    left = [*short_texts, "a", "xy" * 2000, "xy" * 1000 + "é" + "xy" * 1000]
    right = [*short_texts, "xy" * 2000, "y" + "xy" * 1999, "yx" * 2000]
    actual_df = join_within_one_edit(
        *(
            make_dataframe(spark, "text string", list(zip([*side, None])))
            for side in (left, right)
        )
    )
    pairs = {
        (a, b, edit_distance_within_one(a, b)) for a in left for b in right if a and b
    }
    assert_rows_equal(actual_df, [pair for pair in pairs if pair[2] is not None])


def test_normalizes_name_width_case_and_padding(spark):
    cases = [
        ("ＡＮＮ", "ann"),
        ("\tBob\u3000", "bob"),
        ("E\u0301", "é"),
        ("İ", "i\u0307"),
        ("ΑΣ", "ας"),
    ]
    cases += [(" ", ""), (None, None)]
    assert_rows_equal(
        make_dataframe(spark, "name string", cases).select(
            "name", normalize_name("name")
        ),
        cases,
    )
