from datetime import date, datetime

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from offerlens import presets
from offerlens.functions import (
    Bands,
    Interval,
    constant,
    finite,
    is_in,
    literal,
    named,
    quote,
    strict_date,
)
from offerlens.functions.draws import KeyedRandom
from tests.awkward import INF, NAN
from tests.support import create_df


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip(spark):
    # The strings include synthetic SQL injection attempts to exercise escaping.
    values = [
        None,
        True,
        -7,
        2**62,
        0.1,
        -1e-300,
        INF,
        date(2024, 2, 29),
        datetime(2024, 8, 1, 0, 0, 0, 1),
    ]
    values += [
        "",
        "a&b",
        "it's",
        "\\",
        "'; DROP TABLE t; --",
        "${spark.app.name}",
        "line\nbreak",
        "\U0001f4f1",
    ]
    assert evaluate(spark, *map(literal, values)) == values


@given(
    st.lists(st.text(), min_size=10, max_size=20),
    st.lists(st.floats(allow_nan=False), min_size=10, max_size=20),
)
def test_constants_round_trip_strings_and_doubles(spark, strings, doubles):
    assert evaluate(
        spark, constant(strings, "array<string>"), constant(doubles, "array<double>")
    ) == [strings, doubles]


def test_quote_escapes_special_characters_in_column_names(spark):
    name = "plans&extras-change.`x`"
    assert spark.range(1).select(*named(**{name: "7"})).selectExpr(
        quote(name)
    ).first().asDict() == {name: 7}


def test_is_in_returns_false_for_empty_list(spark):
    assert evaluate(spark, is_in("1", []), is_in("1", [1, 2])) == [False, True]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    assert evaluate(spark, *(finite(literal(x)) for x in [NAN, INF, -INF, 1e308])) == [
        None,
        None,
        None,
        1e308,
    ]


def test_strict_date_accepts_only_valid_yyyy_mm_dd(spark):
    # Synthetic examples of malformed billing months.
    invalid_dates = [
        "2023-02-29",
        "2024-4-1",
        "2024-04",
        " 2024-04-01",
        "2024-04-01\n",
        "2024-04-01T00",
        "0000-01-01",
        "",
    ]
    parsed = evaluate(
        spark, *(strict_date(literal(text)) for text in ["2024-02-29", *invalid_dates])
    )
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid_dates)


@pytest.mark.parametrize("bands", presets.BANDS.values(), ids=presets.BANDS)
def test_bands_match_pandas_cut_at_boundaries(spark, bands):
    values = [edge + offset for edge in bands.edges for offset in (-1, 0, 1)]
    labels = (
        create_df(spark, f"{bands.column} bigint", [(v,) for v in values])
        .selectExpr(bands.label())
        .collect()
    )
    expected = pd.cut(values, bands.edges, labels=bands.labels)
    assert [row[0] for row in labels] == [
        None if pd.isna(label) else label for label in expected
    ]


@pytest.mark.parametrize(
    ("edges", "labels"), [((0, 1), ("a", "b")), ((0, 2, 1), ("a", "b"))]
)
def test_malformed_bands_are_rejected(edges, labels):
    with pytest.raises(ValueError):
        Bands("x", edges, labels)


def test_intervals_are_left_closed_and_exclude_null_and_non_finite_values(spark):
    df = create_df(spark, "x double", [(x,) for x in [0.0, 1.0, 2.0, None, NAN, INF]])
    flags = df.selectExpr(
        Interval("x", 1, 2).flag(), Interval("x", at_least=1).flag()
    ).collect()
    assert flags == [(0, 0), (1, 1), (0, 1), (0, 0), (0, 0), (0, 0)]


def test_keyed_random_samples_have_expected_means_and_are_uncorrelated(spark):
    rng = KeyedRandom("id", seed=1)
    samples_df = spark.range(100_000).select(
        *named(
            u=rng.uniform("u"),
            other_seed=KeyedRandom("id", seed=2).uniform("u"),
            coin=rng.bernoulli("coin", 0.25),
            never=rng.bernoulli("never", 0.0),
        )
    )
    samples = samples_df.toArrow().to_pandas()
    assert samples.mean().tolist() == pytest.approx([0.5, 0.5, 0.25, 0], rel=0.02)
    assert samples.drop(columns="never").corr().u.drop("u").abs().max() < 0.015
