import datetime
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tabulark.functions import arrays, distributions, numeric, parsing, text
from tests.support import two_sided_t_p_value

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def evaluate(table):
    def apply(function, values, dtype="STRING"):
        result_df = table([[value] for value in values], f"value {dtype}").select(
            function(col("value"))
        )
        return [row[0] for row in result_df.collect()]

    return apply


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            parsing.parse_decimal,
            {
                " +007.50 ": 7.5,
                "-3": -3.0,
                "1,5": None,
                "8d": None,
                "nan": None,
                "1e3": None,
            },
        ),
        (
            parsing.parse_decimal,
            {
                ".5": None,
                "5.": None,
                "1\n": None,
                "\t1": None,
                "9" * 400: None,
                "٣": None,
            },
        ),
        (
            lambda value: parsing.parse_decimal(value, comma=True),
            {"7,5": 7.5, "7.5": 7.5, "1.234,5": None, "": None},
        ),
        (
            parsing.parse_whole,
            {
                "9007199254740993": 9007199254740993,
                " -7.00 ": -7,
                "7.5": None,
                "9" * 20: None,
            },
        ),
        (
            parsing.canonical_code,
            {"01": "1", "1.0": "1", "+0.50": "0.5", "-0.00": "0", "100": "100"},
        ),
        (parsing.canonical_code, {"-010.10": "-10.1", "-0.05": "-0.05", "000": "0"}),
        (
            parsing.canonical_code,
            {
                "1" * 40 + ".0": "1" * 40,
                "1,5": None,
                "NaN": None,
                " ": None,
                None: None,
            },
        ),
        (text.unquote, {' "yes" ': "yes", '""': None, "\tno": "\tno"}),
        (text.squeeze_spaces, {"  a   b ": "a b", "a\t\tb": "a\t\tb", None: None}),
        (
            text.spelling_key,
            {
                " ÁFRICA  do Sul": "africa do sul",
                "África, Sul": "africa, sul",
                None: None,
            },
        ),
        (
            lambda value: text.join_text([value, lit("X")]),
            {"É \t a\n": "é a x", "a\tb": "a b x", None: "x"},
        ),
        (
            lambda value: text.recode(value, {"Sim": "yes"}),
            {"Sim": "yes", "sim": None, None: None},
        ),
        (
            lambda value: text.categorize(value, {"A": ["x"], "B": ["y", "z"]}, "C"),
            {"zx": "A", "az": "B", None: "C"},
        ),
    ],
)
def test_text_functions(evaluate, function, cases):
    assert dict(zip(cases, evaluate(function, cases))) == cases


def test_parse_date_accepts_only_complete_valid_dates(evaluate):
    valid = ["2024-02-29", " 2024-02-29 23:59:59 ", "29/02/2024"]
    invalid = [
        "2023-02-29",
        "31/04/2024",
        "2024-2-9",
        "2024",
        "2024-02-29 24:00:00",
        "0000-01-01",
        "x",
        None,
    ]
    assert (
        evaluate(parsing.parse_date, valid + invalid)
        == [datetime.date(2024, 2, 29)] * 3 + [None] * 8
    )


def test_parse_date_supports_optional_day_first_formats(evaluate):
    texts = [
        "3/1/2024",
        " 03.01.2024",
        "3-01-2024",
        "2024-01-03",
        "3_1_2024",
        "3.1.24",
        "31.4.2024",
        "003.1.2024",
    ]
    actual = evaluate(
        lambda value: parsing.parse_date(value, day_first_marks="/.-"), texts
    )
    assert actual == [datetime.date(2024, 1, 3)] * 4 + [None] * 4


def test_codes_sort_by_exact_numeric_value(table):
    codes = [
        "-100",
        "-20.5",
        "-20",
        "-1.55",
        "-1.5",
        "-0.5",
        "0",
        "0.5",
        "2",
        "10",
        str(10**30),
        str(10**30 + 1),
    ]
    shuffled = table(
        [[code] for code in random.Random(0).sample(codes, len(codes))], "code STRING"
    )
    actual = [
        row.code
        for row in shuffled.orderBy(parsing.code_sort_key(col("code"))).collect()
    ]
    assert actual == sorted(codes, key=Decimal)


def test_row_statistics_ignore_nulls(table):
    df = table(
        [(1.0, 2.0, 6.0), (None, 4.0, None), (None, None, None)],
        "a DOUBLE, b DOUBLE, c DOUBLE",
    )
    columns = [col(name) for name in "abc"]
    actual = df.select(
        numeric.row_non_null_count(columns),
        numeric.row_mean(columns),
        numeric.row_stddev(columns),
    ).collect()
    assert [tuple(row) for row in actual] == [
        (3, 3.0, pytest.approx(7**0.5)),
        (1, 4.0, None),
        (0, None, None),
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8])
def test_binary_search_matches_numpy(evaluate, size):
    edges = np.arange(size)
    values = np.arange(-1, 9, 0.5)
    actual = evaluate(
        lambda value: arrays.search_sorted(arrays.double_array(edges), value, size),
        values,
        "DOUBLE",
    )
    assert actual == np.searchsorted(edges, values, side="right").tolist()


def test_t_p_values_match_numerical_integration(table):
    cases = [
        (t, dof)
        for t in (0.0, 0.3, -1.7, 2.5, 6.0)
        for dof in (1.0, 2.0, 7.4, 300.0, 9e5, 2e6)
    ]
    actual = table(cases, "t DOUBLE, degrees DOUBLE").select(
        distributions.t_p_value(col("t"), col("degrees"))
    )
    assert [row[0] for row in actual.collect()] == pytest.approx(
        [two_sided_t_p_value(*case) for case in cases], rel=2e-4
    )


def test_t_critical_values_match_published_tables(evaluate):
    actual = evaluate(
        distributions.t_critical, [1, 2, 10, 120, 10**12, 0, None], "BIGINT"
    )
    assert actual[:5] == pytest.approx(
        [12.7062047, 4.3026527, 2.2281389, 1.9799304, 1.9599640], abs=1e-7
    )
    assert actual[5:] == [None, None]
