from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tablewash.functions.dates import month_key, parse_date_iso, parse_date_us
from tablewash.functions.labels import validate_enum, enum_ordinal
from tablewash.functions.numbers import exact_ratio
from tablewash.functions.quoting import identifier, literal
from tablewash.functions.text import normalize_text, repair_mojibake, strip_trailing
from tablewash.plans.retail_preparation import age_group


def evaluate(spark, expression, values, schema="x string"):
    """Evaluate the expression and return a mapping from each input value to its result."""
    df = spark.createDataFrame([(value,) for value in values], schema)
    return dict(df.select("*", expression).collect())


def test_quoting_preserves_special_characters(spark):
    text = "it's a \\ `b` ${java.version} %_ \n"
    df = spark.sql(f"SELECT {literal(text)} AS {identifier('a.b `c`')}")
    assert (df.columns, df.first()[0]) == (["a.b `c`"], text)


def test_parse_date_us(spark):
    valid = {
        "3/6/2023": date(2023, 3, 6),
        "03/06/2023": date(2023, 3, 6),
        "2/29/2024": date(2024, 2, 29),
    }
    invalid = [
        "2/29/2023",
        "0/1/2023",
        "3/6/23",
        "3/6/20233",
        "3/6/2023\n",
        " 3/6/2023",
        "2023-3-6",
        "1/1/0000",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parse_date_us("x"), expected) == expected


def test_parse_date_iso(spark):
    valid = {"2023-1-5": date(2023, 1, 5), "0001-01-01": date(1, 1, 1)}
    expected = valid | dict.fromkeys(
        [
            "0000-00-00",
            "2023-01",
            "2023-01-05 00:00:00",
            "+2023-01-05",
            "1/5/2023",
            None,
        ]
    )
    assert evaluate(spark, parse_date_iso("x"), expected) == expected


def test_strict_date_parsing_rejects_invalid_dates_but_allows_null(spark):
    assert evaluate(spark, parse_date_us("x", strict=True), [None]) == {None: None}
    with pytest.raises(Exception, match="unreadable date: '2/30/2023'"):
        evaluate(spark, parse_date_us("x", strict=True), ["2/30/2023"])


def test_month_key_zero_pads_year_and_month(spark):
    assert evaluate(spark, month_key("x"), [date(987, 3, 31)], "x date") == {
        date(987, 3, 31): "0987-03"
    }


OPERANDS = st.one_of(
    st.integers(-1000, 1000).map(Decimal), st.decimals(-(10**18), 10**18, places=6)
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(OPERANDS, OPERANDS), min_size=40, max_size=80),
    st.sampled_from([0, 2, 4, 6]),
)
@example(
    [
        (Decimal("2.01"), Decimal(2)),
        (Decimal("-2.01"), Decimal(2)),
        (Decimal(1), Decimal(0)),
    ],
    2,
)
@example([(Decimal(10**18 - 1), Decimal(2 * 10**18)), (Decimal(1), Decimal(-2))], 0)
def test_exact_ratio_rounds_once_half_away_from_zero(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n decimal(30, 6), d decimal(30, 6)")
    for numerator, denominator, actual in df.select(
        "*", exact_ratio("n", "d", places)
    ).collect():
        if denominator == 0:
            assert actual is None
        else:
            scaled_ratio = Fraction(numerator) / Fraction(denominator) * 10**places
            assert Fraction(actual) * 10**places == int(
                scaled_ratio + Fraction(1 if scaled_ratio > 0 else -1, 2)
            )


def test_exact_ratio_rejects_unsupported_scale():
    with pytest.raises(ValueError):
        exact_ratio("n", "d", 7)


def test_age_group_boundaries(spark):
    expected = {
        17: "N/A",
        18: "Young Adult",
        25: "Young Adult",
        26: "Adult",
        44: "Adult",
        45: "Middle Age",
    }
    expected |= {59: "Middle Age", 60: "Senior", 999: "Senior", None: "N/A"}
    assert evaluate(spark, age_group(), expected, "age int") == expected


def test_enum_validation_and_ordinals(spark):
    sizes = ["S", "M", "L"]
    labels = ["L", "S", "XL", None]
    assert evaluate(spark, validate_enum("x", sizes), labels) == {
        "L": "L",
        "S": "S",
        "XL": None,
        None: None,
    }
    assert evaluate(spark, enum_ordinal("x", sizes), labels) == {
        "L": 3,
        "S": 1,
        "XL": None,
        None: None,
    }
    assert evaluate(spark, validate_enum("x", sizes, strict=True), ["S", None]) == {
        "S": "S",
        None: None,
    }
    with pytest.raises(Exception, match="not a member of x: 'XL'"):
        evaluate(spark, validate_enum("x", sizes, strict=True), labels)


def test_strip_trailing_removes_single_character(spark):
    assert evaluate(spark, strip_trailing("x", "."), [".U.S..", "Peru. "]) == {
        ".U.S..": ".U.S",
        "Peru. ": "Peru. ",
    }
    with pytest.raises(ValueError):
        strip_trailing("x", ". ")


def test_normalize_text(spark):
    expected = {
        " Café ": "cafe",
        "ACME\t": "acme\t",
        "İzmir": "izmir",
        "Ørsted Straße": "ørsted straße",
        " ": "",
        None: None,
    }
    assert evaluate(spark, normalize_text("x"), expected) == expected
    assert evaluate(spark, normalize_text("x"), ["Plain"]) == {"Plain": "plain"}


def test_repair_mojibake_reverses_one_incorrect_decode(spark):
    # Synthetic names with deliberate encoding errors.
    repairs = {"KÃ¶ln": "Köln", "KÃƒÂ¶ln": "KÃ¶ln", "Lâ€™Isle": "L’Isle", "ðŸ˜€": "😀"}
    expected = repairs | dict.fromkeys(
        ["Köln", "Oslo", "Ã", "KÃ¶ln 株", "À€", "í\xa0€", "", None]
    )
    assert evaluate(spark, repair_mojibake("x"), expected) == expected
