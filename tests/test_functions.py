"""Tests that compare column expressions with Python's exact arithmetic and JSON parser."""

import json
import math
import uuid
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from subtally.functions.columns import alias_columns
from subtally.functions.json_text import is_json, parse_json_object
from subtally.functions.money import divide_round_half_up, ratio
from tests.awkward_books import MALFORMED_PAYLOADS, METADATA
from tests.support import collect_records

TIE_PRONE_AMOUNTS = st.integers(-40, 40).map(Decimal)
AMOUNTS = st.decimals(min_value=-(10**9), max_value=10**9, places=2) | TIE_PRONE_AMOUNTS
PAIRS = st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=1, max_size=200)
HYPOTHESIS_SETTINGS = settings(max_examples=15, deadline=None, database=None)


def evaluate(spark, pairs, expression):
    columns = [pa.array(column, pa.decimal128(18, 2)) for column in zip(*pairs)]
    df = spark.createDataFrame(pa.table(columns, names=["n", "d"]))
    return [row.value for row in df.select(expression.alias("value")).collect()]


@HYPOTHESIS_SETTINGS
@given(PAIRS, st.sampled_from([1, 2, 6]))
@example(
    [
        (Decimal(100), Decimal(20_001)),
        (Decimal(-1), Decimal(8)),
        (Decimal(1), Decimal(0)),
    ],
    2,
)
def test_ratio_rounds_exact_quotient_half_away_from_zero(spark, pairs, places):
    def compute_expected_ratio(n, d):
        scaled = Fraction(n) / Fraction(d) * 10**places
        magnitude = math.floor(abs(scaled) + Fraction(1, 2))
        return Decimal(magnitude if scaled >= 0 else -magnitude).scaleb(-places)

    expected = [compute_expected_ratio(n, d) if d else None for n, d in pairs]
    assert evaluate(spark, pairs, ratio("n", "d", places)) == expected


@HYPOTHESIS_SETTINGS
@given(PAIRS)
@example([(Decimal(-5), Decimal(2)), (Decimal(5), Decimal(2))])
def test_divide_round_half_up_rounds_ties_toward_positive_infinity(spark, pairs):
    expected = [
        math.floor(Fraction(n) / Fraction(d) + Fraction(1, 2)) if d > 0 else None
        for n, d in pairs
    ]
    assert evaluate(spark, pairs, divide_round_half_up("n", "d")) == expected


def test_json_parsing_is_strict(spark):
    # Mix valid JSON with deliberately malformed strings.
    texts = [text for text in METADATA + MALFORMED_PAYLOADS if text is not None]
    texts += [
        "1,2",
        "1]",
        "1,2]",
        '{},{}] "',
        "01",
        '{"a": 1,}',
        ' {"a": 1, "a": 2} ',
        '"\t"',
    ]
    texts += [
        text + suffix
        for text in texts
        for suffix in (",null]", ",null] junk", ',{"end":""}]')
    ]
    parsed_df = spark.createDataFrame(pa.table({"text": texts})).select(
        "text",
        *alias_columns(
            valid=is_json("text"), is_object=parse_json_object("text").isNotNull()
        ),
    )
    for row in collect_records(parsed_df):
        try:
            expected = True, isinstance(json.loads(row["text"]), dict)
        except ValueError:
            expected = False, False
        assert (row["valid"], row["is_object"]) == expected, row["text"]
