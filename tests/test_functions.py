"""Test column functions against hand-computed values and plain Python. The malformed inputs are synthetic."""

import itertools
import random
import re
import time
from datetime import datetime
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col

from plaintscope import domain
from plaintscope.functions import codes, text
from plaintscope.functions.parsing import parse_id, parse_timestamp, year_month_of
from plaintscope.session import temporary_settings
from tests.helpers import collect_rows, make_subset_df


def apply_to_values(spark, column_fn, values) -> dict:
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), pa.string())}))
    result = df.select("value", column_fn(col("value"))).toArrow()
    return dict(zip(*[column.to_pylist() for column in result.columns]))


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_id(spark, ansi):
    expected = {
        "12": 12,
        " 0012 ": 12,
        "12.0": 12,
        "1.2e1": 12,
        "1200E-2": 12,
        "+12.": 12,
        "-.5e1": -5,
        "0e999999999": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9007199254740993.0": 2**53 + 1,
        "0" * 50 + "7": 7,
        "7." + "0" * 50: 7,
        "9223372036854775808": None,
        "1e19": None,
        "12.5": None,
        "12." + "0" * 40 + "1": None,
        "1e-999999999": None,
        "1e999999999999": None,
        "abc": None,
        "": None,
        "12\n": None,
        "\t12": None,
        "１２": None,
        "1_0": None,
        None: None,
    }
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_to_values(spark, parse_id, expected) == expected


def test_parse_id_matches_exact_arithmetic(spark):
    def reference_parse_id(value: str) -> int | None:
        try:
            number = Fraction(value)
        except ValueError:
            return None
        return int(number) if number.denominator == 1 and abs(number) < 2**63 else None

    values = [
        "".join(characters)
        for n in range(1, 7)
        for characters in itertools.product("02.e-", repeat=n)
    ]
    assert apply_to_values(spark, parse_id, values) == {
        value: reference_parse_id(value) for value in values
    }


def test_parse_timestamp(spark):
    expected = {
        "2024-03-05": datetime(2024, 3, 5),
        "20240305": datetime(2024, 3, 5),
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-05T10:11Z": datetime(2024, 3, 5, 10, 11),
        "2024-03-05T10:11:12Z": datetime(2024, 3, 5, 10, 11, 12),
        "2024-03-05T10:11:12.9999999999999Z": datetime(2024, 3, 5, 10, 11, 12, 999999),
        "2024-12-31T23:30:00-05:00": datetime(2025, 1, 1, 4, 30),
        "2025-01-01T01:15+05:30": datetime(2024, 12, 31, 19, 45),
        "2024-03-05T00:00:00.5-00:30": datetime(2024, 3, 5, 0, 30, 0, 500000),
        "2024-03-05T23:00+23:00": datetime(2024, 3, 5),
        "1678-01-01": datetime(1678, 1, 1),
        "2261-12-31": datetime(2261, 12, 31),
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "12:30",
            "2024",
            "2024-03",
            "2024-3-5",
            "03/05/2024",
            "2024-02-30",
            "20240230",
            " 2024-03-05",
            "2024-03-05 ",
            "2024-03-05\n",
            "2024-03-05Z",
            "2024-03-05T10",
            "2024-03-05T24:00",
            "2024-03-05T10:11:60",
            "2024-03-05T10:11+0500",
            "2024-03-05T10:11+05:60",
            "20240305T10:11",
            "1677-12-31",
            "2262-01-01",
        ]
    )
    assert apply_to_values(spark, parse_timestamp, expected) == expected


def test_parse_timestamp_rejects_malformed_dates(spark):
    def reference_parse_date(value: str) -> datetime | None:
        try:
            is_supported = (
                re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", value)
                and "1678" <= value[:4] <= "2261"
            )
            return datetime.strptime(value, "%Y-%m-%d") if is_supported else None
        except ValueError:
            return None

    values = set()
    for positions in itertools.combinations(range(10), 3):
        for characters in itertools.product("03 T-+:\t", repeat=3):
            replacements = dict(zip(positions, characters))
            values.add(
                "".join(
                    replacements.get(position, char)
                    for position, char in enumerate("2024-11-15")
                )
            )
    assert apply_to_values(spark, parse_timestamp, values) == {
        value: reference_parse_date(value) for value in values
    }


def test_year_month_uses_utc(spark):
    expected = {
        "2024-12-31T23:30:00-05:00": "2025-01",
        "2024-03-01": "2024-03",
        "unknown": None,
    }
    assert (
        apply_to_values(
            spark, lambda value: year_month_of(parse_timestamp(value)), expected
        )
        == expected
    )


def test_has_narrative_is_false_only_for_null_or_blank_text(spark):
    characters = [chr(code_point) for code_point in range(0xD800)]
    assert apply_to_values(spark, text.has_narrative, characters) == {
        char: not char.isspace() for char in characters
    }
    assert apply_to_values(spark, text.has_narrative, [None, "", " a "]) == {
        None: False,
        "": False,
        " a ": True,
    }


def test_length_counts_untrimmed_code_points(spark):
    expected = {None: 0, "\t ": 2, " a ": 3, "é😠": 2}
    assert apply_to_values(spark, text.narrative_length, expected) == expected


def test_normalize_text(spark):
    expected = {
        "Paid {$9.50} to XXXX, Vexxal's café #4 ok": "paid moneyamt to ve al s caf ok",
        "x1x {$5": "x x",
        "{$1\n0} and{$}": "moneyamt and moneyamt",
        "XX/XX/XXXX": "",
        None: "",
        "a" + "X" * 200_000 + "b" + "." * 200_000 + "c": "a b c",
    }
    assert apply_to_values(spark, text.normalize_text, expected) == expected


def test_normalize_text_matches_python_reference(spark):
    def reference_normalize(value: str) -> str:
        segments = re.split(
            "xx+", re.sub(r"\{\$.*?\}", " moneyamt ", value.lower(), flags=re.DOTALL)
        )
        return " ".join(
            word for segment in segments for word in re.findall("[a-z]+", segment)
        )

    rng = random.Random(0)
    fragments = [*"aZxX  \n1.éİKßΣ😠{$}", "{$", "XXXX"]
    values = {
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(20_000)
    }
    values |= {f"a{chr(code_point)}b" for code_point in range(0xD800)}
    assert apply_to_values(spark, text.normalize_text, values) == {
        value: reference_normalize(value) for value in values
    }


def test_bigrams_are_built_after_stop_word_removal(spark):
    expected = {
        "the late a fee late": ["late", "fee", "late", "late fee", "fee late"],
        "fee": ["fee"],
        "a the": [],
        "": [],
    }
    assert (
        apply_to_values(
            spark,
            lambda value: text.unigrams_and_bigrams(text.content_words(value, ["the"])),
            expected,
        )
        == expected
    )


def test_maps_products_to_categories(spark):
    products = [
        ("Credit card", None),
        ("Credit card", "Gift card"),
        ("Credit card", "gift card"),
        ("Mortgage", "Gift card"),
        ("mortgage", None),
        ("Student loan", None),
        (None, None),
    ]
    subset = make_subset_df(
        spark,
        [
            {"product": product, "sub_product": sub_product}
            for product, sub_product in products
        ],
    )
    assert collect_rows(subset, "record_no", "category") == [
        (1, "Credit card"),
        (3, "Credit card"),
        (4, "Mortgage"),
    ]


def test_maps_responses_to_outcomes(spark):
    def map_outcomes(response):
        mappers = (codes.outcome3, codes.outcome4, codes.relief_group)
        return array(*[mapper(response, domain.RESPONSE_CODES) for mapper in mappers])

    expected = {
        "Closed with explanation": ["No relief", "Explanation only", "No relief"],
        "Closed": ["No relief", "No relief (other)", "No relief"],
        "Closed with relief": [None, None, "Other / in progress"],
        None: [None, None, None],
    }
    assert apply_to_values(spark, map_outcomes, expected) == expected


def test_normalizes_megabyte_of_unclosed_masks_within_time_limit(spark):
    malformed_text = "Paid {$5} then " + "{$" * 500_000 + " End"
    start = time.perf_counter()
    assert (
        apply_to_values(spark, text.normalize_text, [malformed_text])[malformed_text]
        == "paid moneyamt then end"
    )
    assert time.perf_counter() - start < 20
