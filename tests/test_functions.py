from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlake.functions.conversions import to_amount, to_code, to_date, to_year
from spendlake.functions.keys import ID_LENGTH, stable_id
from spendlake.functions.numbers import array_median, max_by_weight
from spendlake.functions.text import clean_text, fold, trigrams
from spendlake.layouts import Dialect
from spendlake.model import ENTITIES, RELATIONSHIPS, Period, topological_levels
from spendlake.normalize.conform import filter_by_period
from tests.hostile_data import NAMES, NBSP
from tests.support import assert_rows, make_df, reference_fold, collect_rows


def assert_converts(spark, convert, cases: dict) -> None:
    input_df = make_df(spark, "text string", [(text,) for text in cases])
    assert_rows(input_df.withColumn("value", convert(F.col("text"))), cases.items())


def test_to_amount_parses_exactly_and_returns_null_for_invalid_input(spark):
    valid = {
        "1.234,56": "1234.56",
        "-0,5": "-0.50",
        "1.234": "1234",
        f"\t7{NBSP}": "7",
        "9999999999999999,99": "9999999999999999.99",
    }
    invalid = [
        "1234.56",
        "1,005",
        ",50",
        "5,",
        "R$ 5,00",
        "10000000000000000",
        "12.34,5",
        "1 000",
        "",
        None,
    ]
    assert_converts(
        spark,
        to_amount,
        {text: Decimal(value) for text, value in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_to_amount_uses_dialect_separators(spark):
    dialect = Dialect(decimal_mark=".", group_mark=",")
    assert_converts(
        spark,
        lambda text: to_amount(text, dialect),
        {"1,234.5": Decimal("1234.5"), "1.234,5": None},
    )


def test_to_date_requires_valid_date_in_supported_format(spark):
    valid = {
        "1/2/2023": date(2023, 2, 1),
        " 29/02/2024\n": date(2024, 2, 29),
        "2099-12-31": date(2099, 12, 31),
    }
    invalid = [
        "29/02/2023",
        "31/04/2024",
        "00/00/0000",
        "01/02/24",
        "2024-2-3",
        "2100-01-01",
        "1/2/2023 10:00",
        None,
    ]
    assert_converts(spark, to_date, valid | dict.fromkeys(invalid))


def test_to_year_requires_four_ascii_digits(spark):
    assert_converts(
        spark, to_year, {" 2024 ": 2024, "24": None, "+202": None, "２０２４": None}
    )


def test_to_code_zero_pads_and_never_truncates(spark):
    cases = {
        "1": "001",
        " 0.1-2/": "012",
        "0001": None,
        "1a": None,
        "***": None,
        "-": None,
        None: None,
    }
    assert_converts(spark, lambda text: to_code(text, 3), cases)


def test_clean_text_normalizes_only_supported_whitespace(spark):
    unchanged = "\N{EM SPACE}Aça\N{COMBINING TILDE}o\f"
    assert_converts(
        spark,
        clean_text,
        {
            f"\t a{NBSP} b\r\nc ": "a b c",
            f" {NBSP}": None,
            None: None,
            unchanged: unchanged,
        },
    )


def test_fold_matches_unicode_decomposition(spark):
    names = [*NAMES, "Żółć ÑÜ-ş nº 1", "Nguyễn d'Ávila"]
    assert_converts(spark, fold, {name: reference_fold(name) for name in names})


def test_trigrams_overlap_and_are_not_padded(spark):
    assert_converts(spark, trigrams, {"AAAA B": ["A B", "AA ", "AAA"], "AB": []})


def test_stable_id_avoids_concatenation_collisions(spark):
    keys = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "-"),
        ("1:a", ""),
        ("ab", "c"),
        ("a", "bc"),
    ]
    ids = [
        row[0]
        for row in collect_rows(
            make_df(spark, "x string, y string", keys * 2).select(stable_id(["x", "y"]))
        )
    ]
    assert len(set(ids)) == len(keys)
    assert {len(value) for value in ids} == {ID_LENGTH}


def test_max_by_weight_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    weights = make_df(
        spark, "value string, weight int", [(None, 9), ("b", 2), ("a", 2), ("0", 1)]
    )
    assert_rows(weights.agg(max_by_weight("value", F.col("weight"))), [("a",)])


def test_array_median_of_odd_and_even_lengths(spark):
    arrays = make_df(
        spark, "values array<double>", [([9.0, 1.0, 2.0],), ([9.0, 1.0, 2.0, 4.0],)]
    )
    assert_rows(arrays.select(array_median(F.col("values"))), [(2.0,), (3.0,)])


def test_filter_by_period_is_inclusive_and_drops_nulls(spark):
    days = [date(2022, 12, 31), date(2023, 1, 1), date(2025, 12, 31), date(2026, 1, 1)]
    df = make_df(
        spark, "day date, ano int", [(day, day.year) for day in days] + [(None, None)]
    )
    for column in df.columns:
        assert_rows(filter_by_period(df, column).select("ano"), [(2023,), (2025,)])


def test_period_parses_strings_and_rejects_reversed_range():
    assert (Period.parse("2023-2025"), Period.parse("2024")) == (
        Period(2023, 2025),
        Period(2024, 2024),
    )
    with pytest.raises(ValueError, match="ends before"):
        Period(2025, 2023)


def test_topological_levels_order_parents_before_children():
    level_by_entity = {
        entity: index
        for index, level in enumerate(topological_levels(ENTITIES.values()))
        for entity in level
    }
    assert all(
        level_by_entity[rel.parent] < level_by_entity[rel.child]
        for rel in RELATIONSHIPS
    )
    assert all(set(rel.parent.key) <= set(rel.child.columns) for rel in RELATIONSHIPS)
