"""Test reports with parameters that the named queries do not use. All records are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import combinations

import pytest

from spendlake.documents.shapes import paginate_supplier_commitments
from spendlake.model import ENTITIES, Period
from spendlake.quality import key_discovery, queries
from spendlake.reports import audit, spending, suppliers
from spendlake.sources.dataset import SCHEMAS, Dataset
from tests.support import assert_rows, make_df, record, collect_rows


def make_payments_df(spark, *amounts_and_overrides):
    rows = [
        record(
            record_id,
            **{"doc_fornecedor": "s", "valor_empenhado": Decimal(amount), **overrides}
        )
        for record_id, (amount, overrides) in enumerate(amounts_and_overrides)
    ]
    return make_df(spark, SCHEMAS["despesas"], rows)


def test_split_purchases_flags_only_window_totals_above_limit(spark):
    purchases = [(6, 1), (4, 2), (1, 3), (11, 3), (5, 4)]
    df = make_payments_df(
        spark,
        *[(amount, {"data_empenho": date(2024, 1, day)}) for amount, day in purchases]
    )
    assert_rows(
        audit.split_purchases(df, Decimal(10), days=3),
        [("u", "s", date(2024, 1, 3), 3, Decimal(11))],
    )


def test_monetary_unit_sample_uses_inclusive_upper_bound(spark):
    df = make_payments_df(
        spark, *[(amount, {}) for amount in ("5", "9.99", "-3", "20.01", "9.99")]
    )
    sample = audit.monetary_unit_sample(df, start=Decimal(5), interval=Decimal(10))
    assert_rows(
        sample.select("num_empenho", "running_total", "n_hits"),
        [("0", Decimal(5), 1), ("3", Decimal(35), 3)],
    )
    with pytest.raises(ValueError, match="interval"):
        audit.monetary_unit_sample(df, interval=Decimal(0))


@pytest.mark.parametrize(("percent", "needed"), [(50, 1), (51, 2), (100, 3)])
def test_concentration_threshold_is_inclusive(spark, percent, needed):
    df = make_payments_df(
        spark,
        *[
            (amount, {"doc_fornecedor": doc})
            for amount, doc in ((25, "a"), (50, "b"), (25, "c"))
        ]
    )
    assert_rows(
        suppliers.concentration(df, percent),
        [("u", 2024, 3, Decimal(100), 0.5, 0.375, needed)],
    )


def test_pagination_fills_all_pages_except_last(spark):
    pages = paginate_supplier_commitments(
        make_payments_df(spark, *[(1, {})] * 5), page_size=2
    )
    assert_rows(
        pages.select("page", "empenhos.num_empenho"),
        [(1, ["0", "1"]), (2, ["2", "3"]), (3, ["4"])],
    )


def test_funding_by_year_pivots_on_years_of_custom_period(spark):
    report = spending.funding_by_year(
        make_payments_df(spark, (2, {"ano": 2030}), (3, {"ano": 2031})),
        Period(2030, 2031),
    )
    assert_rows(
        report.select("total_2030", "total_2031", "growth"),
        [(Decimal(2), Decimal(3), 1.5)],
    )


@pytest.mark.parametrize("packed_combinations", [0, 20])
def test_key_discovery_is_independent_of_packing_limit(
    spark, monkeypatch, packed_combinations
):
    monkeypatch.setattr(key_discovery, "MAX_PACKED_COMBINATIONS", packed_combinations)
    rows = [
        {"id_registro": n, "a": n // 10, "b": n % 2 or None, "c": n % 30, "d": n % 3}
        for n in range(200)
    ]
    df = make_df(spark, "id_registro long, a int, b int, c int, d int", rows * 2)
    expected = [
        (
            "+".join(columns),
            len({tuple(map(row.get, columns)) for row in rows}),
            columns == ("a", "c"),
        )
        for size in range(1, 5)
        for columns in combinations("abcd", size)
    ]
    assert_rows(
        key_discovery.discover_keys(df, list("abcd")).drop("near_key"), expected
    )


def test_data_dictionary_matches_entity_tables(spark, hostile_dir):
    expected = []
    for name, table in Dataset(spark, hostile_dir).entities().items():
        for (column, dtype), values in zip(table.dtypes, zip(*collect_rows(table))):
            max_length = (
                max(len(value or "") for value in values) if dtype == "string" else None
            )
            is_key_column = column in ENTITIES[name].key
            expected.append(
                (
                    name,
                    column,
                    dtype,
                    is_key_column,
                    len(values),
                    values.count(None),
                    max_length,
                )
            )
    assert_rows(queries.data_dictionary(spark, hostile_dir), expected)
