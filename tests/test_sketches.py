"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

from spendlake.quality import queries, sketches
from spendlake.specs import spec_sql
from tests.support import collect_rows, sql_rows


def test_approx_distinct_suppliers_is_accurate_at_every_rollup_level(spark, data_dir):
    exact = sql_rows(
        data_dir,
        """SELECT grouping(cod_municipio) + grouping(ano), cod_municipio, ano, count(*), count(DISTINCT doc_fornecedor)
        FROM despesas WHERE ano BETWEEN 2023 AND 2025 AND cod_municipio IS NOT NULL AND doc_fornecedor IS NOT NULL
        GROUP BY ROLLUP (cod_municipio, ano)""",
    )
    estimates = {
        row[:4]: row[4]
        for row in collect_rows(queries.approx_distinct_suppliers(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    assert all(abs(estimates[row[:4]] - row[4]) <= 0.03 * row[4] for row in exact)


def test_sketches_of_large_overlapping_sets_are_compact_and_mergeable(spark):
    df = spark.range(600_000).selectExpr(
        "id div 200000 AS year", "string(id % 300000) AS value"
    )
    sketches_df = sketches.build_distinct_sketches(df, ["year"], "value")
    assert max(len(row[2]) for row in collect_rows(sketches_df)) < 20_000
    for level, _, _, estimate in collect_rows(
        sketches.roll_up_distinct(sketches_df, ["year"], "n")
    ):
        assert abs(estimate / (300_000 if level else 200_000) - 1) < 0.03


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = sql_rows(
        data_dir,
        f"""SELECT ano, cod_programa, list(valor_empenhado ORDER BY valor_empenhado) FROM ({spec_sql("commitments")})
        WHERE valor_empenhado IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(queries.approx_amount_quantiles(spark, data_dir))
    }
    assert len(estimates) == len(groups)
    for year, programme, amounts in groups:
        n = len(amounts)
        tolerance = 0.002 * len(amounts) + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates[year, programme, n]):
            assert estimate in amounts
            assert (
                bisect_left(amounts, estimate) + 1 - tolerance
                <= quantile * n
                <= bisect_right(amounts, estimate) + tolerance
            )


def test_quantiles_preserve_decimal_precision_when_group_exceeds_sketch_capacity(spark):
    base = Decimal("9000000000000000.01")
    df = spark.range(500_000).selectExpr(
        "1 AS key", f"cast({base} + id AS decimal(18,2)) AS amount"
    )
    ((_, count, median, p99),) = collect_rows(
        sketches.amount_quantiles(df, ["key"], "amount", [50, 99])
    )
    assert count == 500_000 and (median - base) % 1 == (p99 - base) % 1 == 0
    assert abs(median - base - 250_000) < 500 and abs(p99 - base - 495_000) < 500


def test_approx_hot_keys_are_within_error_bounds(spark, data_dir):
    ((n_rows,),) = sql_rows(data_dir, "SELECT count(*) FROM despesas")
    columns = "cod_municipio, cod_ug, doc_fornecedor, cod_fonte, cod_programa"
    unpivot_sql = f"UNPIVOT (SELECT {columns} FROM despesas) ON {columns}"
    exact = {
        row[:2]: row[2]
        for row in sql_rows(
            data_dir, f"SELECT name, value, count(*) FROM ({unpivot_sql}) GROUP BY ALL"
        )
    }
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(queries.approx_hot_keys(spark, data_dir))
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * n_rows
    } <= estimates.keys()
    assert all(
        exact[key] >= 0.005 * n_rows
        and abs(estimates[key] - exact[key]) <= 0.001 * n_rows
        for key in estimates
    )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 250 = 1 THEN 'warm' WHEN id % 3 > 0 THEN string(id) END AS key"
    ((_, value, estimate),) = collect_rows(
        sketches.find_hot_keys(spark.range(500_000).selectExpr(key_expr), ["key"])
    )
    assert value == "hot" and abs(estimate - 5000) <= 500
