"""Tests that approximate queries stay within their error bounds of the exact results."""

import numpy as np
import pytest

from raintide.plans import quality, reports
from tests.comparison import connect_duckdb

RANK_ERROR = 0.002


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_dir):
    return data_root / "sf0.01" if request.param == "sample" else awkward_dir


def assert_quantiles(row, group_values, percentiles):
    group_values = np.array(group_values)
    for percentile in percentiles:
        estimate = row[f"p{percentile}"]
        assert estimate in group_values
        assert (group_values < estimate).mean() <= percentile / 100 + RANK_ERROR
        assert (group_values <= estimate).mean() >= percentile / 100 - RANK_ERROR


def test_approx_risk_quantiles_within_rank_error(spark, folder):
    exact_sql = """
        SELECT coalesce(nomeestacao, '*'), list(nivel_risco_valor)
        FROM risk_history WHERE nivel_risco_valor > 0 GROUP BY ROLLUP (nomeestacao)
    """
    scores_by_station = dict(connect_duckdb(folder).sql(exact_sql).fetchall())
    rows = reports.approx_risk_quantiles(spark, str(folder)).collect()
    assert sorted(row.nomeestacao for row in rows) == sorted(scores_by_station)
    for row in rows:
        assert row.grain == ("all" if row.nomeestacao == "*" else "station")
        assert row.n_hours == len(scores_by_station[row.nomeestacao])
        assert_quantiles(row, scores_by_station[row.nomeestacao], (50, 90, 99))


def test_approx_delivery_delay_within_rank_error(spark, folder):
    exact_sql = """
        SELECT CAST(datahora AS DATE), list(date_sub('second', datahora, first_at))
        FROM (
          SELECT datahora, arg_min(stored_at, seq) AS first_at
          FROM rain_readings GROUP BY codestacao, datahora
        )
        GROUP BY ALL
    """
    delays_by_date = dict(connect_duckdb(folder).sql(exact_sql).fetchall())
    rows = quality.approx_delivery_delay(spark, str(folder)).collect()
    assert sorted(row.local_date for row in rows) == sorted(delays_by_date)
    for row in rows:
        delays = delays_by_date[row.local_date]
        assert (row.n_readings, row.max_seconds) == (len(delays), max(delays))
        assert_quantiles(row, delays, (50, 95, 99))


def test_approx_distinct_counts_within_tolerance(spark, folder):
    exact_sql = """
        SELECT grain, CAST(date_trunc(grain, datahora) AS DATE), count(*),
          count(DISTINCT codestacao), count(DISTINCT (codestacao, datahora))
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM rain_readings)
        GROUP BY ALL ORDER BY ALL
    """
    rows = sorted(quality.approx_distinct_readings(spark, str(folder)).collect())
    for row, expected in zip(
        rows, connect_duckdb(folder).sql(exact_sql).fetchall(), strict=True
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)
