from datetime import date, datetime
from decimal import Decimal

import pandas as pd
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    settings,
    collect_tuples,
)
from tillworks import schemas
from tillworks.errors import JobError
from tillworks.jobs import reports
from tillworks.operators import statistics
from tillworks.operators.filters import SaleFilter
from tillworks.plans import sales_sql, streams, streams_sql
from tillworks.plans import sales as queries

SAMPLE = pd.DataFrame(
    {
        "skewed": [1, 2, 3, 4, 10, None],
        "even": [4, 1, 1, 9, 2, 7],
        "constant": [0.1] * 6,
        "short": [None, None, 5, None, None, 8],
        "empty": [None] * 6,
    },
    dtype=float,
)


def nan_to_none(rows):
    return [[None if pd.isna(value) else value for value in row] for row in rows]


@pytest.fixture
def sample(spark):
    rows = nan_to_none(SAMPLE.to_numpy().tolist())
    return spark.createDataFrame(rows, schemas.to_ddl(dict.fromkeys(SAMPLE, "double")))


@pytest.mark.parametrize("bounded", [False, True])
def test_column_statistics_match_pandas(sample, bounded):
    aggregations = ["count", "mean", "std", "min", "max", "median", "skew", "kurt"]
    expected = SAMPLE.drop(columns="empty").agg(aggregations).T.itertuples()
    actual_df = statistics.compute_column_statistics(
        sample, list(SAMPLE), bounded=bounded
    )
    assert_same_rows(actual_df.collect(), nan_to_none(expected))


def test_describe_matches_pandas(sample):
    actual_df = statistics.describe(sample, list(SAMPLE))
    assert_same_rows(actual_df.collect(), nan_to_none(SAMPLE.describe().T.itertuples()))


def test_correlations_match_pandas(sample):
    matrix = SAMPLE.corr()
    expected = [
        (a, b, len(SAMPLE[[a, b]].dropna()), matrix[a][b])
        for a in SAMPLE
        for b in SAMPLE
    ]
    actual_df = statistics.compute_correlation_matrix(sample, list(SAMPLE))
    assert_same_rows(actual_df.collect(), nan_to_none(expected))


def test_date_filter_includes_full_start_and_end_days(spark):
    times = [
        datetime(2023, 12, 31, 23, 59),
        datetime(2024, 1, 1),
        datetime(2024, 1, 2, 23, 59, 59),
    ]
    times += [datetime(2024, 1, 3), None]
    sales_df = make_df(
        spark, schemas.SALES.columns, [{"sale_datetime": time} for time in times]
    )
    filtered_df = SaleFilter(date(2024, 1, 1), date(2024, 1, 2)).apply(sales_df)
    assert collect_tuples(filtered_df, "sale_datetime") == [(times[1],), (times[2],)]
    assert SaleFilter().apply(sales_df).count() == len(times)


def test_pivot_disambiguates_store_ids_differing_only_in_case(spark, tmp_path):
    records = [
        {
            "store_id": store,
            "sale_datetime": datetime(2024, 1, 1, hour),
            "total_amount": Decimal(hour),
        }
        for store, hour in (("STORE-WE", 9), ("store-we", 10))
    ]
    sales_df = make_df(spark, schemas.SALES.columns, records)
    reports.write_hour_store_matrix(sales_df, str(tmp_path))
    matrix_df = spark.read.parquet(f"{tmp_path}/hour_store_matrix")
    assert matrix_df.columns == ["sale_hour", "STORE-WE", "store-we (2)"]
    assert collect_tuples(matrix_df) == [(9, 9, 0), (10, 0, 10)]
    with settings(spark, {"spark.sql.pivotMaxValues": "1"}), pytest.raises(JobError):
        reports.write_hour_store_matrix(sales_df, str(tmp_path))


def test_results_are_independent_of_session_time_zone_and_ansi_mode(
    spark, awkward_tables
):
    conf_overrides = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.ansi.enabled": "false",
    }
    with settings(spark, conf_overrides):
        for query, sql in (
            (queries.export_filtered_sales, sales_sql.EXPORT_FILTERED_SALES),
            (queries.weekday_breakdown, sales_sql.WEEKDAY_BREAKDOWN),
            (
                streams.stream_hourly_store_revenue,
                streams_sql.STREAM_HOURLY_STORE_REVENUE,
            ),
        ):
            assert_matches_sql(query(spark, awkward_tables), awkward_tables, sql)
