"""Test every report that can be expressed in SQL against its DuckDB reference query."""

import pytest

from gatecast.plans import (
    evaluation,
    evaluation_sql,
    experiments,
    experiments_sql,
    exploration,
    exploration_sql,
    linear,
    linear_sql,
    live,
    live_sql,
    loading,
    loading_sql,
    preparation,
    preparation_sql,
)
from tests import made_up
from tests.compare import assert_tables_equal, query

REFERENCE_SQL = {
    loading.csv_schema_inference: loading_sql.CSV_COLUMN_TYPES,
    loading.csv_missing_markers: loading_sql.VALUES_BY_KIND,
    loading.csv_read_typed: loading_sql.TYPED_RECORDS,
    loading.cast_numeric: loading_sql.CAST_NUMBERS,
    loading.csv_ingest_validated: loading_sql.LINE_COUNTS_BY_STATUS,
    loading.merge_revisions: loading_sql.REVISED_FLIGHTS,
    loading.dictionary_audit: loading_sql.RULE_VIOLATIONS,
    preparation.allowed_columns: preparation_sql.ALLOWED_COLUMNS,
    preparation.drop_forbidden_columns: preparation_sql.ALLOWED_COLUMNS,
    preparation.prune_features: preparation_sql.MODEL_COLUMNS,
    preparation.labelled_flights: preparation_sql.LABELLED_FLIGHTS,
    preparation.model_table: preparation_sql.MODEL_TABLE,
    preparation.row_attrition: preparation_sql.ROW_ATTRITION,
    preparation.train_test_split: preparation_sql.SPLIT_ASSIGNMENTS,
    preparation.airport_index: preparation_sql.AIRPORT_INDEX,
    preparation.indexed_flights: preparation_sql.INDEXED_FLIGHTS,
    preparation.one_hot_airports: preparation_sql.ONE_HOT_SLOTS,
    preparation.assemble_numeric_features: preparation_sql.NUMERIC_VECTORS,
    preparation.assemble_airport_features: preparation_sql.AIRPORT_VECTORS,
    preparation.unseen_airport_report: preparation_sql.UNSEEN_CODE_ROW_COUNTS,
    preparation.delays_known_at_takeoff: preparation_sql.RECENT_DELAYS,
    linear.ridge_coefficients: linear_sql.RIDGE_COEFFICIENTS,
    linear.mllib_ridge_coefficients: linear_sql.RIDGE_COEFFICIENTS,
    linear.coefficient_significance: linear_sql.COEFFICIENT_ERRORS,
    linear.linear_grid_search: linear_sql.GRID_ERRORS,
    linear.linear_cross_validation: linear_sql.CROSS_VALIDATED_ERRORS,
    linear.per_origin_models: linear_sql.MODELS_PER_ORIGIN,
    linear.yearly_backtest: linear_sql.YEARLY_BACKTEST,
    linear.refit_after_revisions: linear_sql.FITS_BEFORE_AFTER_REVISIONS,
    experiments.linear_accuracy: experiments_sql.TUNED_LINEAR_ACCURACY,
    experiments.delay_job_linear_numeric: experiments_sql.TUNED_LINEAR_ACCURACY_FROM_CSV,
    experiments.timetable_forecast_job: experiments_sql.TIMETABLE_FORECASTS,
    evaluation.score_holdout: evaluation_sql.HOLDOUT_PREDICTIONS,
    evaluation.regression_metrics: evaluation_sql.CARRY_OVER_ACCURACY,
    evaluation.baseline_comparison: evaluation_sql.BASELINE_ERRORS,
    evaluation.error_by_segment: evaluation_sql.SEGMENT_ERRORS,
    evaluation.calibration_table: evaluation_sql.CALIBRATION,
    evaluation.late_flight_warnings: evaluation_sql.WARNING_CURVE,
    evaluation.worst_forecasts_per_origin: evaluation_sql.WORST_FORECASTS,
    evaluation.forecast_interval_coverage: evaluation_sql.INTERVAL_COVERAGE,
    evaluation.feature_drift: evaluation_sql.FEATURE_DRIFT,
    exploration.exploration_job: exploration_sql.TREND_LINE_FROM_CSV,
    exploration.trend_line: exploration_sql.TREND_LINE,
    exploration.preview_rows: exploration_sql.FIRST_ROWS,
    exploration.table_profile: exploration_sql.TABLE_PROFILE,
    exploration.missing_value_patterns: exploration_sql.MISSING_PATTERNS,
    exploration.describe_numeric: exploration_sql.NUMERIC_SUMMARY,
    exploration.correlation_matrix: exploration_sql.CORRELATIONS,
    exploration.correlation_matrix_by_carrier: exploration_sql.CORRELATIONS_BY_CARRIER,
    exploration.correlation_by_year: exploration_sql.CORRELATIONS_BY_YEAR,
    exploration.rank_correlation_with_label: exploration_sql.RANK_CORRELATIONS,
    exploration.screen_features: exploration_sql.FEATURE_VERDICTS,
    exploration.screen_features_by_year: exploration_sql.FEATURE_VERDICTS_BY_YEAR,
    exploration.category_association: exploration_sql.VARIANCE_BY_CATEGORY,
    exploration.delay_by_calendar: exploration_sql.DELAY_BY_CALENDAR,
    exploration.scatter_density: exploration_sql.SCATTER_CELLS,
    live.stream_csv_to_model_table: live_sql.MODEL_TABLE_FROM_CSV,
    live.stream_score_departures: live_sql.LIVE_FORECASTS,
    live.stream_training_table: live_sql.LABELLED_DEPARTURES,
    live.stream_daily_accuracy: live_sql.DAILY_ACCURACY,
    live.stream_overdue_labels: live_sql.OVERDUE_FLIGHTS,
    live.stream_feature_windows: live_sql.FEATURE_WINDOWS,
    live.stream_unknown_airports: live_sql.UNKNOWN_AIRPORTS,
    live.stream_online_fit: live_sql.MODELS_PER_CARRIER,
    live.stream_correlation_matrix: exploration_sql.CORRELATIONS,
    live.stream_screen_features: exploration_sql.FEATURE_VERDICTS,
}

MODEL_FITTING_REPORTS = [
    report
    for report in REFERENCE_SQL
    if report.__module__ in (linear.__name__, evaluation.__name__)
    and report not in (evaluation.feature_drift, linear.mllib_ridge_coefficients)
]
DEGENERATE_DATASETS = {
    "seven flights": made_up.flights(7, gaps=0),
    "constant label": [flight | {"arr_delay": 7} for flight in made_up.flights(300)],
    "constant feature": [flight | {"taxi_out": 3} for flight in made_up.flights(300)],
}


def _name(report) -> str:
    return report.__name__


@pytest.mark.parametrize("report", REFERENCE_SQL, ids=_name)
def test_matches_sql_on_realistic_flights(spark, data_dir, report):
    assert_tables_equal(report(spark, data_dir), query(data_dir, REFERENCE_SQL[report]))


@pytest.mark.parametrize("report", REFERENCE_SQL, ids=_name)
def test_matches_sql_on_edge_cases(spark, awkward_dir, report):
    assert_tables_equal(
        report(spark, awkward_dir), query(awkward_dir, REFERENCE_SQL[report])
    )


@pytest.mark.parametrize("report", REFERENCE_SQL, ids=_name)
def test_matches_sql_on_empty_input(spark, empty_dir, report):
    assert_tables_equal(
        report(spark, empty_dir), query(empty_dir, REFERENCE_SQL[report])
    )


@pytest.mark.parametrize("case", DEGENERATE_DATASETS)
def test_model_fits_match_sql_on_degenerate_datasets(spark, tmp_path, case):
    tables = dict.fromkeys(made_up.SCHEMAS, ()) | {"flights": DEGENERATE_DATASETS[case]}
    made_up.write_tables(tmp_path, tables)
    for report in MODEL_FITTING_REPORTS:
        assert_tables_equal(
            report(spark, str(tmp_path)), query(str(tmp_path), REFERENCE_SQL[report])
        )
