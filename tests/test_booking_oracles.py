"""Booking jobs against independently written DuckDB statements, at sf0.01 and on odd rows."""

from __future__ import annotations

import pytest

from paxcast.plans import booking_jobs as bj
from paxcast.plans import evidence_jobs as ej
from tests.oracle import assert_same, duck_connection

CASES = [
    ("load_bookings", bj.training_bookings, bj.LOAD_BOOKINGS_SQL),
    ("booking_key", bj.all_booking_keys, bj.BOOKING_KEY_SQL),
    ("departure_day_month", bj.departure_day_month, bj.DEPARTURE_DAY_MONTH_SQL),
    ("departure_quarter", bj.departure_quarter, bj.DEPARTURE_QUARTER_SQL),
    ("route_od", bj.route_origin_destination, bj.ROUTE_OD_SQL),
    ("pax_bin", bj.passenger_band, bj.PAX_BIN_SQL),
    ("encode_label", bj.flown_label, bj.ENCODE_LABEL_SQL),
    ("validate_bookings", bj.validate_bookings, bj.VALIDATE_BOOKINGS_SQL),
    ("agent_enrich", bj.agent_enrich, bj.AGENT_ENRICH_SQL),
    ("agent_type_flown_rate", bj.agent_type_flown_rate, bj.AGENT_TYPE_FLOWN_RATE_SQL),
    ("flown_rate", bj.flown_rate_by_agent_month, bj.FLOWN_RATE_SQL),
    ("flown_rate_by_route_quarter", bj.flown_rate_by_route_quarter, bj.FLOWN_RATE_BY_ROUTE_QUARTER_SQL),
    ("rate_table_all_specs", bj.rate_table_all_specs, bj.RATE_TABLE_ALL_SPECS_SQL),
    ("rate_encode_train", bj.rate_encode_train, bj.RATE_ENCODE_TRAIN_SQL),
    ("rate_encode_score", bj.rate_encode_score, bj.RATE_ENCODE_SCORE_SQL),
    ("mean_impute", bj.mean_impute_score, bj.MEAN_IMPUTE_SQL),
    ("group_totals", bj.group_totals, bj.GROUP_TOTALS_SQL),
    ("select_features", bj.select_features, bj.SELECT_FEATURES_SQL),
    ("null_audit", bj.null_audit, bj.NULL_AUDIT_SQL),
    ("class_counts", bj.class_counts, bj.CLASS_COUNTS_SQL),
    ("distinct_keys", bj.ticket_key_counts, bj.DISTINCT_KEYS_SQL),
    ("top_keys", bj.top_locators, bj.TOP_KEYS_SQL),
    ("duplicate_booking_keys", bj.duplicate_booking_keys, bj.DUPLICATE_BOOKING_KEYS_SQL),
    ("evidence_flags", ej.evidence_flags, ej.EVIDENCE_FLAGS_SQL),
    ("evidence_override", ej.evidence_override, ej.EVIDENCE_OVERRIDE_SQL),
    ("evidence_coverage", ej.evidence_coverage, ej.EVIDENCE_COVERAGE_SQL),
    ("key_match_audit", ej.key_match_audit, ej.KEY_MATCH_AUDIT_SQL),
    ("format_output", ej.formatted_predictions, ej.FORMAT_OUTPUT_SQL),
    ("csv_sink", ej.csv_sink, ej.CSV_SINK_SQL),
    ("rule_based_predictions", ej.rule_based_predictions, ej.RULE_BASED_PREDICTIONS_SQL),
    ("latest_actuals", ej.latest_actuals, ej.LATEST_ACTUALS_SQL),
    ("score_actuals", ej.score_actuals, ej.SCORE_ACTUALS_SQL),
    ("latest_pax_per_booking", ej.latest_pax_per_booking, ej.LATEST_PAX_PER_BOOKING_SQL),
    ("pax_attrition_by_agent", ej.pax_attrition_by_agent, ej.PAX_ATTRITION_BY_AGENT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, name, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck_connection(root), sql)


EXTRA = [
    ("rate_key_support", bj.rate_key_support, bj.RATE_KEY_SUPPORT_SQL),
    ("rate_coverage_score", bj.rate_coverage_score, bj.RATE_COVERAGE_SCORE_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXTRA, ids=[c[0] for c in EXTRA])
def test_encoder_diagnostics_match_reference_sql(spark, sf_small, name, job, sql):
    assert_same(job(spark, sf_small), duck_connection(sf_small), sql)


def test_feature_matrix_matches_reference_sql(spark, sf_small):
    assert_same(bj.training_feature_matrix(spark, sf_small), duck_connection(sf_small), bj.FEATURE_MATRIX_SQL)
