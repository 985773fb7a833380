"""Every job with reference SQL returns the same rows as DuckDB at sf0.01."""

import pytest

from callscope.plans import clients, contacts, model_choice, preparation, profiles, scores, training
from callscope.plans.sql import reference_sql
from callscope import streaming
from tests.helpers import assert_same_rows

JOBS = {
    "select_model_inputs": contacts.select_model_inputs,
    "filter_contacts_by_values": contacts.filter_contacts_by_values,
    "drop_unknown_rows": contacts.drop_unknown_rows,
    "contact_history_changes": contacts.contact_history_changes,
    "client_history_features": clients.client_history_features,
    "fill_numeric_nulls": contacts.fill_numeric_nulls,
    "fill_category_nulls": contacts.fill_category_nulls,
    "replace_unknown_with_mode": contacts.replace_unknown_with_mode,
    "resolve_unknowns": contacts.resolve_unknowns,
    "unknown_policy_report": contacts.unknown_policy_report,
    "outlier_bounds": profiles.outlier_bounds,
    "replace_outliers": contacts.replace_outliers,
    "clean_contacts": preparation.clean_contacts,
    "clean_contacts_with_outliers": preparation.clean_contacts_with_outliers,
    "roc_auc": scores.roc_auc_of_scores,
    "confusion_counts": scores.confusion_counts,
    "accuracy": scores.accuracy,
    "precision": scores.precision,
    "recall": scores.recall,
    "f1_score": scores.f1_score,
    "classification_metrics": scores.classification_metrics,
    "evaluate_scores_by_model": scores.evaluate_scores_by_model,
    "campaign_model_drift": scores.campaign_model_drift,
    "score_gain_table": scores.score_gain_table,
    "auc_confidence": scores.auc_confidence,
    "feature_drift": model_choice.feature_drift,
    "metrics_by_campaign": scores.metrics_by_campaign,
    "campaign_conversion": contacts.campaign_conversion,
    "campaign_budget_efficiency": contacts.campaign_budget_efficiency,
    "call_fatigue_curve": contacts.call_fatigue_curve,
    "index_categories": preparation.index_categories,
    "assemble_features": preparation.assemble_features,
    "scale_features": preparation.scale_features,
    "keyed_split": contacts.keyed_split,
    "prepare_features": preparation.prepare_features,
    "write_contacts_csv": contacts.write_contacts_csv,
    "upsert_contacts": contacts.upsert_contacts,
    "export_prepared_contacts": preparation.export_prepared_contacts,
    "score_logistic": training.score_logistic,
    "score_svm": training.score_svm,
    "count_contacts": profiles.count_contacts,
    "label_balance": profiles.label_balance,
    "null_counts": profiles.null_counts,
    "numeric_means": profiles.numeric_means,
    "numeric_stddevs": profiles.numeric_stddevs,
    "unknown_counts": profiles.unknown_counts,
    "category_frequencies": profiles.category_frequencies,
    "top_category_values": profiles.top_category_values,
    "category_modes": profiles.category_modes,
    "numeric_histograms": profiles.numeric_histograms,
    "label_correlations": profiles.label_correlations,
    "feature_correlation_matrix": profiles.feature_correlation_matrix,
    "category_label_rates": profiles.category_label_rates,
    "stream_upsert_contacts": streaming.stream_upsert_contacts,
    "call_sessions": streaming.call_sessions,
    "stream_quality_counts": streaming.stream_quality_counts,
    "stream_category_frequencies": streaming.stream_category_frequencies,
    "stream_confusion_counts": streaming.stream_confusion_counts,
    "stream_campaign_conversion": streaming.stream_campaign_conversion,
}

SQL = reference_sql()
STREAMING = {n for n in JOBS if n.startswith("stream_")} | {"call_sessions", "upsert_contacts", "write_contacts_csv",
                                                            "export_prepared_contacts"}


def test_every_sql_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, scratch, name):
    job = JOBS[name]
    df = job(spark, sf001, f"{scratch}/{name}") if name in STREAMING else job(spark, sf001)
    assert_same_rows(df, sf001, SQL[name])
