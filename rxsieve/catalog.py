"""Registry of the jobs that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rxsieve.plans import (
    dashboard,
    evaluation,
    explanations,
    features,
    ingest,
    monitoring,
    periods,
    pipelines,
    quality,
    refresh,
    retraining,
    scoring,
    search,
    signals,
    training,
    trials,
)
from rxsieve.streaming import live_scores, refills, spikes, upserts, verdicts, volume

_JOBS = (
    ingest.load_summary,
    ingest.raw_csv_export_and_load,
    ingest.ingest_claim_feed,
    quality.validate_dataset,
    quality.orphan_keys,
    quality.key_checks,
    quality.raw_value_checks,
    quality.feature_checks,
    quality.score_checks,
    quality.score_release_gate,
    monitoring.feature_distributions,
    monitoring.feature_drift,
    features.claim_features,
    features.prescriber_profile,
    features.pharmacy_profile,
    features.network_features,
    features.business_rules,
    features.rule_threshold_overrides,
    features.feature_table,
    features.model_matrix,
    features.feature_correlations,
    features.prescriber_rolling_90d,
    features.pharmacy_rolling_90d,
    features.point_in_time_profiles,
    features.approx_entity_profiles,
    features.approx_cost_percentile,
    refresh.refresh_profiles_incrementally,
    periods.mergeable_period_profiles,
    signals.inflated_quantities,
    signals.daily_quantity_deviation,
    signals.repeat_inflators,
    signals.cost_over_awp,
    signals.dispensing_fee_percentile,
    signals.pharmacy_type_peer_cost,
    signals.brand_when_generic_available,
    signals.brand_generic_pairs,
    signals.drugs_by_class,
    signals.concentrated_prescribers,
    signals.collusion_pair_profile,
    signals.collusion_rings,
    signals.patient_dispersion,
    signals.diagnosis_mismatches,
    signals.no_condition_history,
    signals.billing_spikes,
    signals.specialty_match_ratio,
    signals.doctor_shopping_90d,
    signals.pharmacy_shopping_90d,
    signals.member_daily_mme,
    signals.therapeutic_duplication,
    signals.duplicate_class_cost,
    signals.overlapping_fills,
    signals.early_refills,
    signals.refill_profile,
    signals.refill_acceleration,
    signals.fills_within_supply,
    signals.rebilled_claims,
    signals.claim_pattern_flags,
    signals.pharmacy_audit_scorecard,
    signals.member_abuse_scorecard,
    signals.signal_yield_by_type,
    signals.network_risk_scores,
    scoring.score_with_saved_models,
    scoring.rescore_after_feed,
    scoring.saved_forest_scores,
    scoring.saved_boosted_scores,
    scoring.ensemble_scores,
    evaluation.model_comparison,
    evaluation.model_report,
    evaluation.confusion_matrices,
    evaluation.detection_rate_by_type,
    evaluation.roc_and_pr_curves,
    evaluation.approx_curve_areas,
    evaluation.ensemble_weight_sweep,
    dashboard.overview_kpis,
    dashboard.anomaly_type_summary,
    dashboard.risk_tier_distribution,
    dashboard.monthly_flag_trend,
    dashboard.top_risky_entities,
    dashboard.explorer_filter_stats,
    dashboard.explorer_top_claims,
    dashboard.claims_explorer_export,
    dashboard.claim_detail,
    dashboard.claim_selection_stats,
    dashboard.flagged_claim_queue,
    dashboard.prescriber_risk_ranking,
    dashboard.prescriber_search,
    dashboard.prescriber_claim_breakdown,
    dashboard.prescriber_pharmacy_links,
    dashboard.prescriber_peer_comparison,
    dashboard.dashboard_refresh,
    search.index_archive,
    search.archive_search,
    upserts.stream_upsert_claims,
    live_scores.stream_score_claims,
    volume.stream_pharmacy_volume,
    refills.stream_early_refills,
    spikes.stream_spike_alerts,
    verdicts.stream_refill_verdicts,
    explanations.explain_all_claims,
    explanations.sampled_feature_importance,
    explanations.feature_interactions,
    explanations.what_if_scenarios,
    explanations.what_if_per_claim,
    explanations.what_if_curves,
    explanations.what_if_tipping_points,
    explanations.global_feature_importance,
    explanations.claim_waterfalls,
    explanations.explanation_text,
    explanations.feature_dependence,
    explanations.explain_flagged_claims,
    training.stratified_split,
    training.minority_oversampling,
    training.isolation_forest_scores,
    training.train_and_score,
    training.boosted_classifier,
    training.boosted_model_card,
    training.boosted_feature_importance,
    retraining.retrain_and_promote,
    training.boosted_parameter_search,
    training.cross_validated_f1,
    trials.boosting_round_curve,
    trials.extended_input_trial,
    pipelines.ml_pipeline_scores,
    pipelines.ml_pipeline_tuning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
