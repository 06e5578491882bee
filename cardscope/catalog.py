"""Job registry, grouped by topic. Each job takes ``(spark, data_dir)`` plus options and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cardscope.plans import (
    audit,
    card_behaviour,
    card_lifecycle,
    card_pivots,
    card_profiles,
    combinatorial,
    curves,
    encoded_tables,
    ensembles,
    estimates,
    feature_table,
    ingest,
    model_families,
    preprocessing,
    profiles,
    purchases,
    quick_models,
    refresh,
    saved_model,
    scoring,
    second_order,
    selection,
    sequences,
    storage,
    tree_export,
    tuning,
)
from cardscope.streaming import card_activity, enrichment

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, tuple[Job, ...]] = {
    "Score cards from raw tables": (
        scoring.score_cards,
        model_families.score_cards_three_families,
        saved_model.score_from_saved_model,
        saved_model.train_and_save,
        saved_model.load_and_score,
    ),
    "Load and store": (
        ingest.import_csv_tables,
        ingest.ingest_purchase_csv,
        storage.csv_stage_round_trip,
        storage.narrow_types,
        storage.sort_purchase_log,
    ),
    "Check the inputs": (
        audit.audit_inputs,
        audit.schema_conformance,
        audit.merchant_attribute_conflicts,
        audit.lookup_card_history,
        audit.lookup_merchant_listings,
    ),
    "Profile": (
        profiles.preview_tables,
        profiles.column_profile,
        profiles.describe_numeric,
        profiles.purchase_value_frequencies,
        profiles.target_histogram,
        profiles.target_density,
        profiles.sigma_outliers,
        profiles.univariate_drift,
        profiles.joint_drift,
        feature_table.feature_consistency,
        card_profiles.outlier_cohort_stats,
        estimates.approx_cardinality,
        estimates.approx_card_quantiles,
        estimates.approx_card_diversity,
    ),
    "Clean and encode": (
        purchases.expand_transactions,
        encoded_tables.encode_cards,
        encoded_tables.clean_merchants,
        encoded_tables.encode_transactions,
        encoded_tables.enrich_transactions,
        preprocessing.scale_merchant_measures,
        preprocessing.bin_purchase_amounts,
        preprocessing.one_hot_cards,
        preprocessing.drop_incomplete_purchases,
        preprocessing.iqr_outliers,
    ),
    "Behaviour features": (
        feature_table.card_feature_table,
        card_profiles.card_profile_features,
        card_profiles.outlier_rate_encoding,
        card_behaviour.card_base_stats,
        card_behaviour.card_activity_diversity,
        card_behaviour.card_amount_distribution,
        card_behaviour.card_decayed_spend,
        card_behaviour.card_recent_features,
        card_pivots.card_category_pivots,
        card_lifecycle.card_history_lifecycle,
        card_lifecycle.card_new_lifecycle,
        card_lifecycle.pre_activation_spend,
        card_lifecycle.card_lifetime_value,
        card_lifecycle.mean_purchase_gap,
        second_order.second_order_distinct,
        second_order.second_order_totals,
    ),
    "Combinatorial and sequence features": (
        combinatorial.combinatorial_table,
        combinatorial.cross_sums,
        combinatorial.segment_stats,
        combinatorial.feature_sparsity,
        sequences.id_sequences,
        sequences.count_vectors,
        sequences.tfidf_vectors,
        sequences.sequence_vector_store,
    ),
    "Select features": (
        selection.select_by_null_rate,
        selection.select_by_correlation,
        selection.select_by_importance,
        selection.select_by_information,
        selection.maximal_information_ranking,
    ),
    "Train": (
        feature_table.prepare_training_tasks,
        quick_models.sample_train_cards,
        quick_models.assign_folds,
        quick_models.oof_regression,
        quick_models.oof_outlier_classifier,
        quick_models.fit_and_score,
        quick_models.two_stage_routing,
        curves.early_stopping_curves,
        tree_export.export_boosted_trees,
        scoring.train_three_tasks,
        model_families.forest_scores,
        model_families.tuned_boosting_scores,
        model_families.sparse_boosting_scores,
    ),
    "Tune": (
        tuning.adaptive_search,
        tuning.sampled_search,
        tuning.forest_grid_search,
        tuning.random_then_grid_search,
    ),
    "Combine saved predictions": (
        ensembles.ensemble_scores,
        ensembles.prediction_store,
        ensembles.fold_metrics,
        ensembles.prediction_correlation,
        ensembles.vote_scores,
        ensembles.blend_by_error,
        ensembles.blend_outlier_mixture,
        ensembles.stack_weights,
        ensembles.stack_predictions,
    ),
    "Keep tables current": (
        card_activity.stream_card_totals,
        card_activity.stream_decayed_spend,
        card_activity.stream_monthly_activity,
        enrichment.stream_enrich_purchases,
        refresh.refresh_card_totals,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}
