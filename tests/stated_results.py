"""Maps each deterministic query to the reference SQL that defines its expected result."""

from featuretide.plans import (
    affinity,
    affinity_sql,
    catalogue,
    catalogue_sql,
    engagement,
    engagement_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    lateness,
    lateness_sql,
    store,
    store_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    streams.feature_job_stream: streams_sql.STREAMED_FEATURES,
    streams.feature_job_by_slowest_shard: streams_sql.STREAMED_BY_SLOWEST_SHARD,
    streams.feature_job_restart: streams_sql.LATEST_STREAMED_FEATURES,
    streams.stream_user_features: streams_sql.CLOSED_USER_WINDOWS,
    streams.stream_content_features: streams_sql.CLOSED_CONTENT_WINDOWS,
    streams.stream_user_features_revised: features_sql.HOURLY_USER_FEATURES,
    streams.stream_category_affinity: streams_sql.AFFINITY_FEATURES,
    streams.affinity_bootstrap_stream: streams_sql.BOOTSTRAPPED_AFFINITY,
    streams.stream_feature_board: streams_sql.FEATURE_BOARD,
    streams.stream_ops_metrics: streams_sql.OPS_METRICS,
    streams.stream_stall_monitor: streams_sql.LAG_AT_EVERY_POLL,
    streams.stream_point_lookup: streams_sql.LOOKUP_RESPONSES,
    streams.stream_event_archive: streams_sql.ARCHIVE_SUMMARY,
    streams.stream_event_retry_filter: streams_sql.DEDUPLICATED_EVENTS,
    streams.stream_event_enrichment: streams_sql.ENRICHED_EVENTS,
    streams.stream_baseline_comparison: streams_sql.BASELINE_COMPARISONS,
    features.feature_backfill: features_sql.ALL_FEATURES,
    features.feature_backfill_from_topics: features_sql.FEATURES_FROM_MESSAGES,
    features.late_event_corrections: features_sql.CORRECTED_FEATURES,
    features.batch_click_rate: features_sql.CLICK_RATE_REPORT,
    features.click_rate_nightly_merge: features_sql.NIGHTLY_CLICK_RATE_CHANGES,
    features.user_features_tumbling: features_sql.HOURLY_USER_FEATURES,
    features.user_features_daily: features_sql.DAILY_USER_FEATURES,
    features.content_features_sliding: features_sql.SLIDING_CONTENT_FEATURES,
    features.content_features_pane_merge: features_sql.WINDOWS_FROM_PANES,
    features.features_at_event_time: features_sql.POINT_IN_TIME_FEATURES,
    features.nightly_staleness_gap: features_sql.STALENESS_PER_HOUR,
    ingest.ingest_event_messages: ingest_sql.DECODED_EVENTS,
    ingest.event_message_rejects: ingest_sql.REJECTED_EVENTS,
    ingest.event_payload_profile: ingest_sql.PAYLOAD_PROFILE,
    ingest.ingest_metadata_messages: ingest_sql.DECODED_VERSIONS,
    ingest.ingest_feature_messages: ingest_sql.DECODED_FEATURES,
    catalogue.publish_content_metadata: catalogue_sql.PUBLISHED_MESSAGES,
    catalogue.metadata_latest: catalogue_sql.CURRENT_VERSIONS,
    catalogue.metadata_history: catalogue_sql.VERSION_HISTORY,
    catalogue.metadata_topic_compaction: catalogue_sql.COMPACTED_TOPIC,
    catalogue.metadata_upsert: catalogue_sql.MERGED_LOOKUP,
    catalogue.metadata_coverage: catalogue_sql.JOIN_COVERAGE,
    affinity.category_affinity: affinity_sql.AFFINITY_OVER_ALL_VERSIONS,
    affinity.category_affinity_latest: affinity_sql.AFFINITY_BY_CURRENT_VERSION,
    affinity.category_affinity_asof: affinity_sql.AFFINITY_AT_EVENT_TIME,
    affinity.affinity_changelog: affinity_sql.AFFINITY_UPDATES,
    affinity.user_top_categories: affinity_sql.TOP_CATEGORIES,
    affinity.user_intent_shift: affinity_sql.INTENT_SHIFTS,
    affinity.affinity_recommendations: affinity_sql.UNSEEN_IN_TOP_CATEGORY,
    lateness.user_features_late_drop: lateness_sql.ON_TIME_USER_FEATURES,
    lateness.content_features_late_drop: lateness_sql.ON_TIME_CONTENT_FEATURES,
    lateness.features_by_slowest_shard: lateness_sql.ON_TIME_BY_SLOWEST_SHARD,
    lateness.shard_drop_comparison: lateness_sql.DROPS_PER_SHARD,
    lateness.batch_stream_divergence: lateness_sql.CLICK_RATE_DIVERGENCE,
    lateness.feature_skew_summary: lateness_sql.DAILY_SKEW,
    lateness.late_event_audit: lateness_sql.LATE_EVENTS,
    lateness.late_drop_counts: lateness_sql.HOURLY_DROPS,
    lateness.watermark_delay_sweep: lateness_sql.DROPS_PER_DELAY,
    lateness.window_close_latency: lateness_sql.WINDOW_CLOSE_TIMES,
    lateness.arrival_delay_profile: lateness_sql.DELAY_DISTRIBUTION,
    lateness.watermark_progress: lateness_sql.WATERMARK_PER_MINUTE,
    lateness.shard_low_watermark: lateness_sql.WATERMARKS_ACROSS_SHARDS,
    store.feature_store_latest: store_sql.LATEST_VALUES,
    store.feature_store_newest: store_sql.LATEST_BY_COMPUTED_AT,
    store.feature_store_upsert: store_sql.MERGED_VALUES,
    store.feature_store_compact: store_sql.COMPACTION_REPORT,
    store.feature_records_json: store_sql.RECORD_MESSAGES,
    store.feature_vectors_export: store_sql.FEATURE_VECTORS,
    store.feature_value_history: store_sql.VALUE_HISTORY,
    store.feature_delivery_audit: store_sql.DELIVERY_ANOMALIES,
    store.feature_freshness: store_sql.FEATURE_AGE_STATS,
    store.feature_lookup: store_sql.SEARCH_RESULTS,
    store.feature_lookup_asof: store_sql.VALUES_AT_REQUEST_TIME,
    store.lookup_freshness: store_sql.FRESHNESS_AT_REQUEST_TIME,
    engagement.trending_content: engagement_sql.TRENDING,
    engagement.category_engagement_sliding: engagement_sql.ENGAGEMENT_PER_CATEGORY,
    engagement.creator_engagement_daily: engagement_sql.ENGAGEMENT_PER_CREATOR,
    engagement.hot_entities_approx: engagement_sql.HOT_ENTITIES,
}
