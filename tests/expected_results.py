"""Map each query that can be expressed in SQL to its reference SQL."""

from moodgrid.queries import (
    extraction,
    extraction_sql,
    features,
    features_sql,
    market,
    market_sql,
    quality,
    quality_sql,
    signals,
    signals_sql,
    stages,
    stages_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
)

EXPECTED_SQL = {
    extraction.extract_asset_rollups: extraction_sql.ASSET_ROLLUPS,
    extraction.extract_legacy_rollups: extraction_sql.LEGACY_ROLLUPS,
    extraction.resume_asset_extraction: extraction_sql.EXTRACTION_STATUS,
    extraction.full_emotion_rollup: extraction_sql.FULL_EMOTION_ROLLUP,
    extraction.tag_posts_with_assets: extraction_sql.TAGGED_POSTS,
    extraction.multi_period_rollups: extraction_sql.MULTI_PERIOD_ROLLUPS,
    features.build_feature_tables: features_sql.FEATURE_TABLES,
    features.build_legacy_feature_tables: features_sql.LEGACY_FEATURE_TABLES,
    features.build_four_hour_feature_tables: features_sql.FOUR_HOUR_FEATURE_TABLES,
    features.build_interpolated_feature_tables: features_sql.INTERPOLATED_FEATURE_TABLES,
    features.rebuild_selected_features: features_sql.SELECTED_FEATURES,
    features.posts_to_features: features_sql.FEATURES_FROM_POSTS,
    features.full_emotion_features: features_sql.FULL_EMOTION_FEATURES,
    features.align_channels_on_time: features_sql.ALIGNED_CHANNELS,
    features.interpolate_sentiment_gaps: features_sql.INTERPOLATED_SENTIMENT,
    features.feature_summary_stats: features_sql.FEATURE_SUMMARY,
    features.zero_feature_columns: features_sql.ZERO_FEATURE_COLUMNS,
    features.feature_family_coverage: features_sql.FAMILY_COVERAGE,
    features.legacy_feature_differences: features_sql.LEGACY_FEATURE_DIFFERENCES,
    features.build_features_from_exports: features_sql.FEATURES_FROM_EXPORTS,
    features.reconcile_feature_files: features_sql.FEATURE_FILE_DIFFERENCES,
    storage.ingest_posts: storage_sql.VALIDATION_STATUS_COUNTS,
    storage.decode_query_responses: storage_sql.DECODED_RESPONSES,
    storage.load_rollup_files: storage_sql.LOADED_EXPORTS,
    storage.upsert_post_deliveries: storage_sql.CURRENT_POSTS,
    storage.upsert_fetched_rollups: storage_sql.LATEST_FETCHED_ROLLUPS,
    storage.merge_rollup_archive: storage_sql.MERGED_ARCHIVE,
    storage.incremental_rollup_refresh: storage_sql.REFRESHED_ROLLUPS,
    storage.backfill_keyword_rules: storage_sql.BACKFILLED_ROWS,
    storage.restate_late_features: storage_sql.RESTATED_FEATURES,
    quality.validate_saved_rollups: quality_sql.QUALITY_ISSUE_COUNTS,
    quality.preview_asset_rollups: quality_sql.ROLLUP_PREVIEW,
    quality.channel_row_counts: quality_sql.CHANNEL_ROW_COUNTS,
    quality.channel_overlap: quality_sql.CHANNEL_OVERLAP,
    quality.feature_inflation_report: quality_sql.LEGACY_INFLATION,
    quality.assets_without_prices: quality_sql.ASSETS_WITHOUT_PRICES,
    quality.rule_term_hits: quality_sql.TERM_HITS,
    quality.suggest_asset_keywords: quality_sql.SUGGESTED_KEYWORDS,
    quality.unassigned_domains: quality_sql.UNASSIGNED_SOURCES,
    quality.source_outages: quality_sql.SOURCE_OUTAGES,
    quality.arrival_delay_profile: quality_sql.ARRIVAL_DELAYS,
    quality.redelivery_impact: quality_sql.REDELIVERY_IMPACT,
    quality.daily_score_drift: quality_sql.SCORE_DRIFT,
    signals.rolling_asset_signals: signals_sql.ROLLING_SIGNALS,
    signals.volume_spikes: signals_sql.VOLUME_SPIKES,
    signals.daily_share_of_voice: signals_sql.SHARE_OF_VOICE,
    signals.daily_source_concentration: signals_sql.SOURCE_CONCENTRATION,
    signals.asset_class_sentiment_index: signals_sql.CLASS_INDEX,
    signals.asset_co_mentions: signals_sql.CO_MENTIONS,
    signals.cross_asset_sentiment_correlation: signals_sql.SENTIMENT_CORRELATIONS,
    signals.daily_top_emotions: signals_sql.TOP_EMOTIONS,
    signals.news_sentiment_divergence: signals_sql.NEWS_DIVERGENCE,
    signals.decayed_sentiment: signals_sql.DECAYED_SENTIMENT,
    signals.domain_sentiment_bias: signals_sql.DOMAIN_BIAS,
    signals.trending_asset_keywords: signals_sql.TRENDING_KEYWORDS,
    signals.keyword_storylines: signals_sql.STORYLINES,
    signals.keyword_proximity_rank: signals_sql.KEYWORD_PROXIMITY,
    market.token_price_series: market_sql.TOKEN_PRICES,
    market.export_asset_price_bars: market_sql.ASSET_PRICE_BARS,
    market.interpolate_price_grid: market_sql.PRICE_GRID,
    market.token_daily_risk: market_sql.DAILY_RISK,
    market.features_with_prices: market_sql.FEATURES_WITH_PRICES,
    market.sentiment_return_lag_correlation: market_sql.LAG_CORRELATIONS,
    market.spike_price_response: market_sql.SPIKE_RETURNS,
    market.domain_signal_hit_rate: market_sql.DOMAIN_HIT_RATES,
    market.sentiment_return_regression: market_sql.RETURN_REGRESSIONS,
    market.backtest_sentiment_portfolio: market_sql.PORTFOLIO_RETURNS,
    streams.stream_asset_rollups: extraction_sql.ASSET_ROLLUPS,
    streams.stream_distinct_post_volume: streams_sql.DISTINCT_POST_VOLUME,
    streams.stream_attention_episodes: streams_sql.ATTENTION_EPISODES,
    streams.stream_closed_steps: streams_sql.CLOSED_BUCKETS,
    streams.stream_sentiment_alerts: streams_sql.SENTIMENT_ALERTS,
    streams.stream_sentiment_with_prices: streams_sql.SENTIMENT_WITH_PRICES,
    streams.stream_price_bars: streams_sql.HOURLY_PRICE_BARS,
    streams.stream_channel_features: streams_sql.HOURLY_CHANNEL_FEATURES,
    streams.stream_source_arrivals: streams_sql.SOURCE_ARRIVALS,
    stages.checked_posts: stages_sql.CLEANED_POSTS,
    stages.checked_prices: stages_sql.CLEANED_PRICES,
    stages.asset_price_series: stages_sql.ASSET_PRICE_SERIES,
    stages.response_records: stages_sql.RESPONSE_RECORDS,
    stages.export_file_assets: stages_sql.EXPORT_FILE_ASSETS,
    stages.posts_since_cutoff: stages_sql.POSTS_SINCE_CUTOFF,
    stages.posts_with_topic: stages_sql.POSTS_WITH_TOPIC,
    stages.posts_with_keyword: stages_sql.POSTS_WITH_KEYWORD,
    stages.posts_matching_rule: stages_sql.POSTS_MATCHING_RULE,
    stages.post_assets: stages_sql.POST_ASSETS,
    stages.post_steps: stages_sql.POST_BUCKETS,
    stages.pending_assets: stages_sql.PENDING_ASSETS,
    stages.asset_rollups: extraction_sql.ASSET_ROLLUPS,
    stages.rollup_volumes: stages_sql.ROLLUP_VOLUMES,
    stages.rollup_sentiments: stages_sql.ROLLUP_SENTIMENTS,
    stages.rollup_emotion_sums: stages_sql.ROLLUP_EMOTION_SUMS,
    stages.rollup_emotion_means: stages_sql.ROLLUP_EMOTION_MEANS,
    stages.written_full_rollups: stages_sql.FULL_ROLLUPS,
    stages.saved_rollups_from_folder: stages_sql.SAVED_ROLLUPS_WITH_RAW_TIMES,
    stages.parsed_rollup_times: stages_sql.PARSED_ROLLUP_TIMES,
    stages.rollups_of_ruled_assets: stages_sql.ROLLUPS_WITH_ASSET_RULES,
    stages.platform_rows: stages_sql.PLATFORM_ROWS,
    stages.news_rows: stages_sql.NEWS_ROWS,
    stages.host_list_rows: stages_sql.HOST_LIST_ROWS,
    stages.rollup_metrics: stages_sql.ROLLUP_METRICS,
    stages.news_metrics: stages_sql.NEWS_METRICS,
    stages.saved_beside_fresh: stages_sql.SAVED_VS_FRESH_ROLLUPS,
    stages.four_hour_sums: stages_sql.FOUR_HOUR_SUMS,
    stages.wide_steps: stages_sql.WIDE_BUCKETS,
    stages.zero_filled_steps: stages_sql.ZERO_FILLED_BUCKETS,
    stages.step_volumes: stages_sql.BUCKET_VOLUMES,
    stages.ordered_step_volumes: stages_sql.ORDERED_BUCKET_VOLUMES,
    stages.gap_free_series: stages_sql.GAP_FREE_SERIES,
    stages.interpolated_series: stages_sql.INTERPOLATED_SERIES,
    stages.wide_features: stages_sql.WIDE_FEATURES,
    stages.written_hourly_features: stages_sql.HOURLY_WIDE_FEATURES,
    stages.first_prices: stages_sql.FIRST_PRICES,
    stages.daily_feature_summary: stages_sql.DAILY_FEATURE_SUMMARY,
    stages.daily_all_zero_columns: stages_sql.DAILY_ALL_ZERO_COLUMNS,
    stages.daily_column_families: stages_sql.DAILY_COLUMN_FAMILIES,
}
