"""Every job by name, each a function of (spark, tables folder) returning a DataFrame."""

from __future__ import annotations

from schoolscope.operators import (
    approx,
    classifier,
    dashboard,
    directory,
    enrich,
    entities,
    extract,
    history,
    kpi_cube,
    models,
    name_search,
    nearby,
    phrases,
    positions,
    quality,
    rating_estimate,
    reconcile,
    repair,
    reviews,
    similarity,
    topics,
)
from schoolscope.plans import incremental, mart, refresh, warehouse
from schoolscope.sources import city_list, dashboard_csv, stage_files

JOBS = {
    "build_school_mart": mart.build_school_mart_job,
    "publish_warehouse": warehouse.publish_warehouse_job,
    "estimate_missing_ratings": rating_estimate.estimate_missing_ratings_job,
    "nearby_schools": nearby.nearby_schools_job,
    "dashboard_kpi_cube": kpi_cube.dashboard_kpi_cube_job,
    "school_name_search": name_search.school_name_search_job,
    "telling_phrases": phrases.telling_phrases_job,
    "repair_review_stage": repair.repair_review_stage_job,
    "school_directory": directory.school_directory_job,
    "location_dim": models.location_dim_job,
    "school_details_dim": models.school_details_dim_job,
    "school_performance_dim": models.school_performance_dim_job,
    "reviews_fact": models.reviews_fact_job,
    "review_summary": models.review_summary_job,
    "dedup_reviews": models.dedup_reviews_job,
    "wide_details_dim": models.wide_details_dim_job,
    "wide_performance_dim": models.wide_performance_dim_job,
    "incremental_reviews_fact": incremental.incremental_reviews_fact_job,
    "filtered_schools": dashboard.filtered_schools_job,
    "dashboard_kpis": dashboard.dashboard_kpis_job,
    "dashboard_map_points": dashboard.dashboard_map_points_job,
    "dashboard_school_table": dashboard.dashboard_school_table_job,
    "category_counts": dashboard.category_counts_job,
    "city_options": dashboard.city_options_job,
    "city_kpis": dashboard.city_kpis_job,
    "grade_level_kpis": dashboard.grade_level_kpis_job,
    "sector_kpis": dashboard.sector_kpis_job,
    "top_schools_by_city": dashboard.top_schools_by_city_job,
    "composite_percentile_by_city": dashboard.composite_percentile_by_city_job,
    "school_review_counts": reviews.school_review_counts_job,
    "school_scorecard": reviews.school_scorecard_job,
    "highlight_terms_by_category": reviews.highlight_terms_by_category_job,
    "city_rating_distribution": reviews.city_rating_distribution_job,
    "school_sentiment_ranking": reviews.school_sentiment_ranking_job,
    "sentiment_by_category": reviews.sentiment_by_category_job,
    "rating_sentiment_correlation": reviews.rating_sentiment_correlation_job,
    "orphan_reviews": reviews.orphan_reviews_job,
    "schools_without_reviews": reviews.schools_without_reviews_job,
    "school_detail": reviews.school_detail_job,
    "frequent_review_terms": reviews.frequent_review_terms_job,
    "repeated_school_listings": reviews.repeated_school_listings_job,
    "review_volume_daily": reviews.review_volume_daily_job,
    "first_seen_reviews": reviews.first_seen_reviews_job,
    "shared_review_texts": reviews.shared_review_texts_job,
    "distinct_reviews_approx": reviews.distinct_reviews_approx_job,
    "rating_changes": history.rating_changes_job,
    "school_versions": history.school_versions_job,
    "run_changes_summary": history.run_changes_summary_job,
    "stale_schools": history.stale_schools_job,
    "upsert_current_schools": history.upsert_current_schools_job,
    "raw_school_quality": history.raw_school_quality_job,
    "geocode_addresses": enrich.geocode_addresses_job,
    "stage_school_info": enrich.stage_school_info_job,
    "export_school_stage": enrich.export_school_stage_job,
    "score_review_stage": enrich.score_review_stage_job,
    "monthly_sentiment_by_city": enrich.monthly_sentiment_by_city_job,
    "review_sentiment_trend": enrich.review_sentiment_trend_job,
    "staged_school_checks": quality.staged_school_checks_job,
    "staged_review_checks": quality.staged_review_checks_job,
    "geocode_coverage": quality.geocode_coverage_job,
    "city_list": city_list.city_list_job,
    "listing_urls": city_list.listing_urls_job,
    "collect_school_listings": extract.collect_school_listings_job,
    "collect_school_reviews": extract.collect_school_reviews_job,
    "listing_extraction_report": extract.listing_extraction_report_job,
    "pending_listing_pages": extract.pending_listing_pages_job,
    "pending_review_pages": extract.pending_review_pages_job,
    "review_fetch_queue": extract.review_fetch_queue_job,
    "review_response_gaps": extract.review_response_gaps_job,
    "stage_load_history": stage_files.stage_load_history_job,
    "rating_quantiles_approx": approx.rating_quantiles_approx_job,
    "school_entities": entities.school_entities_job,
    "near_duplicate_reviews": similarity.near_duplicate_reviews_job,
    "sentiment_classifier": classifier.sentiment_classifier_job,
    "refresh_all": refresh.refresh_all_job,
    "fill_missing_positions": positions.fill_missing_positions_job,
    "load_dashboard_file": dashboard_csv.load_dashboard_file_job,
    "map_tiles": positions.map_tiles_job,
    "reconcile_school_stage": reconcile.reconcile_school_stage_job,
    "topic_sentiment": topics.topic_sentiment_job,
}
