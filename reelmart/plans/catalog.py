"""Every job by name, for the command line. Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from reelmart.plans import (
    cast_star, collection, credits, crosscheck, details, film_index, history, keys, listings, marts, monthly, profiles,
    published, raw_files, refresh, responses,
)
from reelmart.streaming import credits as stream_credits
from reelmart.streaming import details as stream_details
from reelmart.streaming import listings as stream_listings
from reelmart.streaming import responses as stream_responses

JOBS = {
    # details
    "explode_detail_batches": details.explode_detail_batches,
    "batch_file_quarantine": published.batch_file_quarantine,
    "batch_file_sizes": details.batch_file_sizes,
    "trusted_details": published.trusted_details,
    "trusted_details_narrow": published.trusted_details_narrow,
    "detail_snapshot_conflicts": details.detail_snapshot_conflicts,
    # marts
    "box_office_fact": published.box_office_fact,
    "box_office_director_dim": published.box_office_director_dim,
    "box_office_fact_int32": marts.box_office_fact_int32,
    "ratings_fact": published.ratings_fact,
    "ratings_director_dim": published.ratings_director_dim,
    "complete_fact": published.complete_fact,
    "complete_director_dim": published.complete_director_dim,
    "country_bridge": published.country_bridge,
    "country_bridge_by_id": published.country_bridge_by_id,
    "language_bridge": published.language_bridge,
    "language_bridge_by_id": published.language_bridge_by_id,
    "box_office_with_director": marts.box_office_with_director,
    "box_office_by_country": marts.box_office_by_country,
    "box_office_by_year": marts.box_office_by_year,
    "top_box_office_films": marts.top_box_office_films,
    "director_box_office_totals": marts.director_box_office_totals,
    "director_rating_totals": marts.director_rating_totals,
    "rating_by_language": marts.rating_by_language,
    "describe_complete_fact": marts.describe_complete_fact,
    "star_preview": marts.star_preview,
    # profiles
    "profile_trusted_details": profiles.profile_trusted_details,
    "approx_details_profile": profiles.approx_details_profile,
    "approx_films_per_country": profiles.approx_films_per_country,
    "table_column_info": profiles.table_column_info,
    "describe_detail_tables": profiles.describe_detail_tables,
    # credits
    "parse_credit_lines": credits.parse_credit_lines,
    "trusted_credits": published.trusted_credits,
    "candidate_film_ids": published.candidate_film_ids,
    "approx_candidate_id_count": credits.approx_candidate_id_count,
    "genre_filter_mismatch": credits.genre_filter_mismatch,
    "credit_line_quality": credits.credit_line_quality,
    "credits_per_film": credits.credits_per_film,
    "describe_trusted_credits": credits.describe_trusted_credits,
    "describe_parsed_credits": credits.describe_parsed_credits,
    "credits_star": cast_star.credits_star,
    # lookups
    "latest_valid_responses": responses.latest_valid_responses,
    "response_quarantine": published.response_quarantine,
    "count_lookup_successes": responses.count_lookup_successes,
    "missing_detail_keys": responses.missing_detail_keys,
    "lookup_refetch_changes": responses.lookup_refetch_changes,
    "upsert_current_details": published.upsert_current_details,
    "key_list_entries": keys.key_list_entries,
    "key_slice": keys.key_slice,
    "collect_details": published.collect_details,
    "collect_details_resumable": keys.collect_details_resumable,
    "collect_details_by_run_date": collection.collect_details_by_run_date,
    "film_detail_history": history.film_detail_history,
    # listings
    "listing_results": listings.listing_results,
    "resolve_listing_ids": listings.resolve_listing_ids,
    "unmapped_listing_films": listings.unmapped_listing_films,
    "enrich_genre_listing": published.enrich_genre_listing,
    "enrich_listing_six_pages": published.enrich_listing_six_pages,
    "listing_genre_coverage": listings.listing_genre_coverage,
    # landing and cross checks
    "land_credit_exports": published.land_credit_exports,
    "land_series_export": published.land_series_export,
    "land_detail_responses": published.land_detail_responses,
    "read_raw_zone_files": raw_files.read_raw_zone_files,
    "write_raw_zone": published.write_raw_zone,
    "film_cast_with_details": crosscheck.film_cast_with_details,
    "rating_source_gap": crosscheck.rating_source_gap,
    "recover_unmapped_listing_ids": crosscheck.recover_unmapped_listing_ids,
    # films from all sources
    "unify_title_catalogue": film_index.unify_title_catalogue,
    "merge_linked_film_ids": film_index.merge_linked_film_ids,
    "film_cube": film_index.film_cube,
    "director_artist_partnerships": film_index.director_artist_partnerships,
    "publish_monthly_releases": monthly.publish_monthly_releases,
    # end to end and streaming
    "refresh_film_marts": refresh.refresh_film_marts,
    "refresh_marts_from_credits": collection.refresh_marts_from_credits,
    "stream_trusted_credits": stream_credits.stream_trusted_credits,
    "stream_candidate_ids": stream_credits.stream_candidate_ids,
    "stream_trusted_details": stream_details.stream_trusted_details,
    "stream_current_details": stream_responses.stream_current_details,
    "stream_box_office_star": stream_responses.stream_box_office_star,
    "stream_lookup_outcomes": stream_responses.stream_lookup_outcomes,
    "stream_listing_enrichment": stream_listings.stream_listing_enrichment,
}
