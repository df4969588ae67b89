"""Job registry.

Each job takes ``spark`` and ``data_dir`` and returns a DataFrame.
Jobs that write tables also take an ``out_dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from aerotally.analytics import (
    estimates,
    growth,
    network,
    revisions,
    routes,
    series,
    star_queries,
    territories,
)
from aerotally.models import closures, forecasts, name_matcher, seasons
from aerotally.quality import (
    audits,
    code_lists,
    gazetteer,
    matching,
    profiles,
    repair,
    totals,
)
from aerotally.sources import assembly, cube_csv, cube_json, downloads, exports
from aerotally.streaming import downloads as download_streams
from aerotally.streaming import releases as release_streams
from aerotally.warehouse import (
    cubes,
    dimensions,
    facts,
    from_downloads,
    refresh,
    releases,
    star,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        downloads.fetch_latest_datasets,
        downloads.detect_changed_downloads,
        cube_csv.ingest_cube_csv,
        assembly.assemble_cubes,
        cube_json.ingest_cube_json,
        exports.export_cube_slices,
        exports.export_requested_extracts,
        exports.select_label_language,
        profiles.profile_cube_columns,
        profiles.list_column_domains,
        profiles.find_constant_columns,
        profiles.classify_stopover_levels,
        profiles.parse_period_labels,
        audits.quarantine_invalid_observations,
        audits.find_duplicate_cells,
        audits.find_orphan_codes,
        audits.find_label_conflicts,
        matching.list_unmatched_airports,
        matching.report_lost_airport_names,
        matching.list_suspect_airport_names,
        matching.match_airports_by_name,
        gazetteer.validate_gazetteer,
        gazetteer.find_colocated_airports,
        gazetteer.approx_similar_airport_names,
        totals.reconcile_territory_services,
        totals.reconcile_airport_services,
        totals.summarize_service_violations,
        totals.reconcile_movement_totals,
        totals.reconcile_annual_totals,
        totals.reconcile_geography_totals,
        totals.reconcile_island_groups,
        totals.reconcile_airport_with_territory,
        totals.reconcile_mirror_routes,
        totals.explain_unplaced_traffic,
        repair.repair_cube_totals,
        code_lists.propose_airport_parents,
        dimensions.build_country_lookup,
        dimensions.build_airport_dimension,
        dimensions.complete_airport_dimension,
        dimensions.build_territory_dimension,
        dimensions.build_movement_service_dimensions,
        facts.load_traffic_per_territory,
        facts.load_traffic_per_airport,
        star.load_star_warehouse,
        from_downloads.load_warehouse_from_downloads,
        refresh.refresh_star_warehouse,
        cubes.combine_direction_datasets,
        cubes.rebuild_cube_totals,
        cubes.expand_code_hierarchy,
        cubes.roll_up_code_hierarchy,
        releases.refresh_warehouse_releases,
        releases.upsert_revised_cells,
        releases.extend_airport_keys,
        releases.build_revision_history,
        releases.diff_latest_release,
        routes.route_passengers_by_year,
        routes.build_route_map,
        routes.traffic_by_country,
        routes.busiest_routes_per_base,
        routes.base_route_concentration,
        routes.passenger_km_by_distance,
        series.year_on_year_change,
        series.rolling_annual_traffic,
        series.route_service_spells,
        series.compare_dataset_coverage,
        series.detect_traffic_anomalies,
        territories.territory_market_shares,
        territories.seasonal_traffic_profile,
        star_queries.report_base_markets,
        star_queries.sum_territory_traffic,
        growth.explain_traffic_growth,
        revisions.route_traffic_as_of,
        revisions.measure_revision_sizes,
        network.rank_network_hubs,
        network.route_network_components,
        network.fewest_legs_from_hub,
        estimates.approx_distinct_routes,
        estimates.approx_route_traffic_quantiles,
        estimates.approx_heavy_markets,
        seasons.fit_trend_and_season,
        seasons.cluster_route_seasonality,
        forecasts.forecast_route_passengers,
        forecasts.forecast_coherent_totals,
        closures.predict_route_closure,
        name_matcher.learn_airport_name_matcher,
        download_streams.stream_ingest_responses,
        download_streams.stream_fetch_health,
        release_streams.stream_current_traffic,
        release_streams.stream_service_violations,
        release_streams.stream_unknown_airports,
    )
}
