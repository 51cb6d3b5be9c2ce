"""Queries that SQL can state, compared with DuckDB over the raw tables."""

import os

import pytest
from helpers import assert_same_rows

from hexflow.plans import detections, graph, ingest, layers, observed, products, runs, steps

CASES = [
    (ingest.ingest_grid_cells, ingest.CLEAN_CELLS_SQL),
    (ingest.ingest_cell_edges, ingest.CLEAN_EDGES_SQL),
    (ingest.ingest_test_edges, ingest.COMMON_ORDER_TEST_EDGES_SQL),
    (ingest.ingest_fire_detections, ingest.CLEAN_DETECTIONS_SQL),
    (ingest.ingest_wind_hourly, ingest.CLEAN_WIND_SQL),
    (ingest.distinct_cells, ingest.DISTINCT_CELL_ROWS_SQL),
    (ingest.coerce_wind, ingest.PARSED_WIND_SQL),
    (ingest.edge_key_audit, ingest.EDGE_AUDIT_SQL),
    (steps.edges_at_hour, steps.HOUR_TWO_EDGES_SQL),
    (steps.edges_of_cell, steps.EDGES_OF_LISTED_CELL_SQL),
    (steps.reclassify_fuel, steps.FUEL_WEIGHTS_SQL),
    (steps.override_by_direction, steps.DIRECTIONAL_WIND_SQL),
    (steps.seed_by_ids, steps.LISTED_SEEDS_SQL),
    (steps.neighbours_of, steps.IGNITION_NEIGHBOURS_SQL),
    (steps.restrict_cells, steps.NEIGHBOUR_CELLS_SQL),
    (steps.closed_neighbourhood, steps.ONE_RING_SQL),
    (steps.wind_weight, steps.WIND_WEIGHT_SQL),
    (steps.slope_weight, steps.SLOPE_WEIGHT_SQL),
    (steps.active_cells, steps.ACTIVE_CELLS_SQL),
    (steps.unseen_cells, steps.UNSEEN_NEIGHBOURS_SQL),
    (steps.grow_working_set, steps.GROWN_WORKING_SET_SQL),
    (steps.attach_geometry, steps.STATE_WITH_GEOMETRY_SQL),
    (steps.cell_vertices, steps.CELL_RINGS_SQL),
    (steps.locate_points_in_cells, steps.LOCATED_DETECTIONS_SQL),
    (steps.seed_by_points, steps.PEAK_DAY_SEEDS_SQL),
    (runs.propagate, runs.THREE_TRANSITION_TERRAIN_RUN_SQL),
    (runs.wind_sensitivity_runs, runs.WIND_STUDY_SQL),
    (runs.land_cover_runs, runs.LAND_COVER_STUDY_SQL),
    (runs.main_terrain_run, runs.MAIN_RUN_SQL),
    (runs.append_snapshot, runs.APPEND_SNAPSHOT_SQL),
    (runs.scenario_batch_runs, runs.SCENARIO_BATCH_SQL),
    (ingest.export_cells_text, ingest.CELLS_TEXT_SQL),
    (runs.arrival_transition, runs.ARRIVAL_SQL),
    (runs.fire_front_cells, runs.FIRE_FRONT_SQL),
    (runs.reached_by_land_cover, runs.REACHED_BY_LAND_COVER_SQL),
    (runs.simulated_vs_observed, runs.SIMULATED_VS_OBSERVED_SQL),
    (runs.state_layer, runs.STATE_LAYER_SQL),
    (runs.propagate_history, runs.HISTORY_SQL),
    (runs.spread_curve_by_state, runs.SPREAD_CURVE_SQL),
    (runs.calibrate_threshold, runs.CALIBRATION_SQL),
    (graph.hop_distance_from_detections, graph.HOPS_FROM_DETECTIONS_SQL),
    (graph.fire_event_components, graph.FIRE_EVENTS_SQL),
    (detections.top_detected_cells, detections.TOP_CELLS_SQL),
    (detections.static_source_cells, detections.STATIC_SOURCES_SQL),
    (detections.fire_cells_by_day, detections.FIRE_CELLS_BY_DAY_SQL),
    (detections.fire_power_by_land_cover, detections.FIRE_POWER_BY_LAND_COVER_SQL),
    (detections.fire_persistence_by_cell, detections.FIRE_PERSISTENCE_BY_CELL_SQL),
    (detections.detection_revisions_by_month, detections.DETECTION_REVISIONS_SQL),
    (detections.fire_cells_by_elevation_band, detections.FIRE_CELLS_BY_ELEVATION_BAND_SQL),
    (detections.detections_by_overpass, detections.DETECTIONS_BY_OVERPASS_SQL),
    (runs.rescale_step, runs.RESCALED_HISTORY_SQL),
    (runs.first_seen_layer, runs.FIRST_SEEN_SQL),
    (runs.run_comparison, runs.RUN_COMPARISON_SQL),
    (runs.write_snapshots, runs.SNAPSHOT_TEXT_SQL),
    (graph.k_ring_neighbourhood, graph.K_RING_SQL),
    (graph.edge_reciprocity_check, graph.MISSING_REVERSE_SQL),
    (graph.cell_degree_profile, graph.DEGREE_PROFILE_SQL),
    (graph.neighbour_terrain_stats, graph.NEIGHBOUR_TERRAIN_SQL),
    (layers.samples_to_cells, layers.SAMPLED_LAYERS_SQL),
    (layers.combine_layers, layers.COMBINED_CELLS_SQL),
    (layers.build_edges, layers.LATTICE_EDGES_SQL),
    (layers.wind_to_edges, layers.EDGE_WIND_SQL),
    (observed.observed_spread_weights, observed.SPREAD_SHARES_SQL),
    (layers.coarsen_grid, layers.COARSE_CELLS_SQL),
    (layers.gap_free_cells, layers.GAP_FREE_CELLS_SQL),
    (products.raw_layers_run, products.RAW_LAYERS_RUN_SQL),
    (products.main_run_products, products.MAIN_RUN_PRODUCTS_SQL),
    (products.sensitivity_study, products.SENSITIVITY_STUDY_SQL),
    (detections.late_detection_report, detections.LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)
