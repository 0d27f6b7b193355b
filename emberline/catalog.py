"""Registry of the CLI jobs other than the five numbered tasks, and help text for the CLI options."""

from __future__ import annotations

from emberline.archive import editions, ingest, repair, revisions, store
from emberline.fires import events, fronts, perimeters, returns, spread
from emberline.maps import counties, heat, layers, tiles
from emberline.models import (
    diagnostics,
    drift,
    estimators,
    features,
    fire_power,
    forecast,
    intervals,
    regimes,
    scoring,
    severity,
    splits,
    tuning,
)
from emberline.models.spread import predict_fire_spread
from emberline.plans import prediction, ranking, sql_totals
from emberline.quality import feed as feed_quality
from emberline.quality import tagging
from emberline.reports import conditions, requests, series, summaries, totals
from emberline.sources import boundaries, delimited
from emberline.streaming import feed, tagged

# Each job takes the SparkSession and its input paths, and returns its result.
BATCH_JOBS = (
    delimited.read_detection_files,
    boundaries.read_boundary_files,
    feed_quality.quarantine_raw_detections,
    feed_quality.raw_column_profile,
    feed_quality.delivery_delays,
    tagging.unmatched_detections,
    tagging.nearest_county,
    tagging.audit_county_tags,
    ingest.ingest_deliveries,
    revisions.merge_detection_revisions,
    revisions.refresh_monthly_totals,
    editions.merge_boundary_edition,
    editions.retag_detections,
    store.detection_store_window,
    repair.deduplicate_detections,
    repair.fill_missing_weather,
    repair.sample_detections,
    ranking.ranked_county_intensity,
    sql_totals.sql_county_totals,
    requests.answer_report_requests,
    series.all_county_monthly_series,
    series.rolling_county_intensity,
    series.monthly_intensity_anomalies,
    series.county_intensity_trends,
    series.fire_season_dates,
    totals.state_county_year_totals,
    totals.top_counties_per_state_year,
    totals.strongest_detections,
    totals.day_night_profile,
    conditions.terrain_weather_intensity,
    conditions.attribute_correlations,
    summaries.approx_frp_quantiles,
    summaries.approx_burned_cells,
    summaries.frequent_fire_cells,
    layers.export_state_layers,
    counties.intensity_density_classes,
    counties.county_adjacency,
    counties.county_hotspots,
    counties.burning_regions,
    counties.simplify_county_boundaries,
    heat.heatmap_pyramid,
    heat.natural_break_classes,
    heat.persistent_heat_sources,
    heat.net_county_intensity,
    tiles.export_map_tiles,
    events.fire_events,
    fronts.fire_front_history,
    spread.next_day_spread,
    spread.density_clusters,
    perimeters.validate_perimeters,
    perimeters.perimeter_intensity,
    perimeters.perimeter_county_overlay,
    perimeters.county_burned_area,
    perimeters.fire_event_perimeters,
    returns.fire_return_intervals,
    features.county_month_features,
    estimators.scaled_features,
    splits.train_test_folds,
    prediction.predict_fire_intensity,
    tuning.cross_validation_report,
    tuning.holdout_tuned_model,
    estimators.validation_split_report,
    diagnostics.intensity_model_coefficients,
    diagnostics.residual_choropleth,
    diagnostics.yearly_backtest,
    diagnostics.state_intensity_models,
    intervals.intensity_prediction_intervals,
    scoring.save_intensity_model,
    scoring.apply_intensity_model,
    scoring.score_raw_deliveries,
    drift.feature_drift,
    fire_power.detection_intensity_model,
    severity.severe_month_classifier,
    forecast.forecast_next_month,
    predict_fire_spread,
    regimes.county_fire_regimes,
    feed.stream_prepare_detections,
    feed.stream_county_daily_intensity,
    feed.stream_distinct_detections,
    feed.stream_confirmed_cells,
    tagged.stream_county_ranking,
    tagged.stream_burning_episodes,
    tagged.stream_intensity_alerts,
    tagged.stream_latest_revisions,
)

STREAM_JOBS = {
    "prepare_detections": feed.PreparedDetections,
    "county_daily_intensity": feed.CountyDailyIntensity,
    "distinct_detections": feed.DistinctDetections,
    "confirmed_cells": feed.ConfirmedCells,
    "county_ranking": tagged.CountyRanking,
    "burning_episodes": tagged.BurningEpisodes,
    "intensity_alerts": tagged.IntensityAlerts,
    "latest_revisions": tagged.LatestRevisions,
}

# Every parameter of a task, job or stream becomes a CLI option and needs an entry here.
OPTION_HELP = {
    "bytes_per_batch": "the most input that one batch takes from a backlog",
    "cells_per_degree": "how fine the grid is",
    "classes": "the number of colour classes",
    "counties": "the county layer: a shapefile, zipped or not, or Parquet",
    "county": "the county's exact name",
    "coverage": "the chance with which an interval holds the true value",
    "detections": "the detections: tab-separated files for the preparation, its Parquet output for other tasks",
    "east": "the window's greatest longitude",
    "end": "the last day to include",
    "first_year": "the first year to include",
    "gap_days": "how many days apart two detections may be and still belong together",
    "inbox": "the folder in which Parquet files arrive",
    "last_year": "the last year to include",
    "map_end": "the choropleth's last day",
    "map_start": "the choropleth's first day",
    "max_delay_days": "how many days after its observation a row may arrive",
    "max_zoom": "the finest zoom level",
    "min_groups": "the fewest county-months that a model is fitted on",
    "min_months": "in how many months of the year a standing heat source is hot",
    "min_points": "how many points within reach make a core point",
    "min_share": "the least share of a perimeter that is reported",
    "min_zoom": "the coarsest zoom level",
    "mllib": "tune with Spark's CrossValidator, one fit at a time",
    "model": "the folder of the saved model",
    "multiline": "allow line breaks within quoted values",
    "north": "the window's greatest latitude",
    "output": "the folder to write to",
    "places": "how many places each ranking has",
    "quiet_days": "the days without a detection after which a fire counts as a new one",
    "rank_end": "the ranking's last day",
    "rank_start": "the ranking's first day",
    "reach": "how far to search, in degrees",
    "regimes": "the number of clusters",
    "satellite_a": "the name of one satellite",
    "satellite_b": "the name of the other satellite",
    "seed": "the seed of the random choices",
    "share": "a share of all rows, from 0 to 1",
    "show_best": "report the winning parameters",
    "south": "the window's least latitude",
    "start": "the first day to include",
    "state": "the state's two-digit code",
    "statement": "the SQL to run",
    "strict": "fail on incomplete groups instead of dropping them",
    "tables": "the folder that holds one NAME.parquet per table",
    "test_year": "the year to score; the model learns from the earlier ones",
    "thresholds": "the yearly totals at which to raise an alert",
    "tolerance": "how far an outline may move, in degrees",
    "west": "the window's least longitude",
    "within_minutes": "how far apart the two sightings may be",
    "year": "the year whose months are forecast",
}
