"""Registry of jobs that run on a directory of input tables, grouped by topic and exposed by name in the CLI."""

from tilth.plans.advice import history, requests
from tilth.plans.agronomy import distributions, guide, trends
from tilth.plans.dashboard import charts, maps, pages, selection
from tilth.plans.layers import gold, repaired, samples, silver
from tilth.plans.learning import climate, crops, repair, similarity
from tilth.plans.quality import labels, layers, probes, readings
from tilth.plans.upkeep import corrections, registry, versions
from tilth.plans.weather import health, live, matching, replies
from tilth.streaming import hourly, watch
from tilth.streaming import layers as streamed_layers

QUERIES_BY_TOPIC = {
    "layers": (
        samples.csv_typed_load,
        samples.csv_schema_inference,
        silver.silver_enrich,
        silver.silver_place_fill,
        repaired.silver_repaired,
        silver.reading_rejects,
        gold.gold_daily_stats,
        gold.gold_current_status,
        gold.latest_per_farm,
    ),
    "upkeep": (
        corrections.silver_apply_fixes,
        corrections.gold_daily_restate,
        registry.farm_forms_coerce,
        registry.farm_registry_upsert,
        registry.farm_registry_history,
        versions.status_version_diff,
    ),
    "quality": (
        layers.bronze_inspect,
        layers.gold_region_check,
        layers.gold_status_check,
        layers.layer_reconcile,
        labels.bronze_label_check,
        labels.label_typo_repair,
        readings.column_profile,
        readings.readings_dedupe,
        readings.late_arrival_report,
        probes.farm_freshness,
        probes.farm_locations,
        probes.position_faults,
        probes.reporting_gaps,
        probes.stuck_probe_runs,
    ),
    "dashboard": (
        pages.dashboard_view,
        pages.dashboard_page,
        selection.crop_options,
        selection.timeline_modes,
        selection.timeline_gap_fill,
        charts.slice_kpis,
        charts.forecast_view,
        charts.soil_chart_rows,
        charts.ph_distribution,
        maps.map_points,
        maps.map_point_sample,
        maps.map_grid,
    ),
    "weather": (
        replies.weather_reply_parse,
        replies.weather_observations,
        health.weather_outages,
        matching.weather_enrich,
        matching.nearest_weather,
        matching.probe_weather_agreement,
        live.live_weather_fetch,
        live.farm_clusters,
    ),
    "advice": (
        history.rolling_20_day_means,
        history.history_deviation,
        requests.advice_context,
        requests.farm_advice,
        requests.single_farm_advice,
        requests.hosted_model_advice,
        requests.status_as_of_request,
    ),
    "agronomy": (
        guide.crop_suitability,
        guide.nutrient_shortfall_ranking,
        guide.ph_stress_spells,
        distributions.crop_growing_profile,
        distributions.approx_region_quantiles,
        distributions.field_lab_drift,
        distributions.measure_correlations,
        trends.soil_trends,
        trends.growing_degree_days,
        trends.region_crop_rollup,
        trends.approx_active_farms,
    ),
    "learning": (
        crops.crop_classifier,
        crops.crop_classifier_report,
        crops.crop_recommendation,
        similarity.soil_zones,
        similarity.similar_samples,
        climate.climate_forecast,
        climate.forecast_backtest,
        climate.probe_offsets,
        repair.ph_imputation,
        repair.reading_outliers,
    ),
    "streams": (
        streamed_layers.stream_silver,
        streamed_layers.stream_daily_stats,
        streamed_layers.stream_current_status,
        hourly.stream_region_live_figures,
        hourly.stream_probe_weather_join,
        hourly.stream_weather_failures,
        watch.stream_ph_alerts,
        watch.stream_farm_sessions,
    ),
}

QUERIES = {
    query.__name__: query for queries in QUERIES_BY_TOPIC.values() for query in queries
}
