"""Validate sketches and model outputs against exact results, simple baselines and held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    array,
    col,
    expr,
    least,
    lit,
    sqrt,
    to_date,
    when,
    xxhash64,
)

from tests.compare import assert_same_rows, run_sql
from tests.rows import NOON, create_df, reading, collect_sorted
from tilth.operators.cleaning import clean_readings, normalise_readings
from tilth.operators.kmeans import fit_centroids, find_nearest_centroid
from tilth.plans.agronomy.distributions import approx_region_quantiles
from tilth.plans.agronomy.trends import estimate_active_farms, compute_degree_days
from tilth.plans.learning.climate import (
    compute_daily_climate,
    forecast_climate,
    probe_offsets,
)
from tilth.plans.learning.crops import (
    CropModel,
    classify,
    evaluate_classifier,
    normalise_samples,
    compute_per_crop_metrics,
    recommend,
    train_classifier,
)
from tilth.plans.learning.repair import estimate_ph, detect_outliers, reading_outliers
from tilth.plans.learning.similarity import similar_samples, cluster_plots_by_soil
from tilth.season import PLANNING_DAY
from tilth.sources.inputs import load
from tilth.sources.table import Table
from tilth.specs import SHARED_SQL_DIR

MEASURES = ["n", "p", "k", "temperature", "humidity", "ph", "rainfall"]
PLOT_KEY = ["farm_id", "label"]


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def readings(spark, medium_dir):
    return load(spark, medium_dir, "farm_readings")


@pytest.fixture
def samples(spark, medium_dir):
    return load(spark, medium_dir, "crop_samples")


def load_clean_readings(data_dir, *required_columns):
    return (
        run_sql((SHARED_SQL_DIR / "clean_readings.sql").read_text(), data_dir)
        .to_pandas()
        .dropna(subset=list(required_columns))
    )


def test_active_farm_estimates_are_close_to_exact_counts(spark):
    # Each day 5,000 farms report, of which 500 are new.
    farm_days = spark.range(30 * 5000).selectExpr(
        "CAST(id DIV 5000 AS INT) AS day", "id % 5000 AS farm"
    )
    default_columns = {
        name: lit(value)
        for name, value in reading(0).items()
        if name not in ("ts", "received_at")
    }
    farm_id = expr("concat('FARM_', farm + day * 500)")
    ts = expr("CAST(DATE '2025-06-01' + day AS TIMESTAMP_NTZ)")
    estimates = collect_sorted(
        estimate_active_farms(
            farm_days.withColumns(default_columns | {"farm_id": farm_id, "ts": ts})
        )
    )
    assert [row[2] for row in estimates] == pytest.approx([5000] * 30, rel=0.03)
    assert [row[3] for row in estimates] == pytest.approx(
        [5000 + 500 * min(day, 19) for day in range(30)], rel=0.03
    )


def test_active_farm_estimates_are_exact_at_low_cardinality(spark, data_dir):
    readings_pdf = load_clean_readings(data_dir, *PLOT_KEY, "ts")
    expected = []
    for label, crop_readings in readings_pdf.groupby("label"):
        for day, farm_ids in crop_readings.groupby("date").farm_id:
            trailing_window = crop_readings[
                crop_readings.date.between(day - timedelta(days=19), day)
            ]
            expected.append(
                (label, day, farm_ids.nunique(), trailing_window.farm_id.nunique())
            )
    assert (
        collect_sorted(estimate_active_farms(load(spark, data_dir, "farm_readings")))
        == expected
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    readings_pdf = load_clean_readings(data_dir).fillna({"region": "none"})
    quantile_rows = (
        approx_region_quantiles(spark, data_dir).fillna({"region": "none"}).collect()
    )
    assert (
        len(quantile_rows)
        == (readings_pdf.groupby("region")[MEASURES].count() > 0).sum().sum()
    )
    for row in quantile_rows:
        values = readings_pdf[readings_pdf.region == row.region][row.measure].dropna()
        assert row.value_count == len(values)
        for quantile, estimate in [(0.01, row.p01), (0.5, row.p50), (0.99, row.p99)]:
            ranks = np.flatnonzero(np.sort(values) == estimate) + 1
            assert abs(ranks - quantile * len(values)).min() <= 0.002 * len(values) + 1


def test_outliers_match_mahalanobis_reference(spark, data_dir):
    expected = {}
    for _, crop_readings in (
        load_clean_readings(data_dir, "label", *MEASURES)
        .drop_duplicates()
        .groupby("label")
    ):
        if len(crop_readings) >= 50:
            centred = (
                crop_readings[MEASURES] - crop_readings[MEASURES].mean()
            ).to_numpy()
            # Avoid ``solve``: with some BLAS builds it deadlocks once the process has forked to start the JVM.
            scores = (
                centred
                @ np.linalg.pinv(np.cov(centred.T) + 0.001 * np.eye(7), rcond=0)
                * centred
            ).sum(axis=1)
            expected |= dict(
                zip(
                    crop_readings.reading_id[scores > 25],
                    scores[scores > 25],
                    strict=True,
                )
            )
    actual = collect_sorted(reading_outliers(spark, data_dir), "reading_id", "score")
    assert len(actual) == len(expected) > 0
    assert dict(actual) == pytest.approx(expected, rel=1e-7)


def test_probe_offsets_match_converged_fit(spark, data_dir):
    readings_pdf = load_clean_readings(
        data_dir, *PLOT_KEY, "region", "ts", "temperature"
    )
    observed = readings_pdf.groupby([*PLOT_KEY, "region", "date"]).temperature.mean()
    offsets = observed * 0
    for _ in range(300):
        residuals_by_plot = (
            observed
            - (observed - offsets).groupby(["region", "date"]).transform("mean")
        ).groupby(PLOT_KEY)
        offsets = residuals_by_plot.transform("sum") / (
            residuals_by_plot.transform("size") + 5
        )
    actual = probe_offsets(spark, data_dir).toPandas().set_index(PLOT_KEY)
    assert actual.observations.to_dict() == observed.groupby(PLOT_KEY).size().to_dict()
    assert actual.temp_offset.to_dict() == pytest.approx(
        offsets.groupby(PLOT_KEY).first().to_dict(), abs=0.01
    )


def test_similar_samples_have_high_recall_at_5(spark, data_dir):
    readings_pdf = load_clean_readings(data_dir, *PLOT_KEY, *MEASURES).sort_values(
        ["ts", "reading_id"], na_position="first"
    )
    plots = readings_pdf.groupby(PLOT_KEY)[MEASURES].last()
    lab_samples = (
        normalise_readings(load(spark, data_dir, "crop_samples"))
        .toPandas()
        .set_index("sample_id")[MEASURES]
        .dropna()
    )
    neighbours_by_plot = (
        similar_samples(spark, data_dir)
        .toPandas()
        .sort_values("place")
        .groupby(PLOT_KEY)
    )
    assert len(neighbours_by_plot) == len(plots)
    hits = []
    for plot, neighbours in neighbours_by_plot:
        exact_distances = np.sqrt(
            (
                (
                    (lab_samples - plots.loc[plot])
                    / lab_samples.std(ddof=0).replace(0, np.inf)
                )
                ** 2
            ).sum(axis=1)
        )
        assert (
            neighbours.place.tolist() == [1, 2, 3, 4, 5]
            and neighbours.distance.is_monotonic_increasing
        )
        assert neighbours.distance.tolist() == pytest.approx(
            exact_distances[neighbours.sample_id].tolist()
        )
        hits += (
            neighbours.distance <= exact_distances.nsmallest(5).max() + 1e-9
        ).tolist()
    assert np.mean(hits) >= 0.98


def test_soil_clusters_are_converged_compact_and_deterministic(readings):
    clustered_df = cluster_plots_by_soil(readings)
    assert_same_rows(clustered_df, cluster_plots_by_soil(readings.repartition(5)))
    plots = clustered_df.toPandas()
    features = plots[["avg_n", "avg_p", "avg_k", "avg_ph"]]
    features = features / features.std(ddof=0)

    def compute_inertia(cluster_labels):
        return (
            ((features - features.groupby(cluster_labels).transform("mean")) ** 2)
            .sum()
            .sum()
        )

    centroids = features.groupby(plots.zone).mean()
    assert centroids.index.tolist() == list(range(8))
    nearest_centroid = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (nearest_centroid == plots.zone).mean() >= 0.99
    assert compute_inertia(plots.zone) <= 0.6 * compute_inertia(
        pd.qcut(features.avg_n.rank(method="first"), 8, labels=False)
    )


def test_fewer_distinct_soil_profiles_than_clusters(spark):
    rows = [reading(farm, farm_id=f"FARM_{farm}", n=farm % 2) for farm in range(6)]
    zones = [
        zone
        for _, zone in collect_sorted(
            cluster_plots_by_soil(create_df(spark, "farm_readings", rows)),
            "avg_n",
            "zone",
        )
    ]
    assert zones in ([0, 0, 0, 1, 1, 1], [1, 1, 1, 0, 0, 0])
    assert collect_sorted(
        cluster_plots_by_soil(create_df(spark, "farm_readings", rows[:1])), "zone"
    ) == [(0,)]


def test_forecast_beats_persistence_baseline_without_leakage(readings):
    forecast_df = forecast_climate(compute_daily_climate(readings), PLANNING_DAY)
    history_df = readings.where(to_date("ts") <= lit(PLANNING_DAY))
    assert_same_rows(
        forecast_df, forecast_climate(compute_daily_climate(history_df), PLANNING_DAY)
    )
    readings_pdf = (
        clean_readings(readings, *PLOT_KEY, "ts", "temperature", "humidity")
        .toPandas()
        .rename(columns={"temperature": "temp"})
    )
    daily = readings_pdf.groupby([*PLOT_KEY, "date"])[["temp", "humidity"]].mean()
    last_observed = (
        daily[daily.index.get_level_values("date") <= PLANNING_DAY]
        .groupby(PLOT_KEY)
        .last()
    )
    predicted = forecast_df.toPandas().set_index([*PLOT_KEY, "date"])
    assert (
        len(predicted) == 10 * len(last_observed) and np.isfinite(predicted).all().all()
    )
    observed = daily.reindex(predicted.index).dropna()
    assert len(observed) >= 500
    assert (
        (observed - predicted).abs().mean()
        <= 0.9 * (observed - last_observed).abs().mean()
    ).all()


def test_ph_estimates_beat_crop_mean_baseline_without_leakage(readings):
    estimates = estimate_ph(readings)
    is_held_out = (col("reading_id") % 10 == 0) & col("ph").between(0, 14)
    assert_same_rows(
        estimates,
        estimate_ph(
            readings.withColumn("ph", when(is_held_out, 1.0).otherwise(col("ph")))
        ),
    )
    readings_pdf = (
        normalise_readings(readings)
        .distinct()
        .join(estimates, "reading_id", "left")
        .toPandas()
        .fillna({"label": "none"})
    )
    assert (readings_pdf.kind == "imputed").equals(~readings_pdf.ph.between(0, 14))
    assert readings_pdf.estimated_ph[readings_pdf.kind.notna()].between(0, 14).all()
    training = readings_pdf[readings_pdf.kind.isna()]
    held_out = readings_pdf[readings_pdf.kind == "held_out"]
    crop_mean = held_out.label.map(training.groupby("label").ph.mean()).fillna(
        training.ph.mean()
    )
    assert (held_out.ph - held_out.estimated_ph).abs().mean() <= 0.5 * (
        held_out.ph - crop_mean
    ).abs().mean()


def test_ph_estimates_fall_back_to_global_mean_or_null(spark):
    empty_reading = {"reading_id": 20, "received_at": reading(0)["ts"]}
    assert collect_sorted(
        estimate_ph(create_df(spark, "farm_readings", [empty_reading]))
    ) == [(20, "imputed", None)]
    rows = [empty_reading, reading(1, ph=14.0), reading(1, ph=14.0), reading(2, ph=4.0)]
    assert collect_sorted(estimate_ph(create_df(spark, "farm_readings", rows))) == [
        (20, "imputed", 9.0)
    ]


def test_saved_classifier_matches_or_beats_nearest_centroid_baseline(
    spark, samples, tmp_path
):
    model = Table(spark, str(tmp_path / "model"))
    train_classifier(samples, model)
    predictions, accuracy = evaluate_classifier(samples, Table(spark, model.path))

    samples_pdf = normalise_samples(samples).toPandas()
    is_training = samples_pdf.label.notna() & (samples_pdf.sample_id % 5 != 0)
    scaled = (
        (samples_pdf[MEASURES] - samples_pdf[MEASURES][is_training].mean())
        / samples_pdf[MEASURES][is_training].std()
    ).fillna(0)
    training_by_crop = scaled[is_training].groupby(samples_pdf.label)
    centroids = training_by_crop.mean()[
        training_by_crop.size() >= 0.01 * is_training.sum()
    ]
    baseline_labels = centroids.index[
        np.linalg.norm(
            scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).argmin(axis=1)
    ]
    assert (
        accuracy
        >= (baseline_labels == samples_pdf.label)[
            ~is_training & samples_pdf.label.notna()
        ].mean()
    )

    predictions_pdf = predictions.toPandas()
    assert sorted(predictions_pdf.sample_id) == sorted(
        samples_pdf.sample_id[~is_training]
    )
    assert (
        predictions_pdf.confidence.between(0, 1).all()
        and predictions_pdf.predicted_label.isin(samples_pdf.label[is_training]).all()
    )
    assert accuracy == pytest.approx(
        (predictions_pdf.label == predictions_pdf.predicted_label)[
            predictions_pdf.label.notna()
        ].mean()
    )

    train_only_model = Table(spark, str(tmp_path / "blind"))
    train_classifier(
        samples.where("sample_id % 5 != 0").repartition(3), train_only_model
    )
    assert_same_rows(train_only_model.read(), model.read())


def test_classifier_handles_zero_or_one_training_sample(spark, tmp_path):
    model = Table(spark, str(tmp_path))
    unlabelled = [{"sample_id": 5, "ph": 1e300}, {"sample_id": 6, "label": " "}]
    for training, expected in [
        ([], (None, None)),
        ([{"sample_id": 1, "label": "Rye"}], ("rye", 1.0)),
    ]:
        train_classifier(create_df(spark, "crop_samples", training + unlabelled), model)
        predictions = classify(create_df(spark, "crop_samples", unlabelled), model)
        assert (
            collect_sorted(predictions, "predicted_label", "confidence")
            == [expected] * 2
        )


def test_per_crop_metrics(spark):
    cases = (
        [("rice", "rice")] * 4
        + [("rice", "rye")] * 2
        + [("rice", "oat")] * 2
        + [("rye", "rye"), (None, "rye")]
    )
    predictions = create_df(
        spark, "label string, predicted_label string", [*cases, ("teff", "rice")]
    )
    assert collect_sorted(compute_per_crop_metrics(predictions)) == [
        ("oat", 0, 2, 0, 0.0, None, None),
        ("rice", 8, 5, 4, 0.8, 0.5, "oat"),
        ("rye", 1, 3, 1, 1 / 3, 1.0, None),
        ("teff", 1, 0, 0, None, 0.0, "rice"),
    ]


def test_top_three_recommendations_include_current_crop_for_most_plots(
    readings, samples
):
    recommendations = recommend(readings, samples).toPandas().sort_values("place")
    label_frequencies = (
        normalise_samples(samples).toPandas().label.value_counts() / samples.count()
    )
    candidates = label_frequencies.index[label_frequencies >= 0.01]
    assert (
        recommendations.crop.isin(candidates).all()
        and recommendations.score.between(0, 1).all()
    )
    assert (
        len(recommendations)
        == 3 * clean_readings(readings, *PLOT_KEY).select(PLOT_KEY).distinct().count()
    )
    for _, top_three in recommendations.groupby(PLOT_KEY):
        assert (
            top_three.place.tolist() == [1, 2, 3]
            and top_three.crop.is_unique
            and top_three.score.is_monotonic_decreasing
        )
    eligible = recommendations[recommendations.label.isin(candidates)]
    assert 3 * (eligible.crop == eligible.label).mean() >= 0.95


def test_kmeans_separates_rare_points_and_raises_if_not_converged(spark):
    plots = spark.range(200_000).withColumn(
        "vector", array(least("id", lit(7)) / 3, lit(0.1))
    )
    cluster_sizes = plots.groupBy(
        find_nearest_centroid(fit_centroids(plots, ["id"], 8)).alias("zone")
    ).count()
    assert collect_sorted(cluster_sizes, "count") == [(1,)] * 7 + [(199_993,)]
    with pytest.raises(RuntimeError, match="still moving"):
        fit_centroids(
            plots.withColumn("vector", array(sqrt("id"))),
            ["id"],
            3,
            unsettled=0,
            max_passes=2,
        )


def test_classifier_predicts_rare_but_separable_crop(spark, tmp_path):
    is_rare = col("id") < 90
    base_value = when(is_rare, 90).otherwise(10)
    measures = (
        (xxhash64("id", lit(name)) % 3 + base_value).alias(name) for name in MEASURES
    )
    label = when(is_rare, "saffron").otherwise("wheat").alias("label")
    samples = spark.range(22_500).select(col("id").alias("sample_id"), *measures, label)
    model = Table(spark, str(tmp_path))
    train_classifier(samples, model)
    assert evaluate_classifier(samples, model)[1] == 1
    with pytest.raises(ValueError, match="more than 1 labels"):
        CropModel.from_profiles(model.read(), max_crops=1)


def test_degree_days_fill_in_season_gaps_and_count_invalid_timestamps(spark):
    timestamps = [NOON, NOON + timedelta(days=16), NOON.replace(year=2000), None]
    result = compute_degree_days(
        create_df(
            spark,
            "farm_readings",
            [reading(reading_id, ts=ts) for reading_id, ts in enumerate(timestamps)],
        )
    )
    assert collect_sorted(result, "accumulated", "bridged_days", "readings") == [
        (None, None, 2),
        (15.0, 0, 1),
        (255.0, 15, 1),
    ]


@pytest.mark.parametrize("huge", [1e200, 1.7e308])
def test_extreme_values_are_flagged_without_masking_other_outliers(spark, huge):
    inliers = [
        reading(reading_id, temperature=20.0 + reading_id % 5)
        for reading_id in range(200)
    ]
    outliers = [
        reading(200, temperature=60.0),
        reading(201, rainfall=huge),
        reading(202, rainfall=huge),
    ]
    assert collect_sorted(
        detect_outliers(create_df(spark, "farm_readings", inliers + outliers)),
        "reading_id",
    ) == [(200,), (201,), (202,)]
