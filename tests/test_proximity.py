"""Test proximity searches against brute-force pairwise distances."""

import numpy as np
import pytest

from tests.rows import create_df, collect_sorted
from tilth.operators.neighbours import find_nearest_neighbours
from tilth.operators.proximity import cluster_by_distance, find_nearest_site

POINT_SCHEMA = "id int, lat double, lon double"


def generate_random_points(rng, count, lat, lon, max_offset_deg):
    points = np.array([lat, lon]) + rng.uniform(
        -max_offset_deg, max_offset_deg, (count, 2)
    )
    return np.column_stack(
        [points[:, 0].clip(-90, 90), (points[:, 1] + 180) % 360 - 180]
    )


def places(spark, points):
    return create_df(
        spark, POINT_SCHEMA, [(i, *point) for i, point in enumerate(points.tolist())]
    )


def haversine_distances(a, b):
    a, b = np.radians(a)[:, None], np.radians(b)[None]
    hav = np.sin((b - a) / 2) ** 2
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(hav[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * hav[..., 1])
        )
    )


@pytest.mark.parametrize("sparse", [4, 10_000])
def test_nearest_site_matches_brute_force(spark, sparse):
    rng = np.random.default_rng(1)
    hotspot = (20.2, 78.2, 0.002)
    date_line = (0.0, 180.0, 0.2)
    pole = (89.95, 0.0, 0.1)
    sites = np.vstack(
        [
            generate_random_points(rng, 60, *area)
            for area in [(20, 78, 0.5), hotspot, hotspot, date_line, pole]
        ]
    )
    sites = np.vstack([sites, sites[:5], [(40.0, 10.01), (40.0, 9.99)]])
    queries = np.vstack(
        [
            generate_random_points(rng, 50, *area)
            for area in [(20, 78, 1.0), hotspot, date_line, pole]
        ]
        + [(40.0, 10.0)]
    )

    expected = {}
    for point, distances in zip(
        map(tuple, queries), haversine_distances(queries, sites), strict=True
    ):
        nearest = max(
            range(len(sites)),
            key=lambda site, distances=distances: (-round(distances[site], 6), site),
        )
        if distances[nearest] <= 25:
            expected[point] = (nearest, pytest.approx(distances[nearest], abs=1e-9))
    result_df = find_nearest_site(
        places(spark, queries), places(spark, sites), 25, ["id"], sparse
    )
    assert {
        (row.lat, row.lon): (row.site.id, row.distance_km)
        for row in result_df.collect()
    } == expected
    assert len(expected) < len(queries)


@pytest.mark.parametrize("sparse", [3, 10_000])
def test_cluster_by_distance_matches_brute_force(spark, sparse):
    rng = np.random.default_rng(2)
    areas = [(150, 20, 78, 0.02), (30, 0, 180, 0.006), (30, 89.999, 0, 0.004)]
    # Two pairs of dense clusters: one gap is just below the distance threshold, the other just above it.
    areas += [
        (80, 30, 30, 0.0002),
        (80, 30.00305, 30, 0.0002),
        (80, 31, 30, 0.0002),
        (80, 31.00311, 30, 0.0002),
    ]
    points = np.vstack([generate_random_points(rng, *area) for area in areas])
    points = np.vstack([points, points[:3]])

    adjacency = haversine_distances(points, points) <= 0.3
    labels = np.arange(len(points))
    for _ in points:
        labels = np.where(adjacency, labels, len(points)).min(axis=1)
    assert labels[210] == labels[290] and labels[370] != labels[450]

    groups = [
        group
        for _, group in collect_sorted(
            cluster_by_distance(places(spark, points), 0.3, sparse), "id", "group"
        )
    ]
    assert [groups.index(group) for group in groups] == labels.tolist()


def search(spark, queries, candidates, k, **options):
    def to_vector_df(points, id_col):
        return spark.createDataFrame(
            list(enumerate(points.tolist())), f"{id_col} bigint, vector array<double>"
        )

    result_df = find_nearest_neighbours(
        to_vector_df(queries, "q"),
        ["q"],
        to_vector_df(candidates, "c"),
        "c",
        k,
        **options,
    )
    return result_df.collect(), np.linalg.norm(
        queries[:, None] - candidates[None], axis=2
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_nearest_neighbours_has_high_recall_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    queries, candidates = (
        np.vstack([rng.normal(size=(2 * n, 7)), np.ones((n, 7))]) for n in (100, 15_000)
    )
    rows, exact_distances = search(spark, queries, candidates, 5)
    kth_distances = np.partition(exact_distances, 4, axis=1)[:, 4]
    assert (
        len({(row.q, row.c) for row in rows})
        == len({(row.q, row.place) for row in rows})
        == 5 * len(queries)
    )
    assert [row.distance for row in rows] == pytest.approx(
        [exact_distances[row.q, row.c] for row in rows]
    )
    assert (
        np.mean([row.distance <= kth_distances[row.q] + 1e-9 for row in rows]) >= 0.97
    )


def test_nearest_neighbours_returns_all_candidates_when_fewer_than_k(spark):
    rows, _ = search(
        spark, np.array([[0.0], [1e9]]), np.array([[2.0], [1.0], [-1.0]]), 5
    )
    assert sorted((row.q, row.place, row.c) for row in rows) == [
        *[(0, 1, 1), (0, 2, 2), (0, 3, 0)],
        *[(1, 1, 0), (1, 2, 1), (1, 3, 2)],
    ]
