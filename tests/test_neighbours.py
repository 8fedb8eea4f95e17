import numpy as np
import pandas as pd
import pytest

from tallycast.operators import neighbours
from tallycast.plans import patients
from tallycast.workspace import create_small_df
from tests.support import to_sorted_pandas, sql_to_pandas, collect_sorted_rows

PHONE_SCHEMA = "id bigint, weight int, price int, tier string"


def euclidean_distances(point: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(np.square(points - point).T))


def test_knn_matches_brute_force_with_duplicates_ties_and_outliers(spark, monkeypatch):
    rng = np.random.default_rng(1)
    grid_points = rng.integers(0, 6, (300, 3))
    gaussian_points = rng.normal(3, 2, (300, 3))
    points = np.vstack(
        [
            np.full((300, 3), 2.0),
            grid_points,
            gaussian_points,
            [[1e9, 0, 0], [-1e4, 1e4, 5]],
        ]
    )
    ids = rng.permutation(len(points)) + 2**40
    schema = "id bigint, x double, y double, z double"
    df = create_small_df(
        spark, [(int(i), *point) for i, point in zip(ids, points)], schema
    )

    monkeypatch.setattr(neighbours, "QUERIES_PER_GROUP", 8)
    result = neighbours.nearest_neighbours(
        df,
        df.where("id % 4 > 0"),
        "id",
        ["x", "y", "z"],
        exclude_self=True,
        cell_size=10,
    )
    expected = []
    for query_id, point in sorted(zip(ids, points), key=lambda pair: pair[0]):
        is_candidate = (ids % 4 > 0) & (ids != query_id)
        nearest = sorted(
            zip(euclidean_distances(point, points[is_candidate]), ids[is_candidate])
        )[:3]
        expected += [
            (query_id, rank, neighbour_id, distance)
            for rank, (distance, neighbour_id) in enumerate(nearest, start=1)
        ]
    assert collect_sorted_rows(result) == expected


@pytest.mark.parametrize(
    ("known", "expected"),
    [
        (
            [(201, 150, "a"), (206, 999, "b"), (188, 200, "a"), (197, 599, "b")],
            [(9, "a", 2)],
        ),
        ([(184, 300, "b"), (500, 900, "a")], [(9, "a", 1)]),
        ([], []),
    ],
    ids=["majority", "too few and tied", "nothing known"],
)
def test_knn_classifies_by_majority_vote(spark, known, expected):
    train_df = create_small_df(
        spark, [(i, *phone) for i, phone in enumerate(known)], PHONE_SCHEMA
    )
    query_df = create_small_df(spark, [(9, 184, 300, None)], PHONE_SCHEMA)
    predictions_df = neighbours.classify_by_neighbours(
        query_df, train_df, "id", ["weight", "price"], "tier"
    )
    assert collect_sorted_rows(predictions_df) == expected


def test_approximate_knn_has_high_recall(spark, data_dir, duck, monkeypatch):
    monkeypatch.setattr(patients, "NEIGHBOUR_CELL_SIZE", 256)
    records = sql_to_pandas(duck, "FROM patients").set_index("record_id")[
        list(patients.FEATURES)
    ]
    records = records[np.isfinite(records).all(axis=1)]
    points = records.to_numpy()
    third_nearest_distance = pd.Series(
        [np.partition(euclidean_distances(p, points), 3)[3] for p in points],
        records.index,
    )

    result = to_sorted_pandas(
        patients.patient_neighbours_approx(spark, data_dir),
        "record_id",
        "neighbour_rank",
    )
    query_points, neighbour_points = (
        records.loc[ids].to_numpy() for ids in (result.record_id, result.neighbour_id)
    )
    assert result.neighbour_rank.tolist() == [1, 2, 3] * len(records)
    assert (result.record_id != result.neighbour_id).all()
    assert not result.duplicated(["record_id", "neighbour_id"]).any()
    np.testing.assert_allclose(
        result.distance, euclidean_distances(query_points, neighbour_points)
    )
    assert (
        result.distance <= result.record_id.map(third_nearest_distance)
    ).mean() > 0.95
