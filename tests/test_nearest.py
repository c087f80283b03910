from math import asin, cos, radians, sin, sqrt
from random import Random

from tallyhouse.operators.nearest import find_nearest_neighbours
from tests.comparison import assert_same_rows

LOCATION_SCHEMA = "id long, longitude double, latitude double"


def haversine_km(a, b) -> float:
    lon_a, lat_a, lon_b, lat_b = map(radians, (*a, *b))
    lon_term = cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * asin(sqrt(sin((lat_b - lat_a) / 2) ** 2 + lon_term))


def test_nearest_neighbours_match_brute_force_search(spark, many_blocks):
    rng = Random(11)

    def generate_uniform_points(count):
        return [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(count)]

    def generate_clustered_points(count):
        return [(rng.gauss(36.8, 0.01), rng.gauss(-1.3, 0.01)) for _ in range(count)]

    # Edge cases: crossing the antimeridian or a pole, duplicate points, and equidistant targets.
    edge_case_targets = [
        (-179.99, 5.0),
        (0.0, 89.99),
        *[(20.0, 20.0)] * 2,
        (0.1, 0.0),
        (-0.1, 0.0),
    ]
    edge_case_origins = [
        (179.99, 5.0),
        (180.0, 89.99),
        (20.0, 20.0),
        (0.0, 0.0),
        (-143.2, 1.3),
    ]
    targets = (
        generate_clustered_points(400) + generate_uniform_points(30) + edge_case_targets
    )
    origins = (
        generate_clustered_points(100)
        + generate_uniform_points(150)
        + edge_case_origins
    )

    expected = []
    for origin_id, origin in enumerate(origins):
        distance, nearest_id = min(
            (haversine_km(origin, target), n) for n, target in enumerate(targets)
        )
        expected.append((origin_id, nearest_id, distance))

    def create_locations_df(points):
        return spark.createDataFrame(
            [(n, *point) for n, point in enumerate(points)], LOCATION_SCHEMA
        )

    assert_same_rows(
        find_nearest_neighbours(
            create_locations_df(origins), create_locations_df(targets)
        ).collect(),
        expected,
    )


def test_empty_targets_return_no_neighbours(spark):
    origins_df = spark.createDataFrame([(1, 0.0, 0.0)], LOCATION_SCHEMA)
    assert find_nearest_neighbours(origins_df, origins_df.filter("id < 0")).isEmpty()
