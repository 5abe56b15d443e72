import math
import random

import pytest

from tests.comparison import assert_rows_equal
from tillhouse.operators.nearest import nearest_site

POINTS_SCHEMA = "point int, lat double, lon double"
SITES_SCHEMA = "site int, lat double, lon double"


def reference_distance_miles(a, b) -> float:
    """Compute great-circle distance from chord length, independently of the formula under test."""

    def to_cartesian(lat, lon):
        phi, lam = math.radians(lat), math.radians(lon)
        return (
            math.cos(phi) * math.cos(lam),
            math.cos(phi) * math.sin(lam),
            math.sin(phi),
        )

    return 2 * 3961 * math.asin(math.dist(to_cartesian(*a), to_cartesian(*b)) / 2)


def random_coordinates(rng, count):
    """Generate a dense cluster across the antimeridian, plus a few points scattered worldwide."""
    cluster = [
        (rng.gauss(60, 2), (rng.gauss(180, 4) + 180) % 360 - 180) for _ in range(count)
    ]
    return cluster + [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count // 10)
    ]


@pytest.mark.parametrize("few_sites", [1000, 12], ids=["coarse grid", "fine grid"])
def test_nearest_site_matches_brute_force(table, few_sites):
    rng = random.Random(4)
    sites = random_coordinates(rng, 150)
    sites += sites[:20]
    points = (
        random_coordinates(rng, 400)
        + sites[:5]
        + [(90.0, 180.0), (-90.0, -180.0), (0.0, 180.0)]
    )
    invalid_rows = [(-1, 91.0, 0.0), (-2, None, 0.0), (-3, 60.0, 180.5)]
    result_df = nearest_site(
        table(
            POINTS_SCHEMA,
            *((n, *coords) for n, coords in enumerate(points)),
            *invalid_rows,
        ),
        table(
            SITES_SCHEMA,
            *((n, *coords) for n, coords in enumerate(sites)),
            *invalid_rows,
        ),
        "site",
        few_sites,
    )
    expected = [
        (
            n,
            *min(
                (reference_distance_miles(point, site), site_id)
                for site_id, site in enumerate(sites)
            ),
        )
        for n, point in enumerate(points)
    ]
    assert_rows_equal(result_df.select("point", "distance_mi", "site"), expected)


def test_finds_nearest_site_when_near_equidistant_candidates_cannot_be_pruned(table):
    ring_sites = [(n, 80.0 + (n == 777) * 1e-4, n * 0.18 - 180) for n in range(2_000)]
    points = [(n, 90 - n * 1e-9, 0.0) for n in range(3)]
    result_df = nearest_site(
        table(POINTS_SCHEMA, *points), table(SITES_SCHEMA, *ring_sites), "site"
    )
    assert_rows_equal(result_df.select("point", "site"), [(n, 777) for n in range(3)])


def test_returns_no_rows_when_no_site_has_valid_coordinates(table):
    points_df = table(POINTS_SCHEMA, (1, 0.0, 0.0))
    sites_df = table(SITES_SCHEMA, (1, None, 0.0))
    assert nearest_site(points_df, sites_df, "site").isEmpty()
