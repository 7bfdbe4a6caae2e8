from datetime import date
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from covey.functions import matrices, space, text
from covey.functions.vectors import is_finite_vector, squared_distance
from tests import brute

NAN, INF = float("nan"), float("inf")

lattices = arrays(
    float,
    st.tuples(st.integers(1, 300), st.integers(1, 10)),
    elements=st.integers(-4, 4),
)
fast_settings = settings(
    max_examples=40, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, schema, cases):
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_parse_currency(spark):
    # The malformed inputs are synthetic.
    cases = {"$1,234.50": 1234.5, " $7 ": 7.0, "-$0.25": -0.25, "15.82": 15.82}
    cases |= dict.fromkeys(
        [
            None,
            "",
            "halted",
            "€5.10",
            "$--",
            "1e3",
            "5.",
            ".5",
            "NaN",
            "٣",
            "$5\n",
            "$ 5",
        ]
    )
    assert evaluate(spark, text.parse_currency("t"), "t string", cases) == list(
        cases.values()
    )


def test_parse_date(spark):
    cases = {
        "1/7/2011": date(2011, 1, 7),
        " 12/31/2023 ": date(2023, 12, 31),
        "2024-02-29": date(2024, 2, 29),
    }
    cases |= dict.fromkeys(
        [
            None,
            " ",
            "2/30/2023",
            "14/14/2023",
            "2023-2-3",
            "1/7/11",
            "1/7/2011 6:00",
            "2023",
        ]
    )
    assert evaluate(spark, text.parse_date("t"), "t string", cases) == list(
        cases.values()
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_use_utc_regardless_of_session_time_zone(spark, configured, zone):
    cases = {
        "4/22/2018 6:00": 1524376800,
        " 2021-03-14 02:30:05": 1615689005,
        "1969-12-31 23:59:59": -1,
    }
    cases |= dict.fromkeys(
        [
            "4/22/2018",
            "4/22/2018 24:00",
            "4/31/2018 6:00",
            "2021-03-14 02:30:60",
            "yesterday",
        ]
    )
    with configured({"spark.sql.session.timeZone": zone}):
        assert evaluate(
            spark, text.epoch_seconds(text.parse_datetime("t")), "t string", cases
        ) == list(cases.values())
        epoch_seconds_expr = text.epoch_seconds(col("t").cast("timestamp_ntz"))
        assert evaluate(
            spark, epoch_seconds_expr, "t string", ["1969-12-31 23:59:59.5"]
        ) == [-1]


def test_is_finite_vector_requires_expected_length_and_finite_values(spark):
    cases = [
        [1.0, -2.0],
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [NAN, 1.0],
        [1.0, INF],
        [-INF, 1.0],
    ]
    assert (
        evaluate(spark, is_finite_vector("v", 2), "v array<double>", cases)
        == [True] + [False] * 8
    )


@pytest.mark.parametrize("dim", [3, 100])
def test_squared_distance(spark, dim):
    pair = ([1.0] * dim, [3.0] * dim)
    assert evaluate(
        spark,
        squared_distance("a", "b", dim),
        "a array<double>, b array<double>",
        [pair],
    ) == [4.0 * dim]


@fast_settings
@given(lattices, st.integers(1, 12), st.sampled_from([0.0, 1e8]))
def test_nearest_rows_breaks_ties_by_index(points, k, offset):
    indices, sq_distances = matrices.nearest_rows(points + offset, points + offset, k)
    assert (
        indices
        == np.argsort(brute.squared_distances(points, points), axis=1, kind="stable")[
            :, :k
        ]
    ).all()
    assert (
        sq_distances == np.sort(brute.squared_distances(points, points), axis=1)[:, :k]
    ).all()


@fast_settings
@given(lattices)
def test_distance_sums_are_accurate_for_duplicate_points(points):
    points, weights = points / 7, np.arange(len(points), dtype=float)
    expected = np.sqrt(brute.squared_distances(points, points)) @ weights
    assert matrices.distance_sums(points, points, weights) == pytest.approx(
        expected, rel=1e-10, abs=1e-12
    )


@fast_settings
@given(lattices, st.integers(0, 5))
def test_pruning_keeps_all_pairs_within_radius(points, radius):
    covered = np.zeros((len(points), len(points)), dtype=bool)
    for query_indices, candidate_indices in space.iter_candidate_blocks(
        points, np.full(len(points), float(radius)), points, size=10
    ):
        covered[np.ix_(query_indices, candidate_indices)] = True
    assert covered[brute.squared_distances(points, points) <= radius**2].all()


@fast_settings
@given(lattices, st.booleans())
def test_cells_contain_assigned_points(points, along_gaps):
    splits, indices_by_cell = space.split(points, 5, along_gaps)
    for cell, indices in enumerate(indices_by_cell):
        assert (splits.cell_of(points[indices]) == cell).all()
        assert (
            (splits.low[cell] < points[indices])
            & (points[indices] <= splits.high[cell])
        ).all()


@given(arrays(float, (5, 5), elements=st.integers(0, 9)))
def test_linear_assignment_maximizes_total_gain(gains):
    assignment = matrices.solve_linear_assignment(gains)
    assert sorted(assignment) == list(range(5))
    assert gains[range(5), assignment].sum() == max(
        gains[range(5), candidate].sum() for candidate in permutations(range(5))
    )


def test_parse_day_label(spark):
    cases = {
        " D-2/3/68 ": date(2068, 3, 2),
        "D-02/03/69": date(1969, 3, 2),
        "D-29/2/23": None,
        "2/3/23": None,
    }
    labels_df = spark.createDataFrame(zip(cases), "label string")
    assert (
        dict(labels_df.select("label", text.parse_day_label("label")).collect())
        == cases
    )
