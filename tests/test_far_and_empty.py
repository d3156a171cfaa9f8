"""Outlines far from zero, and a forecast without readings."""

import pytest
from dwellscope.operators.overlap import area_overlap
from helpers import areas_df, square


@pytest.mark.parametrize("far", [0, 1_000_000, -3_000_000])
def test_overlap_does_not_depend_on_the_place(spark, far):
    areas = areas_df(spark, {1: square(far, far, far + 10, far + 10), 2: square(far + 5, far + 5, far + 15, far + 15),
                             3: square(far + 10, far, far + 20, far + 5)})
    found = {(r.area_a, r.area_b): r.overlap_m2 for r in area_overlap(areas).collect()}
    assert found == {(1, 2): pytest.approx(25)}
