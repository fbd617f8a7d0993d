"""Check that assert_same_table, which most other tests rely on, detects each kind of mismatch."""

import pyarrow as pa
import pytest

from tests.support import assert_same_table

TABLE = {
    "key": ["a", "b"],
    "count": [1, None],
    "share": [0.1, 0.2],
    "path": [[1.0, 2.0], []],
}


def test_ignores_row_order_and_floating_point_noise():
    equivalent_table = pa.table(TABLE | {"share": [0.1 + 1e-15, 0.2]}).take([1, 0])
    assert_same_table(equivalent_table, pa.table(TABLE))


@pytest.mark.parametrize(
    "change",
    [
        {"key": ["a", "B"]},
        {"count": [1, 0]},
        {"count": pa.array([1, None], pa.int32())},
        {"share": [0.1, 0.200001]},
        {"path": [[1.0], [2.0]]},
        {"path": [[1.0, 2.0], None]},
        {"extra": [1, 2]},
    ],
)
def test_detects_value_and_schema_mismatches(change):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table(TABLE | change), pa.table(TABLE))
