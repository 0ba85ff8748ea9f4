"""Branch and menu dimensions over the test tables."""

from __future__ import annotations

import pytest

from tillroll.sources import tables as T
from tillroll.sources.dimensions import UnmappedStateError, branch_dimension, menu_dimension


def test_strict_dimension_names_unmapped_states(spark, medium_dir):
    t = T.Tables(spark, medium_dir)
    with pytest.raises(UnmappedStateError) as err:
        branch_dimension(t.outlets, t.state_regions, strict=True)
    assert "Lowmarsh" in str(err.value)


def test_lenient_dimension_keeps_every_branch(spark, medium_dir):
    t = T.Tables(spark, medium_dir)
    rows = branch_dimension(t.outlets, t.state_regions, strict=False).collect()
    assert len(rows) == t.outlets.count()
    by_state = {r.state: r.region for r in rows}
    assert by_state["Lowmarsh"] == "Other"
    assert by_state["Quaro "] == by_state["Quaro"]  # trailing space is trimmed before matching


def test_menu_dimension_is_normalised_in_file_order(spark, medium_dir):
    rows = menu_dimension(T.Tables(spark, medium_dir).menu_catalog).orderBy("menu_pos").collect()
    assert [r.menu_pos for r in rows] == list(range(len(rows)))
    assert all(r.item_name == r.item_name.strip().lower() for r in rows)
    assert len({r.item_name for r in rows}) == len(rows)

