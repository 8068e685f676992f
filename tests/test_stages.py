"""Stage tables: written once, and removed when the work that needs them has ended."""

from __future__ import annotations

import os

import pytest
from adlift.session import materialize, materialize_alone, temporary_stages, work_dir


def stage_tables(spark) -> set[str]:
    folder = work_dir(spark).removeprefix("file:")
    return {name for name in os.listdir(folder) if name.startswith("stage-")} if os.path.isdir(folder) else set()


def test_a_block_removes_only_its_own_tables(spark):
    kept = materialize(spark.range(5))
    before = stage_tables(spark)
    with temporary_stages():
        assert materialize(spark.range(3)).count() == 3
        with temporary_stages():
            materialize(spark.range(4))
            assert len(stage_tables(spark) - before) == 2
        assert len(stage_tables(spark) - before) == 1
    assert stage_tables(spark) == before and kept.count() == 5


def test_a_failed_block_leaves_nothing(spark):
    before = stage_tables(spark)
    with pytest.raises(ValueError), temporary_stages():
        materialize(spark.range(3))
        raise ValueError
    assert stage_tables(spark) == before


def test_a_result_outlives_the_tables_it_was_built_from(spark):
    before = stage_tables(spark)
    result = materialize_alone(lambda: materialize(materialize(spark.range(6)).where("id > 1")).where("id > 2"))
    assert sorted(r.id for r in result.collect()) == [3, 4, 5] and len(stage_tables(spark) - before) == 1
    with temporary_stages():
        materialize_alone(lambda: materialize(result))
    assert len(stage_tables(spark) - before) == 1
