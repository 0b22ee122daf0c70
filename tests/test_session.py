"""Temporary folders go when a block ends well, and stay after an error."""

from __future__ import annotations

import os

import pytest

from billframe.session import new_work_dir, temporary_work_dirs


def test_temporary_folders(spark):
    kept = new_work_dir(spark, "kept")
    spark.range(3).write.parquet(kept)
    with temporary_work_dirs(spark):
        gone, never_written = new_work_dir(spark, "gone"), new_work_dir(spark, "gone")
        spark.range(3).write.parquet(gone)
    assert os.path.isdir(kept) and not os.path.exists(gone) and not os.path.exists(never_written)
    with pytest.raises(ValueError), temporary_work_dirs(spark):
        left = new_work_dir(spark, "left")
        spark.range(3).write.parquet(left)
        raise ValueError
    assert os.path.isdir(left) and new_work_dir(spark, "after")
