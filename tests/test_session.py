"""Session helpers: the shared folder and written intermediates."""

import os

import pytest

from eddy.session import ensure_checkpoint_dir, local_checkpoint_dir, materialize


def test_materialize_writes_under_the_checkpoint_folder(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k int, v string")
    back = materialize(df, "probe")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    files = back.inputFiles()
    assert files and all(os.path.join(ensure_checkpoint_dir(spark), "materialized") in f for f in files)
    assert materialize(df, "probe").inputFiles() != files


def test_a_cluster_session_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        local_checkpoint_dir("spark://host:7077")
    with pytest.raises(ValueError):
        local_checkpoint_dir("local-cluster[2,1,1024]")
    assert os.path.isdir(local_checkpoint_dir("local[4]"))
