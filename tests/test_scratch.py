"""Test that staging tables use the shared directory and each scope cleans up only its own."""

from types import SimpleNamespace

import pytest

from roamlens.scratch import (
    CHECKPOINT_DIR_KEY,
    get_shared_dir,
    materialize,
    staging_scope,
)
from roamlens.session import run_concurrently


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_dir_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(make_stub_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///a/"}))
        == "hdfs:///a"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_stub_session(master, {}))


def test_staging_scope_cleans_up_only_its_own_tables_on_failure(spark):
    unscoped_df = materialize(spark.range(3), "outside")
    with pytest.raises(ZeroDivisionError), staging_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "inside")
        )
        assert scoped_df.count() == 3
        raise ZeroDivisionError
    assert unscoped_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        scoped_df.collect()
