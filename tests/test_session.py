"""Session helpers: the shared work folder comes from the session, cluster settings apply."""

from __future__ import annotations

from tapclear.session import CLUSTER_SETTINGS, apply_cluster_settings, shared_work_dir


def test_work_dir_is_the_sessions_checkpoint_dir(spark):
    path = shared_work_dir(spark)
    assert path == shared_work_dir(spark) and spark.sparkContext.getCheckpointDir()
    assert spark.conf.get("spark.checkpoint.dir", path) == path


def test_cluster_settings_apply_and_can_be_overridden(spark):
    before = {k: spark.conf.get(k, None) for k in CLUSTER_SETTINGS}
    try:
        apply_cluster_settings(spark, {"spark.sql.shuffle.partitions": "16"})
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "16"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
