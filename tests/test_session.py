"""Where jobs write: below the session's checkpoint folder, one database per run."""

from __future__ import annotations

from lakesync.session import new_workspace, shared_root


def test_workspaces_live_below_the_checkpoint_folder(spark):
    root = shared_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    first, second = new_workspace(spark, "a"), new_workspace(spark, "a")
    assert first.root.startswith(root + "/") and second.root.startswith(root + "/")
    assert first.database != second.database
    assert spark.catalog.databaseExists(first.database)
