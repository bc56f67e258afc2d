import os

import pytest

from recordline.session import checkpoint_root, is_dir, path_exists, table_path, work_path


def test_checkpoint_root_reads_the_session(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    p = work_path(spark, "a", "b", unique=True)
    assert p.startswith(root.rstrip("/") + "/a/b/") and p != work_path(spark, "a", "b", unique=True)


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.applicationId = "app-" + master
        self.dirs = []

    def setCheckpointDir(self, d):
        self.dirs.append(d)


class _Session:
    # a stand-in for a session started without spark.checkpoint.dir
    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_local_session_without_setting_gets_its_own_folder():
    s = _Session("local[2]")
    own = checkpoint_root(s)
    assert os.path.isdir(own) and checkpoint_root(s) == own and len(s.sparkContext.dirs) == 1


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("yarn"))


def test_paths(spark, sf001):
    assert table_path("/x/y/", "t") == "/x/y/t.parquet"
    assert path_exists(spark, table_path(sf001, "topic_messages"))
    assert not path_exists(spark, table_path(sf001, "no_such_table"))
    assert is_dir(spark, sf001) and not is_dir(spark, table_path(sf001, "topic_messages"))
