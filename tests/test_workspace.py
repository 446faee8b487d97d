"""Where jobs keep state when the session names no checkpoint folder."""

from txnrisk import workspace


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self):
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context()


def test_checkpoint_setting_is_read_from_the_session():
    s = _Session({"spark.checkpoint.dir": "hdfs:///shared/ck/"})
    assert workspace.checkpoint_root(s) == "hdfs:///shared/ck"
    assert s.sparkContext.dir is None


def test_unset_checkpoint_falls_back_to_the_warehouse():
    s = _Session({"spark.sql.warehouse.dir": "s3a://lake/warehouse"})
    assert workspace.checkpoint_root(s) == "s3a://lake/warehouse/_checkpoints"
    assert s.sparkContext.dir == "s3a://lake/warehouse/_checkpoints"
    a, b = workspace.fresh_dir(s, "run"), workspace.fresh_dir(s, "run")
    assert a != b and a.startswith("s3a://lake/warehouse/_checkpoints/txnrisk/run-")
