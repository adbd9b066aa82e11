from types import SimpleNamespace

import pytest

from squall.session import checkpoint_root, run_folder, stable_folder


def _fake_session(master, conf_dir=None, context_dir=None):
    conf = SimpleNamespace(get=lambda key, default=None: conf_dir if key == "spark.checkpoint.dir" else default)
    sc = SimpleNamespace(master=master, getConf=lambda: conf, getCheckpointDir=lambda: context_dir)
    return SimpleNamespace(sparkContext=sc)


def test_cluster_without_checkpoint_dir_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_fake_session("spark://cluster:7077"))


def test_configured_checkpoint_dir_is_used():
    fake = _fake_session("spark://cluster:7077", conf_dir="/shared/ckpt/")
    assert checkpoint_root(fake) == "/shared/ckpt"
    assert run_folder(fake, "job").startswith("/shared/ckpt/squall/job/")
    assert stable_folder(fake, "model", "/data/a") == stable_folder(fake, "model", "/data/a")
    assert stable_folder(fake, "model", "/data/a") != stable_folder(fake, "model", "/data/b")
