"""Where intermediates and checkpoints go, with and without a shared folder."""

from types import SimpleNamespace

import pytest

from hashtide import session


class Conf(dict):
    def get(self, key, default=None):
        return dict.get(self, key, default)

    set = dict.__setitem__


def fake(master, folder=None, **conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: folder, setCheckpointDir=lambda path: None)
    return SimpleNamespace(conf=Conf(conf), sparkContext=context)


def test_the_configured_folder_comes_first():
    assert session.checkpoint_root(fake("yarn", "/context", **{session.CHECKPOINT_CONF: "/shared/"})) == "/shared"


def test_then_the_folder_of_the_context():
    assert session.checkpoint_root(fake("yarn", "/context")) == "/context"


def test_only_local_sessions_do_without():
    local = fake("local[4]")
    assert session.checkpoint_root(local) == session.checkpoint_root(local)
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match=session.CHECKPOINT_CONF):
            session.checkpoint_root(fake(master))
