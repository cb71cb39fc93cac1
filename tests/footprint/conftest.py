import pytest

from hopgraph.plans import scratch, sizes


@pytest.fixture
def all_shuffle_bytes(shuffle_bytes, configure, monkeypatch):
    """Like ``shuffle_bytes``, but shuffle files from completed iterations are not cleaned up."""
    configure("spark.hopgraph.unused", "false")
    monkeypatch.setattr(scratch, "_SHUFFLE_CLEANUP", "spark.hopgraph.unused")
    return shuffle_bytes


@pytest.fixture
def in_several_blocks(configure, monkeypatch):
    """Partition even a tiny graph into one block per core, with high-degree vertices as hot keys."""
    monkeypatch.setattr(sizes, "_MIN_TASK_BYTES", 1)
    configure(sizes.HOT_KEY_SETTING, "3")
