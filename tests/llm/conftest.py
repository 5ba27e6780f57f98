import pytest

from plumbline.llm import frames, jaccard_join, packed_shuffle, seed_join, shingles


@pytest.fixture
def hot_keys_everywhere(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the code paths for large, skewed groups."""
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(jaccard_join, "TILE_MEMBERS", 3)
    monkeypatch.setattr(jaccard_join, "GROUP_SHINGLES", 600)
    monkeypatch.setattr(packed_shuffle, "FAN_OUT", 5)
    monkeypatch.setattr(seed_join, "BLOCK_SEEDS", 200)
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 2_000)
