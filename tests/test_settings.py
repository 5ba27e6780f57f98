from pathlib import Path

import pytest

from plumbline.errors import SettingsError
from plumbline.housing import RUN_SETTINGS
from plumbline.settings import load_settings, with_overrides


def test_example_config_matches_defaults():
    assert (
        load_settings(
            str(Path(__file__).parents[1] / "config" / "home_sales.yaml"), RUN_SETTINGS
        )
        == RUN_SETTINGS
    )


def test_config_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.yaml"
    path.write_text(
        "model: {name: ridge, ridge_alpha: 10, forest: {depth: 3}}\nrules: {warn_constant: {view: 0}}"
    )
    settings = load_settings(str(path), RUN_SETTINGS)
    assert (settings.model.name, settings.model.ridge_alpha) == ("ridge", 10.0)
    assert (settings.model.forest.depth, settings.model.forest.trees) == (3, 200)
    assert settings.rules.warn_constant == {"view": "0"}
    assert settings.transform == RUN_SETTINGS.transform


@pytest.mark.parametrize(
    ("overrides", "message"),
    [
        ({"model": {"name": "guess"}}, "Unknown model 'guess'"),
        ({"model": {"ridge_alpha": -1}}, "negative"),
        ({"split": {"test_share": 1}}, "between 0 and 1"),
        ({"split": {"test_share": 0.0}}, "between 0 and 1"),
        ({"split": {"folds": 1}}, "two folds"),
        ({"split": {"seed": "42"}}, "seed cannot be '42'"),
        ({"split": {"size": 1, "part": 2}}, "Unknown settings: part, size"),
        ({"features": {"numeric": []}}, "at least one numeric"),
        ({"features": {"numeric": ["price"]}}, "different columns"),
        ({"features": {"numeric": "view"}}, "numeric cannot be"),
        ({"transform": {"compound_parts": ["state"]}}, "two names"),
    ],
)
def test_rejects_invalid_settings(overrides, message):
    with pytest.raises(SettingsError, match=message):
        with_overrides(RUN_SETTINGS, overrides)


def test_missing_config_file_raises(tmp_path):
    with pytest.raises(SettingsError, match="Cannot read"):
        load_settings(str(tmp_path / "none.yaml"), RUN_SETTINGS)
