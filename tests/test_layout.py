"""Tests that imports between packages follow the layer order."""

import re
from pathlib import Path

import pytest

import tillwise

LAYERS = (
    "functions distributed sources operators clustering plans streaming queries".split()
)


@pytest.mark.parametrize("layer", LAYERS)
def test_package_does_not_import_from_higher_layers(layer):
    higher_layers = set(LAYERS[LAYERS.index(layer) + 1 :])
    for module in (Path(tillwise.__file__).parent / layer).glob("*.py"):
        imported = re.findall(
            r"^from tillwise\.(\w+)", module.read_text("utf-8"), re.MULTILINE
        )
        assert not higher_layers.intersection(imported), module.name
