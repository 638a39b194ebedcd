"""Tests for configuration defaults and validation at construction time."""

import pytest

from slicemeter import (
    DocumentFolder,
    ProcessorConfig,
    RulePolicy,
    SettingError,
    WindowGrid,
    WindowService,
)
from slicemeter.operators.strategies import zero_fill


def test_defaults_to_one_minute_tumbling_windows_without_fill_or_policy():
    config = ProcessorConfig()
    assert config.grid == WindowGrid(size=60, slide=60, origin=0)
    assert (config.lateness, config.ttl, config.fills, config.policy) == (
        10,
        None,
        False,
        None,
    )


def test_strategy_names_are_case_insensitive():
    assert ProcessorConfig(strategy="Zero_Fill").strategy is zero_fill


@pytest.mark.parametrize(
    ("settings", "status"),
    [
        ({"slide": 0}, "bad_slide"),
        ({"slide": -5}, "bad_slide"),
        ({"slide": 61}, "bad_slide"),
        ({"size": 0}, "bad_slide"),
        ({"size": 1.5}, "bad_size"),
        ({"lateness": None}, "bad_lateness"),
        ({"ttl": "60"}, "bad_ttl"),
        ({"start_time": 0}, "bad_start_time"),
        ({"start_time": 12.5}, "bad_start_time"),
        ({"start_time": True}, "bad_start_time"),
        ({"start_time": -1, "slide": 0}, "bad_start_time"),
        ({"strategy": "guess"}, "bad_strategy"),
    ],
)
def test_invalid_settings_raise_with_expected_status(settings, status):
    with pytest.raises(SettingError) as exc_info:
        ProcessorConfig(**settings)
    assert exc_info.value.status == status


@pytest.mark.parametrize("slide", [0, -1, 301])
def test_grid_rejects_out_of_range_slide(slide):
    with pytest.raises(ValueError, match="slide"):
        WindowGrid(300, slide)


def test_service_rejects_empty_processor_list_and_mismatched_policies():
    sink = DocumentFolder("unused")
    with pytest.raises(ValueError, match="at least one"):
        WindowService([], sink, "unused")
    with pytest.raises(ValueError, match="same policy"):
        WindowService(
            [ProcessorConfig(), ProcessorConfig(policy=RulePolicy("r"))], sink, "unused"
        )
