"""Discover the built-in jobs and parse their command-line settings."""

import inspect
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from slicemeter.queries import (
    analysis,
    archive,
    ingest,
    learning,
    policy,
    service,
    silence,
    streams,
    windows,
)

Job = Callable[..., DataFrame]

_MODULES = (
    service,
    streams,
    ingest,
    windows,
    silence,
    policy,
    archive,
    analysis,
    learning,
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by ``<module>.<function>``."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }


def default_settings(job: Job) -> dict[str, object]:
    """Return a job's keyword-only settings and their default values."""
    return dict(job.__kwdefaults__ or {})


def parse_settings(
    job: Job, raw_settings: Iterable[tuple[str, str]]
) -> dict[str, object]:
    """Parse ``(name, text)`` pairs into typed job settings. List values are comma-separated."""
    defaults, settings = default_settings(job), {}
    for name, text in raw_settings:
        if name not in defaults:
            valid_names = ", ".join(defaults) or "none"
            raise ValueError(
                f"{job.__name__} has no setting {name}; it has {valid_names}"
            )
        try:
            settings[name] = _parse_value(text, like=defaults[name])
        except ValueError as error:
            example = format_setting(name, defaults[name])
            raise ValueError(
                f"{name} cannot be {text!r}; write it like {example}"
            ) from error
    return settings


def format_setting(name: str, value: object) -> str:
    """Format a setting as ``name=text``, using the value syntax ``parse_settings`` accepts."""
    return f"{name}={','.join(map(str, value)) if isinstance(value, tuple) else value}"


def _parse_value(text: str, like: object) -> object:
    if isinstance(like, tuple):
        return tuple(_parse_value(item, like[0]) for item in text.split(",") if item)
    return type(like)(text)
