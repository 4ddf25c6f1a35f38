"""Parse and validate hyperparameters, which job launchers usually pass as strings."""

import dataclasses
from collections.abc import Mapping
from typing import Any, TypeVar, get_origin

Settings = TypeVar("Settings")


def parse_settings(defaults: Settings, overrides: Mapping[str, Any] | None) -> Settings:
    """Return a copy of a settings dataclass with ``overrides`` applied, each converted to its field's type."""
    field_types = {field.name: field.type for field in dataclasses.fields(defaults)}
    parsed = {}
    for name, value in (overrides or {}).items():
        if name not in field_types:
            raise ValueError(
                f"Unknown hyperparameter {name!r}; choose from {', '.join(field_types)}"
            )
        try:
            parsed[name] = _convert(value, field_types[name])
        except ValueError:
            raise ValueError(f"The hyperparameter {name} cannot be {value!r}") from None
    return dataclasses.replace(defaults, **parsed)


def _convert(value: Any, field_type: type) -> Any:
    if get_origin(field_type) is not tuple:
        return field_type(str(value))
    parts = filter(None, value.split(",")) if isinstance(value, str) else value
    return tuple(int(part) for part in parts)


def require_positive(settings: object, *names: str) -> None:
    """Raise ``ValueError`` unless all named hyperparameters are positive."""
    for name in names:
        if not getattr(settings, name) > 0:
            raise ValueError(
                f"The hyperparameter {name} must be positive, but is {getattr(settings, name)}"
            )


def require_fraction(settings: object, name: str) -> None:
    """Raise ``ValueError`` unless the named hyperparameter is in [0, 1)."""
    if not 0 <= getattr(settings, name) < 1:
        raise ValueError(
            f"The hyperparameter {name} must be in [0, 1), but is {getattr(settings, name)}"
        )
