"""Shared job defaults, and validators that reject invalid options before a job starts."""

import math
from collections.abc import Collection

DEFAULT_SEED = 42
DEFAULT_FOLDS = 5
DEFAULT_THRESHOLD = 0.45


def is_integer(value: object) -> bool:
    """Return whether `value` is an integer, excluding booleans."""
    return isinstance(value, int) and not isinstance(value, bool)


def is_number(value: object) -> bool:
    """Return whether `value` is an integer or a finite float."""
    return is_integer(value) or (isinstance(value, float) and math.isfinite(value))


def validate_integer(name: str, value: object, least: int) -> None:
    """Raise `ValueError` unless `value` is an integer greater than or equal to `least`."""
    if not is_integer(value) or value < least:
        raise ValueError(
            f"{name} must be an integer of at least {least}, got {value!r}"
        )


def validate_positive(name: str, value: object) -> None:
    """Raise `ValueError` unless `value` is a finite positive number."""
    if not is_number(value) or value <= 0:
        raise ValueError(f"{name} must be a positive number, got {value!r}")


def validate_fraction(name: str, value: object) -> None:
    """Raise `ValueError` unless `value` is a number in [0, 1]."""
    if not is_number(value) or not 0 <= value <= 1:
        raise ValueError(f"{name} must be a number from 0 to 1, got {value!r}")


def validate_choice(name: str, value: object, choices: Collection) -> None:
    """Raise `ValueError` unless `value` matches one of `choices` in both type and value."""
    if not any(type(value) is type(choice) and value == choice for choice in choices):
        raise ValueError(f"{name} must be one of {list(choices)}, got {value!r}")
