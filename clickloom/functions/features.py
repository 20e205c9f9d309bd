"""Derived impression features, shared by training and serving."""

from collections.abc import Iterable, Mapping

from clickloom.functions.sql import double, is_in

# Commute and evening hours; Saturday and Sunday with Monday as day 0; hardware classes above the default tier 1.
PEAK_HOURS = (8, 9, 18, 19, 20, 21)
WEEKEND_DAYS = (5, 6)
DEVICE_TIERS = {"flagship_android": 3, "ios": 3, "mid_android": 2}
SESSION_CAP_SEC = 5000.0


def peak_hour_flag(
    hour: str = "hour_of_day", peak_hours: Iterable[int] = PEAK_HOURS
) -> str:
    """Return 1 for a peak hour, otherwise 0."""
    return f"int({is_in(hour, peak_hours)})"


def weekend_flag(
    day: str = "day_of_week", weekend_days: Iterable[int] = WEEKEND_DAYS
) -> str:
    """Return 1 for a weekend day, otherwise 0."""
    return f"int({is_in(day, weekend_days)})"


def device_tier(
    device: str = "device_type", tiers: Mapping[str, int] = DEVICE_TIERS
) -> str:
    """Map a device type to its hardware tier by exact match, defaulting to tier 1."""
    branches = " ".join(f"WHEN {name!r} THEN {tier}" for name, tier in tiers.items())
    return f"CASE {device} {branches} ELSE 1 END"


def capped_session_length(
    seconds: str = "session_length_sec", cap: float = SESSION_CAP_SEC
) -> str:
    """Limit the session length to ``cap``. Null and NaN become ``cap``; negative lengths are unchanged."""
    return f"least({seconds}, {double(cap)})"


def session_length_log(seconds: str = "session_length_sec") -> str:
    """Return ln(1 + seconds), or null for lengths of -1 or less."""
    return f"log1p({seconds})"
