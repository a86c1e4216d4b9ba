"""Country outlook indicators: -1 poor, 0 neutral, +1 good.

Each function takes SQL expressions for its inputs and returns the SQL of
an int indicator.  Rules apply in order and every comparison is strict.  A
missing input is tested first, because a CASE chain would otherwise send
null to its ELSE branch and rate missing data as good.
"""

from __future__ import annotations

from .sql import num

POOR, NEUTRAL, GOOD = -1, 0, 1


def demand_gap_outlook(consumption: str, generation: str,
                       low: float = -100.0, high: float = 100.0) -> str:
    """Solar and wind: d = consumption - generation (GWh).

    Either missing: -1; d < low: -1; d < high: 0; else +1.
    """
    d = f"({consumption} - {generation})"
    return (f"CASE WHEN {consumption} IS NULL OR {generation} IS NULL THEN {POOR} "
            f"WHEN {d} < {num(low)} THEN {POOR} WHEN {d} < {num(high)} THEN {NEUTRAL} "
            f"ELSE {GOOD} END")


def hydro_outlook(generation: str, consumption: str,
                  min_generation: float = 100.0, margin: float = 100.0) -> str:
    """Hydro: generation missing or below min_generation: -1; consumption
    missing: +1; generation - consumption < margin: 0; else +1."""
    return (f"CASE WHEN {generation} IS NULL OR {generation} < {num(min_generation)} THEN {POOR} "
            f"WHEN {consumption} IS NULL THEN {GOOD} "
            f"WHEN ({generation} - {consumption}) < {num(margin)} THEN {NEUTRAL} ELSE {GOOD} END")


def capacity_outlook(capacity: str, good_from: float) -> str:
    """Geothermal (good from 10 MW) and waste (good from 100 MW):
    missing: -1; below good_from: 0; else +1."""
    return (f"CASE WHEN {capacity} IS NULL THEN {POOR} "
            f"WHEN {capacity} < {num(good_from)} THEN {NEUTRAL} ELSE {GOOD} END")


def construction_outlook(reactors_building: str, good_from: int = 3,
                         null_is_poor: bool = True) -> str:
    """Nuclear: none under construction: -1; fewer than good_from: 0; else +1.

    A missing count is -1, or null when null_is_poor is False (the behaviour
    of the original job, kept for its saved results).
    """
    missing = f"WHEN {reactors_building} IS NULL THEN {POOR if null_is_poor else 'NULL'} "
    return (f"CASE {missing}WHEN {reactors_building} = 0 THEN {POOR} "
            f"WHEN {reactors_building} < {int(good_from)} THEN {NEUTRAL} ELSE {GOOD} END")


def reserves_outlook(rp_years: str, poor_below: float = 20.0,
                     good_from: float = 50.0, null_is_poor: bool = True) -> str:
    """Natural gas: years of reserves at current production.

    Below poor_below: -1; below good_from: 0; else +1.  Missing: -1, or
    null when null_is_poor is False.
    """
    missing = f"WHEN {rp_years} IS NULL THEN {POOR if null_is_poor else 'NULL'} "
    return (f"CASE {missing}WHEN {rp_years} < {num(poor_below)} THEN {POOR} "
            f"WHEN {rp_years} < {num(good_from)} THEN {NEUTRAL} ELSE {GOOD} END")
