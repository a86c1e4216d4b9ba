"""Grid mix, emissions, cost, scoring and savings formulas as SQL expressions.

Two arithmetic settings exist.  ``CORRECTED`` (the default) is the sound
arithmetic.  ``COMPAT`` reproduces the saved results of the original
scorecard job, defects included, so that its two result files can be
compared: the wind share stands in for a present solar share, four factors
are truncated to whole numbers, the divisors are 1e9 and 10, shares are not
scaled to fit 100, and unavailable (-1) costs still compete for the best
green technology.

Every function returns Spark SQL expression text over the named columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from .sql import add, ident, num

# Grid technologies in the order their terms are summed; fossil takes coal factors.
GRID_TECHS = ("nuclear", "hydro", "wind", "solar", "fossil")
# Renewable candidates for the best green technology, in tie-break order.
GREEN_CANDIDATES = ("waste", "geo", "hydro", "wind", "solar")
# Every technology with a cost and an emission factor.
FACTOR_TECHS = ("solar", "wind", "geo", "hydro", "waste", "nuclear", "gas", "coal")


@dataclass(frozen=True)
class Arithmetic:
    """How the scorecard formulas are evaluated."""

    name: str
    solar_share_from_wind: bool      # a present solar share is replaced by the wind share
    truncate_factors: bool           # coal, nuclear, wind, solar factors cut to whole numbers
    scale_shares: bool               # shares scaled by 100 / max(100, sum)
    tonnes_divisor: float            # share % x g/kWh x kWh -> tonnes
    cost_divisor: float              # share % x USD/kWh x kWh -> USD
    missing_share_nullifies: bool    # null nuclear or hydro share makes the footprint null
    strict_green_candidates: bool    # only indicator +1 with cost > 0 and co2e > 0 competes
    null_indicators_propagate: bool  # nuclear and gas indicators stay null on null input


CORRECTED = Arithmetic("corrected", False, False, True, 1e8, 100.0, False, True, False)
COMPAT = Arithmetic("compat", True, True, False, 1e9, 10.0, True, False, True)


def mix_term(mix: str, factor: str) -> str:
    """One technology's contribution: 0 when its mix is 0, whatever the factor."""
    return f"CASE WHEN {mix} = 0 THEN 0.0D ELSE {mix} * {factor} END"


def grid_mix(nuclear: str, hydro: str, wind: str, solar: str,
             mode: Arithmetic = CORRECTED) -> list[tuple[str, str]]:
    """The five effective shares (percent) from published shares, as
    (name, sql) pairs in dependency order (fossil refers to the others).

    Corrected: each missing share counts 0; T = n + h + w + s; shares times
    100 / max(100, T); fossil = max(0, 100 - the other four).
    """
    if mode.scale_shares:
        n, h, w, s = (f"coalesce({c}, 0.0D)" for c in (nuclear, hydro, wind, solar))
        f = f"(100.0D / greatest(100.0D, {add(n, h, w, s)}))"
        pairs = [("mix_nuclear", f"{n} * {f}"), ("mix_hydro", f"{h} * {f}"),
                 ("mix_wind", f"{w} * {f}"), ("mix_solar", f"{s} * {f}")]
        fossil = ("greatest(0.0D, 100.0D - mix_nuclear - mix_hydro - mix_wind - mix_solar)")
        return pairs + [("mix_fossil", fossil)]
    # Compat: nuclear and hydro as published (null stays null), missing wind
    # counts 0, a present solar share takes the wind value.
    mw = f"coalesce({wind}, 0.0D)"
    ms = f"CASE WHEN {solar} IS NULL THEN 0.0D ELSE {mw} END" if mode.solar_share_from_wind \
        else f"coalesce({solar}, 0.0D)"
    mn = nuclear if mode.missing_share_nullifies else f"coalesce({nuclear}, 0.0D)"
    mh = hydro if mode.missing_share_nullifies else f"coalesce({hydro}, 0.0D)"
    fossil = "greatest(0.0D, 100.0D - (mix_nuclear + mix_hydro + mix_wind + mix_solar))"
    return [("mix_nuclear", mn), ("mix_hydro", mh), ("mix_wind", mw), ("mix_solar", ms),
            ("mix_fossil", fossil)]


def factor_for(tech: str, kind: str, mode: Arithmetic = CORRECTED) -> str:
    """The country factor used for a grid technology (fossil -> coal)."""
    name = "coal" if tech == "fossil" else tech
    c = ident(f"{name}_{kind}")
    if mode.truncate_factors and name in ("coal", "nuclear", "wind", "solar"):
        return f"CAST(CAST({c} AS BIGINT) AS DOUBLE)"
    return c


def grid_weight(kind: str, mode: Arithmetic = CORRECTED) -> str:
    """Sum over grid technologies of mix x factor (kind 'co2e' or 'lcoe').

    Null when a technology with a mix above 0 has a null factor.
    """
    return add(*[mix_term(f"mix_{t}", factor_for(t, kind, mode)) for t in GRID_TECHS])


def grid_amount(grid_kwh: str, weight: str, divisor: float) -> str:
    """E x (sum of mix x factor) / divisor."""
    return f"{grid_kwh} * {weight} / {num(divisor)}"


def minmax_score(value: str, lo_bound: str, hi_bound: str,
                 lo: float = 1.0, hi: float = 10.0) -> str:
    """lo + (hi - lo) x (v - min) / (max - min); lo when the bounds are equal."""
    return (f"CASE WHEN {value} IS NULL THEN CAST(NULL AS DOUBLE) "
            f"WHEN {hi_bound} = {lo_bound} THEN {num(lo)} "
            f"ELSE {num(lo)} + {num(hi - lo)} * ({value} - {lo_bound}) / ({hi_bound} - {lo_bound}) END")


def budget(total_cost: str, pct: str = "10") -> str:
    """Spend of pct percent of the total cost."""
    return f"{total_cost} * {pct} / 100"


def saved_tco2e(spend: str, coal_co2e: str = "coal_co2e", coal_lcoe: str = "coal_lcoe",
                best_ratio: str = "best_ratio") -> str:
    """Tonnes avoided by spending `spend` on the best green technology
    instead of coal: (spend x coal g/USD - spend / best USD/g) / 1e6.
    Equal spend is compared, not equal energy."""
    ok = (f"{spend} IS NOT NULL AND {best_ratio} IS NOT NULL AND {coal_co2e} IS NOT NULL "
          f"AND {coal_lcoe} IS NOT NULL AND {coal_lcoe} <> 0 AND {best_ratio} <> 0")
    return (f"CASE WHEN {ok} THEN ({spend} * {coal_co2e} / {coal_lcoe} - {spend} / {best_ratio})"
            f" / 1000000.0D END")


def best_green(mode: Arithmetic = CORRECTED) -> str:
    """SQL of struct(ratio, neg_pos, tech) of the best green technology.

    ratio = lcoe / co2e (USD per gram: the technology that emits least per
    dollar).  Corrected: a candidate competes when its indicator is +1 and
    both factors are above 0; the largest ratio wins and ties go to the
    earlier candidate.  Compat: every candidate's indicator x lcoe / co2e
    competes.  Expects <tech>_indicator, <tech>_lcoe and <tech>_co2e.
    """
    entries = []
    for pos, tech in enumerate(GREEN_CANDIDATES):
        i, lcoe, co2e = f"{tech}_indicator", f"{tech}_lcoe", f"{tech}_co2e"
        if mode.strict_green_candidates:
            ok, ratio = f"{i} = 1 AND {lcoe} > 0 AND {co2e} > 0", f"{lcoe} / {co2e}"
        else:
            ok = f"{i} IS NOT NULL AND {lcoe} IS NOT NULL AND {co2e} IS NOT NULL AND {co2e} <> 0"
            ratio = f"{i} * {lcoe} / {co2e}"
        entries.append(f"CASE WHEN {ok} THEN named_struct('ratio', {ratio}, 'neg_pos', {-pos}, "
                       f"'tech', '{tech}') END")
    return f"array_max(array({', '.join(entries)}))"
