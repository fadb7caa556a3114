"""Lending policy that maps a default probability to a decision, a risk tier and a credit limit."""

from __future__ import annotations

from dataclasses import dataclass

from riskframe.functions.sql_text import double, string

REPORTED_DECIMALS = 4


@dataclass(frozen=True)
class Tier:
    name: str
    lowest_probability: float
    credit_limit_factor: float


@dataclass(frozen=True)
class Policy:
    """Decision cutoffs (relative to the model threshold) and risk tiers (absolute), applied independently."""

    approve_below: float = 0.7
    decline_above: float = 1.5
    tiers: tuple[Tier, ...] = (
        Tier("low", 0.0, 1.0),
        Tier("medium", 0.2, 0.75),
        Tier("high", 0.4, 0.4),
        Tier("very_high", 0.6, 0.0),
    )

    def decision(self, probability: str, threshold: float) -> str:
        return f"""CASE
            WHEN {probability} < {double(self.approve_below * threshold)} THEN 'APPROVE'
            WHEN {probability} > {double(self.decline_above * threshold)} THEN 'DECLINE'
            WHEN {probability} IS NOT NULL THEN 'MANUAL_REVIEW'
        END"""

    def risk_tier(self, probability: str) -> str:
        return self._by_tier(
            probability, {tier: string(tier.name) for tier in self.tiers}
        )

    def credit_limit_factor(self, probability: str) -> str:
        return self._by_tier(
            probability, {tier: double(tier.credit_limit_factor) for tier in self.tiers}
        )

    @staticmethod
    def _by_tier(probability: str, tier_exprs: dict[Tier, str]) -> str:
        tiers_desc = sorted(
            tier_exprs, key=lambda tier: tier.lowest_probability, reverse=True
        )
        cases = (
            f"WHEN {probability} >= {double(t.lowest_probability)} THEN {tier_exprs[t]}"
            for t in tiers_desc
        )
        return f"CASE {' '.join(cases)} END"


DEFAULT_POLICY = Policy()


def round_for_reporting(value: str) -> str:
    """Round a probability or feature impact to the precision reported to callers."""
    return f"bround({value}, {REPORTED_DECIMALS})"
