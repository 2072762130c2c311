"""Retail loss-prevention analytics on Spark: employee and till risk from point-of-sale lines."""

from tillwatch.settings import DEFAULT, RiskSettings

__all__ = ["DEFAULT", "RiskSettings"]
