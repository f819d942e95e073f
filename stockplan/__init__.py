"""Spark jobs for multi-site inventory, demand and replenishment planning."""

from stockplan.session import build_session
from stockplan.settings import Settings, SiteRules, SkuRules

__all__ = ["Settings", "SiteRules", "SkuRules", "build_session"]
