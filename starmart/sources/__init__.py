"""Readers for the raw marketplace extracts."""

from starmart.sources.extracts import EXTRACT_TABLES, Extracts, read_positioned
from starmart.sources.rate_feed import parse_rate_payloads

__all__ = ["EXTRACT_TABLES", "Extracts", "parse_rate_payloads", "read_positioned"]
