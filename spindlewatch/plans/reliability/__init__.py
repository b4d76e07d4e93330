"""Failure rate analysis: the ranked report, breakdowns, trends and uncertainty estimates."""
