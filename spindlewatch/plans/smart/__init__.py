"""Profiling of SMART readings and analysis of their relationship to drive failure."""
