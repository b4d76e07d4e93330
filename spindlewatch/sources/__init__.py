"""Readers for Parquet tables, raw daily CSV files, directory trees and zip archives."""
