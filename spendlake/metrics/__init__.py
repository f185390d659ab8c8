"""Metrics collection and reporting for ETL stages."""
