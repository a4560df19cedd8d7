"""Forecasts for keyed daily series: one model per key, fitted in parallel across the cluster."""
