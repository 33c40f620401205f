"""Aggregation and pattern detection for warnings from monitored devices."""
