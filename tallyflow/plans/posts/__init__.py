"""Bulk processing of requests to the application's endpoints."""
