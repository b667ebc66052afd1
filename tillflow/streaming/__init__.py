"""Triggers, sinks and monitoring for streaming queries."""
