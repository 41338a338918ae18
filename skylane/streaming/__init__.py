"""Structured Streaming jobs of the congestion tracker."""
