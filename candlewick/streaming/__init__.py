"""Structured Streaming forms of the feed jobs and the runners that sink them."""
