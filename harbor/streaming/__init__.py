"""Structured Streaming jobs over the raw tables read as streams."""
