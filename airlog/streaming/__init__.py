"""Structured Streaming jobs over a feed folder that receives new files."""
