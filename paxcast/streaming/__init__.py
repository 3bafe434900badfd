"""Structured Streaming jobs over booking, ticket and frame feeds."""
