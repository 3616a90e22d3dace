"""Structured Streaming pipelines that update results incrementally as files arrive."""
