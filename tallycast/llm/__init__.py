"""Operators that turn a web crawl into LLM training data. See ``README.md`` in this folder."""
