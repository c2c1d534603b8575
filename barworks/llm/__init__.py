"""Operators that turn crawled pages, documents and chat logs into language-model training data."""
