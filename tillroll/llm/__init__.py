"""Preparing text for language-model training: dedup, filtering, mixing, chat, tokens, search, web pages."""
