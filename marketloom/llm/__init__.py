"""Text preprocessing for LLM training: extract, filter, deduplicate, mix, tokenize, pack.

Nothing else in the library imports this subpackage.
"""
