"""Operators that turn a raw corpus into training data for language models.

Nothing else in shelfscout depends on this subpackage. ``shelfscout.llm.jobs`` applies each operator to stored tables.
"""
