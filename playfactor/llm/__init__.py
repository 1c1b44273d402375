"""Spark operators that turn raw documents and web pages into training data for language models.

This subpackage depends on the rest of the library, which never imports it.
"""
