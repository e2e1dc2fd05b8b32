"""Operators that turn raw web text into language-model training data.

Nothing outside this subpackage imports it.
"""
