"""Operators for preparing language-model training text.

Each module holds one operator with its general functions, and a
``run_<name>(spark, base_dir)`` job that applies it to the ``documents`` table.
"""
