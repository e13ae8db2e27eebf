"""Operators that prepare text, vectors and conversations for training language models.

Each module holds one operator and works on any table with the named columns;
:mod:`snapdiff.llm.jobs` applies them to a folder of tables.
"""
