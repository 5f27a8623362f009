"""Operators that turn a raw text corpus into training data.

Each module holds one operator with a general interface over DataFrames;
:mod:`caseflow.llm.queries` applies them to the tables of a data folder. Nothing
outside this package imports it.
"""
