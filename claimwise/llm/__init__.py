"""Operators that turn raw web and document text into language-model training data.

Each module holds one operator as a function from DataFrames to a DataFrame;
``jobs`` applies them to whole tables.
"""
