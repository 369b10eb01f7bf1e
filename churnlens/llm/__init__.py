"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator as functions over DataFrames; `jobs` applies them
with production settings to a folder of tables.
"""
