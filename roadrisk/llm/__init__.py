"""Preparation of text corpora for language-model training.

Each module is one operator on a table of documents (a key column and a text
column).  Nothing else in the library imports this subpackage.

Shared rules: a null text counts as empty unless a function says otherwise;
columns an operator adds replace input columns of the same name; an empty
table gives an empty result with the full schema.
"""
