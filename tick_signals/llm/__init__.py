"""Operators that prepare text corpora for language-model training.

Each module is one operator with a general DataFrame interface; ``jobs`` runs
them over a folder of landed tables. Nothing else in the library imports this
package.
"""
