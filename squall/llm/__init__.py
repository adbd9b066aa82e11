"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general DataFrame interface; ``queries``
applies them to whole tables with production parameters.
"""
