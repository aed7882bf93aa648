"""Preparing text for language-model training: filters, deduplication, decontamination and mixing.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them to a
folder of tables with production settings.
"""
