"""Text preprocessing for language model training: cleaning, deduplication, mixing and packing.

Nothing else in the library depends on this package. ``jobs`` applies each operator to a folder
of tables; the other modules take and return DataFrames.
"""
