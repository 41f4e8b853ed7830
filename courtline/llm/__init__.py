"""Text corpus preprocessing for language model training: cleaning, deduplication and mixing.

Unless documented otherwise, each operator returns one row per input row, with its results as additional
columns. Input columns with the same name as a result column are overwritten, and all others pass through.
"""
