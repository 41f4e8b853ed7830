"""Exact substring deduplication: remove all long repeated byte strings using a distributed suffix merge sort.

1. :mod:`.anchors` selects about one suffix in 64 by content, so equal substrings get the same anchors.
2. Suffixes with a unique prefix hash cannot repeat, and are dropped before the shuffle.
3. Tasks sort the rest into runs, range-partition them on sampled splitters and shuffle them front-coded.
4. :mod:`.runs` merges each range's runs with a loser tree that skips known common prefixes.
5. :mod:`.repeats` extracts exact repeats from the sparse suffix array and its longest common prefix (LCP) values.

Steps 2 to 4 follow Bingmann, Sanders and Schimek, "Communication-efficient string sorting", 2020.
"""

from courtline.llm.suffix_dedup.job import SortSizes, remove_repeated_strings

__all__ = ["SortSizes", "remove_repeated_strings"]
