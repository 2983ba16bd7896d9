"""zilex: a Spark-native builder of a search lexicon from a Chinese product catalogue.

The library reads catalogue rows, keeps the Han characters of each item name, ranks
characters by frequency (overall, per category and per position), combines the most
frequent ones into scored candidate words, romanizes them and publishes them as
documents keyed by the word. Every step is a DataFrame transformation; input and
output live at the edges (``zilex.sources``), and ``zilex.plans`` composes the steps
into the jobs a data team runs.
"""

__all__ = ["settings"]
