"""lexicount: word counting and text indexing on Spark DataFrames.

The library turns a corpus of text lines into stop words, inverted indexes,
frequency indexes and per-document vocabulary sizes, and reads and writes the
plain-text result files those jobs exchange.  Every operator is a composition
of built-in Spark SQL functions, so Catalyst plans it and whole-stage codegen
runs it on the executors.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
