"""Probable misspellings: rare words within a few letters of a far more frequent one.

Words are compared only if they share a key.  Two short words within two edits
are equal after at most two letters are taken out of each.  For long words
that would give too many keys; there, one third of the one word stands
unchanged in the other, at most two letters away from its place.  Rare words,
which are most of a vocabulary, have only their own three thirds as keys; the
few frequent ones have a key for every place where such a third may stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
#: Letters up to which a word is found by taking letters out of it.
SHORT = 16


def _with_letters_taken_out(word: Column) -> Column:
    """Hashes of all that is left of a word after zero, one or two letters are taken out."""
    # Taking out one of the two added marks stands for leaving the word as it is.
    marked, size = F.concat(word, F.lit("##")), F.length(word) + 2

    def left(i: Column, j: Column) -> Column:
        kept = F.concat(F.substring(marked, F.lit(1), i - 1), F.substring(marked, i + 1, j - i - 1), F.substring(marked, j + 1, size))
        return F.xxhash64(F.replace(kept, F.lit("#"), F.lit("")))

    return F.flatten(F.transform(F.sequence(F.lit(1), size - 1), lambda i: F.transform(F.sequence(i + 1, size), lambda j: left(i, j))))


def _thirds(word: Column, reach: int) -> Column:
    """Hashes of the thirds of a word, cut as in words up to ``reach`` letters longer or shorter, and moved as far."""
    near = F.sequence(F.lit(-reach), F.lit(reach))

    def third(length: Column, k: Column, shift: Column) -> Column:
        begin, end = (F.floor(length * at / 3).cast("int") for at in (k, k + 1))
        return F.xxhash64(length, k, F.substring(word, F.greatest(begin + shift + 1, F.lit(1)), end - begin))

    def moved(length: Column, k: Column) -> Column:
        return F.transform(near, lambda shift: third(length, k, shift))

    def cut(longer: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(2)), lambda k: moved(F.length(word) + longer, k)))

    return F.flatten(F.transform(near, cut))


def _keyed(words: DataFrame, thirds: Column) -> DataFrame:
    """``words`` once for each of their keys; words near the limit have keys of both kinds."""
    short = words.where(F.length("word") <= SHORT).select("*", F.explode(F.array_distinct(_with_letters_taken_out(F.col("word")))).alias("key"))
    long = words.where(F.length("word") > SHORT - MAX_EDITS).select("*", F.explode(F.array_distinct(thirds)).alias("key"))
    return short.union(long)


def by_rare_key(words: DataFrame) -> DataFrame:
    """``words`` by the keys under which a possible misspelling is looked up."""
    return _keyed(words, _thirds(F.col("word"), 0))


def spelling_variants(word_counts: DataFrame, min_length: int = 5, ratio: int = 20) -> DataFrame:
    """``word, n, correction, correction_n, edits``: words that are probably misspelled.

    ``word_counts`` has ``word`` and ``n``.  The correction occurs at least
    ``ratio`` times as often and is at most two edits away, where an edit
    inserts, deletes or replaces a letter.  Fewest edits come first, then most
    occurrences, then bytes.
    """
    words = word_counts.where(F.length("word") >= min_length).select("word", "n")
    rare = by_rare_key(words)
    frequent = _keyed(words.where(F.col("n") >= ratio), _thirds(F.col("word"), MAX_EDITS))
    frequent = frequent.withColumnsRenamed({"word": "correction", "n": "correction_n"})
    pairs = rare.join(frequent, "key").where((F.col("correction_n") >= F.col("n") * ratio) & (F.col("word") != F.col("correction")))
    edits = F.levenshtein("word", "correction", MAX_EDITS)
    choice = F.struct(edits.alias("edits"), (-F.col("correction_n")).alias("fewer"), F.col("correction"))
    best = pairs.select("word", "n", choice.alias("choice")).where("choice.edits > 0").groupBy("word", "n").agg(F.min("choice").alias("best"))
    return best.select("word", "n", "best.correction", (-F.col("best.fewer")).alias("correction_n"), "best.edits")
