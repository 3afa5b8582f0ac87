"""Set-similarity search: for each text the candidate that shares most of its words, without comparing all pairs.

Two sets whose Jaccard similarity is at least ``t`` share at least ``t`` times the words of either.  So if every set
orders its words from rare to common, the first three words that two sets share are among the first few of both.
Sets are joined on such triples of words, which far fewer sets have in common than a single word.  Only where one or
two shared words can be enough, sets are joined on these too.  The similarity of the joined sets is computed exactly.

The search starts with a high similarity, for which very few words have to be compared.  Only texts that find nothing go
on to a lower one, as a better match would have been found before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.sources.tables import written

#: Number of common words on which sets are joined.
JOINED_WORDS = 3
#: Similarities that are tried one after the other, before the one asked for.
FIRST_TRIED = (0.8, 0.65)


def words_of(text: Column | str) -> Column:
    """The distinct unbroken runs of letters and digits of a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)")))


def _from_rare_to_common(sets: DataFrame, frequency: DataFrame) -> DataFrame:
    """(text, words) with the words of each set in the order of their frequency."""
    single = sets.select("text", F.explode("words").alias("word")).join(frequency, "word", "left")
    ranked = F.sort_array(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)), "word")))
    return single.groupBy("text").agg(ranked.alias("ranked")).select("text", F.col("ranked.word").alias("words"))


def _combinations(words: Column, count: int) -> Column:
    """All choices of ``count`` words, in their order."""
    if count == 1:
        return F.transform(words, lambda word: F.array(word))

    def from_word(word: Column, i: Column) -> Column:
        later = _combinations(F.slice(words, i + 2, F.size(words)), count - 1)
        return F.transform(later, lambda rest: F.concat(F.array(word), rest))

    return F.flatten(F.transform(words, from_word))


def _signatures(sets: DataFrame, threshold: float) -> DataFrame:
    """Each set once per choice of words that a similar set may have to share: (text, words, signature)."""
    # a hair less than the threshold, so that rounding never asks for a word too many
    size, needed = F.size("words"), F.greatest(F.ceil(F.size("words") * (threshold - 1e-9)), F.lit(1)).cast("int")
    choices = []
    for count in range(1, JOINED_WORDS + 1):
        # of at least ``count`` common words, the first ones are followed by all others
        first = F.slice("words", 1, size - F.greatest(needed, F.lit(count)) + count)
        enough = (size >= count) if count == JOINED_WORDS else (size >= count) & (needed <= count)
        choices.append(F.when(enough, _combinations(first, count)).otherwise(F.array().cast("array<array<string>>")))
    return sets.select("text", "words", F.explode(F.concat(*choices)).alias("signature"))


def _best_from(texts: DataFrame, candidates: DataFrame, threshold: float) -> DataFrame:
    """(text, match, similarity) for the texts with a candidate of at least ``threshold``."""
    left = _signatures(texts, threshold)
    right = _signatures(candidates, threshold).select("signature", F.col("text").alias("match"), F.col("words").alias("others"))
    shared = F.size(F.array_intersect("words", "others"))
    similarity = shared / (F.size("words") + F.size("others") - shared)
    alike = F.least(F.size("words"), F.size("others")) >= (threshold - 1e-9) * F.greatest(F.size("words"), F.size("others"))
    pairs = left.join(right, "signature").where(alike).select("text", "match", similarity.alias("similarity"))
    best = F.min(F.struct((-F.col("similarity")).alias("falling"), "match")).alias("best")
    found = pairs.where(F.col("similarity") >= threshold).groupBy("text").agg(best)
    return found.select("text", "best.match", (-F.col("best.falling")).alias("similarity"))


def most_similar(texts: DataFrame, candidates: DataFrame, threshold: float) -> DataFrame:
    """For each text the candidate with the most similar set of words: (text, match, similarity).

    Both inputs hold distinct texts in their first column.  Texts without a candidate of at least
    ``threshold`` are left out; ties go to the candidate that is first in code-point order.
    """
    sides = [df.select(F.col(df.columns[0]).alias("text")).withColumn("words", words_of("text")) for df in (texts, candidates)]
    # of candidates with the same words, only the first can be a match
    sides[1] = sides[1].groupBy(F.array_sort("words").alias("words")).agg(F.min("text").alias("text"))
    sides[1] = written(sides[1], "candidates")
    frequency = sides[1].select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    left, right = (written(_from_rare_to_common(side, frequency), "word-sets") for side in sides)
    found = []
    for similarity in (*[s for s in FIRST_TRIED if s > threshold], threshold):
        found.append(written(_best_from(left, right, similarity), "matches"))
        left = left.join(found[-1], "text", "left_anti")
    return reduce(DataFrame.unionByName, found)
