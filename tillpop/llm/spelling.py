"""Words of a corpus grouped with the spellings that differ from them in one letter.

Every prefix of a word is a node of a tree of all words, every suffix a node of the tree of all
reversed words.  Two words differ in exactly one letter when some letter of one can be skipped so
that its prefix node and suffix node meet those of the other word, which either skips a letter
there too (a letter replaced) or has none there (a letter inserted or deleted).  Matching pairs of
nodes therefore gives all neighbours and no others.

Nodes are numbered by hashing the number of their parent with their letter, so that all tasks
number them alike without a shared dictionary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpop.operators.ranking import number_rows
from tillpop.session import checkpointed

#: A word of Latin letters, accents included.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
#: A task sends its counts on once it holds so many different words.
HELD_WORDS = 500_000


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): how often every word occurs in ``docs``; only A-Z are lower-cased."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(WORD.findall((text or "").translate(_LOWER)))
                if len(held) >= HELD_WORDS:
                    yield pd.DataFrame(held.items(), columns=["word", "n"])
                    held.clear()
        yield pd.DataFrame(held.items(), columns=["word", "n"])

    return (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def tree_nodes(letters: str) -> list[int]:
    """Numbers of the nodes on the way from the root to a word, both included."""
    nodes = [0]
    for letter in letters:
        nodes.append(xxhash.xxh64_intdigest(letter.encode(), seed=nodes[-1]))
    return nodes


def node_pairs(word: str) -> tuple[list[int], list[int], list[bool], list[bool]]:
    """(prefix nodes, suffix nodes, skips, first) of every letter and every gap of a word.

    ``skips`` tells letters from gaps.  Skipping any of several equal letters in a row gives the same
    word; ``first`` marks the one that stands for all of them.
    """
    before, behind = tree_nodes(word), tree_nodes(word[::-1])[::-1]
    firsts = [i == 0 or letter != word[i - 1] for i, letter in enumerate(word)]
    return (before[:-1] + before, behind[1:] + behind,
            [True] * len(word) + [False] * len(before), firsts + [False] * len(before))


def _neighbours(words: DataFrame) -> DataFrame:
    """(position, n_near, nearest): neighbours of every word that has any, and the first of them."""
    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in range(0, len(batch), 1000):
                part = batch.iloc[some:some + 1000]
                rows = [node_pairs(word) for word in part["word"]]
                columns = [[value for row in rows for value in row[i]] for i in range(4)]
                yield pd.DataFrame({
                    "before": pd.Series(columns[0], dtype="uint64").astype("int64"),
                    "behind": pd.Series(columns[1], dtype="uint64").astype("int64"),
                    "skips": columns[2], "first": columns[3],
                    "position": part["position"].repeat([len(row[0]) for row in rows]).to_numpy()})

    # At most one word has a gap at a pair of nodes, and one skips each letter of the alphabet there.
    met = Window.partitionBy("before", "behind")
    among = lambda what, condition: what(F.when(condition, F.col("position"))).over(met)
    skips, first = F.col("skips"), F.col("first")
    own = F.col("position")
    met_pairs = (words.select("position", "word")
                 .mapInPandas(pairs, "before long, behind long, skips boolean, first boolean, position long")
                 .select("skips", "first", "position", F.count("*").over(met).alias("all"),
                         among(F.count, skips).alias("replaced"), among(F.min, skips).alias("best_replaced"),
                         among(F.count, first).alias("longer"), among(F.min, first).alias("best_longer"),
                         among(F.min, ~skips).alias("shorter"))
                 .where(F.col("all") > 1))
    shorter = F.when(first, F.col("shorter"))
    # The first word of a group need not know the second: that one occurs no more often than itself.
    found = met_pairs.select(
        "position",
        F.when(skips, F.col("replaced") - 1 + shorter.isNotNull().cast("int"))
        .otherwise(F.col("longer")).alias("near"),
        F.when(skips, F.least(F.when(F.col("best_replaced") != own, F.col("best_replaced")), shorter))
        .otherwise(F.col("best_longer")).alias("best"))
    return (found.where("near > 0").groupBy("position")
            .agg(F.sum("near").alias("n_near"), F.min("best").alias("nearest")))


def _roots(forms: DataFrame) -> DataFrame:
    """(position, root) from (position, form): the last word that forms lead to.

    Every step doubles the distance looked ahead.
    """
    ahead = checkpointed(forms.select("position", F.col("form").alias("root")))
    while True:
        onward = ahead.select(F.col("position").alias("root"), F.col("root").alias("further"))
        moved = checkpointed(ahead.join(onward, "root", "left")
                             .select("position", F.coalesce("further", "root").alias("root"),
                                     F.col("further").isNotNull().alias("moved")))
        ahead = moved.select("position", "root")
        if moved.where("moved").isEmpty():
            return ahead


def group_spellings(docs: DataFrame, shortest: int = 5, fewest: int = 3, factor: int = 2,
                    text_col: str = "text") -> DataFrame:
    """Which words of ``docs`` are variants of more frequent ones.

    Words have at least ``shortest`` letters and occur at least ``fewest`` times.  Words are near if
    they differ by one letter inserted, deleted or replaced.  The form of a word is its most frequent
    near word (ties: the first in code-point order) if that occurs at least ``factor`` (2 or more) times
    as often.  Returns word, form, root (the last word that forms lead to, or the word itself), n,
    n_near and form_n.  Null texts have no words; repeated rows count again; other columns are ignored.
    """
    counted = count_words(docs, text_col).where((F.char_length("word") >= shortest) & (F.col("n") >= fewest))
    # The smaller of two positions belongs to the more frequent word.
    words = checkpointed(number_rows(counted, [F.col("n").desc(), F.col("word").asc()]))
    best = words.select(F.col("position").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = checkpointed(_neighbours(words).join(best, "nearest", "left")
                        .select("position", "n_near", "nearest", "form", "form_n"))
    linked = words.join(near, "position", "left").withColumn("is_variant", F.col("form_n") >= factor * F.col("n"))
    linked = checkpointed(linked)
    roots = _roots(linked.where("is_variant").select("position", F.col("nearest").alias("form")))
    named = roots.join(words.select(F.col("position").alias("root"), F.col("word").alias("root_word")), "root")
    variant = lambda column: F.when(F.col("is_variant"), F.col(column)).alias(column)
    return (linked.join(named.select("position", "root_word"), "position", "left")
            .select("word", variant("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), variant("form_n")))
