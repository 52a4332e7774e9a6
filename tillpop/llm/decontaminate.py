"""Benchmark decontamination by pigeonhole edit matching.

A document leaks a test item if some stretch of it turns into the item by at most a few
word edits.  Cut the item into one piece more than the edits allowed: edits spoil at most
one piece each, so one piece stands in the document unchanged.  One pass finds all pieces
of all items with an Aho-Corasick automaton; only around hits is the distance computed, by
Myers' bit-parallel algorithm over words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpop.session import checkpointed

#: Word edits allowed per word of the item.
ERROR_RATE = 0.15
#: Shorter items must be copied word for word.
MIN_EDITED_WORDS = 8
#: Still shorter ones stand in any text by chance; they must be the whole document.
MIN_INNER_WORDS = 4
#: Items are matched in blocks of about so many characters; each block is one pass.
BLOCK_CHARS = 20_000_000

_WORDS = re.compile(r"\w+")
_FOUND = "doc_id {id}, text_key long, item_id {item}, distance int, start_word long, end_word long"


def words_of(text: str | None) -> list[str]:
    """Lower-case words without punctuation."""
    return _WORDS.findall((text or "").lower())


def edits_allowed(n_words: int, error_rate: float) -> int:
    """Word edits up to which a stretch counts as a copy of an item of ``n_words``."""
    return int(error_rate * n_words) if n_words >= MIN_EDITED_WORDS else 0


def closest(pattern: list[str], text: list[str]) -> tuple[int, int]:
    """(edits, end) of the stretch of ``text`` nearest to ``pattern``; the first one of equals."""
    where: dict[str, int] = defaultdict(int)
    for i, word in enumerate(pattern):
        where[word] |= 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, edits = full, 0, len(pattern)
    best = (edits, 0)
    for end, word in enumerate(text, 1):
        same = where.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | (full & ~(across | up)), up & across
        edits += bool(more & last) - bool(less & last)
        more, less = (more << 1) & full, (less << 1) & full
        up, down = less | (full & ~(same | down | more)), more & (same | down)
        if edits < best[0]:
            best = (edits, end)
    return best


def _pieces(words: list[str], errors: int) -> Iterator[tuple[int, str]]:
    """The item as ``errors + 1`` pieces of nearly equal length, with their first positions."""
    edges = [len(words) * i // (errors + 1) for i in range(errors + 2)]
    for a, b in zip(edges, edges[1:]):
        yield a, f" {' '.join(words[a:b])} "


def _automaton(items: list[tuple[object, str]], error_rate: float):
    words = [words_of(text) for _, text in items]
    places: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for i, item in enumerate(words):
        for at, piece in _pieces(item, edits_allowed(len(item), error_rate)) if item else ():
            places[piece].append((i, at))
    automaton = ahocorasick.Automaton()
    for piece, found in places.items():
        automaton.add_word(piece, (len(piece), found))
    automaton.make_automaton()
    return words, automaton


def _leaks(text: str, items: list[list[str]], automaton, error_rate: float) -> dict[int, tuple]:
    """item -> (edits, first word, end word) of its best stretch in ``text``."""
    words = words_of(text)
    joined = f" {' '.join(words)} "
    best: dict[int, tuple] = {}
    tried = set()
    seen_to, n_words = 0, 0
    for end, (length, places) in automaton.iter(joined):
        n_words += joined.count(" ", seen_to, end)
        seen_to = end
        first = n_words - (joined.count(" ", end - length + 1, end))
        for i, at in places:
            item, errors = items[i], edits_allowed(len(items[i]), error_rate)
            by_chance = len(item) < MIN_INNER_WORDS and len(words) != len(item)
            if by_chance or (i, first - at) in tried or best.get(i, (1,))[0] == 0:
                continue
            tried.add((i, first - at))
            low = max(0, first - at - errors)
            edits, stop = closest(item, words[low:first - at + len(item) + errors])
            if edits <= errors and (i not in best or edits < best[i][0]):
                back = closest(item[::-1], words[low:low + stop][::-1])[1]
                best[i] = (edits, low + stop - back, low + stop)
    return best


def _search(docs: DataFrame, items: DataFrame, error_rate: float, id_col: str, text_col: str,
            item_id_col: str, item_text_col: str) -> DataFrame:
    """(doc_id, text_key, item_id, distance, start_word, end_word) per row of ``docs`` and item it leaks."""
    found_type = _FOUND.format(id=docs.schema[id_col].dataType.simpleString(),
                               item=items.schema[item_id_col].dataType.simpleString())
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                        F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    context = docs.sparkSession.sparkContext

    def one_block(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        known = context.broadcast([(r.item_id, r.text) for r in rows if words_of(r.text)])

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            words, automaton = _automaton(known.value, error_rate)
            for batch in batches:
                yield pd.DataFrame(
                    [(doc, text_key, known.value[i][0], *where)
                     for doc, text_key, text in zip(batch["doc_id"], batch["text_key"], batch["text"]) if text and words
                     for i, where in _leaks(text, words, automaton, error_rate).items()],
                    columns=["doc_id", "text_key", "item_id", "distance", "start_word", "end_word"])

        found = checkpointed(texts.mapInPandas(search, found_type))
        known.destroy()
        return found

    return reduce(DataFrame.unionByName, map(one_block, range(blocks)))


def find_leaks(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE,
               id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, distance, start_word, end_word) for every item a document leaks.

    Whole texts are searched; each pair is listed once, with its nearest stretch.  Documents
    without an id are told apart by their text.  Items of fewer than 8 words must be copied
    exactly, and those of fewer than 4 must be the whole document.  Null and empty texts leak nothing.
    Items are read in blocks of bounded size, so their number decides the number of passes and not the
    memory of a task.
    """
    return (_search(docs, items, error_rate, id_col, text_col, item_id_col, item_text_col)
            .groupBy("doc_id", F.when(F.col("doc_id").isNull(), F.col("text_key")), "item_id")
            .agg(F.min(F.struct("distance", "start_word", "end_word")).alias("nearest"))
            .select("doc_id", "item_id", "nearest.*"))


def drop_leaking_documents(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE, id_col: str = "doc_id",
                           text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text leaks a test item, whether they have an id or not."""
    leaks = (_search(docs, items, error_rate, id_col, text_col, item_id_col, item_text_col)
             .select(F.col("doc_id").alias("leaking_id_"), F.col("text_key").alias("leaking_text_")).distinct())
    return docs.join(leaks, docs[id_col].eqNullSafe(leaks["leaking_id_"])
                     & (F.xxhash64(docs[text_col]) == leaks["leaking_text_"]), "left_anti")
