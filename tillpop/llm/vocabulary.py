"""Encoders made from public tokenizer files, which also tell the bytes behind every token.

A vocabulary travels to the tasks as the content of its file, so executors need no copy of it.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_ASCII_MARK = r"[!-/:-@\[-`{-~]"


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabulary files.

    Printable bytes stand for themselves, the others are numbered on from 256.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class ByteLevelVocabulary:
    """Byte-level pair merges over the words of a text, from a ``.json`` file.

    Special tokens whose strings occur in a text become their own token, unless
    ``plain_specials`` makes them ordinary text.
    """

    #: Between these characters a word ends, whatever else the text holds.
    breaks = regex.compile(rf"(?<=\p{{L}})(?=\P{{L}})|(?<=\p{{N}})(?=\P{{N}})|(?<={_ASCII_MARK})(?=\s)")

    def __init__(self, content: bytes, plain_specials: bool) -> None:
        spec = json.loads(content)
        if spec["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True,
                                     "use_regex": True} or spec["normalizer"]:
            raise ValueError("not a byte-level vocabulary")
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        byte = _byte_characters()
        ranks = {bytes(byte[c] for c in token): number
                 for token, number in spec["model"]["vocab"].items() if token not in special}
        self._special = set() if plain_specials else set(special)
        self._fast = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._patient = Tokenizer.from_buffer(content)
        self._patient.encode_special_tokens = plain_specials
        numbered = {number: token for token, number in ranks.items()}
        numbered |= {number: token.encode() for token, number in special.items()}
        self.token_bytes = [numbered.get(i, b"") for i in range(max(numbered) + 1)]

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special=self._special, disallowed_special=())
        except ValueError:  # its splitter gives up on very long runs of white space
            return np.array(self._patient.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


class PieceVocabulary:
    """Pieces of a ``.model`` file, without begin and end tokens.  It puts a space before the text."""

    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.token_bytes = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i)
                            else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
        joins_words = any("▁" in piece.lstrip("▁") for piece in pieces)
        #: No piece reaches from a word over the space behind it.
        self.breaks = regex.compile(r"(?!)" if joins_words else r"(?<=[^ ▁])(?= )")

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text), dtype=np.uint32)


Vocabulary = ByteLevelVocabulary | PieceVocabulary


@lru_cache(maxsize=4)
def _load(content: bytes, pieces: bool, plain_specials: bool) -> Vocabulary:
    return PieceVocabulary(content) if pieces else ByteLevelVocabulary(content, plain_specials)


class VocabularyFile:
    """A vocabulary file sent to all tasks; :meth:`load` gives the encoder, once per worker."""

    def __init__(self, spark: SparkSession, path: str, plain_specials: bool = False) -> None:
        with open(path, "rb") as file:
            self._content: Broadcast[bytes] = spark.sparkContext.broadcast(file.read())
        self._kind = path.endswith(".model"), plain_specials

    def load(self) -> Vocabulary:
        return _load(self._content.value, *self._kind)
