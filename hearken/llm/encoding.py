"""Fast token ids for whole texts, through a cache of space-separated pieces.

A byte-pair vocabulary in which no entry holds a space after another character
cannot merge across a lone space, so a text's ids are those of its pieces put
together: the text up to the first lone space, then each " word" with its
leading space.  Words repeat, so a worker encodes most pieces once.  For any
other tokenizer, and for text the rule does not cover, whole texts are encoded.

Most new pieces are words with punctuation around them.  The usual vocabularies of that
kind part letters from punctuation before they merge, so these pieces are put together
from words and marks, each of which the library's model encodes on its own.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

from tokenizers import Tokenizer

LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
OTHER_SPACE = re.compile(r"[\t\r\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")
#: A vocabulary entry with a space after a character that is no white space.  Byte-level
#: vocabularies write a space as Ġ and a no-break space as Âł.
INNER_SPACE = re.compile("[^ĠÂł]Ġ|[ ▁]")
#: Pieces of plain letters and punctuation, and the parts they are always cut into.  No apostrophes,
#: as some endings stay with them, no | of special tokens, and no white space but lone line ends.
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-/:-@\[-`{}~"
PLAIN = re.compile(f"[{LETTERS}{MARKS}]+(?:\n[{LETTERS}{MARKS}]+)*")
PARTS = re.compile(f"[{LETTERS}]+|[{MARKS}]+|\n")
#: Normalizer and pre-tokenizer of the vocabularies that cut so: GPT-2's and CLIP's.
CUT_IN_PARTS = [
    (None, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}),
    ({"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
     {"type": "Sequence", "pretokenizers": [
         {"type": "Split", "behavior": "Removed", "invert": True, "pattern": {
             "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}},
         {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}),
]
#: Pieces a worker remembers, about 160 bytes each; beyond it those not used lately go.  Workers keep
#: this memory while they run later jobs, so a larger cache takes it from those.
CACHE_PIECES = 500_000
#: Characters whose pieces are held at once.
CHUNK_CHARS = 1_000_000
#: Longer pieces, such as texts without spaces, are not remembered.
LONGEST_PIECE = 200


def in_chunks(texts: Iterable[str | None], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Lists of consecutive texts, nulls as empty texts, of about ``chars`` characters."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text or "")
        size += len(chunk[-1])
        if size >= chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def pieces(text: str) -> list[str]:
    """The text cut at its lone spaces, those between two characters that are no white space."""
    if (text[:1] == " " or text[-1:] == " " or "  " in text or " \n" in text or "\n " in text
            or OTHER_SPACE.search(text)):
        return LONE_SPACE.split(text)
    return text.split(" ")


@lru_cache(maxsize=2)
def worker_encoder(spec: str, counts_only: bool = False) -> PieceEncoder:
    """The encoder that a worker keeps, with its cache, from task to task.

    Spark runs a worker for every core, so the library's own threads would only get in each other's way.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(spec)


class Remembered(dict):
    """Results by piece; ``make`` gives a new one's.  Every ``size`` pieces those not used since are dropped."""

    def __init__(self, make: Callable, size: int):
        super().__init__()
        self.make, self.size, self.before = make, size, {}

    def __missing__(self, piece: str):
        found = self.before.pop(piece, None)
        if found is None:
            found = self.make(piece)
        if len(piece) <= LONGEST_PIECE:
            if len(self) >= self.size:
                self.before = dict(self)
                self.clear()
            self[piece] = found
        return found


class PieceEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    ``spec`` is the content of a tokenizer's JSON file.  One encoder either encodes or
    counts, as its cache holds ids or counts.
    """

    def __init__(self, spec: str, cache_pieces: int = CACHE_PIECES):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        parts = json.loads(spec)
        model = parts["model"]
        self.by_piece = model["type"] == "BPE" and not model.get("dropout") and not any(
            INNER_SPACE.search(entry) for entry in model["vocab"])
        self.by_part = (self.by_piece and (parts["normalizer"], parts["pre_tokenizer"]) in CUT_IN_PARTS
                        and not any(PLAIN.fullmatch(t["content"]) for t in parts["added_tokens"]))
        self.written = self._written() if self.by_part else {}
        self.value: Callable = self._packed
        self.frequent: dict[str, int] = {}
        self.firsts = Remembered(lambda piece: self._made(piece, ""), cache_pieces // 2)
        self.others = Remembered(lambda piece: self._made(piece, " "), cache_pieces // 2)

    def know(self, counts: dict[str, int]) -> None:
        """Token counts of frequent pieces (without their leading space)."""
        if counts is not self.frequent:
            self.frequent = counts
            self.others.update(counts)

    def _written(self) -> dict[int, str]:
        """How the vocabulary writes each character of plain pieces; nothing for those it drops."""
        normal, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        plain = [c for c in map(chr, range(256)) if c in " \n" or PLAIN.fullmatch(c)]
        return {ord(c): "".join(part for part, _ in cut.pre_tokenize_str(normal.normalize_str(c) if normal else c))
                for c in plain}

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _made(self, piece: str, space: str):
        """Ids of a new piece, or their number, with ``space`` before it."""
        if not (self.by_part and PLAIN.fullmatch(piece)):
            return self.value(self._encoded([space + piece])[0])
        first, *more = PARTS.findall(piece)
        if not more:
            return self.value([token.id for token in self.model.tokenize((space + piece).translate(self.written))])
        made = (self.others if space else self.firsts)[first]
        for part in more:
            made += self.firsts[part]
        return made

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_piece:
            return list(map(self._packed, self._encoded(texts)))
        self.value, find = self._packed, self.others.__getitem__
        return [self.firsts[first] + b"".join(map(find, more)) for first, *more in map(pieces, texts)]

    def count(self, texts: list[str]) -> list[int]:
        """Number of ids of each text."""
        if not self.by_piece:
            return list(map(len, self._encoded(texts)))
        self.value, find = len, self.others.__getitem__
        return [self.firsts[first] + sum(map(find, more)) for first, *more in map(pieces, texts)]
