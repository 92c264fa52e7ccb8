"""Token ids of many texts, encoding each distinct word once.

A BPE tokenizer splits a text into words before it merges anything, so the
ids of a text are the ids of its pieces in order wherever the cuts fall
between words. Texts repeat their words; keeping the ids of pieces already
seen makes encoding a corpus several times cheaper than encoding each text.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Sequence
from itertools import chain

import numpy as np

from visitflow.llm.workers import kept

# Memory for the pieces that a worker keeps, about, and what each takes besides its characters.
CACHE_BYTES, PIECE_BYTES = 300_000_000, 200

_DOUBLE_SPACE = re.compile(r"\s\s")
# Most texts can be told from their pairs of blanks alone, which is much faster than the expression.
_PAIRS = ("  ", " \n", "\n ", "\n\n")
_RARE_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
# Characters that no tokenizer joins to a letter or digit before them.
_PUNCTUATION = ".,;:!?#$%&*|)\"/\n"
_SINGLE_SPACE = re.compile(r"(?<=\S)(?= \S)")
# A space and letters that stay one word, whatever a tokenizer rewrites.
_PLAIN = re.compile(" [A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+").fullmatch
# How many unseen words are encoded as one text.
_TOGETHER = 50


def _double_space(text: str) -> bool:
    """Whether two characters of white space follow each other."""
    return any(pair in text for pair in _PAIRS) or any(c in text for c in _RARE_SPACES) and bool(_DOUBLE_SPACE.search(text))


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The definition of tokenizer ``name`` (JSON text) for use in tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class _Pieces(dict):
    """Number of each piece; unseen pieces are queued for encoding.

    Plain words, a space and then only letters a to z, are queued apart, as many of them can be
    encoded as one text. A word with punctuation after it is queued as the numbers of its two parts.
    """

    def __init__(self):
        super().__init__()
        self.plain: list[str] = []
        self.plain_numbers: list[int] = []
        self.whole: list[str] = []
        self.joined: list[int] = []
        self.whole_numbers: list[int] = []
        self.joined_numbers: list[int] = []

    def __missing__(self, piece: str) -> int:
        if _PLAIN(piece):
            self[piece] = number = len(self)
            self.plain.append(piece)
            self.plain_numbers.append(number)
            return number
        word = piece.rstrip(_PUNCTUATION)
        # Characters that tokenizers rewrite with a mark at their end may join what follows.
        if len(word) < len(piece) and unicodedata.normalize("NFC", word[-1:]).lower()[-1:].isalnum():
            self.joined += self[word], self[piece[len(word):]]
            self.joined_numbers.append(len(self))
        else:
            self.whole.append(piece)
            self.whole_numbers.append(len(self))
        self[piece] = number = len(self)
        return number


class CachedEncoder:
    """Encodes batches of texts with one tokenizer, keeping pieces in about ``cache_bytes`` of memory."""

    def __init__(self, definition: str, special_as_text: bool = False, cache_bytes: int = CACHE_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self.vocab_size = self._tokenizer.get_vocab_size()
        vocabulary = self._tokenizer.get_vocab()
        # Tokens mark either the end of a word or the space before it.
        self._marks_end = "a</w>" in vocabulary
        self._marked = np.zeros(max(vocabulary.values()) + 1, bool)
        self._marked[[number for token, number in vocabulary.items()
                      if (token.endswith("</w>") if self._marks_end else token.startswith("\u0120"))]] = True
        self._most = cache_bytes
        self._clear()

    def _clear(self) -> None:
        self._pieces = _Pieces()
        self._chars = 0
        self._used = 0
        self._ids = np.empty(1 << 20, np.uint32)
        self._start = np.zeros(1 << 18, np.int64)
        self._size = np.zeros(1 << 18, np.int64)
        self._again = np.zeros(1 << 18, bool)

    def _trim(self) -> None:
        """Gives up the pieces that only one batch held, or all if the others fill half of the cache."""
        pieces = [piece for piece, number in self._pieces.items() if self._again[number]]
        ids, size = self._ids_of(np.fromiter(map(self._pieces.__getitem__, pieces), np.int64, len(pieces)))
        self._clear()
        chars = sum(map(len, pieces))
        if PIECE_BYTES * len(pieces) + chars < self._most / 2:
            self._pieces.update(zip(pieces, range(len(pieces))))
            self._store(slice(len(pieces)), ids, size)
            self._chars = chars

    def _ids_of(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces in one array, and how many each has."""
        start, size = self._start[pieces], self._size[pieces]
        return self._ids[np.repeat(start - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))], size

    def _store(self, pieces: list[int] | slice, ids: np.ndarray, size: np.ndarray) -> None:
        if self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty(len(self._ids) + len(ids), np.uint32)])
        if len(self._pieces) > len(self._start):
            more = np.zeros(len(self._pieces), np.int64)
            self._start, self._size = np.concatenate([self._start, more]), np.concatenate([self._size, more])
            self._again = np.concatenate([self._again, more.astype(bool)])
        self._ids[self._used:self._used + len(ids)] = ids
        self._start[pieces], self._size[pieces] = self._used + np.cumsum(size) - size, size
        self._used += len(ids)

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts in one array, and how many each has."""
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), np.uint32, int(size.sum())), size

    def _encoded_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for plain words, encoded many at a time and parted again at the marked tokens."""
        ids, _ = self._encoded(["".join(words[at:at + _TOGETHER]) for at in range(0, len(words), _TOGETHER)])
        marks = np.flatnonzero(self._marked[ids])
        if len(marks) != len(words):  # a tokenizer without such marks
            return self._encoded(words)
        return ids, np.diff(marks, prepend=-1) if self._marks_end else np.diff(marks, append=len(ids))

    def _encode_fresh(self) -> None:
        new = self._pieces
        for texts, numbers, encoded in ((new.plain, new.plain_numbers, self._encoded_words),
                                        (new.whole, new.whole_numbers, self._encoded)):
            if texts:
                self._store(numbers, *encoded(texts))
                self._chars += sum(map(len, texts))
        if new.joined:
            ids, size = self._ids_of(np.array(new.joined))
            self._store(new.joined_numbers, ids, size.reshape(-1, 2).sum(axis=1))
        new.plain, new.plain_numbers = [], []
        new.whole, new.joined, new.whole_numbers, new.joined_numbers = [], [], [], []

    def encode(self, texts: Sequence[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, ``end_id`` closing each text, and the bounds of each text.

        Text ``i`` holds ``ids[bounds[i]:bounds[i + 1]]``. A null text is empty.
        """
        if PIECE_BYTES * len(self._pieces) + self._chars > self._most:
            self._trim()
        known = len(self._pieces)
        numbers, counts = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                if "\0" in text or _double_space(text):
                    parts = _SINGLE_SPACE.split(text)
                else:
                    # A line break belongs to the word before it.
                    parts = text.replace(" ", "\0 ").replace("\n", "\n\0").split("\0")
                counts[i] = len(parts)
                numbers.append(np.fromiter(map(self._pieces.__getitem__, parts), np.int64, len(parts)))
        self._encode_fresh()
        used = np.concatenate(numbers) if numbers else np.empty(0, np.int64)
        self._again[used[used < known]] = True
        body, size = self._ids_of(used)
        ends = np.concatenate([[0], np.cumsum(size)])[np.cumsum(counts)]
        bounds = np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])
        ids = np.full(int(bounds[-1]), end_id, np.uint32)
        inside = np.ones(len(ids), bool)
        inside[bounds[1:] - 1] = False
        ids[inside] = body
        return ids, bounds


def encoder(definition: str, special_as_text: bool = False, cache_bytes: int = CACHE_BYTES) -> CachedEncoder:
    """The encoder of this worker for ``definition``; its cache outlives a task.

    With ``special_as_text`` the names of special tokens in a text are encoded like any other text.
    """
    return kept(f"encoder {special_as_text} {cache_bytes} {hash(definition)}", lambda: CachedEncoder(definition, special_as_text, cache_bytes))
