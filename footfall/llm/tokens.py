"""Tokenising whole text columns, with the ids of repeated words looked up instead of recomputed."""

from __future__ import annotations

import os
from itertools import islice, pairwise

import numpy as np
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence
from tokenizers.pre_tokenizers import WhitespaceSplit

KNOWN_WORDS = 1_000_000
WORD_END = "</w>"
# Letters, digits and punctuation. Bytes of kind 0 are never cut from their neighbours: white space,
# characters beyond Latin-1, and the bar, which stands within special tokens.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[33:127] = 3
_KIND[48:58] = 2
_KIND[65:91] = _KIND[97:123] = 1
_KIND[ord("|")] = 0
_ACCENTED = 0xC3


def plain_bytes(text: str | None) -> bytes:
    """The text in UTF-8, with A-Z lower-cased where that cannot change its tokens: it could make a
    special token, or a small letter that joins with the mark (U+0300 to U+036F) after it."""
    data = (text or "").encode()
    return data if b"<|" in data or b"\xcc" in data or b"\xcd" in data else data.lower()


def cut_words(texts: list[bytes]) -> list[list[bytes]]:
    """The words of each text, cut at white space and between letters, digits and punctuation; an
    apostrophe stays with what follows it."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    kind = _KIND[data]
    first = np.flatnonzero(data == _ACCENTED)
    # The multiplication and division signs are the only ones of these that are no letters.
    first = first[(data[first + 1] & 0xDF) != 0x97]
    kind[first] = kind[first + 1] = 1
    before, after = kind[:-1], kind[1:]
    cuts = np.flatnonzero((before != after) & (before > 0) & (after > 0) & (data[:-1] != ord("'"))) + 1
    ends = np.cumsum([0, *map(len, texts)])
    spaced = np.insert(data, cuts, ord(" ")).tobytes()
    return [spaced[start:end].split() for start, end in pairwise((ends + np.searchsorted(cuts, ends)).tolist())]


class WordTokenizer:
    """Token ids of texts, for vocabularies that drop white space, ignore case and mark word ends.

    Tokens never cross the borders of :func:`cut_words`, so each distinct word is encoded once and
    remembered (up to ``KNOWN_WORDS``), and the ids equal those of encoding the whole text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # Normalising leaves words of a-z as they are: they need the merges only.
        self.merges = Tokenizer.from_file(path)
        self.merges.normalizer, self.merges.pre_tokenizer = Sequence([]), WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[bytes, bytes] = {}

    def _learn_letters(self, words: list[bytes], tokenizer: Tokenizer) -> None:
        """Encode words of letters together: each is one run of tokens up to a word end."""
        ids = np.array(tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids,
                       dtype="<u4")
        stops = (np.flatnonzero(self.ends[ids]) + 1) * 4
        if len(stops) != len(words):
            self._learn_others(words)
            return
        packed = ids.tobytes()
        self.known.update(zip(words, [packed[start:stop] for start, stop in pairwise([0, *stops.tolist()])]))

    def _learn_others(self, words: list[bytes]) -> None:
        found = self.tokenizer.encode_batch_fast([word.decode() for word in words], add_special_tokens=False)
        for word, tokens in zip(words, found):
            self.known[word] = np.array(tokens.ids, dtype="<u4").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        small = [w for w in words if w.isalpha() and w.islower()]
        rest = words.difference(small)
        letters = [w for w in rest if w.decode().isalpha()]
        for tokenizer, some in ((self.merges, small), (self.tokenizer, letters)):
            for i in range(0, len(some), 500):
                self._learn_letters(some[i:i + 500], tokenizer)
        self._learn_others(list(rest.difference(letters)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; a NULL text has none."""
        if len(self.known) > KNOWN_WORDS:
            # The words met first are the common ones.
            self.known = dict(islice(self.known.items(), KNOWN_WORDS // 8))
        split = cut_words([plain_bytes(text) for text in texts])
        # A set is compared with the dictionary itself, which looks up the set's words only.
        missing = set().union(*split).difference(self.known)
        if missing:
            self._learn(missing)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


_LOADED: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, kept for the later tasks of a Python worker."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]
