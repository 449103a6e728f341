"""Token ids of whole texts by the ``tokenizers`` library, each distinct word encoded once."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

REMEMBERED_WORDS = 1 << 18
_SEEN_BITS = 22
_WORDS_AT_ONCE = 1 << 13
_SPACE = re.compile(r"\s")
_SPACE_RUN = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class TextEncoder:
    """Encodes texts with a tokenizer file; special-token strings in a text are ordinary text.

    Byte-level BPE never merges across the start of a word that follows a single space. Such a
    tokenizer is asked for each word once, and a text's ids are its words' ids in a row. Other
    tokenizers encode whole texts. About ``REMEMBERED_WORDS`` words are kept. When half of them are taken, only words that come up
    in a second batch are kept, so that rare words don't fill the memory.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        parts = json.loads(self.tokenizer.to_str())
        split = parts["pre_tokenizer"] or {}
        self.by_word = parts["normalizer"] is None and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.firsts: dict[str, bytes] = {}
        self.others: dict[str, bytes] = {}
        self.seen = bytearray(1 << _SEEN_BITS)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Some thousand at a time go to the tokenizer as lines of one text, which is cut at the line ends again."""
        found: list[bytes] = []
        for at in range(0, len(words), _WORDS_AT_ONCE):
            ids = self._encode(["\n".join(words[at : at + _WORDS_AT_ONCE])])[0]
            cuts = 4 * np.flatnonzero(np.frombuffer(ids, "<u4") == self.line_end[0])
            found += [ids[begin:end] for begin, end in zip([0, *(cuts + 4).tolist()], [*cuts.tolist(), len(ids)], strict=True)]
        return found

    def _learn(self, known: dict[str, bytes], words: set[str], before: str) -> list[str]:
        """Encode words not yet in ``known``; returns those to forget again after this batch."""
        unseen = list(words.difference(known))
        spaced = [w for w in unseen if not w or _SPACE.search(w)]
        known.update(zip(spaced, self._encode([before + w for w in spaced]), strict=True))
        plain = [w for w in unseen if w not in known]
        known.update(zip(plain, self._encode_words([before + w for w in plain]), strict=True))
        if len(known) <= REMEMBERED_WORDS // 2:
            return []
        places = [hash(w) & ((1 << _SEEN_BITS) - 1) for w in unseen]
        rare = unseen if len(known) > REMEMBERED_WORDS + len(unseen) else [w for w, place in zip(unseen, places, strict=True) if not self.seen[place]]
        for place in places:
            self.seen[place] = 1
        return rare

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers; null counts as empty."""
        plain = [(t or b"").decode() for t in texts]
        if not self.by_word:
            return self._encode(plain)
        split = [_SINGLE_SPACE.split(t) if _SPACE_RUN.search(t) else t.split(" ") for t in plain]
        rare_firsts = self._learn(self.firsts, {words[0] for words in split}, "")
        rare_others = self._learn(self.others, set().union(*(words[1:] for words in split)), " ")
        first, other = self.firsts, self.others.__getitem__
        encoded = [first[words[0]] + b"".join(map(other, words[1:])) for words in split]
        for known, rare in ((self.firsts, rare_firsts), (self.others, rare_others)):
            for word in rare:
                del known[word]
        return encoded


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per Python process, so that later tasks start with the words it knows."""
    return TextEncoder(tokenizer_file)
