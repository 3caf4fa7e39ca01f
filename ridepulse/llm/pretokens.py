"""Pre-tokens of texts and their token ids.

A tokenizer first splits a text into pre-tokens and never merges across them, so
a text has the ids of its pre-tokens in order.  Most of a corpus is made up of few
distinct ones; their ids are kept from text to text and from task to task.
"""

from __future__ import annotations

import json
from functools import lru_cache

import regex

from ridepulse.llm.vocabulary import split_words

#: Characters that every Unicode version lower-cases and classes alike and that never combine.
PLAIN = r"\t-\r\x20-\x7e\xa1-\u02ff\u2010-\u2027\u20ac"
#: Pre-tokens whose ids a process keeps; as many of the ones before stay within reach.
REMEMBERED = 1 << 18


class Splitter:
    """Splits texts as the tokenizer of a ``.json`` file does, one that drops white space.

    Words with characters outside ``PLAIN`` or with a special token stay whole; the
    tokenizer library splits them itself.
    """

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        steps = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        split = steps[0] if steps else {}
        normal = [step["type"] for step in (settings["normalizer"] or {}).get("normalizers", [])]
        if (split.get("behavior"), split.get("invert")) != ("Removed", True) or normal != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("the tokenizer must lower-case texts and keep only what its split pattern matches")
        special = [regex.escape(token["content"]) for token in settings["added_tokens"]]
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.unusual = regex.compile("|".join([f"[^{PLAIN}]", *special]))

    def __call__(self, text: str | None) -> list[str]:
        """The pre-tokens and unusual words of a text in order; none for a null or empty one."""
        if not self.unusual.search(text or ""):
            return self.pattern.findall((text or "").lower())
        found = []
        for word in split_words(text):
            word = word.decode("utf-8")
            if self.unusual.search(word):
                found.append(word)
            else:
                found += self.pattern.findall(word.lower())
        return found


class PieceIds(dict):
    """Token ids of pre-tokens as little-endian unsigned 32-bit numbers, found when first asked for."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.split = Splitter(tokenizer_json)
        self.earlier: dict[str, bytes] = {}

    def tokenized(self, piece: str) -> list[int]:
        """The ids of a pre-token or unusual word, without keeping them."""
        if piece.isascii() and not self.split.unusual.search(piece):
            return [token.id for token in self.tokenizer.model.tokenize(piece)]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def __missing__(self, piece: str) -> bytes:
        ids = self.earlier.get(piece)
        if ids is None:
            ids = b"".join([number.to_bytes(4, "little") for number in self.tokenized(piece)])
        self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for a null or empty one."""
        if len(self) > REMEMBERED:  # those still in use come back from the earlier ones
            self.earlier = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, self.split(text)))


@lru_cache(maxsize=1)
def piece_ids(tokenizer_json: str) -> PieceIds:
    """The ids that this process has found so far; its later tasks go on with them."""
    return PieceIds(tokenizer_json)
