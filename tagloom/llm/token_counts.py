"""Token counts of whole texts by a word-level BPE vocabulary, without building the tokens.

Most words of a text are themselves tokens.  Which ones is settled once, before the texts are
read: every vocabulary entry that its own merges rebuild as a single token.  Such words count as
one; only the others are merged.

Texts are cut at ASCII white space, which no token spans.  Stretches with unusual characters are
normalised and cut into words by the tokenizer; their words are then counted in the same way.
"""

from __future__ import annotations

import json

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, types as T
from tokenizers import Tokenizer

from tagloom.llm.flat import map_texts

KIND = T.StructType().add("n_bytes", "long").add("n_tokens", "long")
#: Characters on which lower-casing, composition and the classes of characters are the same here
#: and in the tokenizer; stretches with others are normalised by the tokenizer.
PLAIN = regex.compile("[\\t-\\r\\x20-\\x7e\\xa0-\\u012f\\u0131-\\u02af\\u2010-\\u2027\\u20ac]*")
SPACE = regex.compile("[\\t-\\r ]+")
MEMO = 500_000


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable bytes for
    themselves, the others for the characters from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Counter(dict):
    """Number of tokens of a stretch of text without white space: one for a whole token, known
    from the start; for others the sum over their pre-tokens, which are merged, and remembered."""

    def __init__(self, tokenizer: Tokenizer, split, letters: list[str], whole: dict[str, int]):
        byte_of = {c: b for b, c in enumerate(letters)}
        self.whole = {bytes(map(byte_of.__getitem__, word)).decode(errors="replace"): 1 for word in whole}
        super().__init__(self.whole)
        self.tokenizer, self.split, self.letters, self.whole_words = tokenizer, split, letters, whole

    def words(self, stretch: str) -> list[str]:
        """The pre-tokens, each byte as its letter."""
        if PLAIN.fullmatch(stretch):
            return ["".join(map(self.letters.__getitem__, word.encode())) for word in self.split(stretch)]
        normal = self.tokenizer.normalizer.normalize_str(stretch)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def __missing__(self, stretch: str) -> int:
        if len(self) > len(self.whole) + MEMO:
            self.clear()
            self.update(self.whole)
        n = self[stretch] = sum(self.whole_words.get(word) or len(self.tokenizer.model.tokenize(word))
                                for word in self.words(stretch))
        return n


def whole_tokens(tokenizer: Tokenizer, suffix: str) -> dict[str, int]:
    """The words, each byte as its letter, that the vocabulary's merges turn into one token."""
    letters, out = set(byte_letters()), {}
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        word = entry[: len(entry) - len(suffix)]
        if entry.endswith(suffix) and word and letters.issuperset(word) and len(tokenizer.model.tokenize(word)) == 1:
            out[word] = 1
    return out


def count_tokens(docs: DataFrame, vocabulary: str, keep: list[str], into: str = "tokens") -> DataFrame:
    """The columns ``keep`` of every document and a struct ``into`` with ``n_bytes`` (UTF-8) and
    ``n_tokens`` of the whole ``text``; null counts as empty.

    ``vocabulary`` is the JSON of a lower-casing BPE tokenizer with word ends, as text; special
    tokens written out in a text count as the tokenizer's default has it.
    """
    spec = json.loads(vocabulary)
    pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    special = [t["content"] for t in spec["added_tokens"]]
    whole = whole_tokens(Tokenizer.from_str(vocabulary), spec["model"]["end_of_word_suffix"])

    def start():
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        cost = Counter(tokenizer, regex.compile(pattern).findall, byte_letters(), whole)

        def count(text: str) -> int:
            if any(s in text for s in special):
                return len(tokenizer.encode(text, add_special_tokens=False).ids)
            if PLAIN.fullmatch(text):
                return sum(map(cost.__getitem__, text.lower().split()))
            return sum(cost[s.lower() if PLAIN.fullmatch(s) else s] for s in SPACE.split(text) if s)

        def apply(texts: pa.Array) -> pa.StructArray:
            texts = [t.as_py() or "" for t in texts]
            return pa.StructArray.from_arrays([pa.array([len(t.encode()) for t in texts], pa.int64()),
                                               pa.array(map(count, texts), pa.int64())], ["n_bytes", "n_tokens"])
        return apply

    return map_texts(docs, keep, into, KIND, start)
