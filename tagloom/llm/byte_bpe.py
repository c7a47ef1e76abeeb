"""Byte-level BPE: encoding by a transducer that reads bytes once, and streaming decoding.

Merging always leaves the same tokens for a given prefix, and whether two tokens may stand side by
side depends on those two alone.  So a reader can keep, at each byte, the few ways in which the
text so far may still be cut, and emit a token as soon as all of them agree on it.
"""

from __future__ import annotations

import base64
import codecs
import functools
import gc
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, types as T

from tagloom.llm.flat import map_texts

#: How texts are cut before merging: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KIND = T.StructType().add("n_tokens", "long").add("ids", "binary")
MEMO, STATES, PAIRS, HEAD, NEVER = 250_000, 30_000, 600_000, 4, 1 << 31


def read_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Token bytes and ids from lines of base64 and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class Transducer:
    """Reads the bytes of one pre-token and gives its token ids.

    A state is the last emitted token and the open branches: the tokens that a branch has still to
    emit and where it stands in the tree of all tokens.  States and their transitions are made
    when first met; once there are ``STATES`` of them, whatever they do not cover is read by
    following single branches, which gives the same tokens.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, {i: t for t, i in ranks.items()}
        self.tree: dict[int, int] = {}
        self.ends: dict[int, int] = {}
        for token, rank in ranks.items():
            node = 0
            for b in token:
                node = self.tree.setdefault(node << 8 | b, len(self.tree) + 1)
            self.ends[node] = rank
        self.reach: dict[bytes, int] = {}  # length of the longest token with these HEAD first bytes
        for token in ranks:
            if len(token) >= HEAD:
                self.reach[token[:HEAD]] = max(self.reach.get(token[:HEAD], 0), len(token))
        self.fits: dict[int, bool] = {}
        self.made: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.known = {(-1, (((), 0),)): 0}
        self.states = [(-1, (((), 0),))]
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}

    def merge(self, data: bytes, parts_left: int = 1) -> list[bytes]:
        """Merge the pair of lowest rank in a few bytes until none, or ``parts_left``, is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > parts_left:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes this one; None if merging never makes it."""
        if token not in self.made:
            halves = self.merge(token, 2)
            self.made[token] = tuple(halves) if len(halves) == 2 else None
        return self.made[token]

    def _fit(self, last: int, right: bytes) -> bool:
        """Whether merging leaves the tokens side by side as they are.

        Merges are undone from the latest back.  The pieces next to the border must never have
        had a common merge that came before the merge undone last; of equals the left is first.
        """
        if len(right) > 1 and self._halves(right) is None:
            return False
        if last < 0:
            return True
        left, before = self.tokens[last], NEVER
        while self.ranks.get(left + right, NEVER) >= before:
            made_left = self.ranks[left] if len(left) > 1 else -1
            made_right = self.ranks[right] if len(right) > 1 else -1
            if made_left > made_right:
                before, left = made_left, self._halves(left)[1]
            elif made_right >= 0:
                before, right = made_right + 1, self._halves(right)[0]
            else:
                return True
        return False

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        last, branches = self.states[state]
        ahead, found = [], False
        for pending, node in branches:
            node = self.tree.get(node << 8 | byte)
            if node is not None:
                ahead.append((pending, node))
                token = self.ends.get(node)
                if token is not None and not found and self._fit(pending[-1] if pending else last, self.tokens[token]):
                    ahead.append(((*pending, token), 0))
                    found = True  # one way only to cut all bytes so far
        agreed = 0
        shortest = min(len(p) for p, _ in ahead)
        while agreed < shortest and len({p[agreed] for p, _ in ahead}) == 1:
            agreed += 1
        out = ahead[0][0][:agreed]
        key = (out[-1] if out else last, tuple((p[agreed:], node) for p, node in ahead))
        to = self.known.get(key)
        if to is None:
            to = self.known[key] = len(self.states)
            self.states.append(key)
        self.steps[state << 8 | byte] = to, out
        return to, out

    def _read_on(self, last: int, data: bytes) -> list[int]:
        """What follows token ``last``, without new states: branches are followed one at a time.

        The longest token that fits is tried first.  All ways to a place end in the same token, so
        a place from which no token led on is never entered again.
        """
        ranks, reach, fits = self.ranks, self.reach, self.fits
        out, at, end, closed = [], 0, len(data), set()
        while at < end:
            for stop in range(min(at + reach.get(data[at : at + HEAD], HEAD - 1), end), at, -1):
                token = ranks.get(data[at:stop])
                if token is None or stop in closed:
                    continue
                pair = last << 20 | token
                fit = fits.get(pair)
                if fit is None:
                    if len(fits) >= PAIRS:
                        fits.clear()  # the common pairs soon come back
                    fit = fits[pair] = self._fit(last, data[at:stop])
                if fit:
                    out.append((last, at, token))
                    last, at = token, stop
                    break
            else:
                closed.add(at)
                last, at, _ = out.pop()
        return [token for _, _, token in out]

    def encode(self, data: bytes) -> list[int]:
        """Token ids of one pre-token; one that is itself a token is that token."""
        if data in self.ranks:
            return [self.ranks[data]]
        state, out = 0, []
        for byte in data:
            step = self.steps.get(state << 8 | byte)
            if step is None:
                if len(self.states) >= STATES:
                    read = sum(len(self.tokens[token]) for token in out)
                    return out + self._read_on(out[-1] if out else -1, data[read:])
                step = self._step(state, byte)
            state = step[0]
            if step[1]:
                out += step[1]
        out += next(p for p, node in self.states[state][1] if node == 0)
        return out


class Encoder(dict):
    """Packed ids (little-endian, 32 bits) of pre-tokens; the first ``MEMO`` are remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer, self.split = Transducer(ranks), regex.compile(PATTERN).findall

    def __missing__(self, word: str) -> bytes:
        ids = self.transducer.encode(word.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < MEMO:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))


def decode_stream(ids: np.ndarray, tokens: dict[int, bytes], at_once: int = 4096) -> Iterator[str]:
    """Text of a stream of ids, ``at_once`` at a time.  A character is given out once its last byte
    has come; bytes that form no character become U+FFFD."""
    reader = codecs.getincrementaldecoder("utf-8")("replace")
    for k in range(0, len(ids), at_once):
        yield reader.decode(b"".join(map(tokens.__getitem__, ids[k : k + at_once].tolist())))
    yield reader.decode(b"", True)


@functools.lru_cache(1)
def _encoder(ranks: tuple[str, ...]) -> Encoder:
    """One encoder for all tasks of a worker.  What it remembers has no cycles, so looking for
    them, again and again over all of it, is left out."""
    gc.disable()
    return Encoder(read_ranks(ranks))


def encode_texts(docs: DataFrame, ranks: list[str], keep: list[str], into: str = "encoded") -> DataFrame:
    """The columns ``keep`` of every document and a struct ``into`` with ``n_tokens`` and ``ids``
    (little-endian, 32 bits each) of its whole ``text``.  Null and empty texts have no tokens.
    ``ranks``: the lines of a rank file."""
    def start():
        encoder = _encoder(tuple(ranks))

        def apply(texts: pa.Array) -> pa.StructArray:
            ids = [encoder.encode(t.as_py()) if t.is_valid and t.as_py() else b"" for t in texts]
            return pa.StructArray.from_arrays([pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                                              ["n_tokens", "ids"])
        return apply

    return map_texts(docs, keep, into, KIND, start)


def decode_ids(encoded: DataFrame, ranks: list[str], keep: list[str], ids: str = "ids", into: str = "decoded") -> DataFrame:
    """The columns ``keep`` and a struct ``into`` with the ``text`` of packed ``ids``; null ids
    give an empty text."""
    def start():
        tokens = {i: t for t, i in read_ranks(ranks).items()}

        def apply(packed: pa.Array) -> pa.StructArray:
            texts = ["".join(decode_stream(np.frombuffer(x.as_py() or b"", "<u4"), tokens)) for x in packed]
            return pa.StructArray.from_arrays([pa.array(texts, pa.string())], ["text"])
        return apply

    return map_texts(encoded, keep, into, T.StructType().add("text", "string"), start, ids)
