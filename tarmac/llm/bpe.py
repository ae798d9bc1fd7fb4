"""Byte-level BPE as a bounded-lookahead streaming transducer.

Texts are cut into pieces by the vocabulary's split rule, and the merge list
is applied inside each piece.  A piece can be arbitrarily long (a megabyte of
letters without a space), so a long piece is read through a window: once
``lookahead`` further bytes are known, no later byte can change a token, and
it is emitted.  Memory stays constant whatever the length of a piece.

Decoding is the reverse: token bytes pass through an incremental byte-to-text
state machine that holds back an unfinished character until its last byte.

Texts: null counts as empty and gives no tokens.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import regex
from pyspark.sql import DataFrame

from tarmac.llm.texts import map_texts

#: Split rule of the byte-level vocabularies.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Unicode white space.
SPACE = "\t-\r \x85\xa0  -     　"
#: White space and the run of other characters behind it.  The split rule never
#: joins what lies on either side of such a unit's edges.
UNITS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Bytes that a window emits at least before it moves on.
STEP = 256
#: Characters beyond which a unit is streamed and not remembered.
LONG = 200


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable
    Latin-1 characters for themselves, the rest for 256, 257 and so on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairTransducer:
    """Encoder and decoder for one vocabulary file of the tokenizers library."""

    def __init__(self, path: str, cached_units: int = 1_200_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.token_bytes = {i: as_bytes(t) for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.first = [0] * 256
        for i, token in self.token_bytes.items():
            if len(token) == 1:
                self.first[token[0]] = i
        # (left id, right id) in one integer -> (rank, merged id) in one integer
        self.merges = {}
        pairs = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocab[left] << 20 | vocab[right]] = rank << 20 | vocab[left + right]
            pairs.append((as_bytes(left), as_bytes(right)))
        self.lookahead = sufficient_lookahead(pairs)
        self._special_split = re.compile(
            "(" + "|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")"
        ) if self.special else None
        self._units: dict[str, bytes] = {}
        self.decimal = {i: str(i) for i in self.token_bytes}
        self._cached_units = cached_units

    def merge(self, data: bytes) -> list[int]:
        """Tokens of a byte string: the lowest-ranked pair merges first, left to right."""
        first, find, none = self.first, self.merges.get, 1 << 60
        ids = [first[b] for b in data]
        found = [find(a << 20 | b, none) for a, b in zip(ids, ids[1:])]
        while found and (best := min(found)) != none:
            i = found.index(best)
            merged = ids[i] = best & 0xFFFFF
            del ids[i + 1], found[i]
            if i:
                found[i - 1] = find(ids[i - 1] << 20 | merged, none)
            if i < len(found):
                found[i] = find(merged << 20 | ids[i + 1], none)
        return ids

    def stream(self, piece: bytes) -> Iterator[list[int]]:
        """Tokens of a piece of any length, emitted as soon as they are stable."""
        at, size = 0, STEP + self.lookahead
        while len(piece) - at > size:
            ids, done, out = self.merge(piece[at:at + size]), 0, []
            for i in ids:
                if done >= STEP:
                    break
                out.append(i)
                done += len(self.token_bytes[i])
            yield out
            at += done
            size = max(STEP, done) + self.lookahead
        yield self.merge(piece[at:])

    def _unit(self, unit: str) -> bytes:
        if len(self._units) >= self._cached_units:
            self._units.clear()
        ids = [i for piece in PIECES.findall(unit) for i in self.merge(piece.encode("utf-8", "surrogatepass"))]
        found = self._units[unit] = array("I", ids).tobytes()
        return found

    def encode(self, text: str | None, units_at_once: int = 4096) -> Iterator[array]:
        """Blocks of token ids."""
        if not text:
            return
        parts = self._special_split.split(text) if self._special_split else [text]
        cached, unit = self._units.get, self._unit
        for n, part in enumerate(parts):
            if n % 2:
                yield array("I", [self.special[part]])
                continue
            units = UNITS.findall(part)
            for at in range(0, len(units), units_at_once):
                block = units[at:at + units_at_once]
                if max(map(len, block)) > LONG:
                    for u in block:
                        for piece in PIECES.finditer(u):
                            for ids in self.stream(piece[0].encode("utf-8", "surrogatepass")):
                                yield array("I", ids)
                    continue
                ids = array("I")
                ids.frombytes(b"".join([cached(u) or unit(u) for u in block]))
                yield ids

    def decoder(self) -> "TextDecoder":
        return TextDecoder(self.token_bytes)


class TextDecoder:
    """Turns token ids into text, keeping back the bytes of an unfinished character."""

    def __init__(self, token_bytes: dict[int, bytes]):
        self._bytes = token_bytes.__getitem__
        self._state = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids, final: bool = False) -> str:
        return self._state.decode(b"".join(map(self._bytes, ids)), final)


def sufficient_lookahead(pairs: list[tuple[bytes, bytes]]) -> int:
    """Bytes after which no later input can change a token.

    Two inputs that agree up to a byte can be cut differently before it only
    through a chain of merges, each of which happens in one input and not in the
    other.  Every link's right part begins with the left part of an earlier link,
    so the longest chain of left parts, found in one pass over the ranked merges,
    bounds how far a difference reaches back.
    """
    reach: dict[bytes, int] = {}
    longest = 0
    for left, right in pairs:
        far = len(left) + max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), far)
        longest = max(longest, far)
    return longest + 1


@lru_cache(maxsize=2)
def transducer(path: str) -> BytePairTransducer:
    """One transducer per worker process and vocabulary."""
    return BytePairTransducer(path)


def encode_decode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode its tokens again.

    Returns the key, ``n_tokens``, the ids' digest (SHA-256 of the decimal ids
    joined by commas), the digest of the decoded text, and whether the round
    trip gave the text back.  Texts stream through in blocks; neither the ids
    nor the decoded text of a document is ever held whole.
    """
    def start():
        coder = transducer(vocabulary)
        decimal = coder.decimal.__getitem__

        def digest(value: str | None) -> tuple:
            ids_sha, text_sha = hashlib.sha256(), hashlib.sha256()
            decoder, n = coder.decoder(), 0
            for ids in coder.encode(value):
                ids_sha.update((("," if n else "") + ",".join(map(decimal, ids))).encode())
                text_sha.update(decoder.feed(ids).encode())
                n += len(ids)
            text_sha.update(decoder.feed((), final=True).encode())
            lossless = text_sha.digest() == hashlib.sha256((value or "").encode()).digest()
            return n, ids_sha.hexdigest(), text_sha.hexdigest(), lossless

        names = "n_tokens", "ids_sha256", "decoded_sha256", "lossless"
        return lambda texts: (None, dict(zip(names, map(list, zip(*map(digest, texts))))))

    return map_texts(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string, lossless boolean",
                     start, key, text)
