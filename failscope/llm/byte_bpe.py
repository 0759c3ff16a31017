"""Byte-level BPE encoding and decoding of text columns.

Token ids travel as packed little-endian unsigned 32-bit integers in a binary column: a
quarter of the cost of an array column, and hashes and checksums apply to it directly.
"""

from __future__ import annotations

import base64
import codecs
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that the split pattern's \s matches.
SPACES = "\t-\r \x85\xa0  -     　"
# Every split pattern of this family starts a new match where white space follows a
# non-space, so texts may be cut there without changing any token.
PIECE = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
# Pieces of this kind may follow each other in any order without changing a token.
WORD_PIECE = re.compile(f"[{SPACES}]+[^{SPACES}]+")
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin letters with a space before them or none, and ASCII marks after them. SPLIT_PATTERN makes
# one match of the letters with their space, and starts another at the marks.
LETTERS_AND_MARKS = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]*)")
REMEMBERED_CHARACTERS = 8_000_000
GROUP_CHARACTERS = 1_000_000
ENCODED_TOGETHER = 5_000  # pieces; the tokenizer returns far more than their ids


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters
    from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two tokens whose merge yields `token`, found by merging its bytes by rank."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        merges = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not merges:
            return None
        at = min(merges)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def tokenizer_from_ranks(lines: bytes, pattern: str = SPLIT_PATTERN) -> str:
    """The tokenizer definition (JSON) that encodes as a file of base64 tokens and ranks does."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}
    characters = byte_characters()

    def spelled(token: bytes) -> str:
        return "".join(characters[b] for b in token)

    merges = []
    for token in sorted((t for t in ranks if len(t) > 1), key=ranks.__getitem__):
        if pair := _last_merge(token, ranks):
            merges.append((spelled(pair[0]), spelled(pair[1])))
    # A split match that is itself a token keeps that token, merged or not.
    tokenizer = Tokenizer(models.BPE({spelled(t): r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer.to_str()


def _splits_letters(definition: dict) -> bool:
    """Whether a tokenizer splits plain text by SPLIT_PATTERN, and does nothing else to it before its model."""
    first = definition["pre_tokenizer"] or {}
    first = first.get("pretokenizers", [first])[0]
    usual = first.get("use_regex") or first.get("pattern") == {"Regex": SPLIT_PATTERN}
    plain = all(token["special"] for token in definition.get("added_tokens", ()))
    return bool(usual and plain and not first.get("add_prefix_space") and not definition["normalizer"])


class _Codec:
    """One tokenizer in one Python worker, with the pieces it has encoded lately."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.spelling = "".join(byte_characters())
        self.known: dict[str, bytes] = {}
        self.remembered = 0  # characters in `known`
        values = {character: byte for byte, character in enumerate(byte_characters())}
        parsed = json.loads(definition)
        self.splits_letters = _splits_letters(parsed)
        special = {t["id"]: t["content"].encode() for t in parsed.get("added_tokens", ())}
        vocabulary = {i: bytes(map(values.__getitem__, t)) for t, i in parsed["model"]["vocab"].items() if i not in special}
        self.bytes_of = vocabulary | special
        self.sizes = np.zeros(max(self.bytes_of, default=0) + 1, np.int64)
        self.sizes[list(self.bytes_of)] = [len(token) for token in self.bytes_of.values()]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of each text. Each distinct piece of a group of texts is encoded once."""
        group, size = [], 0
        for text in texts:
            group.append(PIECE.findall(text))
            size += len(text)
            if size > GROUP_CHARACTERS:
                yield from self._encode_pieces(group)
                group, size = [], 0
        yield from self._encode_pieces(group)

    def _encode_pieces(self, group: list[list[str]]) -> list[bytes]:
        known = self.known
        distinct = set().union(*group)
        if self.remembered > REMEMBERED_CHARACTERS:
            # Pieces of these texts that were seen before are frequent ones, and will come again.
            known = self.known = {piece: known[piece] for piece in distinct.intersection(known)}
            self.remembered = sum(map(len, known))
        unseen = list(distinct.difference(known))
        self.remembered += sum(map(len, unseen))
        if self.splits_letters:
            unseen = self._encode_letters(unseen)
        for at in range(0, len(unseen), ENCODED_TOGETHER):
            pieces = unseen[at : at + ENCODED_TOGETHER]
            words = [piece for piece in pieces if WORD_PIECE.fullmatch(piece)]
            known.update(zip(words, self._encode_words(words)))
            others = [piece for piece in pieces if piece not in known]
            encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
            known.update((piece, array("I", e.ids).tobytes()) for piece, e in zip(others, encoded))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in group]

    def _encode_letters(self, unseen: list[str]) -> list[str]:
        """Make pieces of letters and marks known, and return the others.

        Letters are one match of the split pattern, so the tokenizer's model takes them as they
        are. They are encoded once for all the marks that follow them.
        """
        known, others, matches = self.known, [], []
        for piece in unseen:
            if match := LETTERS_AND_MARKS.fullmatch(piece):
                matches.append((piece, *match.groups()))
            else:
                others.append(piece)
        words = list({word for _, word, _ in matches if word not in known})
        marks = list({mark for _, _, mark in matches})
        encoded = self.tokenizer.encode_batch_fast(marks, add_special_tokens=False)
        after = {mark: array("I", e.ids).tobytes() for mark, e in zip(marks, encoded)}
        spelled = codecs.charmap_decode("\n".join(words).encode(), "strict", self.spelling)[0]
        tokenize = self.model.tokenize
        ids = [array("I", [token.id for token in tokenize(word)]).tobytes() for word in spelled.split(self.spelling[10])]
        before = dict(zip(words, ids))
        for piece, word, mark in matches:
            known[piece] = (before.get(word) or known[word]) + after[mark]
        return others

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of word pieces, encoded as one text and cut where each piece's bytes end."""
        [encoded] = self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)
        ids = np.array(encoded.ids, np.uint32)
        ends = np.cumsum([len(word.encode()) for word in words], dtype=np.int64)
        cuts = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 4).tolist()
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *cuts], cuts)]

    def forget(self) -> None:
        """Give the memory of encoded pieces and of used Arrow batches back to the system."""
        self.known, self.remembered = {}, 0
        pa.default_memory_pool().release_unused()

    def decode(self, tokens: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(tokens, "<u4").tolist()))

    def spans(self, text: str, tokens: bytes) -> list[tuple[int, int]]:
        """First character and end character of each token; tokens within a character share it."""
        ids = np.frombuffer(tokens, "<u4").tolist()
        ends = np.cumsum([len(self.bytes_of[i]) for i in ids], dtype=np.int64)
        starts = np.concatenate(([0], ends[:-1])).astype(np.int64) if ids else ends
        raw = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        return list(zip(character[starts].tolist(), (character[ends - 1] + 1).tolist())) if ids else []


@lru_cache(maxsize=2)
def _codec(definition: str) -> _Codec:
    return _Codec(definition)


def _encode_task(
    columns: Iterator[pa.Array], definition: str, apply: Callable[[_Codec, Iterator[str]], list], kind: pa.DataType
) -> Iterator[pa.Array]:
    """What `apply` makes of one task's texts.

    The worker lives on and may next do other work, beside workers like it, so it keeps no pieces.
    """
    codec = _codec(definition)
    try:
        yield from (pa.array(apply(codec, (t or "" for t in texts.to_pylist())), kind) for texts in columns)
    finally:
        codec.forget()


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer whose functions apply to columns.

    The definition travels with the functions, so executors need no tokenizer files. Null
    texts and null tokens count as empty. Special tokens' names in a text are ordinary text.
    """

    definition: str = field(repr=False)

    @staticmethod
    def from_json(path: str) -> ByteBpe:
        """From a tokenizers JSON file."""
        with open(path, encoding="utf-8") as file:
            return ByteBpe(file.read())

    @staticmethod
    def from_ranks(path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """From a file of base64 tokens with their ranks, as tiktoken reads them."""
        with open(path, "rb") as file:
            return ByteBpe(tokenizer_from_ranks(file.read(), pattern))

    def codec(self) -> _Codec:
        """The tokenizer at work, for functions that run inside a task."""
        return _codec(self.definition)

    def _column(self, apply: Callable[..., list], kind: pa.DataType, returns: str) -> Callable[..., Column]:
        definition = self.definition

        def run(*columns: pa.Array) -> pa.Array:
            return pa.array(apply(_codec(definition), *(column.to_pylist() for column in columns)), kind)

        return F.arrow_udf(run, returns)

    def _encoded(self, apply: Callable[..., list], kind: pa.DataType, returns: str) -> Callable[..., Column]:
        definition = self.definition

        def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _encode_task(columns, definition, apply, kind)

        return F.arrow_udf(run, returns)

    def encode(self, text: Column | str) -> Column:
        """Packed token ids of a text column."""
        return self._encoded(lambda codec, texts: list(codec.encode(texts)), pa.binary(), "binary")(text)

    def decode(self, tokens: Column | str) -> Column:
        """The bytes that packed token ids stand for."""
        return self._column(lambda codec, rows: [codec.decode(r or b"") for r in rows], pa.binary(), "binary")(tokens)

    def round_trip(self, text: Column | str) -> Column:
        """Packed token ids of a text column and the bytes that they decode to, as (tokens, decoded).

        Both steps share one worker, which holds the vocabulary once.
        """

        def both(codec: _Codec, texts: Iterator[str]) -> list[dict[str, bytes]]:
            return [{"tokens": ids, "decoded": codec.decode(ids)} for ids in codec.encode(texts)]

        kind = pa.struct([("tokens", pa.binary()), ("decoded", pa.binary())])
        return self._encoded(both, kind, "struct<tokens:binary,decoded:binary>")(text)

    def decode_text(self, tokens: Column | str) -> Column:
        """The text of packed token ids; a character cut off at either end becomes U+FFFD."""
        return self._column(
            lambda codec, rows: [codec.decode(r or b"").decode("utf-8", "replace") for r in rows], pa.string(), "string"
        )(tokens)

    def spans(self, text: Column | str, tokens: Column | str) -> Column:
        """Character offsets (start, end) of each token of a text in that text."""
        return self._column(
            lambda codec, texts, rows: [
                [{"start": a, "end": b} for a, b in codec.spans(t or "", r or b"")] for t, r in zip(texts, rows)
            ],
            pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
            "array<struct<start:int,end:int>>",
        )(text, tokens)


def token_count(tokens: Column | str) -> Column:
    """How many ids a packed column holds."""
    return (F.octet_length(tokens) / 4).cast("long")
