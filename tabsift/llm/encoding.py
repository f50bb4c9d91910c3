"""Token ids of whole texts, with each distinct word encoded once per worker.

White space always begins a new token in the vocabularies used here, and so does
punctuation after a letter, except an apostrophe. A text can be cut there and its
pieces encoded one by one; most pieces recur and come from memory.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa

#: Pieces that a worker remembers unless told otherwise (about 200 MB).
REMEMBERED = 1_000_000
#: The longest piece worth remembering, and the characters of texts encoded together.
_LONGEST, _CHARACTERS = 64, 4 << 20
#: Pieces that keep their tokens when they follow each other in one text, and how many a byte-level tokenizer gets at once.
_WORD, _TOGETHER = re.compile(r"[ \t-\r]+\S+"), 64
#: For each byte: 1 for punctuation but the apostrophe, 2 for white space; 4 where the former begins a piece after it, 8 where the latter does.
_KINDS = bytes(sum(bit for bit, kind in ((1, r"[!-/:-@\[-`{-~](?<!')"), (2, r"\s"), (4, r"[A-Za-z]"), (8, r"[^\0- ]")) if re.match(kind, chr(k), re.ASCII)) for k in range(256))


def _cut(texts: Sequence[str | None]) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before ASCII white space that follows something else, and before punctuation: all pieces, and how many there are before each text and in all."""
    column = pa.array([x or "" for x in texts], pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
    octets = np.frombuffer(data, np.uint8)[: offsets[-1]] if offsets[-1] else np.zeros(0, np.uint8)
    kinds = np.frombuffer(octets.tobytes().translate(_KINDS), np.uint8)
    begins = np.zeros(len(octets) + 1, bool)
    begins[1:-1] = kinds[1:] & (kinds[:-1] >> 2)
    # other white space of Unicode ends in two bytes of which the first is one of these; not to cut there is always right
    at = np.flatnonzero(begins[1:-1] & (octets[:-1] >= 0x80)) + 1
    begins[at[np.isin(octets[at - 2], (0xC2, 0x80, 0x81, 0x9A))]] = False
    begins[offsets] = True
    bounds = np.flatnonzero(begins)
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), data]), np.searchsorted(bounds, offsets)


class PieceEncoder:
    """Encode texts by pieces with ``encode(pieces) -> ids of each``, as numbers or as packed unsigned 32-bit ones; remembers a bounded number of pieces."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int] | bytes]], remembered: int = REMEMBERED):
        self._encode, self._remembered, self._known = encode, remembered, {}

    def __call__(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; NULL counts as empty."""
        out, read = [], np.cumsum([0, *(len(x or "") for x in texts)])
        while len(out) < len(texts):
            at = len(out)
            end = max(at + 1, int(np.searchsorted(read, read[at] + _CHARACTERS, "right")) - 1)
            if len(self._known) > self._remembered:
                self._known.clear()
            pieces, firsts = _cut(texts[at:end])
            pieces = pieces.dictionary_encode()
            distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
            found = list(map(self._known.get, distinct))
            missing = [k for k, ids in enumerate(found) if ids is None]
            new = [distinct[k] for k in missing]
            for k, piece, ids in zip(missing, new, self._encode(new) if new else (), strict=True):
                found[k] = ids if isinstance(ids, bytes) else array("I", ids).tobytes()
                if len(piece) <= _LONGEST:
                    self._known[piece] = found[k]
            # the ids of every piece, in the order of the texts
            ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
            which = pieces.indices.to_numpy()
            ends = np.r_[0, np.cumsum(sizes[which])]
            ids = ids[np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], sizes[which])]
            out += [ids[a:b] for a, b in zip(ends[firsts[:-1]], ends[firsts[1:]], strict=True)]
        return out


def byte_level_encoder(vocabulary: dict[str, int], encode: Callable[[list[str]], list[list[int]]]) -> Callable[[list[str]], Iterable[Sequence[int] | bytes]]:
    """Encode many words as one text, which is faster, and tell their ids apart by the bytes that these stand for."""
    n_bytes = np.zeros(1 + max(vocabulary.values()), np.int64)
    n_bytes[list(vocabulary.values())] = [len(x) for x in vocabulary]  # one character stands for each byte

    def run(pieces: list[str]) -> Iterable[Sequence[int] | bytes]:
        is_word = [_WORD.fullmatch(x) is not None for x in pieces]
        words = list(compress(pieces, is_word))
        if not words:
            return encode(pieces)
        ids = np.fromiter(chain.from_iterable(encode(["".join(words[at : at + _TOGETHER]) for at in range(0, len(words), _TOGETHER)])), np.uint32)
        ends, reached = np.cumsum([len(x.encode()) for x in words]), np.cumsum(n_bytes[ids])
        cuts = np.searchsorted(reached, ends)
        if reached[-1] != ends[-1] or (reached[cuts] != ends).any():
            return encode(pieces)  # a token reaches from one word into the next
        packed, cuts = ids.tobytes(), [0, *(4 * cuts + 4).tolist()]
        of_words = (packed[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))
        others = iter(encode([x for x, word in zip(pieces, is_word, strict=True) if not word]))
        return (next(of_words if word else others) for word in is_word)

    return run


@lru_cache(maxsize=4)
def tokenizer_encoder(path: str, remembered: int = REMEMBERED) -> PieceEncoder:
    """An encoder for a ``tokenizers`` JSON file; strings of special tokens in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a worker has one core
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    encode = lambda pieces: [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
    if tokenizer.normalizer is None and isinstance(tokenizer.pre_tokenizer, ByteLevel):
        encode = byte_level_encoder(tokenizer.get_vocab(), encode)
    return PieceEncoder(encode, remembered)


def vocabulary_file(name: str) -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
