"""Byte-level BPE encoding of whole texts, fast on corpora whose words repeat.

A byte-level BPE tokenizer never merges across the space that opens a word, so a text can be cut
before each such space and every distinct piece encoded once.  A worker process keeps the ids of
the pieces it has met; only new ones go through the tokenizers library.  Pieces are found, numbered
and replaced by their ids for many texts at once, as Arrow and numpy arrays.
"""

from __future__ import annotations

import functools
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Name of the tokenizer file within the folder of public tokenizers.
TOKENIZER_FILE = "byte_bpe_50k.json"

#: Pieces a worker remembers before it drops those it meets least; about 50 bytes each.
MAX_PIECES = 1_000_000

#: Bytes of the longest piece that is remembered, and of the texts encoded at a time (one text at least).
MAX_PIECE_BYTES = 100
TEXT_BYTES = 8 << 20

_BLOCK_BYTES = 4_000
_SPACE = 32


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's path in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """This process's encoder for a tokenizer file, shared by the tasks that run in it."""
    return PieceEncoder(path)


class PieceEncoder:
    """Encodes texts to token ids, remembering pieces between calls."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        #: Tokens that are found in a text before it is cut into words.
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level token is spelled with one character for each byte it stands for.
        self._byte_length = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, number in vocabulary.items():
            self._byte_length[number] = len(token)
        self._known = pa.array([], pa.string())
        self._met = np.zeros(0, dtype=np.int64)  # how often, in calls
        self._ids = np.zeros(0, dtype=np.uint32)  # of all known pieces, one after the other
        self._ends = np.zeros(1, dtype=np.int64)  # where those of each piece end, after a zero

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The little-endian unsigned 32-bit ids of each whole text, as the library gives them.

        A null or empty text has none.
        """
        encoded = []
        for _, ids, ends in self.encode_slices(pa.array(texts, pa.string())):
            raw = ids.astype("<u4", copy=False).tobytes()
            encoded += [raw[4 * a:4 * b] for a, b in zip(ends.tolist(), ends[1:].tolist())]
        return encoded

    def encode_slices(self, texts: pa.Array, end_id: int | None = None
                      ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode some texts at a time, and close each with ``end_id`` if there is one.

        Gives the place of these texts, their ids one after the other, and where each text's ids end,
        after a zero.
        """
        texts = texts.cast(pa.string()).fill_null("")
        reached = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        first = 0
        while first < len(texts):
            before = reached[first - 1] if first else 0
            stop = max(first + 1, int(np.searchsorted(reached, before + TEXT_BYTES, "right")))
            ids, ends = self._encode(texts[first:stop])
            if end_id is not None:
                ids = np.insert(ids, ends[1:], end_id)
                ends = ends + np.arange(len(ends))
            yield slice(first, stop), ids, ends
            first = stop

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, first_pieces = self._cut(texts)
        # Known pieces come first and differ from each other, so each keeps its number.
        numbered = pa.concat_arrays([self._known, pieces]).dictionary_encode()
        known, numbers = len(self._known), numbered.indices.to_numpy()[len(self._known):]
        self._learn(numbered.dictionary[known:])
        lengths = np.diff(self._ends)[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(self._ends[numbers] - ends[:-1], lengths)
        places += np.arange(len(places))
        ids = self._ids[places]
        self._remember(numbered.dictionary, numbers)
        return ids, ends[first_pieces]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All pieces of the texts, and the number of pieces before each text and after the last."""
        data, offsets = _content(texts)
        spaces = np.flatnonzero(data[:-1] == _SPACE)
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[spaces[_opens_word(data, spaces)]] = True
        begins[offsets[1:] - 1] = False  # a space that ends a text opens no word
        for token in self._special:
            for number in np.flatnonzero(pc.match_substring(texts, token)):
                begins[offsets[number]:offsets[number + 1]] = False
        begins[offsets] = True
        begins[-1] = False
        starts = np.flatnonzero(begins)
        edges = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        return (pa.StringArray.from_buffers(len(starts), edges, pa.py_buffer(data)),
                np.searchsorted(starts, offsets))

    def _learn(self, pieces: pa.Array) -> None:
        """Let the library encode new pieces: words many at a time, then cut by the bytes ids stand for."""
        if not len(pieces):
            return
        data, offsets = _content(pieces)
        word = (data[offsets[:-1]] == _SPACE) & (np.diff(offsets) > 1) & _opens_word(data, offsets[:-1])
        for token in self._special:
            word &= ~pc.match_substring(pieces, token).to_numpy(zero_copy_only=False)
        data, offsets = _content(pieces.filter(pa.array(word)))
        edges = np.unique(offsets[np.searchsorted(offsets, np.arange(0, len(data) + _BLOCK_BYTES, _BLOCK_BYTES)
                                                  .clip(max=len(data)))])
        raw = data.tobytes()
        ids = self._library_ids([raw[a:b].decode() for a, b in zip(edges.tolist(), edges[1:].tolist())])
        found = np.concatenate([np.zeros(0, dtype=np.uint32), *ids])
        word_ends = np.searchsorted(np.cumsum(self._byte_length[found]), offsets[1:]) + 1

        others = self._library_ids(pieces.filter(pa.array(~word)).to_pylist())
        lengths = np.zeros(len(pieces), dtype=np.int64)
        lengths[word] = np.diff(word_ends, prepend=0)
        lengths[~word] = [len(own) for own in others]
        of_word = np.repeat(word, lengths)
        new = np.empty(len(of_word), dtype=np.uint32)
        new[of_word] = found
        new[~of_word] = np.concatenate([np.zeros(0, dtype=np.uint32), *others])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths)])
        self._ids = np.concatenate([self._ids, new])

    def _library_ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(encoded.ids, dtype=np.uint32)
                for encoded in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, pieces: pa.Array, numbers: np.ndarray) -> None:
        """Keep short pieces, and if there are too many the half of them that was met most."""
        met = np.zeros(len(pieces), dtype=np.int64)
        met[:len(self._met)] = self._met
        met += np.bincount(numbers, minlength=len(pieces)) > 0
        keep = pc.binary_length(pieces).to_numpy() <= MAX_PIECE_BYTES
        if keep.sum() > MAX_PIECES:
            most = np.argsort(np.where(keep, -met, 1), kind="stable")[:MAX_PIECES // 2]
            keep = np.zeros(len(pieces), dtype=bool)
            keep[most] = True
            met //= 2
        if not keep.all():
            lengths = np.diff(self._ends)
            self._ids = self._ids[np.repeat(keep, lengths)]
            self._ends = np.concatenate([[0], np.cumsum(lengths[keep])])
            pieces, met = pieces.filter(pa.array(keep)), met[keep]
        self._known, self._met = pieces, met


def _content(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each begins and the last ends."""
    _, edges, data = texts.buffers()
    if not len(texts) or not data:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    offsets = np.frombuffer(edges, dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@functools.cache
def _may_be_space() -> np.ndarray:
    """Whether a character whose first two bytes are given may be white space."""
    table = np.zeros((256, 256), dtype=bool)
    for character in map(chr, range(sys.maxunicode + 1)):
        if character.isspace():
            first, *more = character.encode()
            table[first, more[0] if more else slice(None)] = True
    return table


def _opens_word(data: np.ndarray, spaces: np.ndarray) -> np.ndarray:
    """Whether something other than white space is sure to follow each of the spaces in UTF-8 text."""
    last = len(data) - 1
    return ~_may_be_space()[data[np.minimum(spaces + 1, last)], data[np.minimum(spaces + 2, last)]]
