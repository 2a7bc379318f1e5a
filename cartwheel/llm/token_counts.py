"""Count the tokens of whole texts with a finite-state transducer compiled from a BPE vocabulary.

Every beginning of a text has one tokenization, and the token it ends with can be told from a bounded
piece of what came before.  So a deterministic machine can read a text character by character and say
at each step by how many the number of tokens changes; these changes add up to the count.

The machine is compiled while it runs: a transition is worked out when a text first needs it, and kept.
Texts are laid end to end and cut into chunks that all run at once, one character at a time.  Where a
chunk begins, the machine's state is not known yet, so every chunk first starts from the state that
follows the end of a text.  The chunks are then composed: each is run again from the state in which the
one before it ended, but only until it falls in with its first run, which happens within a word or so.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Name of the vocabulary file within the folder of public tokenizers.
VOCABULARY_FILE = "piece_bpe_32k.model"

#: Characters that run at once, and in each chunk.
WINDOW_CHARS = 1 << 21
CHUNK_CHARS = 256

#: Transitions a worker keeps before it starts afresh; about 300 MB with their states.
MAX_TRANSITIONS = 1 << 20

SPACE = "▁"  # how the vocabulary spells a space

# Classes of characters outside the vocabulary, by their bytes; the end of a text; then known characters.
_END, _KNOWN = 0, 5
_START = 0  # the state after the end of a text, or after a character that no token joins


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary's path in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def token_counts(documents: DataFrame, vocabulary: str, limit: int) -> DataFrame:
    """The size of each row of ``documents`` (doc_id, text): doc_id, n_bytes, n_tokens and over_limit.

    ``vocabulary`` is a sentencepiece BPE model with byte fallback.  Tokens are those that it gives for
    the whole text, without begin and end tokens; ``over_limit`` tells whether there are more than
    ``limit``.  A null or empty text has none.  Repeated rows and null ids each have their own row;
    other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        for batch in batches:
            counts = counter.count(batch["text"])
            n_bytes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], n_bytes, pa.array(counts), pa.array(counts > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"))


@functools.lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """This process's transducer for a vocabulary, shared by the tasks that run in it."""
    return TokenCounter(path)


class Vocabulary:
    """The pieces of a sentencepiece BPE model, and which of them can follow each other."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        probe = "ﬁ  é  x "
        if model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError(f"{path} changes texts before it cuts them, which is not supported")
        self.scores = {
            model.id_to_piece(n): model.get_score(n) for n in range(model.vocab_size())
            if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n) or model.is_unused(n))}
        self.forget()

    def split(self, text: str) -> list[str]:
        """The tokens of a short text: join the best pair, the leftmost of equal ones, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -np.inf:
                break
            place = joined.index(best)
            parts[place:place + 2] = [parts[place] + parts[place + 1]]
        return parts

    def joined(self, before: str, text: str) -> bool:
        """Whether some piece is an end of ``before`` and a beginning of ``text``."""
        for a in range(len(before)):
            for b in range(1, len(text) + 1):
                if before[a:] + text[:b] in self.scores:
                    return True
        return False

    def follows(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can be the token after ``before``, which is empty if nothing joins there."""
        key = before, piece
        if key not in self._follows:
            self._follows[key] = self.split(before + piece) == ([before, piece] if before else [piece])
        return self._follows[key]

    def forget(self) -> None:
        """Drop what was worked out about pairs of pieces."""
        self._follows: dict[tuple[str, str], bool] = {}


class TokenCounter:
    """The transducer: states, and for each state and character the next state and the change in tokens."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        characters = sorted({c for piece in self.vocabulary.scores for c in piece})
        self.characters = [""] * _KNOWN + characters
        codes = np.arange(0x110000)
        self.classes = (1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)).astype(np.int16)
        self.classes[[ord(c) for c in characters]] = np.arange(_KNOWN, _KNOWN + len(characters))
        # Every beginning of a piece is a node: its next nodes, and the piece if it is a whole one.
        self.next_nodes: list[dict[int, int]] = [{}]
        self.pieces: list[str | None] = [None]
        self.beginnings = [""]
        for piece in self.vocabulary.scores:
            node = 0
            for letter in self.classes[[ord(c) for c in piece]].tolist():
                if letter not in self.next_nodes[node]:
                    self.next_nodes[node][letter] = len(self.pieces)
                    self.next_nodes.append({})
                    self.pieces.append(None)
                    self.beginnings.append(self.beginnings[node] + self.characters[letter])
                node = self.next_nodes[node][letter]
            self.pieces[node] = piece
        self._restart(((0, "", 0),))

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        counts = np.zeros(len(texts), dtype=np.int64)
        group: list[int] = []
        chars = 0
        strings = texts.to_pylist()
        for place, text in enumerate(strings):
            if not text:
                continue
            if len(text) > WINDOW_CHARS:
                counts[place] = self._count_long(text)
                continue
            if chars + len(text) > WINDOW_CHARS:
                counts[group] = self._count_group([strings[n] for n in group])
                group, chars = [], 0
            group.append(place)
            chars += len(text)
        if group:
            counts[group] = self._count_group([strings[n] for n in group])
        return counts

    def _count_group(self, texts: list[str]) -> np.ndarray:
        letters = self._letters(SPACE + f" {SPACE}".join(texts) + " ")
        ends = np.cumsum([len(text) + 2 for text in texts])
        letters[ends - 1] = _END
        changes, _ = self._run(letters, _START)
        return np.add.reduceat(changes, ends - np.diff(ends, prepend=0), dtype=np.int64)

    def _count_long(self, text: str) -> int:
        """The tokens of a text that doesn't fit a window, which goes through a window at a time."""
        state, total = _START, 0
        for first in range(0, len(text), WINDOW_CHARS):
            part = text[first:first + WINDOW_CHARS]
            changes, state = self._run(self._letters(part if first else SPACE + part), state)
            total += int(changes.sum(dtype=np.int64))
        return total

    def _letters(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.replace(" ", SPACE).encode("utf-32-le"), dtype="<u4")
        return self.classes[codes]

    def _run(self, letters: np.ndarray, entry: int) -> tuple[np.ndarray, int]:
        """The change in tokens at each letter, and the state after the last."""
        if self.used > MAX_TRANSITIONS:
            entry = self._restart(self.states[entry])
        chunks = -(-len(letters) // CHUNK_CHARS)
        # Spare places come first, where they change nothing: the state after them is ``entry``.
        spare = chunks * CHUNK_CHARS - len(letters)
        grid = np.full(chunks * CHUNK_CHARS, _END, dtype=np.int16)
        grid[spare:] = letters
        grid = np.ascontiguousarray(grid.reshape(chunks, CHUNK_CHARS).T)
        states = np.zeros(grid.shape, dtype=np.int32)
        changes = np.zeros(grid.shape, dtype=np.int8)
        state = np.full(chunks, _START, dtype=np.int32)
        for place in range(CHUNK_CHARS):
            if place == spare:
                state[0] = entry
            state, changes[place] = self._step(state, grid[place])
            states[place] = state
        entries = np.full(chunks, _START, dtype=np.int32)
        entries[0] = entry
        while True:
            chunk = 1 + np.flatnonzero(states[-1, :-1] != entries[1:])
            if not len(chunk):
                return changes.T.ravel()[spare:], int(states[-1, -1])
            state = entries[chunk] = states[-1, chunk - 1]
            for place in range(CHUNK_CHARS):
                state, changes[place, chunk] = self._step(state, grid[place, chunk])
                apart = state != states[place, chunk]
                chunk, state = chunk[apart], state[apart]
                if not len(chunk):
                    break
                states[place, chunk] = state

    def _step(self, states: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = states.astype(np.int64) << 12 | letters
        slots = self._find(keys)
        if (missing := self.keys[slots] != keys).any():
            new = np.unique(keys[missing])
            after, changes = zip(*map(self._compile, new.tolist()))
            self._keep(new, np.array(after, dtype=np.int32), np.array(changes, dtype=np.int8))
            slots = self._find(keys)
        return self.next_states[slots], self.steps[slots]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or the free one where it belongs."""
        mask = len(self.keys) - 1
        slots = (keys * 0x9E3779B97F4A7C1 >> 20) & mask
        found = self.keys[slots]
        rest = np.flatnonzero((found != keys) & (found >= 0))
        while len(rest):
            slots[rest] = (slots[rest] + 1) & mask
            found = self.keys[slots[rest]]
            rest = rest[(found != keys[rest]) & (found >= 0)]
        return slots

    def _compile(self, key: int) -> tuple[int, int]:
        """What a state does on a letter: the next state and the change in tokens.

        A state lists the places where a token that is not complete yet may have begun: the node reached
        since then, the token before if it matters, and how many tokens fewer there were.
        """
        state, letter = key >> 12, key & 0xFFF
        if letter < _KNOWN:  # the end, or a character that stands as its bytes
            return _START, letter
        begun, token, change = [], "", 0
        for node, before, fewer in self.states[state]:
            reached = self.next_nodes[node].get(letter)
            if reached is not None:
                begun.append((reached, before, fewer))
                piece = self.pieces[reached]
                if not token and piece and self.vocabulary.follows(before, piece):
                    token, change = piece, fewer + 1
        begun.append((0, token, change))
        going_on, lengths = [], []
        for node, before, fewer in begun:
            if self.next_nodes[node]:
                # The token before doesn't matter once no piece can reach from it into the next.
                own = len(self.beginnings[node])
                if before and not (lengths and lengths[-1] <= own + len(before)) \
                        and not self.vocabulary.joined(before, self.beginnings[node]):
                    before = ""
                begin = (node, before, fewer - change)
                going_on.append(self.begins.setdefault(begin, begin))
                lengths.append(own)
        return self._number(tuple(going_on)), change

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def _restart(self, kept: tuple) -> int:
        """Forget all transitions; returns the new number of the state ``kept``."""
        self.vocabulary.forget()
        self.begins: dict[tuple, tuple] = {}  # so that states share them
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.used = 0
        self._allocate(1 << 16)
        self._number(((0, "", 0),))
        return self._number(kept)

    def _allocate(self, slots: int) -> None:
        self.keys = np.full(slots, -1, dtype=np.int64)
        self.next_states = np.zeros(slots, dtype=np.int32)
        self.steps = np.zeros(slots, dtype=np.int8)

    def _keep(self, keys: np.ndarray, after: np.ndarray, changes: np.ndarray) -> None:
        """Store new transitions, in a larger table if they would fill more than half of it."""
        self.used += len(keys)
        if 2 * self.used > len(self.keys):
            taken = self.keys >= 0
            keys = np.concatenate([self.keys[taken], keys])
            after = np.concatenate([self.next_states[taken], after])
            changes = np.concatenate([self.steps[taken], changes])
            self._allocate(4 * len(self.keys))
        while len(keys):
            slots, first = np.unique(self._find(keys), return_index=True)
            self.keys[slots], self.next_states[slots], self.steps[slots] = keys[first], after[first], changes[first]
            keys, after, changes = (np.delete(x, first) for x in (keys, after, changes))
