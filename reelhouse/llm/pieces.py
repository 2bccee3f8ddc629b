"""SentencePiece encoding and decoding: the most likely split of a text into vocabulary pieces.

Pieces lie in a double-array trie over UTF-8 bytes.  For all distinct words of a batch at once,
a Viterbi search keeps the best-scored path to every position.  Characters without a piece
become byte pieces, so decoding always returns the exact text.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import Numbering, text_batches

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
#: What a character without a piece costs below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Longer words are searched one by one, shorter ones all together.
LONG_WORD = 256
#: Text encoded at a time; decoding needs about 20 times as much memory.
BATCH_BYTES = 4 << 20


@dataclass
class PieceTrie:
    """Double-array trie: the child of node s by byte c is t = base[s] + c if check[t] == s."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray

    @classmethod
    def build(cls, pieces: dict[bytes, int]) -> PieceTrie:
        tree: dict = {}
        for text, number in pieces.items():
            node = tree
            for byte in text:
                node = node.setdefault(byte, {})
            node[-1] = number
        size = 4 * sum(map(len, pieces)) + 1024
        base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        taken = bytearray(size)
        taken[0] = 1
        free, queue = 1, deque([(0, tree)])
        while queue:
            state, node = queue.popleft()
            piece[state] = node.get(-1, -1)
            children = sorted(c for c in node if c >= 0)
            if not children:
                continue
            at = taken.index(0, max(free, children[0] + 1))
            while any(taken[at - children[0] + c] for c in children):
                at = taken.index(0, at + 1)
            base[state] = at - children[0]
            for c in children:
                child = base[state] + c
                taken[child], check[child] = 1, state
                queue.append((int(child), node[c]))
            free = taken.index(0, free)
        used = len(taken) - next(i for i, x in enumerate(reversed(taken)) if x) + 256
        return cls(base[:used], check[:used], piece[:used])


class PieceModel:
    """A vocabulary with log scores, its trie, and the search for the best split.

    The file's merge pieces are ranked, not scored; a piece of rank r gets the logarithm of a
    Zipf share, -log(r + 3).  The white-space marker is kept as a blank inside the trie, so a
    marker character in a text is spelled in bytes and comes back as itself.
    """

    def __init__(self, path: str):
        vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(vocabulary.get_piece_size())
        self.byte_pieces = np.zeros(256, np.int32)
        self.texts: list[bytes] = [b""] * len(numbers)
        pieces = {}
        for i in numbers:
            name = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.byte_pieces[int(name[3:5], 16)] = i
                self.texts[i] = bytes([int(name[3:5], 16)])
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i)):
                if MARKER in name.lstrip(MARKER):
                    raise ValueError(f"piece {i} has a white-space marker inside")
                self.texts[i] = name.replace(MARKER, " ").encode()
                pieces[self.texts[i]] = i
        ranks = np.array([min(-vocabulary.get_score(i), len(numbers)) for i in numbers])
        self.scores = -np.log(ranks + 3)
        self.unknown = float(self.scores.min()) - UNKNOWN_PENALTY
        self.trie = PieceTrie.build(pieces)
        self.text_pool = np.frombuffer(b"".join(self.texts), np.uint8)
        self.text_lengths = np.fromiter(map(len, self.texts), np.int64)
        self.text_starts = np.cumsum(self.text_lengths) - self.text_lengths
        self.single = {text for text in pieces if len(text.decode()) == 1}

    def split_word(self, word: bytes) -> list[int]:
        """The best split of one word, position by position."""
        base, check, piece = self.trie.base, self.trie.check, self.trie.piece
        best, back = [0.0] + [-np.inf] * len(word), [(0, -1)] * (len(word) + 1)
        for start in range(len(word)):
            if word[start] & 0xC0 == 0x80:
                continue
            state, end = 0, start
            while end < len(word) and check[child := int(base[state]) + word[end]] == state:
                state, end = child, end + 1
                if piece[state] >= 0 and (total := best[start] + self.scores[piece[state]]) > best[end]:
                    best[end], back[end] = total, (start, int(piece[state]))
            end = start + 1
            while end < len(word) and word[end] & 0xC0 == 0x80:
                end += 1
            if word[start:end] not in self.single and best[start] + self.unknown > best[end]:
                best[end], back[end] = best[start] + self.unknown, (start, -1)
        out, at = [], len(word)
        while at:
            start, number = back[at]
            out.extend([number] if number >= 0 else self.byte_pieces[list(word[start:at])].tolist()[::-1])
            at = start
        return out[::-1]

    def split_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Best splits of many words: all piece numbers in a row, and where each word's begin (and the end)."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        long = {int(i): self.split_word(words[i]) for i in np.flatnonzero(sizes > LONG_WORD)}
        short = np.flatnonzero(sizes <= LONG_WORD)
        short = short[np.argsort(-sizes[short], kind="stable")]
        numbers, counts = self._search([words[i] for i in short], sizes[short])
        total = np.zeros(len(words), np.int64)
        total[short] = counts
        for i, found in long.items():
            total[i] = len(found)
        starts = np.concatenate([[0], np.cumsum(total)])
        out = np.empty(starts[-1], np.int32)
        out[_ranges(starts[short], counts)] = numbers
        for i, found in long.items():
            out[starts[i] : starts[i + 1]] = found
        return out, starts

    def _search(self, words: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same search for words sorted from long to short, one position of all words at a time."""
        if not words:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        base, check, piece = self.trie.base, self.trie.check, self.trie.piece
        text = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        first = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        inside = text & 0xC0 == 0x80  # bytes that continue a character
        best = np.full(len(text), -np.inf)
        best[first] = 0
        back, number, steps = np.zeros(len(text), np.int64), np.zeros(len(text), np.int32), np.zeros(len(text), np.int32)
        longest = int(sizes[0])
        active = np.searchsorted(-sizes, -np.arange(longest), side="left")  # words with more than p bytes
        for p in range(longest):
            start = first[: active[p]] + p
            start = start[~inside[start]]
            width = 1 + inside[start + 1] * (1 + inside[start + 2 - (start + 2 >= len(text))] * 1)
            width += (width == 3) & inside[np.minimum(start + 3, len(text) - 1)]
            alone = np.zeros(len(start), bool)
            at, state, origin = start, np.zeros(len(start), np.int32), np.arange(len(start))
            while len(at):
                child = base[state] + text[at]
                ok = check[child] == state
                at, state, origin = at[ok] + 1, child[ok], origin[ok]
                ends = piece[state] >= 0
                end, begin, found = at[ends], origin[ends], piece[state[ends]]
                alone[begin[end - start[begin] == width[begin]]] = True
                score = best[start[begin]] + self.scores[found]
                better = score > best[end]
                end, begin = end[better], start[begin[better]]
                best[end], back[end], number[end], steps[end] = score[better], begin, found[better], steps[begin] + 1
            begin, wide = start[~alone], width[~alone]
            better = best[begin] + self.unknown > best[begin + wide]
            begin, wide = begin[better], wide[better]
            best[begin + wide] = best[begin] + self.unknown
            for k in range(1, 5):  # a path of byte pieces through the character
                begin = begin[wide >= k]
                wide = wide[wide >= k]
                cell = begin + k
                back[cell], number[cell], steps[cell] = cell - 1, self.byte_pieces[text[cell - 1]], steps[cell - 1] + 1
        cell = first + sizes
        counts = steps[cell].astype(np.int64)
        out = np.empty(counts.sum(), np.int32)
        offset = np.cumsum(counts) - counts
        while len(cell):
            more = steps[cell] > 0
            cell, offset = cell[more], offset[more]
            out[offset + steps[cell] - 1] = number[cell]
            cell = back[cell]
        return out, counts

    def decode(self, pieces: pa.ListArray) -> pa.Array:
        """The texts of rows of pieces, as binary: markers become blanks, and the one put before every text goes."""
        flat, bounds = pieces.flatten().to_numpy(), pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        starts, lengths = self.text_starts[flat], self.text_lengths[flat]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        text = self.text_pool[_ranges(starts, lengths)]
        filled = bounds[:-1] < bounds[1:]
        text = np.delete(text, ends[bounds[:-1][filled]])
        offsets = ends[bounds] - np.concatenate([[0], np.cumsum(filled)])
        return pa.Array.from_buffers(
            pa.binary(), len(pieces), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text)])


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, `count` numbers long, one after the other."""
    ends = np.cumsum(counts)
    out = np.repeat(starts - ends + counts, counts)
    out += np.arange(len(out))
    return out


def _units(text: bytes) -> list[bytes]:
    """Blanks with the word after them; no piece reaches from one unit into the next."""
    words = (b" " + text).split(b" ")[1:]
    if b"" not in words:
        return [b" " + word for word in words]
    units, blanks = [], b""
    for word in words:
        blanks += b" "
        if word:
            units.append(blanks + word)
            blanks = b""
    return [*units, blanks] if blanks else units


def encode(texts: pa.Array, model: PieceModel) -> pa.ListArray:
    """Piece numbers of each text of a binary array."""
    numbering = Numbering()
    found = [numbering.of(_units(text.as_py())) for text in texts]
    pieces, starts = model.split_words(list(numbering))
    flat = np.concatenate(found) if found else np.empty(0, np.int32)
    counts = (starts[1:] - starts[:-1])[flat]
    ends = np.concatenate([[0], np.cumsum(counts)])
    offsets = ends[np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)]).astype(np.int64)]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(pieces[_ranges(starts[flat], counts)], pa.int32()))


def tokenize(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode every text and decode it again.

    Returns for every row of `documents` doc_id, pieces (piece numbers), n_pieces, and
    restored, the text that the pieces decode to, which equals the input.  A null text gives
    null pieces and a null restored text, an empty one the lone blank that precedes every text.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    shared = documents.sparkSession.sparkContext.broadcast(PieceModel(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in text_batches(batches, limit=BATCH_BYTES):
            pieces = encode(batch.column("text"), model)
            known = batch.column("known")
            yield pa.record_batch(
                [batch.column("doc_id"), pc.if_else(known, pieces, None), pc.if_else(known, pc.list_value_length(pieces), None),
                 pc.if_else(known, model.decode(pieces).cast(pa.string()), None)],
                ["doc_id", "pieces", "n_pieces", "restored"])

    rows = documents.select(F.col("doc_id").cast("long"), "text", F.col("text").isNotNull().alias("known"))
    return rows.mapInArrow(run, "doc_id long, pieces array<int>, n_pieces int, restored string")
