"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

All new words of a batch lie in one flat array of symbols. Each round finds the best
pair of every word at once, merges its occurrences from the left, and drops the words
that have no pair left. Words repeat a lot, so their ids are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlift.llm.text import whole_text

SPACE = "▁"
NO_RANK = np.iinfo(np.int64).max
#: Words remembered by each Python worker before it starts anew.
REMEMBERED_WORDS = 300_000
#: Characters whose words are held at once, unless a single text has more.
BLOCK_CHARS = 1_000_000


class PieceCodec:
    """The vocabulary of a BPE model with byte fallback, a leading space and no normalisation."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        plain = {}
        self.text = []
        self.bytes = np.zeros(256, dtype=np.int64)
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.text.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.text.append(b" \xe2\x81\x87 " if model.is_unknown(i) else b"")
            else:
                plain[piece] = i
                self.text.append(piece.replace(SPACE, " ").encode())
        #: Symbol of each character: its piece, or a number past all pieces that never merges.
        self.symbols = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in plain.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        # The best score has rank 0. Pieces with equal scores share a rank.
        scores = sorted({-model.get_score(i) for i in plain.values()})
        place = {score: rank for rank, score in enumerate(scores)}
        pairs = {}
        for piece, i in plain.items():
            for cut in range(1, len(piece)):
                left, right = plain.get(piece[:cut]), plain.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = (place[-model.get_score(i)], i)
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[p][0] for p in self.pairs.tolist()], dtype=np.int64)
        self.merged = np.array([pairs[p][1] for p in self.pairs.tolist()], dtype=np.int64)
        held = np.bincount([place[-model.get_score(i)] for i in plain.values()])
        self.shared = held > 1
        # No piece crosses from other characters to a space, nor holds a character without a piece.
        breaks = "".join(c for c in "\t\n\r" if c not in plain)
        self.words = re.compile(f"[{breaks}]|{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+")
        self.known: dict[str, bytes] = {}

    def _look_up(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of the pairs that start at the given places."""
        after = np.minimum(at + 1, len(symbols) - 1)
        left, right = symbols[at], symbols[after]
        joined = (after > at) & (word[at] == word[after]) & (left < self.size) & (right < self.size)
        key = np.where(joined, left * self.size + right, -1)
        found = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[found] == key, self.ranks[found], NO_RANK), self.merged[found]

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols left, and their words, once no pair of the vocabulary remains."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, merged = self._look_up(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(rank, starts)
            best = np.repeat(best, np.diff(np.append(starts, len(word))))
            active = best < NO_RANK
            if not active.all():
                done.append((symbols[~active], word[~active]))
                symbols, word, rank, merged, best = (x[active] for x in (symbols, word, rank, merged, best))
            chosen = np.flatnonzero(rank == best)
            if not len(chosen):
                break
            # Of pairs that overlap, every second one from the left merges.
            run = np.append(True, np.diff(chosen) != 1)
            even = (chosen - chosen[run][np.cumsum(run) - 1]) % 2 == 0
            # Different pairs can share a rank; then only the leftmost of a word merges.
            leftmost = np.append(True, word[chosen[1:]] != word[chosen[:-1]])
            chosen = chosen[np.where(self.shared[rank[chosen]], leftmost, even)]
            symbols[chosen] = merged[chosen]
            keep = np.ones(len(symbols), dtype=bool)
            keep[chosen + 1] = False
            # Only pairs beside a merged symbol are new.
            changed = np.zeros(len(symbols), dtype=bool)
            changed[chosen] = True
            before = np.maximum(chosen - 1, 0)
            changed[np.where(keep[before], before, chosen)] = True
            symbols, word, rank, merged = (x[keep] for x in (symbols, word, rank, merged))
            at = np.flatnonzero(changed[keep])
            rank[at], merged[at] = self._look_up(symbols, word, at)
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def learn(self, words: list[str]) -> None:
        """Adds the ids of new words to ``known``, as little-endian 32-bit integers."""
        text = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols, word = self._merge(self.symbols[text], word)
        if len(symbols) and symbols.max() >= self.size:
            # Characters without a piece become the pieces of their bytes.
            spelled = [
                [s] if s < self.size else self.bytes[list(chr(s - self.size).encode())].tolist() for s in symbols.tolist()
            ]
            word = np.repeat(word, [len(ids) for ids in spelled])
            symbols = np.array([i for ids in spelled for i in ids], dtype=np.int64)
        packed = symbols.astype("<u4").tobytes()
        ends = np.searchsorted(word, np.arange(len(words) + 1)) * 4
        self.known.update(zip(words, (packed[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text with begin and end ids, as little-endian 32-bit integers."""
        packed: list[bytes] = []
        first = chars = 0
        for i, text in enumerate(texts):
            chars += len(text)
            if chars >= BLOCK_CHARS or i == len(texts) - 1:
                packed += self._encode_block(texts[first : i + 1])
                first, chars = i + 1, 0
        return packed

    def _encode_block(self, texts: list[str]) -> list[bytes]:
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        if new:
            self.learn(new)
        begin, end = (np.array(i, dtype="<u4").tobytes() for i in (self.begin, self.end))
        return [begin + b"".join(map(self.known.__getitem__, words)) + end for words in split]

    def decode(self, packed: bytes) -> str:
        """The text of little-endian 32-bit ids; bytes that aren't UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, dtype="<u4").tolist()
        text = b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@cache
def load_codec(path: str) -> PieceCodec:
    """The codec of a model file, built once per process."""
    return PieceCodec(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and ``ids``: the text's ids with begin and end, packed as little-endian 32-bit integers.

    A null text is empty. Repeated rows and null doc_ids stay as they are. Other columns are
    ignored. ``model`` is the path of a model file that every executor can open.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model)
        for batch in batches:
            ids = codec.encode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id, ids and the ``text`` that the packed ids stand for; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model)
        for batch in batches:
            texts = [codec.decode(ids or b"") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
