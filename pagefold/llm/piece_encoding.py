"""SentencePiece encoding and decoding with vectorised merge rounds.

A BPE text is encoded by merging, again and again, the neighbouring pair whose
joint piece ranks best. Words repeat, so each distinct word is encoded once;
all new words of a batch lie in one flat array of symbols, and a round merges
the best pair of every word at the same time.
"""

from __future__ import annotations

import codecs
import heapq
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

SPACE = "▁"            # how pieces write a space
_NONE = np.iinfo(np.int32).max
_LONG = 200                 # symbols beyond which a stretch is merged through a heap
_CACHED_WORDS = 250_000     # distinct words a worker remembers at once
_PART_ROWS = 200            # texts encoded together

codecs.register_error("replace_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stands in the sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class PieceCodec:
    """Encoder and decoder of one model file, given as bytes.

    Handles BPE models with identity normalisation and byte fallback whose
    pieces hold spaces at the front only.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as schema
        proto = schema.ModelProto.FromString(model)
        norm, kinds = proto.normalizer_spec, schema.ModelProto.SentencePiece
        pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        if (proto.trainer_spec.model_type != schema.TrainerSpec.BPE or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix
                or not proto.trainer_spec.byte_fallback
                or any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces)):
            raise ValueError("only BPE models with identity normalisation and byte fallback are supported")
        self.bytes_from = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE)
        self.surface = [b"" if p.type == kinds.CONTROL
                        else proto.trainer_spec.unk_surface.encode() if p.type == kinds.UNKNOWN
                        else bytes([i - self.bytes_from]) if p.type == kinds.BYTE
                        else p.piece.replace(SPACE, " ").encode() for i, p in enumerate(proto.pieces)]
        ranks = {score: n for n, score in enumerate(sorted({-p.score for p in proto.pieces}))}
        self.size = len(proto.pieces)
        pairs, inner = {}, set()
        for piece, i in pieces.items():
            inner.update(zip(piece, piece[1:]))
            for cut in range(1, len(piece)):
                left, right = pieces.get(piece[:cut]), pieces.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = (ranks[-proto.pieces[i].score], i)
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_rank, self.pair_piece = np.array([pairs[k] for k in sorted(pairs)], np.int32).T
        self.inner = np.array(sorted((ord(a) << 21) | ord(b) for a, b in inner), np.int64)
        chars = sorted((ord(p), i) for p, i in pieces.items() if len(p) == 1)
        self.chars, self.char_ids = np.array(chars, np.int64).T
        # Where no piece joins a letter to the next character, a word can end.
        letters = "[^\\W\\d_" + "".join({c for p in pieces for c in p if c.isalnum() and not c.isalpha()
                                          and not c.isdecimal()}) + "]"
        ends = "".join(c for c in string.punctuation if not any(
            a.isalpha() and b == c for piece in pieces for a, b in zip(piece, piece[1:])))
        self.words = re.compile(rf"{SPACE}*{letters}+(?=[{SPACE}\n{re.escape(ends)}]|\Z)"
                                rf"|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.known: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair; pairs that make no piece rank last."""
        at, there = _lookup(self.pair_keys, left.astype(np.int64) * self.size + right)
        there &= (left >= 0) & (right >= 0)
        return np.where(there, self.pair_rank[at], _NONE), self.pair_piece[at]

    def _merge_rounds(self, symbols: np.ndarray, stretch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every stretch to the end; returns symbols and their first positions."""
        place, done = np.arange(len(symbols)), []
        rank, piece = self._ranks(symbols[:-1], symbols[1:])
        rank, piece = np.r_[rank, _NONE], np.r_[piece, 0]
        rank[:-1][stretch[1:] != stretch[:-1]] = _NONE
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, stretch[1:] != stretch[:-1]])
            sizes = np.diff(np.r_[starts, len(symbols)])
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            going = best != _NONE
            if not going.all():
                done.append((symbols[~going], place[~going]))
                symbols, place, stretch, rank, piece, best = (
                    x[going] for x in (symbols, place, stretch, rank, piece, best))
                if not len(symbols):
                    break
            # The leftmost best pair of each stretch.
            at = np.flatnonzero(rank == best)
            at = at[np.r_[True, stretch[at[1:]] != stretch[at[:-1]]]]
            symbols[at] = piece[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols, place, stretch, rank, piece = (
                x[keep] for x in (symbols, place, stretch, rank, piece))
            for left in (at[at > 0] - 1, at):
                right = np.minimum(left + 1, len(symbols) - 1)
                new_rank, piece[left] = self._ranks(symbols[left], symbols[right])
                rank[left] = np.where((right > left) & (stretch[left] == stretch[right]), new_rank, _NONE)
        symbols, place = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        return symbols[order], place[order]

    def _merge_long(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same merges for one long stretch, best pair first through a heap."""
        n = len(symbols)
        value, after, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        ranks, pieces = (x.tolist() for x in self._ranks(symbols[:-1], symbols[1:]))
        heap = [(r, i, value[i], value[i + 1], p) for i, (r, p) in enumerate(zip(ranks, pieces)) if r != _NONE]
        heapq.heapify(heap)
        alive = [True] * n
        while heap:
            _, i, left, right, piece = heapq.heappop(heap)
            j = after[i]
            if not alive[i] or j >= n or value[i] != left or value[j] != right:
                continue
            value[i], alive[j], after[i] = piece, False, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    rank, new = self._ranks(np.array([value[a]]), np.array([value[b]]))
                    if rank[0] != _NONE:
                        heapq.heappush(heap, (int(rank[0]), a, value[a], value[b], int(new[0])))
        place = np.flatnonzero(alive)
        return np.array(value)[place], place

    def _learn(self, words: list[str]) -> None:
        """Encode new words and remember their ids."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        at, there = _lookup(self.chars, points)
        symbols = np.where(there, self.char_ids[at], -1 - points)
        # Characters that never stand side by side in a piece can't be merged.
        starts = np.cumsum(sizes) - sizes
        apart = np.r_[True, ~_lookup(self.inner, (points[:-1] << 21) | points[1:])[1]]
        apart[starts] = True
        stretch = np.cumsum(apart)
        first = np.flatnonzero(apart)
        lengths = np.diff(np.r_[first, len(points)])
        is_long = np.repeat(lengths > _LONG, lengths)
        found = []
        if not is_long.all():
            merged, place = self._merge_rounds(symbols[~is_long], stretch[~is_long])
            found.append((merged, np.flatnonzero(~is_long)[place]))
        for a, n in zip(first[lengths > _LONG], lengths[lengths > _LONG]):
            merged, place = self._merge_long(symbols[a:a + n])
            found.append((merged, a + place))
        merged, place = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(place)
        merged, place = merged[order], place[order]
        # A character without a piece becomes one id per byte of its UTF-8 form.
        odd = merged < 0
        lost = -1 - merged[odd]
        sizes = np.ones(len(merged), np.int64)
        sizes[odd] += (lost > 0x7F).astype(np.int64) + (lost > 0x7FF) + (lost > 0xFFFF)
        ids = np.repeat(merged, sizes).astype(np.int32)
        ids[ids < 0] = self.bytes_from + np.frombuffer("".join(map(chr, lost)).encode(), np.uint8)
        ends = np.r_[0, np.cumsum(sizes)][np.searchsorted(place, np.r_[starts, len(points)])] * ids.itemsize
        flat, ends = ids.tobytes(), ends.tolist()
        self.known.update(zip(words, map(flat.__getitem__, map(slice, ends[:-1], ends[1:]))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text, without begin or end ids."""
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(list(new))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that are no UTF-8 become U+FFFD each."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace_each_byte")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """The model file's bytes, which travel to the executors with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)])
    flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))


def encode_pieces(docs: DataFrame, model: bytes, decoded: bool = False) -> DataFrame:
    """Replace ``text`` by ``ids``, the token ids; with ``decoded``, add what they decode to.

    All other columns stay. A null or empty text has no ids and decodes to an
    empty text. Tasks hand texts on in small parts, so memory does not grow
    with the size of a batch.
    """
    own = [c for c in docs.columns if c not in ("text", "ids", "decoded")]
    made = [StructField("ids", ArrayType(IntegerType()))] + [StructField("decoded", StringType())] * decoded
    schema = StructType([docs.schema[c] for c in own] + made)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for low in range(0, batch.num_rows, _PART_ROWS):
                part = batch.slice(low, _PART_ROWS)
                ids = codec.encode([t or "" for t in part.column("text").to_pylist()])
                columns = [part.column(c) for c in own] + [_lists(ids)]
                if decoded:
                    columns.append(pa.array([codec.decode(i) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
    return docs.select(*own, "text").mapInArrow(encode, schema)


def decode_pieces(rows: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text of the token ids in ``ids``; null ids give a null text."""
    own = [c for c in rows.columns if c != "decoded"]
    schema = StructType([rows.schema[c] for c in own] + [StructField("decoded", StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for low in range(0, batch.num_rows, _PART_ROWS):
                part = batch.slice(low, _PART_ROWS)
                texts = [None if i is None else codec.decode(np.array(i, np.int32))
                         for i in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in own), pa.array(texts, pa.string())], names=schema.names)
    return rows.select(own).mapInArrow(decode, schema)
