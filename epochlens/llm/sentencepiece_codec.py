"""SentencePiece BPE encoding and decoding in numpy batches.

A merge never joins two characters that no piece has side by side, so a text
falls apart into short words there. Distinct words of equal length advance
together through a Viterbi pass: at each position, hashes of the substrings
that end there are looked up among the sorted piece keys, and the longest
piece that merging would leave beside its predecessor gives the backpointer.
BPE has one such piece at every position, so the result is that of the merges.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
SLICE_CHARS = 700_000
#: Distinct words whose pieces a Python worker remembers.
REMEMBERED = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_FAR = np.iinfo(np.int64).max


def default_model() -> str:
    """The BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: int) -> np.ndarray:
    """values[i] where keys[i] == wanted, for sorted keys."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)


class PieceCodec:
    """Encodes and decodes with a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        if model.trainer_spec.model_type != model.trainer_spec.BPE or model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("a BPE model without text normalisation is needed")
        self.bytes = [b""] * len(model.pieces)
        self.byte_ids = np.zeros(256, np.int64)
        score, ids = {}, {}
        for i, p in enumerate(model.pieces):
            if p.type == p.BYTE:
                value = int(p.piece[3:5], 16)
                self.byte_ids[value], self.bytes[i] = i, bytes([value])
            elif p.type not in (p.CONTROL, p.UNKNOWN):
                ids[p.piece], score[p.piece], self.bytes[i] = i, p.score, p.piece.encode()
        self.space = ids[SPACE]
        self.space_runs = {len(p): i for p, i in ids.items() if not p.strip(SPACE)}
        order = {p: r for r, p in enumerate(sorted((p for p in ids if SPACE * 2 not in p and len(p) > 1), key=lambda p: -score[p]), 1)}
        n = len(model.pieces)
        #: By id: when the piece is made (0 for characters), and the two pieces it is made of.
        self.rank, self.left, self.right = np.zeros(n, np.int64), np.full(n, -1), np.full(n, -1)
        made = {}
        for piece, rank in order.items():
            parts = list(piece)
            while len(parts) > 2:
                best = min(range(len(parts) - 1), key=lambda k: (order.get(parts[k] + parts[k + 1], _FAR), k))
                if parts[best] + parts[best + 1] not in order:
                    break
                parts[best : best + 2] = [parts[best] + parts[best + 1]]
            if len(parts) == 2 and all(x in ids for x in parts):
                made[piece] = ids[piece]
                self.rank[ids[piece]], self.left[ids[piece]], self.right[ids[piece]] = rank, ids[parts[0]], ids[parts[1]]
        made |= {p: i for p, i in ids.items() if len(p) == 1}
        self.longest = max(map(len, made))
        self.keys, self.key_ids = self._sorted({self._hash(p): i for p, i in made.items()})
        joins = {ids[p[:k]] * n + ids[p[k:]]: order[p] for p in order for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        self.joins, self.join_ranks = self._sorted(joins)
        self.beside = np.unique(np.array([ord(p[k]) << 32 | ord(p[k + 1]) for p in made for k in range(len(p) - 1)], np.uint64))
        self.forget()

    def forget(self) -> None:
        self.known = np.array([2**64 - 1], np.uint64)
        self.first, self.count, self.pieces = np.zeros(1, np.int64), np.zeros(1, np.int32), np.empty(0, np.int32)

    @staticmethod
    def _sorted(table: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        keys = np.array(list(table), np.uint64)
        order = np.argsort(keys)
        return keys[order], np.array(list(table.values()), np.int64)[order]

    @staticmethod
    def _hash(text: str) -> int:
        return int(((_codes(text) + np.uint64(1)) * _powers(_BASE, len(text))).sum())

    def _stand(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves piece a beside piece b.

        Undoes the merges at the border, latest first. The pieces that met
        there at any time must not make a piece earlier than the merge that
        parted them.
        """
        good = np.ones(len(a), bool)
        at, until = np.arange(len(a)), np.full(len(a), _FAR)
        n = len(self.rank)
        while len(at):
            joined = _find(self.joins, self.join_ranks, (a * n + b).astype(np.uint64), _FAR)
            # Of equal pairs that overlap, the left one is merged first.
            bad = joined < until
            good[at[bad]] = False
            ra, rb = self.rank[a], self.rank[b]
            go = ~bad & ((ra > 0) | (rb > 0))
            a, b, at, ra, rb = a[go], b[go], at[go], ra[go], rb[go]
            # Equal pieces: the right one was made later.
            undo_a = ra > rb
            until = np.where(undo_a, ra, rb + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return good

    def _viterbi(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces and their number for each row, a word's code points."""
        rows, length = codes.shape
        inverse = _powers(_INVERSE, length)
        sums = np.zeros((length + 1, rows), np.uint64)
        np.cumsum(((codes + np.uint64(1)) * _powers(_BASE, length)).T, axis=0, out=sums[1:])
        last = np.zeros((length + 1, rows), np.int64)
        back = np.zeros((length + 1, rows), np.int32)
        for end in range(1, length + 1):
            open_ = np.arange(rows)
            for size in range(min(end, self.longest), 0, -1):
                start = end - size
                piece = _find(self.keys, self.key_ids, (sums[end, open_] - sums[start, open_]) * inverse[start], -1)
                fits = np.flatnonzero(piece >= 0)
                if start and len(fits):
                    fits = fits[self._stand(last[start, open_[fits]], piece[fits])]
                last[end, open_[fits]], back[end, open_[fits]] = piece[fits], start
                open_ = np.delete(open_, fits)
                if not len(open_):
                    break
        found = np.zeros((rows, length), np.int64)
        count, at, every = np.zeros(rows, np.int64), np.full(rows, length), np.arange(rows)
        while len(every):
            found[every, length - 1 - count[every]] = last[at[every], every]
            count[every] += 1
            at[every] = back[at[every], every]
            every = every[at[every] > 0]
        return found[np.arange(length) >= length - count[:, None]], count

    def _learn(self, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> None:
        """Remember the pieces of new distinct words."""
        pieces, count = [], np.zeros(len(hashes), np.int64)
        order = np.argsort(sizes, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            own = codes[starts[group][:, None] + np.arange(sizes[group[0]])]
            if own.shape[1] > 1:
                ids, count[group] = self._viterbi(own)
                pieces.append(ids)
                continue
            ids = _find(self.keys, self.key_ids, own[:, 0] + np.uint64(1), -1)
            single = [[i] if i >= 0 else self.byte_ids[list(chr(c).encode("utf-8", "replace"))] for i, c in zip(ids.tolist(), own[:, 0].tolist())]
            count[group] = [len(x) for x in single]
            pieces.append(np.concatenate(single))
        first = np.empty(len(hashes), np.int64)
        first[order] = np.cumsum(count[order]) - count[order] + len(self.pieces)
        self.pieces = np.concatenate([self.pieces, *(p.astype(np.int32) for p in pieces)])
        at = np.searchsorted(self.known, hashes)
        self.known, self.first, self.count = np.insert(self.known, at, hashes), np.insert(self.first, at, first), np.insert(self.count, at, count)

    def _join_spaces(self, ids: np.ndarray) -> np.ndarray:
        """Merge runs of single space pieces, which every other merge precedes."""
        single = np.r_[False, ids == self.space, False]
        edges = np.flatnonzero(single[1:] != single[:-1])
        runs = [(a, b) for a, b in zip(edges[::2], edges[1::2]) if b - a > 1]
        if not runs:
            return ids
        parts, done = [], 0
        for a, b in runs:
            rest = [1] * int(b - a)
            at = 0
            while at + 1 < len(rest):
                if rest[at] + rest[at + 1] in self.space_runs:
                    rest[at : at + 2] = [rest[at] + rest[at + 1]]
                    at = max(at - 1, 0)
                else:
                    at += 1
            parts += [ids[done:a], np.array([self.space_runs[x] for x in rest])]
            done = b
        return np.concatenate([*parts, ids[done:]])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of each text; an empty text has none."""
        ready = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        codes = _codes("".join(ready))
        if not len(codes):
            return [np.empty(0, np.int64)] * len(texts)
        ends = np.cumsum([len(t) for t in ready])
        pairs = codes[:-1] << np.uint64(32) | codes[1:]
        cut = np.r_[True, _find(self.beside, np.ones(len(self.beside), bool), pairs, False) == 0, True]
        cut[ends] = True
        borders = np.flatnonzero(cut)
        starts, sizes = borders[:-1], np.diff(borders)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * _powers(_BASE, len(codes)), out=sums[1:])
        hashes = (sums[borders[1:]] - sums[starts]) * _powers(_INVERSE, len(codes))[starts]
        distinct, sample, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > REMEMBERED:
            self.forget()
        new = _find(self.known, np.ones(len(self.known), bool), distinct, False) == 0
        if new.any():
            self._learn(distinct[new], starts[sample[new]], sizes[sample[new]], codes)
        at = np.searchsorted(self.known, distinct)[word]
        count = self.count[at]
        total = np.r_[0, np.cumsum(count)]
        ids = self.pieces[np.repeat(self.first[at] - total[:-1], count) + np.arange(total[-1])]
        bounds = total[np.searchsorted(starts, np.r_[0, ends])]
        return [self._join_spaces(ids[a:b]) for a, b in zip(bounds, bounds[1:])]

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.bytes[i] for i in ids]).decode("utf-8", "replace").replace(SPACE, " ")[1:]


def encode(docs: DataFrame, codec: PieceCodec, text_col: str = "text", out: str = "pieces", same: str | None = None) -> DataFrame:
    """``docs`` with the piece ids of each whole text in the column ``out``.

    Null and empty texts have no pieces. If ``same`` is given, a column of that
    name tells whether the pieces decode to the text again; this happens beside
    the encoding, so a task needs one Python process only. Columns of these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch), 0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_CHARS, prepend=-1))
            pieces, counts, right = [np.empty(0, np.int32)], [0], []
            for first, last in zip(cuts, [*cuts[1:], len(batch)]):
                # Only one slice of texts at a time becomes Python strings.
                texts = [t or "" for t in batch.slice(first, last - first).to_pylist()]
                ids = shared.value.encode(texts)
                counts += map(len, ids)
                pieces.append(np.concatenate(ids).astype(np.int32))
                if same is not None:
                    right += [shared.value.decode(i.tolist()) == t for i, t in zip(ids, texts)]
            lists = pa.ListArray.from_arrays(np.cumsum(counts).astype(np.int32), np.concatenate(pieces))
            yield lists if same is None else pa.StructArray.from_arrays([lists, pa.array(right, pa.bool_())], ["ids", "same"])
            del batch, pieces, lists
            pa.default_memory_pool().release_unused()

    if same is None:
        return docs.withColumn(out, F.arrow_udf(run, "array<int>")(F.col(text_col).cast("string")))
    both = F.arrow_udf(run, "ids array<int>, same boolean")(F.col(text_col).cast("string"))
    return docs.withColumn(out, both).withColumn(same, F.col(f"`{out}`.same")).withColumn(out, F.col(f"`{out}`.ids"))


def decode(encoded: DataFrame, codec: PieceCodec, pieces_col: str = "pieces", out: str = "decoded") -> DataFrame:
    """``encoded`` with the text of each list of pieces; null lists give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(codec)

    def run(lists: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in lists:
            yield batch.map(lambda ids: None if ids is None else shared.value.decode(ids.tolist()))

    return encoded.withColumn(out, F.pandas_udf(run, "string")(F.col(pieces_col)))
