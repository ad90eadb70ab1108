"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

Each Arrow batch of texts is cut into words at spaces.  Words that the worker has
not met before are encoded together: all their characters form one flat symbol
array.  A round finds the best-ranked mergeable
pair of every word (one segmented minimum), merges its occurrences from the left
in all words at once, and drops the emptied places; words without a pair leave.
The ids equal those of the ``sentencepiece`` library, and tests hold them to it.

Merging every occurrence of a pair at once equals merging one at a time unless
the new symbol at once forms a better pair with its neighbour.  Symbols for which
the vocabulary allows that are found beforehand, and merge one occurrence a round.

Null and empty texts have no ids.  Every input row gives one output row, repeated
rows included, and all its columns are kept.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carta.llm.word_memo import WordMemo, text_lists

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NONE = np.iinfo(np.int32).max


class MergeEncoder:
    """Encodes texts with the pieces of one SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self._memo = WordMemo(self._merge)
        sp, size = self.library, self.library.get_piece_size()
        names = [sp.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        ids = {names[i]: i for i in plain}
        # Ranks by falling score; equal scores (runs of spaces) rank by length.
        ranks = {i: r for r, i in enumerate(sorted(plain, key=lambda i: (-sp.get_score(i), i)))}
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.of_char = np.full(0x110000, -1, np.int32)
        pairs: dict[int, int] = {}
        self.size = size
        for name, i in ids.items():
            if len(name) == 1:
                self.of_char[ord(name)] = i
            for cut in range(1, len(name)):
                left, right = ids.get(name[:cut]), ids.get(name[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = i
        keys = np.array(sorted(pairs), np.int64)
        self.keys = np.append(keys, np.iinfo(np.int64).max)
        self.merged = np.array([pairs[k] for k in keys.tolist()] + [0], np.int32)
        self.rank_of = np.full(size, _NONE, np.int32)
        for i, r in ranks.items():
            self.rank_of[i] = r
        # A symbol is eager if a pair that holds it ranks before the symbol itself.
        self.eager = np.zeros(size, bool)
        rank = self.rank_of[self.merged[:-1]]
        for part in (keys // size, keys % size):
            self.eager[part[rank < self.rank_of[part]]] = True
        self.piece_of_rank = np.zeros(len(plain), np.int32)
        self.piece_of_rank[list(ranks.values())] = list(ranks)
        self.decimal = [str(i) for i in range(size)]
        raw = [bytes([int(n[3:5], 16)]) if sp.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_size = np.array([len(b) for b in raw], np.int32)
        self.raw_start = np.cumsum(self.raw_size, dtype=np.int32) - self.raw_size
        self.special = np.array([sp.is_control(i) or sp.is_unknown(i) for i in range(size)])

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.size + right
        key[(left < 0) | (right < 0)] = -1
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.rank_of[self.merged[at]], _NONE)

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and where each word's ids end."""
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # Characters without a piece stay in place as negative numbers until the end.
        sym = self.of_char[chars]
        sym = np.where(sym < 0, -1 - chars.astype(np.int64), sym)
        origin = np.arange(len(sym))
        word = np.repeat(np.arange(len(words)), sizes)
        rank = np.full(len(sym), _NONE, np.int32)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self._pair_ranks(sym[inner], sym[inner + 1])
        done_sym, done_at = [], []
        seg = word
        while len(sym):
            starts = np.flatnonzero(np.r_[True, seg[1:] != seg[:-1]])
            best = np.minimum.reduceat(rank, starts)
            lengths = np.diff(np.r_[starts, len(sym)])
            live = np.repeat(best < _NONE, lengths)
            if not live.all():
                done_sym.append(sym[~live])
                done_at.append(origin[~live])
                sym, origin, seg, rank = sym[live], origin[live], seg[live], rank[live]
                lengths, best = lengths[best < _NONE], best[best < _NONE]
                if not len(sym):
                    break
            own = np.repeat(best, lengths)
            hit = np.flatnonzero(rank == own)
            new = self.piece_of_rank[own[hit]]
            first = np.r_[True, seg[hit[1:]] != seg[hit[:-1]]]
            run = np.r_[True, (hit[1:] != hit[:-1] + 1) | first[1:]]
            offset = np.arange(len(hit)) - np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
            take = np.where(self.eager[new], first, offset % 2 == 0)
            hit, new = hit[take], new[take]
            sym[hit] = new
            keep = np.ones(len(sym), bool)
            keep[hit + 1] = False
            at = np.cumsum(keep)[hit] - 1
            sym, origin, seg, rank = sym[keep], origin[keep], seg[keep], rank[keep]
            near = np.concatenate([at, at[at > 0] - 1])
            rank[near] = _NONE
            near = near[near + 1 < len(sym)]
            near = near[seg[near] == seg[near + 1]]
            rank[near] = self._pair_ranks(sym[near], sym[near + 1])
        sym, at = np.concatenate(done_sym), np.concatenate(done_at)
        order = np.argsort(at)
        sym, owner = sym[order], word[at[order]]
        if (sym < 0).any():
            sym, owner = self._as_bytes(sym, owner)
        return sym.astype(np.int32), np.cumsum(np.bincount(owner, minlength=len(words)))

    def _as_bytes(self, sym: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the ids of their UTF-8 bytes."""
        odd = sym < 0
        raw = [chr(-1 - c).encode("utf-8", "replace") for c in sym[odd].tolist()]
        times = np.ones(len(sym), np.int64)
        times[odd] = [len(b) for b in raw]
        out = np.repeat(sym, times)
        out[out < 0] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return out, np.repeat(owner, times)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets of the texts in them."""
        return self._memo.ids(_WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of ids laid end to end; rows that are not plain UTF-8 go to the library."""
        sizes = self.raw_size[ids]
        ends = np.cumsum(sizes, dtype=np.int64)
        flat = self.raw[np.repeat(self.raw_start[ids] - (ends - sizes), sizes) + np.arange(sizes.sum())].tobytes()
        odd = np.r_[0, np.cumsum(self.special[ids])]
        at = np.r_[0, ends][offsets].tolist()
        out = []
        for k, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
            own = slice(offsets[k], offsets[k + 1])
            try:
                if odd[own.stop] > odd[own.start]:
                    raise ValueError("control or unknown ids")
                text = flat[a:b].decode()
                out.append(text[1:] if text[:1] == " " and ids[own.start] != self.byte_ids[32] else text)
            except ValueError:
                out.append(self.library.decode(ids[own].tolist()))
        return out


@lru_cache(maxsize=2)
def encoder(model_file: str) -> MergeEncoder:
    """One encoder for each model and worker process."""
    return MergeEncoder(model_file)


def encode(docs: DataFrame, model_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each text, an array of int, in the column ``ids`` (replaced if there)."""
    kept = docs.drop(ids)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(model_file)
        for batch in batches:
            at = 0
            for texts in text_lists(batch.column(batch.schema.get_field_index(text))):
                found, offsets = codec.encode(texts)
                column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found, pa.int32()))
                part = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, ids])
                at += len(texts)

    return kept.mapInArrow(run, schema)


def decode(docs: DataFrame, model_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of each array of ids in the column ``text``; null arrays decode to an empty text."""
    kept = docs.drop(text)
    schema = T.StructType([*kept.schema.fields, T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(model_file)
        for batch in batches:
            rows = batch.column(batch.schema.get_field_index(ids)).fill_null([])
            offsets = np.r_[0, np.cumsum(rows.value_lengths().to_numpy(zero_copy_only=False))].astype(np.int64)
            found = codec.decode(rows.flatten().to_numpy(zero_copy_only=False), offsets)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, text])

    return kept.mapInArrow(run, schema)


def round_trip(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, the number of ids, and SHA-256 digests of the ids and of the text they decode to.

    The digest of the ids is over their decimal forms joined by commas.  Both
    directions run in one pass, so that the ids never leave the worker.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = T.StructType(
        [rows.schema["doc_id"], T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(model_file)
        for batch in batches:
            at = 0
            for texts in text_lists(batch.column(1)):
                ids, offsets = codec.encode(texts)
                decimal = list(map(codec.decimal.__getitem__, ids.tolist()))
                cuts = offsets.tolist()
                coded = [hashlib.sha256(",".join(decimal[a:b]).encode()).hexdigest() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                decoded = [hashlib.sha256(t.encode()).hexdigest() for t in codec.decode(ids, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(np.diff(offsets), pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())], schema.names
                )
                at += len(texts)

    return rows.mapInArrow(run, schema)
