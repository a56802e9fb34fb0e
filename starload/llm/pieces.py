"""SentencePiece BPE encoding by a suffix array over the distinct chunks of a batch.

The batch's chunks are concatenated and their suffixes sorted. Every vocabulary piece
is found by binary search as a range of suffixes, which gives all edges (place, piece)
at once. Edges are sorted by place and relaxed in the order of BPE: in each chunk the
best-scored edge over two neighbouring symbols joins them, until none is left. The ids
equal those of the ``sentencepiece`` library.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from starload.llm.corpus import documents
from starload.llm.tokenization import CUT, ChunkEncoder, tokenizer_file

SPACE = "▁"
NORMAL, BYTE = 1, 6
# Characters indexed at a time, unless one chunk is longer.
BATCH_CHARS = 1_000_000
# Longer chunks are relaxed one by one with a heap.
LONG_CHUNK = 40
NONE = np.iinfo(np.int64).max


class PieceEncoder(ChunkEncoder):
    """A SentencePiece BPE model with byte fallback and no text normalisation."""

    def __init__(self, path: str):
        super().__init__()
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rule = model.normalizer_spec
        if rule.precompiled_charsmap or rule.remove_extra_whitespaces or not (rule.add_dummy_prefix and model.trainer_spec.byte_fallback):
            raise ValueError(f"{path}: needs byte fallback, a leading space and no other normalisation")
        normal = [(i, p.piece, p.score) for i, p in enumerate(model.pieces) if p.type == NORMAL]
        self.width = max(len(text) for _, text, _ in normal)
        self.piece_ids = np.array([i for i, _, _ in normal], np.int32)
        self.piece_sizes = np.array([len(text) for _, text, _ in normal])
        self.piece_chars = np.zeros((len(normal), self.width), np.uint32)
        for row, (_, text, _) in enumerate(normal):
            self.piece_chars[row, : len(text)] = [ord(c) for c in text]
        # Place of each id in the order of merging, best score first.
        self.order = np.zeros(len(model.pieces), np.int64)
        self.order[self.piece_ids] = np.unique([-score for _, _, score in normal], return_inverse=True)[1]
        self.first_byte = next(i for i, p in enumerate(model.pieces) if p.type == BYTE)
        self.bytes = [
            bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b""
            for p in model.pieces
        ]

    def _chunks(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """A chunk is a word with the spaces before it, or a line end; no piece reaches over two chunks."""
        odd = pc.match_substring_regex(texts, rf"  |^ | $|^$| \n|\n |{SPACE}|{CUT}")
        regular = pc.replace_substring(texts, " ", CUT + SPACE)
        regular = pc.replace_substring(regular, "\n", f"{CUT}\n{CUT}")
        parts = pc.split_pattern(pc.binary_join_element_wise(SPACE, regular, ""), CUT)
        if pc.any(odd).as_py():
            parts = parts.to_pylist()
            for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)):
                text = texts[int(i)].as_py()
                spaced = SPACE + text.replace(" ", SPACE) if text else ""
                parts[i] = re.findall(rf"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+", spaced)
            parts = pa.array(parts, pa.list_(pa.string()))
        ends = parts.offsets.to_numpy()
        return parts.flatten(), ends - ends[0]

    def _suffixes(self, chars: np.ndarray) -> np.ndarray:
        """Places of all suffixes, sorted by their first ``width`` characters."""
        rank = np.unique(chars, return_inverse=True)[1].astype(np.int64)
        step = 1
        while step < self.width:
            ahead = np.zeros_like(rank)
            ahead[:-step] = rank[step:] + 1
            rank = np.unique(rank * (len(rank) + 2) + ahead, return_inverse=True)[1].astype(np.int64)
            step *= 2
        return np.argsort(rank, kind="stable")

    def _ranges(self, chars: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every piece the range of sorted suffixes that start with it, by binary search."""
        padded = np.concatenate([chars, np.zeros(self.width, np.uint32)])
        columns = np.arange(self.width)
        inside = columns < self.piece_sizes[:, None]
        bounds = []
        for above in (False, True):
            low = np.zeros(len(self.piece_ids), np.int64)
            high = np.full(len(self.piece_ids), len(suffixes))
            while (open_ := low < high).any():
                middle = (low + high) // 2
                text = padded[suffixes[np.minimum(middle, len(suffixes) - 1)][:, None] + columns]
                differs = (text != self.piece_chars) & inside
                at = differs.argmax(axis=1)
                rows = np.arange(len(at))
                less = differs[rows, at] & (text[rows, at] < self.piece_chars[rows, at])
                right = open_ & (less | (~differs[rows, at] if above else False))
                low = np.where(right, middle + 1, low)
                high = np.where(open_ & ~right, middle, high)
            bounds.append(low)
        return bounds[0], bounds[1]

    def _edges(self, chars: np.ndarray) -> np.ndarray:
        """Table of the piece that starts at a place and has a length, or -1."""
        suffixes = self._suffixes(chars)
        low, high = self._ranges(chars, suffixes)
        found = high - low
        piece = np.repeat(np.arange(len(found)), found)
        within = np.arange(len(piece)) - np.repeat(np.cumsum(found) - found, found)
        place = suffixes[low[piece] + within]
        table = np.full((len(chars), self.width + 1), -1, np.int32)
        table[place, self.piece_sizes[piece]] = self.piece_ids[piece]
        return table

    def _joined(self, table: np.ndarray, place: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Merging order of the edges over two neighbours, ``NONE`` where there is none."""
        piece = table[place, np.minimum(length, self.width)]
        return np.where((piece >= 0) & (length <= self.width), self.order[piece], NONE)

    def _relax(self, table: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and lengths of the final symbols of short chunks."""
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner]
        length = np.ones(len(place), np.int64)
        done = []
        while len(place):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            pair = np.full(len(place), NONE)
            same = np.flatnonzero(owner[1:] == owner[:-1])
            pair[same] = self._joined(table, place[same], length[same] + length[same + 1])
            # The best edge of each chunk, the leftmost among equals.
            numbered = np.where(pair < NONE, pair * len(place) + np.arange(len(place)), NONE)
            best = np.minimum.reduceat(numbered, first)
            active = np.repeat(best < NONE, np.diff(first, append=len(place)))
            done.append((place[~active], length[~active]))
            left = best[best < NONE] % len(place)
            length[left] += length[left + 1]
            active[left + 1] = False
            place, length, owner = place[active], length[active], owner[active]
        return np.concatenate([p for p, _ in done]), np.concatenate([n for _, n in done])

    def _relax_long(self, table: np.ndarray, start: int, size: int) -> tuple[list[int], list[int]]:
        """The same for one long chunk, with a heap of edges."""
        length, after, before = [1] * size, list(range(1, size + 1)), list(range(-1, size - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < size:
                total = length[i] + length[after[i]]
                if total <= self.width and (piece := int(table[start + i, total])) >= 0:
                    heapq.heappush(heap, (int(self.order[piece]), i, total))

        for i in range(size - 1):
            offer(i)
        while heap:
            _, i, total = heapq.heappop(heap)
            j = after[i]
            if not length[i] or j >= size or length[i] + length[j] != total:
                continue
            length[i], length[j], after[i] = total, 0, after[j]
            if after[j] < size:
                before[after[j]] = i
            offer(i)
            offer(before[i])
        kept = [i for i in range(size) if length[i]]
        return [start + i for i in kept], [length[i] for i in kept]

    def _encode_new(self, chunks: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = pc.utf8_length(chunks).to_numpy().astype(np.int64)
        upto = np.cumsum(sizes + 1)
        ids, counts, first = [np.zeros(0, np.uint32)], np.zeros(len(chunks), np.int64), 0
        while first < len(chunks):
            base = upto[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(upto, base + BATCH_CHARS)))
            own, n = self._encode_batch(chunks.slice(first, last - first).to_pylist(), sizes[first:last])
            ids.append(own)
            counts[first:last] = n
            first = last
        return np.concatenate(ids), np.cumsum(counts) - counts, counts

    def _encode_batch(self, texts: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # A zero ends every chunk, so that no edge crosses its end.
        chars = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        table = self._edges(chars)
        starts = np.cumsum(sizes + 1) - sizes - 1
        short = sizes <= LONG_CHUNK
        found = [self._relax(table, starts[short], sizes[short])] if (sizes[short] > 0).any() else []
        found += [self._relax_long(table, int(starts[i]), int(sizes[i])) for i in np.flatnonzero(~short)]
        place = np.concatenate([np.zeros(0, np.int64), *(np.asarray(p, np.int64) for p, _ in found)])
        length = np.concatenate([np.zeros(0, np.int64), *(np.asarray(n, np.int64) for _, n in found)])
        order = np.argsort(place)
        place, length = place[order], length[order]
        piece = table[place, length]
        # A character without a piece becomes the pieces of its bytes.
        size = np.ones(len(piece), np.int64)
        alone = np.flatnonzero(piece < 0)
        raw = [chr(c).encode() for c in chars[place[alone]].tolist()]
        size[alone] = [len(r) for r in raw]
        ids = np.repeat(piece, size)
        at = np.repeat(size > 1, size) | np.repeat(piece < 0, size)
        ids[at] = np.frombuffer(b"".join(raw), np.uint8).astype(np.int32) + self.first_byte
        return ids.astype(np.uint32), np.bincount(np.searchsorted(starts, place, "right") - 1, size, len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The text that a document's ids stand for."""
        return b"".join([self.bytes[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


@functools.cache
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, one per process."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)`` of every row; null and empty texts have no ids."""

    def encoded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for part in parts:
            for first, ids, ends in encoder.encode(part.column(1)):
                ends = np.concatenate(([0], ends)).astype(np.int32)
                rows = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0).slice(first, len(rows)), rows], ["doc_id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encoded, f"doc_id {kind}, ids array<int>")


def decode_pieces(rows: DataFrame, model: str) -> DataFrame:
    """``(doc_id, ids, text)`` of rows ``(doc_id, ids)``; null ids give a null text."""

    def decoded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for part in parts:
            ids = part.column(1)
            flat, ends, empty = ids.values.to_numpy(), ids.offsets.to_numpy(), ids.is_null().to_pylist()
            texts = [None if no else encoder.decode(flat[a:b]) for no, a, b in zip(empty, ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {kind}, ids array<int>, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents, with the length and CRC-32 of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    rows = decode_pieces(encode_pieces(documents(spark, data_dir), model), model)
    return rows.select("doc_id", "ids", F.length("text").alias("n_chars"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
