"""Encodes whole columns of texts with files of the ``tokenizers`` library.

A corpus repeats its words, so a column is cut into chunks at places where the
tokenizer always starts a new token, each distinct chunk is encoded once per
worker process, and the documents' ids are put together from the chunks' ids.
The result equals encoding every text by itself.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

from tokenizers import Tokenizer

# Chunks remembered by a worker process; with their lookup table about 100 bytes each.
REMEMBERED_CHUNKS = 500_000
# Text cut at a time, in bytes.
SLICE_BYTES = 4 << 20
CUT = "\x1f"
# Two white-space characters in a row, or the cutting mark itself.
IRREGULAR = r"[\s\x0b\x1c-\x1f\x85\p{Z}]{2}|\x1f"


class ChunkEncoder:
    """Encodes texts from their distinct chunks; remembers the chunks of this process."""

    def __init__(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids = np.zeros(0, np.uint32)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _chunks(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """All chunks of all texts, and where each text's chunks end."""
        raise NotImplementedError

    def _encode_new(self, chunks: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct chunks in any order, where each chunk's ids start, and how many there are."""
        raise NotImplementedError

    def encode(self, texts: pa.StringArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For runs of texts: the first one's place, their ids, and where each text's ids end.

        Null texts count as empty.
        """
        texts = pc.fill_null(texts, "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy())
        done = 0
        while done < len(texts):
            base = sizes[done - 1] if done else 0
            upto = max(done + 1, int(np.searchsorted(sizes, base + SLICE_BYTES)))
            for first, ids, ends in self._encode_slice(texts.slice(done, upto - done)):
                yield done + first, ids, ends
            done = upto

    def _encode_slice(self, texts: pa.StringArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        chunks, chunk_ends = self._chunks(texts)
        coded = chunks.dictionary_encode()
        distinct, codes = coded.dictionary, coded.indices.to_numpy()
        del chunks, coded
        place = pc.index_in(distinct, value_set=self.known)
        new = place.is_null()
        fresh = distinct.filter(new)
        ids, starts, counts = self._encode_new(fresh)
        place = pc.fill_null(place, 0).to_numpy().astype(np.int64)
        place[np.flatnonzero(new.to_numpy(zero_copy_only=False))] = len(self.known) + np.arange(len(fresh))
        starts = np.concatenate([self.starts, len(self.ids) + starts])
        counts = np.concatenate([self.counts, counts])
        pool = np.concatenate([self.ids, ids])
        if len(self.known) + len(fresh) <= REMEMBERED_CHUNKS:
            self.known = pa.concat_arrays([self.known, fresh])
            self.ids, self.starts, self.counts = pool, starts, counts
        starts, lengths = starts[place], counts[place]
        first = 0
        while first < len(texts):
            # Put ids together for about a million chunks at a time.
            last = max(first + 1, int(np.searchsorted(chunk_ends, chunk_ends[first] + 1_000_000)) - 1)
            last = min(last, len(texts))
            own = codes[chunk_ends[first] : chunk_ends[last]]
            n = lengths[own]
            upto = np.concatenate(([0], np.cumsum(n)))
            ids = pool[np.repeat(starts[own] - upto[:-1], n) + np.arange(upto[-1])]
            yield first, ids, upto[chunk_ends[first + 1 : last + 1] - chunk_ends[first]]
            first = last


class TextEncoder(ChunkEncoder):
    """One tokenizer file with the chunks that this process has encoded so far."""

    def __init__(self, path: str):
        super().__init__()
        # Chunks are plain text; only a text that holds an added token is encoded as the file says, and whole.
        self.tokenizer, self.as_given = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        setup = json.loads(self.tokenizer.to_str())
        self.added = [token["content"] for token in setup["added_tokens"]]
        # Starts the chunk of such a text; no other chunk has both an added token and a space.
        self.whole = (self.added or [CUT])[0] + " "
        plain = (setup["normalizer"], setup["pre_tokenizer"].get("use_regex"), setup["pre_tokenizer"].get("add_prefix_space"))
        # "keeps": white space is part of tokens and words take the space before them.
        # "drops": white space only separates, and letters are lower-cased.
        self.spaces = "keeps" if plain == (None, True, False) else "drops"
        if self.spaces == "drops" and self._plainly([" A  \n B "]) != self._plainly(["a b"]):
            raise ValueError(f"{path}: neither a byte-level BPE with spaces nor a lower-case word BPE")
        # A chunk that stands between others, is one token, and separates their ids.
        self.mark, self.between = ("\n", "\n") if self.spaces == "keeps" else ("|", " | ")
        (self.mark_id,) = self._plainly([self.mark])[0]

    def _plainly(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _chunks(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """All chunks of all texts, and where each text's chunks end."""
        found = [pc.match_substring(texts, token) for token in self.added]
        if any(pc.any(one).as_py() for one in found):
            marked = functools.reduce(pc.or_, found)
            whole = texts.filter(marked).to_pylist()
            parts = self._parts(pc.replace_with_mask(texts, marked, pa.array([""] * len(whole), pa.string()))).to_pylist()
            for i, text in zip(np.flatnonzero(marked.to_numpy(zero_copy_only=False)), whole):
                parts[i] = [self.whole + text]
            parts = pa.array(parts, pa.list_(pa.string()))
        else:
            parts = self._parts(texts)
        ends = parts.offsets.to_numpy()
        return parts.flatten(), ends - ends[0]

    def _parts(self, texts: pa.StringArray) -> pa.ListArray:
        """The chunks of each text."""
        if self.spaces == "drops":
            parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        else:
            odd = pc.match_substring_regex(texts, IRREGULAR)
            if pc.any(odd).as_py():
                cut = [self._cut_irregular(t) for t in texts.filter(odd).to_pylist()]
                regular = pc.replace_with_mask(texts, odd, pa.array([""] * len(cut), pa.string()))
                parts = self._split(regular).to_pylist()
                for i, chunks in zip(np.flatnonzero(odd.to_numpy(zero_copy_only=False)), cut):
                    parts[i] = chunks
                parts = pa.array(parts, pa.list_(pa.string()))
            else:
                parts = self._split(texts)
        return parts

    @staticmethod
    def _split(texts: pa.StringArray) -> pa.ListArray:
        """A chunk is a word with the space before it, or a line end."""
        marked = pc.replace_substring(pc.replace_substring(texts, " ", CUT + " "), "\n", f"{CUT}\n{CUT}")
        return pc.split_pattern(marked, CUT)

    @staticmethod
    def _cut_irregular(text: str) -> list[str]:
        """Cut only before single spaces between words; longer white space stays inside a chunk."""
        return re.split(r"(?<=\S)(?= \S)", text)

    def _encode_new(self, chunks: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct chunks in any order, where each chunk's ids start, and how many there are."""
        texts = chunks.to_pylist()
        single = pc.match_substring_regex(chunks, re.escape(self.mark) + "|^" + re.escape(self.whole) + r"|[\s\x0b\x1c-\x1f\x85\p{Z}]$|^$").to_numpy(zero_copy_only=False)
        together, alone = np.flatnonzero(~single), np.flatnonzero(single)
        counts, starts = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        pools = [np.zeros(0, np.uint32)]
        if len(together):
            groups = [together[i : i + 200] for i in range(0, len(together), 200)]
            joined = self.tokenizer.encode_batch_fast(
                [self.between.join([texts[i] for i in g]) + self.between for g in groups], add_special_tokens=False
            )
            encoded = [np.array(x.ids, np.uint32) for x in joined]
            marks = [int(np.count_nonzero(x == self.mark_id)) for x in encoded]
            right = [n == len(g) for n, g in zip(marks, groups)]
            alone = np.concatenate([alone, *(g for g, ok in zip(groups, right) if not ok)])
            together = np.concatenate([np.zeros(0, np.int64), *(g for g, ok in zip(groups, right) if ok)])
            pools.append(np.concatenate([np.zeros(0, np.uint32), *(x for x, ok in zip(encoded, right) if ok)]))
            ends = np.flatnonzero(pools[1] == self.mark_id)
            starts[together] = np.concatenate(([0], ends + 1))[:-1]
            counts[together] = ends - starts[together]
        if len(alone):
            parts = self._plainly([texts[i] for i in alone])
            for place, i in enumerate(alone):
                if texts[i].startswith(self.whole):
                    parts[place] = self.as_given.encode(texts[i].removeprefix(self.whole), add_special_tokens=False).ids
            counts[alone] = [len(p) for p in parts]
            starts[alone] = sum(map(len, pools)) + np.cumsum(counts[alone]) - counts[alone]
            pools.append(np.array([i for p in parts for i in p], np.uint32))
        return np.concatenate(pools), starts, counts


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, one per process."""
    return TextEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
