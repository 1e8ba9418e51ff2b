"""SentencePiece encoding for merge-type (BPE) vocabularies.

A text's symbols are merged by an agenda of adjacent pairs, best score first and
leftmost among equals. No piece of a vocabulary crosses certain borders (a blank
after a word, a letter beside punctuation), so texts are cut there and each
distinct chunk is merged once and remembered. Short chunks are merged together,
one row of an array each; a long chunk has an agenda of its own. In every Arrow
batch the new chunks are also encoded by the sentencepiece library, and any
difference stops the job.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from fleetdesk.llm.common import map_texts
from fleetdesk.llm.textarrays import text_slices

BLANK = "▁"

#: Tokens remembered per Python worker: half of them recent, half from before.
REMEMBERED = 200_000

#: Longest chunks, in symbols, that are merged beside others in one array. Each group
#: has its own array, so that the many short ones don't fill a wide array with padding.
SHORT = (8, 24)

_NONE = np.iinfo(np.int32).max
_PAD = -1


class PieceEncoder:
    """Encoder and decoder for one model file."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end = lib.eos_id()
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) for i in range(lib.vocab_size())]
        self.ids = {lib.id_to_piece(i): i for i, known in enumerate(special) if not known}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.chunks = self._borders()
        self._tables()
        self.known: dict[str, str] = {}
        self.older: dict[str, str] = {}

    def _borders(self) -> re.Pattern:
        """The pattern of chunks that no piece crosses. A letter that shares a piece
        with a non-letter counts as a non-letter."""
        pieces = [p.lstrip(BLANK) for p in self.ids]
        if any(BLANK in p for p in pieces):
            raise ValueError("pieces with a blank after other characters are not supported")
        others: set[str] = set()
        letter = re.compile(r"[^\W\d_]")
        while mixed := [p for p in pieces if len({bool(letter.match(c)) and c not in others for c in p}) > 1]:
            others |= {c for p in mixed for c in p if letter.match(c)}
        self.ascii_borders = not any(c < "\x80" for c in others)
        inner = rf"[^\W\d_{re.escape(''.join(sorted(others)))}]"
        return re.compile(rf"{BLANK}*(?:{inner}+|(?:(?!{inner})[^{BLANK}])+)|{BLANK}+", re.DOTALL)

    def _tables(self) -> None:
        """Single characters by code point, and the pairs that join to a piece."""
        self.characters = -2 - np.arange(0x110000, dtype=np.int64)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        order = {s: k for k, s in enumerate(sorted(set(self.scores.values()), reverse=True))}
        pairs = {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (order[self.scores[piece]], i)
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_values = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the vocabulary's table; the table's length if it joins to nothing."""
        keys = np.where((left >= 0) & (right >= 0), left << 32 | right, _PAD)
        at = np.searchsorted(self.pair_keys, keys)
        at[at == len(self.pair_keys)] = 0
        return np.where(self.pair_keys[at] == keys, at, len(self.pair_keys))

    def merge_short(self, chunks: list[str]) -> list[list[int]]:
        """Symbols of many short chunks: in each pass every chunk joins its best pair."""
        out: list[list[int]] = [[]] * len(chunks)
        points = np.frombuffer("".join(chunks).encode("utf-32-le"), dtype=np.uint32)
        lengths = np.array([len(c) for c in chunks])
        width = int(lengths.max())
        symbols = np.full((len(chunks), width + 2), _PAD, dtype=np.int64)
        symbols[:, :width][np.arange(width) < lengths[:, None]] = self.characters[points]
        order = np.append(self.pair_values[:, 0], _NONE)
        joined = np.append(self.pair_values[:, 1], _PAD)
        pairs = self._ranks(symbols[:, :-1], symbols[:, 1:])
        which, columns = np.arange(len(chunks)), np.arange(width + 2)
        while len(which):
            ranks = order[pairs]
            at = ranks.argmin(axis=1)
            row = np.arange(len(which))
            done = ranks[row, at] == _NONE
            for i, ids in zip(which[done].tolist(), symbols[done].tolist(), strict=True):
                out[i] = ids[: ids.index(_PAD)]
            which, at, symbols, pairs = which[~done], at[~done], symbols[~done], pairs[~done]
            if not len(which):
                break
            row = row[: len(which)]
            symbols[row, at] = joined[pairs[row, at]]
            shift = np.minimum(columns + (columns > at[:, None]), width + 1)
            symbols = np.take_along_axis(symbols, shift, axis=1)
            pairs = np.take_along_axis(pairs, shift[:, :-1].clip(max=width), axis=1)
            pairs[row, at] = self._ranks(symbols[row, at], symbols[row, at + 1])
            inner = at > 0
            row, at = row[inner], at[inner]
            pairs[row, at - 1] = self._ranks(symbols[row, at - 1], symbols[row, at])
        return out

    def merge_long(self, chunk: str) -> list[int]:
        """Symbols of one chunk: pop the best pair, join it, put its new neighbours on the agenda."""
        symbols = list(chunk)
        before, after = list(range(-1, len(chunk) - 1)), [*range(1, len(chunk)), -1]
        agenda: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] >= 0:
                pair = symbols[left] + symbols[after[left]]
                if pair in self.scores:
                    heapq.heappush(agenda, (-self.scores[pair], left, pair))

        for i in range(len(chunk)):
            offer(i)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if not symbols[left] or right < 0 or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left])
            offer(left)
        return [self.ids.get(s, -2 - ord(s[0])) for s in symbols if s]

    def merge(self, chunks: list[str]) -> dict[str, list[int]]:
        """Ids of each chunk; a character outside the vocabulary becomes its bytes."""
        merged = {c: self.merge_long(c) for c in chunks if len(c) > SHORT[-1]}
        for above, longest in zip((0, *SHORT), SHORT, strict=False):
            if short := [c for c in chunks if above < len(c) <= longest]:
                merged |= zip(short, self.merge_short(short), strict=True)
        for chunk, ids in merged.items():
            if min(ids) < 0:
                merged[chunk] = [
                    x for i in ids for x in ([i] if i >= 0 else [self.bytes[b] for b in chr(-2 - i).encode()])
                ]
        return merged

    def check(self, merged: dict[str, list[int]]) -> None:
        """Hold merged chunks against the library, many in one text: those with a blank
        in a row, the others each after a character of the other kind."""
        texts: dict[str, list[str]] = {"": [], ".": [], "a": []}
        for chunk in merged:
            if chunk.strip(BLANK):
                texts["" if chunk[0] == BLANK else "." if self.chunks.fullmatch("a" + chunk) else "a"].append(chunk)
        apart = self.merge([".", "a", BLANK + ".", BLANK + "a"]) | {"": [], BLANK: []}
        rows = [(x, chunks[i : i + 64]) for x, chunks in texts.items() for i in range(0, len(chunks), 64)]
        rows += [("", [chunk]) for chunk in merged if not chunk.strip(BLANK + " ") and chunk != BLANK]
        lines = [x + x.join(row) if x else "".join(row)[1:] for x, row in rows]
        for (x, row), theirs in zip(rows, self.library.encode(lines, num_threads=1), strict=True):
            ours = [*apart[BLANK + x], *merged[row[0]]]
            for chunk in row[1:]:
                ours += apart[x] + merged[chunk]
            if ours != theirs:
                raise ValueError(f"the library encodes {row} as {theirs}, not {ours}")

    def learn(self, tokens: list[str]) -> None:
        """Encode tokens (chunks in a row, blanks first) not seen yet, as decimal ids joined
        by blanks. When the recent ones fill their half, they take the place of the older
        ones; tokens in use move on from there."""
        if len(self.known) + len(tokens) > REMEMBERED // 2:
            self.known, self.older = {}, self.known
        self.known |= {t: self.older[t] for t in tokens if t in self.older}
        new = [t for t in tokens if t not in self.known]
        cuts = [self.chunks.findall(t.replace(" ", BLANK)) for t in new]
        merged = self.merge(list({c for cut in cuts for c in cut}))
        self.check(merged)
        printed = {c: " ".join(map(str, ids)) for c, ids in merged.items()}
        self.known |= {
            token: printed[cut[0]] if len(cut) == 1 else " ".join([printed[c] for c in cut])
            for token, cut in zip(new, cuts, strict=True)
        }

    def tokens(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The slice cut into tokens, and each row's first token. Cuts come before a blank
        that follows another byte, and between ASCII letters and other ASCII bytes."""
        cut = np.zeros(len(data) + 1, dtype=bool)
        blank = data == 32
        cut[1:-1] = blank[1:] & ~blank[:-1]
        if self.ascii_borders:
            letter = ((data | 32) >= 97) & ((data | 32) <= 122) & (data < 128)
            other = ~letter & ~blank & (data < 128)
            cut[1:-1] |= (letter[1:] & other[:-1]) | (other[1:] & letter[:-1])
        cut[offsets] = True
        at = np.flatnonzero(cut)
        array = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data.tobytes()))
        return array, np.searchsorted(at, offsets)

    def encode(self, texts: pa.Array) -> Iterator[tuple[list[list[int]], list[str]]]:
        """For each slice of the texts, ids and their decimal text, end id included."""
        texts = pc.replace_substring(texts.fill_null("").cast(pa.large_string()), BLANK, " ")
        blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        texts = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(blank, texts, nothing))
        for _, data, offsets in text_slices(texts):
            tokens, firsts = self.tokens(data, offsets)
            coded = tokens.dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            self.learn(distinct)
            known = pa.array([self.known[t] for t in distinct], pa.string())
            split = pc.split_pattern(known, " ")
            flat = split.flatten().cast(pa.int32()).to_numpy()
            places = coded.indices.to_numpy()
            sizes = pc.list_value_length(split).to_numpy().astype(np.int64)
            starts = np.cumsum(sizes) - sizes
            taken = sizes[places]
            ends = np.concatenate([[0], np.cumsum(taken)])
            every = flat[np.repeat(starts[places] - ends[:-1], taken) + np.arange(ends[-1])]
            printed = pa.ListArray.from_arrays(firsts.astype(np.int32), known.take(coded.indices))
            lines = pc.binary_join(printed, " ")
            bounds = ends[firsts].tolist()
            yield (
                [[*every[a:b].tolist(), self.end] for a, b in zip(bounds, bounds[1:], strict=False)],
                [f"{line} {self.end}".lstrip() for line in lines.to_pylist()],
            )


@lru_cache(maxsize=1)
def worker_encoder(model: bytes) -> PieceEncoder:
    """The encoder of a Python worker, kept with its tokens from task to task."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model_path: str, keep_ids: bool = False) -> DataFrame:
    """Every text as piece ids with an end id, and decoded again: doc_id, n_tokens,
    ids_sha256 (decimal ids joined by blanks), decoded_sha256, and with ``keep_ids``
    the ids themselves.

    A null or empty text has only the end id. Repeated rows are encoded each; other
    columns are ignored. The model file is read on the driver and sent to the tasks."""
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def sha256(texts: list[str]) -> list[str]:
        return [hashlib.sha256(text.encode()).hexdigest() for text in texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(model.value)
        for batch in batches:
            first = 0
            for ids, lines in encoder.encode(batch.column("text")):
                columns = {
                    "doc_id": batch.column("doc_id").slice(first, len(ids)),
                    "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                    "ids_sha256": pa.array(sha256(lines), pa.string()),
                    "decoded_sha256": pa.array(sha256(encoder.library.decode(ids)), pa.string()),
                }
                if keep_ids:
                    columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
                first += len(ids)
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return map_texts(docs.select("doc_id", "text"), run, schema)
