"""SentencePiece encoding and decoding. Encoding is a shortest-path search over a weighted transducer.

A model is compiled into three finite-state machines. The *normaliser* is deterministic, so composing
it with a text just rewrites the text. The *lexicon* is the trie of pieces, with byte-fallback arcs for
out-of-vocabulary characters. The *grammar* weights the pieces in the tropical semiring: a unigram
model uses the negated score; a BPE model uses 0 if a piece may follow the previous one and infinity
otherwise. A piece may follow another if applying the merges to their concatenation yields those same
two pieces, which leaves the BPE tokenization as the only finite-cost path (Berglund, Martens and van
der Merwe, "Constructing a BPE Tokenization DFA", 2024). The composition is built lazily during the search.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from chronomart.llm.tables import with_struct_fields
from chronomart.llm.tasks import map_texts, map_values, get_or_build_cached
from chronomart.llm.words import WordEncoder, expand_words, sizes_to_offsets

Piece = ModelProto.SentencePiece
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10


class Normaliser:
    """Rewrites texts to what decoding will give back: the model's character map, then its rules for spaces.

    The map comes as a deterministic transducer over bytes, stored as a double-array trie. A unit holds
    its arc's label, the offset of its successors and whether it is final; a final one leads to its output.
    """

    def __init__(self, spec: NormalizerSpec):
        trie_size = int.from_bytes(spec.precompiled_charsmap[:4], "little")
        units = np.frombuffer(spec.precompiled_charsmap[4 : 4 + trie_size], "<u4")
        self._units = units.tolist()
        self._outputs = spec.precompiled_charsmap[4 + trie_size :]
        self._offsets = (units >> 10 << ((units & 512) >> 6)).tolist()
        self._trims = spec.remove_extra_whitespaces
        self._mapped = lru_cache(maxsize=2**18)(self._rewrite)

    def _rewrite(self, word: str) -> str:
        """Apply the longest matching rule at each position, copying unmatched bytes unchanged."""
        source = word.encode()
        target = bytearray()
        start = 0
        while start < len(source):
            state = self._offsets[0]
            end = start + 1
            output = source[start : start + 1]
            for pos in range(start, len(source)):
                unit = self._units[state := state ^ source[pos]]
                if unit & 0x800000FF != source[pos]:
                    break
                state ^= self._offsets[state]
                if unit & 256:
                    output_start = self._units[state] & 0x7FFFFFFF
                    end = pos + 1
                    output = self._outputs[
                        output_start : self._outputs.index(0, output_start)
                    ]
            target += output
            start = end
        return target.decode()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._units:
            texts = pa.array(
                [
                    " ".join(map(self._mapped, text.split(" ")))
                    for text in texts.to_pylist()
                ]
            )
        if self._trims:
            texts = pc.ascii_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
            texts = pc.utf8_rtrim(texts, " " + SPACE_MARK)
        return pc.replace_substring(texts, SPACE_MARK, " ")


class Transducer:
    """A compiled unigram or BPE model with byte fallback. Inside it, spaces stand for the space mark."""

    def __init__(self, model_bytes: bytes):
        model = ModelProto.FromString(model_bytes)
        trainer = model.trainer_spec
        self.normalise = Normaliser(model.normalizer_spec)
        self._adds_prefix = model.normalizer_spec.add_dummy_prefix
        if (
            trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or not (trainer.byte_fallback and model.normalizer_spec.escape_whitespaces)
            or trainer.treat_whitespace_as_suffix
            or any(
                piece.type in (Piece.USER_DEFINED, Piece.UNUSED)
                for piece in model.pieces
            )
        ):
            raise ValueError(
                "needs a unigram or BPE model with byte fallback and no user-defined pieces"
            )
        self._is_bpe = trainer.model_type == TrainerSpec.BPE
        self._scores = {}
        self._byte_ids = {}
        surfaces = []
        # Lexicon states are keyed by the prefix consumed so far. Final states store their output and weight.
        self._lexicon: dict[str, tuple] = {}
        for piece_id, piece in enumerate(model.pieces):
            text = piece.piece.replace(SPACE_MARK, " ")
            if piece.type == Piece.NORMAL:
                self._scores[text] = piece.score
                for prefix_length in range(1, len(text)):
                    self._lexicon.setdefault(text[:prefix_length], ())
                self._lexicon[text] = (
                    text,
                    (piece_id,),
                    0 if self._is_bpe else -piece.score,
                )
                surfaces.append(text.encode())
            elif piece.type == Piece.BYTE:
                self._byte_ids[int(text[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(text[1:-1], 16)]))
            else:
                surfaces.append(
                    trainer.unk_surface.encode() if piece.type == Piece.UNKNOWN else b""
                )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._fallback_weight = (
            0 if self._is_bpe else _UNKNOWN_PENALTY - min(self._scores.values())
        )
        self._may_follow = lru_cache(maxsize=2**18)(self._stay_apart)
        # Safe split points: if no arc consumes a byte pair, every path returns to the start state between them.
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[:, 0x80:0xC0] = False
        for pair in {pair for text in self._scores for pair in pairwise(text.encode())}:
            self._is_cut[pair] = False
        self._known = WordEncoder(self._shortest_path)

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        """Return whether greedy BPE merging, with ties broken leftmost first, yields exactly these two pieces."""
        symbols = [*prev_piece, *piece]
        get_score = self._scores.get
        scores = [
            get_score(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        boundary = len(prev_piece) - 1
        while scores and (best_score := max(scores)) > -math.inf:
            index = scores.index(best_score)
            if index == boundary:
                return False
            boundary -= index < boundary
            symbols[index] += symbols.pop(index + 1)
            del scores[index]
            if index:
                scores[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], -math.inf
                )
            if index < len(scores):
                scores[index] = get_score(
                    symbols[index] + symbols[index + 1], -math.inf
                )
        return len(symbols) == 1 + bool(prev_piece)

    def _arcs(self, text: str, start: int) -> Iterator[tuple]:
        """Yield `(matched text, output ids, weight)` for each lexicon match at `start`."""
        if text[start] not in self._scores:
            yield text[start], tuple(
                self._byte_ids[byte] for byte in text[start].encode()
            ), self._fallback_weight
        for end in range(start + 1, len(text) + 1):
            if (state := self._lexicon.get(text[start:end])) is None:
                return
            if state:
                yield state

    def _shortest_path(self, text: str) -> list[int]:
        """Run Dijkstra's algorithm over (position, grammar state), breaking cost ties by furthest position."""
        queue, visited = [(0, 0, "", None, (), None)], {}
        while True:
            cost, neg_end, piece, prev_piece, ids, prev_state = heappop(queue)
            state = neg_end, piece if self._is_bpe else ""
            if state in visited or (
                self._is_bpe and prev_state and not self._may_follow(prev_piece, piece)
            ):
                continue
            visited[state] = ids, prev_state
            if -neg_end == len(text):
                break
            for next_piece, next_ids, weight in self._arcs(text, -neg_end):
                heappush(
                    queue,
                    (
                        cost + weight,
                        neg_end - len(next_piece),
                        next_piece,
                        piece,
                        next_ids,
                        state,
                    ),
                )
        path = []
        while state:
            ids, state = visited[state]
            path += ids[::-1]
        return path[::-1]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to ids. Segments between split points are independent, so each distinct one is searched once."""
        texts = self.normalise(texts)
        if self._adds_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(pa.string(), len(boundaries) - 1, buffers)
        return expand_words(
            pa.ListArray.from_arrays(
                np.searchsorted(boundaries, text_starts), segments
            ),
            self._known,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        piece_bytes = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(ids.flatten()).fill_null(b"")
        )
        prefix = " " if self._adds_prefix else ""
        texts = pc.binary_join(piece_bytes, b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace").removeprefix(prefix) for text in texts],
            pa.string(),
        )


def _load_validated_model(model_file: str) -> bytes:
    model_bytes = Path(model_file).read_bytes()
    Transducer(model_bytes)
    return model_bytes


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add `ids`, the piece ids of the full `text`, and `lossless`, whether decoding them restores it.

    Encoding is lossy only if the normaliser changes the text, e.g. when it contains `SPACE_MARK`. Null
    and empty texts have no ids and are lossless. Tied merges are applied leftmost first. Rows are
    encoded independently, so duplicates get identical results and nulls in other columns have no
    effect. Existing `ids` and `lossless` columns are replaced, and empty input returns an empty result.
    """
    model = _load_validated_model(model_file)

    def encode(texts: pa.Array) -> pa.StructArray:
        transducer = get_or_build_cached(Transducer, model)
        ids = transducer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(transducer.decode(ids), texts)], ["ids", "lossless"]
        )

    return with_struct_fields(
        docs, map_texts(docs, encode, "ids array<int>, lossless boolean")
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode the `ids` column into `text`, replacing any existing `text` column.

    Null lists, null ids and control pieces decode to empty strings, and invalid UTF-8 to the replacement
    character. An out-of-vocabulary id raises an error. Other columns and duplicate rows pass through.
    """
    model = _load_validated_model(model_file)

    def decode(ids: pa.ListArray) -> pa.Array:
        return get_or_build_cached(Transducer, model).decode(ids)

    return df.withColumn("text", map_values(df, col("ids"), decode, "string"))
