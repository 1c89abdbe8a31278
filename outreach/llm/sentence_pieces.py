"""SentencePiece encoding and decoding of whole texts with numpy.

The vocabulary is one of byte-pair merges. Two neighbouring pieces can stand in an encoding only
if no merge would ever have joined them across their border, so the encoding is the one path
through a text whose neighbours all fit. A Viterbi search finds it: all words of equal length
advance together, substrings are looked up by hash among the sorted pieces, and each position
keeps the piece that ends there as its backpointer. Characters without a piece become bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.llm.batches import blocks
from outreach.llm.tokens import WordEncoder, ids_crc32, tokenizer_file

SPACE = "▁"  # stands for a space in pieces
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEVER = 1 << 40
_SPACE_RANK = 1 << 30  # runs of spaces merge after everything else, from the left


class PieceVocabulary:
    """Pieces of a model file: their order of merging, and the two parts each is merged from."""

    def __init__(self, model: bytes):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.vocab_size()
        texts = [processor.id_to_piece(i) for i in range(size)]
        special = [processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)
                   for i in range(size)]
        self.byte_ids = np.zeros(256, np.int64)
        for i in range(size):
            if processor.is_byte(i):
                self.byte_ids[int(texts[i][3:-1], 16)] = i
        self.ids = {t: i for i, t in enumerate(texts) if not special[i]}
        self.bytes = [bytes([int(t[3:-1], 16)]) if processor.is_byte(i) else
                      b"" if special[i] else t.replace(SPACE, " ").encode()
                      for i, t in enumerate(texts)]
        self.unknown = size
        self.longest = max(map(len, self.ids))
        # Arrays by piece; the last entry is the unknown character, which never merges.
        self.rank = np.full(size + 1, -1, np.int64)
        self.left = np.arange(size + 1)
        self.right = np.arange(size + 1)
        self.reachable = np.ones(size + 1, bool)
        for text, i in self.ids.items():
            if len(text) > 1:
                parts = self.merge(text, stop_at=2)
                self.reachable[i] = len(parts) == 2 and None not in parts and not text.strip(
                    SPACE) == ""
                self.rank[i] = self._rank(text)
                if self.reachable[i]:
                    self.left[i], self.right[i] = (self.ids[p] for p in parts)
        merged = [i for i in self.ids.values() if self.rank[i] >= 0 and self.reachable[i]]
        pair = self.left[merged] * (size + 1) + self.right[merged]
        order = np.argsort(pair)
        self.pairs, self.pair_rank = pair[order], self.rank[merged][order]
        keys = np.array([self.key(t) for t in self.ids], np.uint64)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array(list(self.ids.values()))[order]

    def _rank(self, text: str) -> int:
        return _SPACE_RANK if text.strip(SPACE) == "" else self.ids[text]

    @staticmethod
    def key(text: str) -> int:
        value = 0
        for char in text:
            value = (value * int(_BASE) + ord(char) + 1) % (1 << 64)
        return value

    def merge(self, text: str, stop_at: int = 1) -> list[str]:
        """Joins the neighbours that merge first, again and again; ties go from left to right."""
        parts = list(text)
        while len(parts) > stop_at:
            rank, at = min(((self._rank(a + b), i) for i, (a, b) in enumerate(
                zip(parts, parts[1:])) if a + b in self.ids), default=(0, -1))
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether pieces stay apart as neighbours.

        Merges are undone from the last to the first. At each stage the two parts at the border
        must not merge before one of them merges with its other neighbour.
        """
        fit = np.ones(len(left), bool)
        at = np.arange(len(left))
        left_until = np.full(len(left), _NEVER)
        right_until = np.full(len(left), _NEVER)
        while len(at):
            pair = left * (self.unknown + 1) + right
            found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joins = np.where(self.pairs[found] == pair, self.pair_rank[found], _NEVER)
            apart = ~((joins < left_until) & (joins <= right_until))
            fit[at[~apart]] = False
            left_rank, right_rank = self.rank[left], self.rank[right]
            go = apart & ((left_rank >= 0) | (right_rank >= 0))
            undo_left = left_rank > right_rank
            left_until = np.where(undo_left, left_rank, left_until)[go]
            right_until = np.where(undo_left, right_until, right_rank)[go]
            left, right = (np.where(undo_left, self.right[left], left)[go],
                           np.where(undo_left, right, self.left[right])[go])
            at = at[go]
        return fit


class PieceEncoder(WordEncoder):
    """Encodes and decodes batches of texts with a piece vocabulary."""

    def __init__(self, vocabulary: PieceVocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        sizes = np.array([len(b) for b in vocabulary.bytes])
        self._piece_bytes = np.frombuffer(b"".join(vocabulary.bytes), np.uint8)
        self._piece_ends = np.concatenate(([0], np.cumsum(sizes)))

    def cuts(self, data: np.ndarray) -> np.ndarray:
        return np.flatnonzero((data[1:] == 32) & (data[:-1] != 32)) + 1

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of space-led words."""
        v = self.vocabulary
        words = [w.replace(" ", SPACE) for w in words]
        ids: list[list[int]] = [[]] * len(words)
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if SPACE * 2 in word:
                ids[i] = [n for part in v.merge(word) for n in (
                    [v.ids[part]] if part in v.ids else v.byte_ids[list(part.encode())].tolist())]
            else:
                by_length.setdefault(len(word), []).append(i)
        for length, at in by_length.items():
            chars = np.frombuffer("".join([words[i] for i in at]).encode("utf-32-le"),
                                  "<u4").reshape(-1, length)
            for i, row in zip(at, self._search(chars)):
                ids[i] = row
        return ids

    def _search(self, chars: np.ndarray) -> Iterator[list[int]]:
        """Ids of words of equal length, one row of characters each."""
        v = self.vocabulary
        n, length = chars.shape
        reach = min(v.longest, length)
        hashes = np.zeros((reach, n), np.uint64)  # of the last 1, 2, ... characters
        last = np.full((length + 1, n), -1)  # the piece ending at each position
        size = np.zeros((length + 1, n), np.int64)  # and its length: the backpointer
        for end in range(1, length + 1):
            span = min(end, reach)
            char = chars[:, end - 1].astype(np.uint64) + np.uint64(1)
            hashes[1:span] = hashes[:span - 1] * _BASE + char
            hashes[0] = char
            found = np.minimum(np.searchsorted(v.keys, hashes[:span]), len(v.keys) - 1)
            piece = np.where(v.keys[found] == hashes[:span], v.key_ids[found], -1)
            piece[0] = np.where(piece[0] < 0, v.unknown, piece[0])
            score = np.zeros((span, n), np.int64)
            back, word = np.nonzero((piece >= 0) & v.reachable[piece])
            before = last[end - 1 - back, word]
            fit = before < 0
            fit[~fit] = v.fits(before[~fit], piece[back[~fit], word[~fit]])
            score[back[fit], word[fit]] = back[fit] + 1
            best = score.argmax(axis=0)
            size[end] = best + 1
            last[end] = piece[best, np.arange(n)]
        for word in range(n):
            ids: list[int] = []
            end = length
            while end:
                piece = int(last[end, word])
                if piece == v.unknown:
                    ids.extend(v.byte_ids[list(chr(chars[word, end - 1]).encode())][::-1].tolist())
                else:
                    ids.append(piece)
                end -= int(size[end, word])
            yield ids[::-1]

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and each text's bounds; a space leads every text that isn't empty."""
        led = ["" if not t else " " + t for t in texts.to_pylist()]
        return self.encode(pa.array(led, pa.large_string()), None)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of encoded ids."""
        sizes = self._piece_ends[ids.astype(np.int64) + 1] - self._piece_ends[ids]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        at = np.repeat(self._piece_ends[ids] - ends[:-1], sizes) + np.arange(ends[-1])
        data = self._piece_bytes[at].tobytes()
        edges = ends[bounds].tolist()
        return pa.array([data[a + 1:b].decode(errors="replace") for a, b in zip(edges, edges[1:])],
                        pa.string())


_ENCODERS: dict[int, PieceEncoder] = {}


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its piece ``ids`` and ``decoded``, the text they give back.

    Null and empty texts have no ids and decode to an empty text. Rows are encoded one by one, so
    ids may repeat or be null. Decoding returns the text unchanged, unless it holds the character
    that stands for a space in pieces.
    """
    with open(model_path, "rb") as file:
        vocabulary = PieceVocabulary(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a few MB, fixed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if id(shared.value) not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[id(shared.value)] = PieceEncoder(shared.value)
        encoder = _ENCODERS[id(shared.value)]
        for batch in batches:
            for block in blocks(batch, "text"):
                ids, bounds = encoder.encode_texts(block.column("text"))
                rows = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                                pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), rows, encoder.decode(ids, bounds)],
                    ["doc_id", "ids", "decoded"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id bigint, ids array<int>, decoded string"))


def document_pieces(spark: SparkSession, data_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Piece counts and checksums of all documents, with a digest of the text decoded again."""
    encoded = encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            tokenizer_file(tokenizer_dir, "piece_bpe_32k.model"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            bounds, flat = ids.offsets.to_pylist(), ids.values.to_numpy().astype(np.uint32)
            sums = [ids_crc32(flat[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds), pa.int64()),
                 pa.array(sums, pa.int64()), batch.column("decoded")],
                ["doc_id", "n_tokens", "ids_crc32", "decoded"])

    return encoded.mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_crc32 bigint, decoded string").select(
        "doc_id", "n_tokens", "ids_crc32",
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
