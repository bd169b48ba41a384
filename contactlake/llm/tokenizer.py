"""Byte-level byte-pair encoding with a given rank file, and decoding.

A text is cut by the split pattern; each piece starts as single bytes, and the neighbouring pair
of the lowest rank, leftmost first, is merged until none is left. A segment tree over the piece's
byte positions holds the lowest (rank, position) of every span: its root is the next merge, and a
merge changes two pairs and removes one, each a walk from leaf to root. Many pieces run side by
side in NumPy arrays. Token ids are stored as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.session import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.iinfo(np.int64).max
TREE_CELLS = 1 << 20
BLOCK_CHARS = 1 << 20
KNOWN_PIECES = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairs:
    """Encoder for one rank table; every single byte has to be a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that joins each pair, or ``NO_PAIR``; a missing side is -1."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.merged[at], NO_PAIR)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece."""
        out = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[i] = whole.to_bytes(4, "little")
            elif piece:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, members in by_width.items():
            step = max(1, TREE_CELLS // width)
            for start in range(0, len(members), step):
                some = members[start : start + step]
                for i, ids in zip(some, self._merge([pieces[i] for i in some], width)):
                    out[i] = ids
        return out

    def _merge(self, pieces: list[bytes], width: int) -> Iterator[bytes]:
        """Merge pieces of up to ``width`` bytes, a power of two."""
        n = len(pieces)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        length = np.array([len(p) for p in pieces])
        place = np.arange(width)
        # One column more than positions: neighbours beyond either end read and write there.
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width] = np.where(place < length[:, None], self.bytes[raw], -1)
        after = np.tile(np.minimum(place + 1, width), (n, 1))
        before = np.tile(np.where(place > 0, place - 1, width), (n, 1))
        after, before = np.pad(after, ((0, 0), (0, 1)), constant_values=width), np.pad(before, ((0, 0), (0, 1)), constant_values=width)
        tree = np.full((n, 2 * width), NO_PAIR, np.int64)
        rank = self._rank(ids[:, :width], ids[:, 1:])
        tree[:, width:] = np.where(rank < NO_PAIR, rank * width + place, NO_PAIR)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        def update(row: np.ndarray, at: np.ndarray) -> None:
            """Set the leaves of positions ``at`` to their present pair and renew the way up."""
            rank = self._rank(ids[row, at], ids[row, after[row, at]])
            node = at + width
            tree[row, node] = np.where(rank < NO_PAIR, rank * width + at, NO_PAIR)
            while width > 1 and node[0] > 1:
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        row = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(row):
            token, left = np.divmod(tree[row, 1], width)
            right = after[row, left]
            beyond = after[row, right]
            ids[row, left], ids[row, right] = token, -1
            after[row, left] = beyond
            before[row, beyond] = left
            update(row, right)
            update(row, left)
            previous = before[row, left]
            some = previous < width
            if some.any():
                update(row[some], previous[some])
            row = row[tree[row, 1] < NO_PAIR]
        for i in range(n):
            yield ids[i][ids[i] >= 0].astype("<u4").tobytes()


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text: str = "text", out: str = "token_ids") -> DataFrame:
    """Replace ``text`` by its token ids in the binary column ``out``; other columns stay.

    No string is treated as a special token. A null or empty text has no ids.
    """
    others = [c for c in df.columns if c not in (text, out)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        pairs, split, known = BytePairs(ranks), regex.compile(PATTERN).findall, {}
        for batch in batches:
            ids, waiting, size = [], [], 0
            texts = batch.column(0)
            for i in range(len(texts)):
                waiting.append(split(texts[i].as_py() or ""))
                size += len(waiting[-1])
                if size > BLOCK_CHARS // 8 or i == len(texts) - 1:
                    new = list(set().union(*waiting).difference(known))
                    known.update(zip(new, pairs.encode([piece.encode() for piece in new])))
                    ids += [b"".join(map(known.__getitem__, pieces)) for pieces in waiting]
                    waiting, size = [], 0
                    if len(known) > KNOWN_PIECES:
                        known.clear()
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(ids, pa.binary())], [*others, out])

    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in others)
    ordered = df.select(F.col(text).cast("string"), *[F.col(f"`{c}`") for c in others])
    return ordered.mapInArrow(encode, f"{schema}{', ' if schema else ''}`{out}` binary")


def decode_texts(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the binary column ``out`` with the bytes that the token ids stand for; null gives no bytes."""
    kept = [c for c in df.columns if c != out]
    place = kept.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: text for text, rank in ranks.items()}.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*kept, out])

    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept)
    return df.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(decode, f"{schema}, `{out}` binary")


def token_digests(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return the digests of both.

    ``rank_file`` is a path on the machine that plans the job; by default it is the multilingual
    50k table in the folder that the environment variable TOKENIZER_DIR names.
    """
    import os

    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return decode_texts(encoded, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
