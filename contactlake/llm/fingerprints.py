"""Document fingerprints that survive edits: context-triggered piecewise hashing.

A hash of the last seven bytes decides where a chunk ends, so an edit moves only the borders near
it. Every chunk gives one character. A fingerprint holds the signatures for a block size and for
its double, ``size:signature:signature``; two fingerprints are compared by edit distance
where their block sizes meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactlake.llm.words import Block, blocks, byte_sums, mix

CONTEXT = 7
SIGNATURE = 64
SHARED_RUN = 4
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _signatures(block: Block, rolling: np.ndarray, totals: np.ndarray, scale: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """The signature of every text for its block size.

    A text with more than ``SIGNATURE`` chunks has the rest of it in the last character.
    """
    lengths = np.diff(block.edges)
    last = np.zeros(len(block.data), bool)
    last[block.edges[1:][lengths > 0] - 1] = True
    ends = np.flatnonzero(last | (rolling & np.repeat(sizes - np.uint64(1), lengths) == 0)) + 1
    bounds = np.searchsorted(ends, block.edges, "right")
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    over = np.flatnonzero(np.diff(bounds) > SIGNATURE)
    ends[bounds[over] + SIGNATURE - 1] = block.edges[over + 1]
    letters = ALPHABET[(mix((totals[ends] - totals[starts]) * scale[starts]) >> np.uint64(58)).astype(np.int64)].tobytes()
    return [letters[a : min(b, a + SIGNATURE)] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _block_sizes(block: Block, rolling: np.ndarray) -> np.ndarray:
    """A power of two for every text, so that it has up to about ``SIGNATURE`` chunks.

    Monotonous texts have few different contexts and so few borders; theirs is halved until at
    least half a signature results.
    """
    lengths = np.diff(block.edges)
    sizes = 1 << np.ceil(np.log2(np.maximum(lengths / (SIGNATURE * 0.75), 1))).astype(np.int64)
    borders = np.concatenate([[0], np.cumsum(rolling & np.repeat(sizes - 1, lengths).astype(np.uint64) == 0)])
    for i in np.flatnonzero((np.diff(borders[block.edges]) < SIGNATURE // 4) & (sizes > 1)):
        own = rolling[block.edges[i] : block.edges[i + 1]]
        while sizes[i] > 1 and np.count_nonzero(own & np.uint64(sizes[i] - 1) == 0) < SIGNATURE // 2:
            sizes[i] //= 2
    return sizes.astype(np.uint64)


def fingerprint_block(block: Block) -> list[str]:
    """The fingerprints of the texts in a block."""
    totals, scale = byte_sums(block.data)
    lengths = np.diff(block.edges)
    here = np.arange(len(block.data))
    since = np.maximum(here - (CONTEXT - 1), np.repeat(block.edges[:-1], lengths))
    rolling = mix((totals[1:] - totals[since]) * scale[since])
    sizes = _block_sizes(block, rolling)
    fine = _signatures(block, rolling, totals, scale, sizes)
    coarse = _signatures(block, rolling, totals, scale, sizes * np.uint64(2))
    return [f"{size}:{a.decode()}:{b.decode()}" for size, a, b in zip(sizes.tolist(), fine, coarse)]


def add_fingerprint(df: DataFrame, text: str, out: str, keep_text: bool = True) -> DataFrame:
    """Add the fingerprint of the whole ``text`` in column ``out``; a null text counts as empty.

    Equal texts have equal fingerprints. A column already named ``out`` is replaced.
    """
    kept = [c for c in df.columns if c != out]
    place = kept.index(text)
    returned = [c for c in kept if keep_text or c != text]

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f for block in blocks(batch.column(place)) for f in fingerprint_block(block)]
            columns = [c for i, c in enumerate(batch.columns) if keep_text or i != place]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.string())], [*returned, out])

    schema = "".join(f"`{c}` {df.schema[c].dataType.simpleString()}, " for c in returned)
    return df.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(fingerprint, f"{schema}`{out}` string")


def _alike(a: Column, b: Column) -> Column:
    """One less the edit distance as a share of the longer signature; 0 without a common run."""
    runs = F.sequence(F.lit(1), F.greatest(F.length(a) - (SHARED_RUN - 1), F.lit(1)))
    common = F.exists(runs, lambda i: F.contains(b, F.substr(a, i, F.lit(SHARED_RUN))))
    longest = F.greatest(F.length(a), F.length(b), F.lit(1))
    return F.when(common, 1.0 - F.levenshtein(a, b) / longest).otherwise(0.0)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, 0 to 1; equal ones give 1, null gives null."""
    a, b = F.split(one, ":"), F.split(other, ":")
    size = lambda parts: F.get(parts, F.lit(0)).cast("long")
    part = lambda parts, i: F.get(parts, F.lit(i))
    return (
        F.when(one == other, 1.0)
        .when(size(a) == size(b), F.greatest(_alike(part(a, 1), part(b, 1)), _alike(part(a, 2), part(b, 2))))
        .when(size(a) == 2 * size(b), _alike(part(a, 1), part(b, 2)))
        .when(size(b) == 2 * size(a), _alike(part(a, 2), part(b, 1)))
        .when(one.isNotNull() & other.isNotNull(), 0.0)
    )
