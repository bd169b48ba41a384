"""Removing passages that already occurred earlier in the corpus.

A passage is a window of 20 words. Hashing every window would shuffle the whole corpus several
times over, so the search goes by anchors: eight-word windows at the positions of a difference
cover, the residues 0, 1, 3 and 9 modulo 13. For any two positions there is a shift below 13 that puts
both on the cover, so two equal 20-word windows always share an anchor wherever they lie.

1. Anchors are counted; only those found more than once go on.
2. Around them each document hashes its 20-word windows. The earliest window of every hash stays.
3. Words in the other windows are removed.

Within an Arrow batch repeats are settled in place and one find speaks for them all, so a passage that
a third of the documents share is sent once per batch, not once per document. Finds travel as packed
arrays, one row for each batch and target partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.llm.quality import SPACES
from contactlake.llm.words import Block, blocks, from_planes, mix, planes
from contactlake.session import read_table

PERIOD, COVER = 13, (0, 1, 3, 9)
PASSAGE = 20
ANCHOR = PASSAGE - PERIOD + 1

_ON_COVER = np.isin(np.arange(PERIOD), COVER)


def _places(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """For every word its text in the block and its position there."""
    sizes = np.diff(block.bounds)
    return np.repeat(np.arange(len(block)), sizes), np.arange(len(block.hashes)) - np.repeat(block.bounds[:-1], sizes)


def _anchors(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Hash, row and position of every anchor in the batch."""
    found = []
    for block in blocks(batch.column(1)):
        hashes, whole = block.windows(ANCHOR)
        text, place = _places(block)
        long_enough = np.repeat(np.diff(block.bounds) >= PASSAGE, np.diff(block.bounds))
        at = np.flatnonzero(_ON_COVER[place % PERIOD] & whole & long_enough)
        found.append((hashes[at], block.first + text[at], place[at]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _candidates(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Hash, row and start of every passage that holds one of the anchors listed with its text."""
    listed = batch.column(2)
    offsets, values = listed.offsets.to_numpy(), listed.values.to_numpy()
    found = []
    for block in blocks(batch.column(1)):
        hashes, whole = block.windows(PASSAGE)
        text, place = _places(block)
        first, last = offsets[block.first], offsets[block.first + len(block)]
        owner = np.repeat(np.arange(len(block)), np.diff(offsets[block.first : block.first + len(block) + 1]))
        anchors = values[first:last]
        inside = anchors < np.diff(block.bounds)[owner]
        at = block.bounds[owner[inside]] + anchors[inside]
        # A passage starts up to PASSAGE - ANCHOR words before an anchor that it holds.
        change = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(change, np.maximum(at - (PASSAGE - ANCHOR), block.bounds[owner[inside]]), 1)
        np.add.at(change, at + 1, -1)
        some = np.flatnonzero((np.cumsum(change[:-1]) > 0) & whole)
        found.append((hashes[some], block.first + text[some], place[some]))
    return tuple(np.concatenate(x) for x in zip(*found))


_PARCELS = "parcel int, hashes binary, keys binary, places binary, known_keys binary, known_places binary"
_FOUND = "key long, place int"


def _meet(find: Callable, earliest_stays: bool, parcels: int, width: int) -> Callable:
    """Sort the finds of a batch into ``parcels`` by hash, settling repeats inside the batch.

    With ``earliest_stays`` all but the earliest of one hash are known to be later and only that one goes
    on by its hash. Otherwise all of a repeated hash are known, and the first still goes on for others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            hashes, row, place = find(batch)
            ids, place = batch.column(0).to_numpy()[row.astype(np.int64)], place.astype(np.int32)
            order = np.lexsort((place, ids, hashes)) if earliest_stays else np.argsort(hashes, kind="stable")
            ordered = hashes[order]
            new = np.ones(len(order), bool)
            new[1:] = ordered[1:] != ordered[:-1]
            group = np.cumsum(new) - 1
            if earliest_stays:
                first = order[new][group] if len(order) else order
                later = (ids[order] != ids[first]) | (place[order] != place[first])
            else:
                later = np.bincount(group)[group] > 1 if len(order) else new
            known, goes_on = np.zeros(len(order), bool), np.zeros(len(order), bool)
            known[order], goes_on[order] = later, new
            some = [np.flatnonzero(goes_on), np.flatnonzero(known)]
            deal = [(hashes[some[0]] >> np.uint64(32)) * np.uint64(parcels) >> np.uint64(32), mix(ids[some[1]].astype(np.uint64)) % np.uint64(parcels)]
            bounds = []
            for i in (0, 1):
                sort = np.argsort(deal[i].astype(np.uint32), kind="stable")
                some[i], deal[i] = some[i][sort], deal[i][sort]
                bounds.append(np.searchsorted(deal[i], np.arange(parcels + 1)))
            rows = []
            for parcel in np.flatnonzero(np.diff(bounds[0]) + np.diff(bounds[1])).tolist():
                a, b = (some[i][bounds[i][parcel] : bounds[i][parcel + 1]] for i in (0, 1))
                rows.append((parcel, planes(hashes[a], width), planes(ids[a], 8), planes(place[a], 4), planes(ids[b], 8), planes(place[b], 4)))
            if rows:
                columns = [pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, ["parcel", "hashes", "keys", "places", "known_keys", "known_places"])

    return run


def _settle(earliest_stays: bool, width: int) -> Callable:
    """From the parcels of one partition give (key, place) of all finds that repeat, or that are later."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give = lambda keys, places: pa.RecordBatch.from_arrays([pa.array(keys), pa.array(places)], ["key", "place"])
        hashes, keys, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for batch in batches:
            for _, h, k, p, known_keys, known_places in zip(*(c.to_pylist() for c in batch.columns)):
                hashes.append(from_planes(h, width, np.uint64))
                keys.append(from_planes(k, 8, np.int64))
                places.append(from_planes(p, 4, np.int32))
                if known_keys:
                    yield give(from_planes(known_keys, 8, np.int64), from_planes(known_places, 4, np.int32))
        hashes, keys, places = map(np.concatenate, (hashes, keys, places))
        order = np.lexsort((places, keys, hashes)) if earliest_stays else np.argsort(hashes, kind="stable")
        hashes, keys, places = hashes[order], keys[order], places[order]
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        group = np.cumsum(new) - 1
        if earliest_stays:
            some = (keys != keys[new][group]) | (places != places[new][group]) if len(keys) else new
        else:
            some = np.bincount(group)[group] > 1 if len(keys) else new
        yield give(keys[some], places[some])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the words of the listed passages out of each text, with the white space before them."""
    for batch in batches:
        listed = batch.column(2)
        texts, total, removed = [], [], []
        for block in blocks(batch.column(1)):
            raw = block.data.tobytes()
            for i in range(len(block)):
                low, high = block.bounds[i], block.bounds[i + 1]
                starts = listed[block.first + i].values
                edge, end = block.edges[i], block.edges[i + 1]
                gone = np.zeros(high - low, bool)
                if starts is not None and len(starts):
                    at = starts.to_numpy()
                    at = at[at + PASSAGE <= high - low]
                    change = np.bincount(at, minlength=high - low + 1) - np.bincount(at + PASSAGE, minlength=high - low + 1)
                    gone = np.cumsum(change[:-1]) > 0
                total.append(high - low)
                removed.append(int(gone.sum()))
                if not removed[-1]:
                    texts.append(raw[edge:end])
                    continue
                # Every word goes with the space before it; what follows the last word stays.
                begins = np.concatenate([[edge], block.ends[low : high - 1]])
                stays = np.flatnonzero(~gone)
                runs = np.split(stays, np.flatnonzero(np.diff(stays) > 1) + 1) if len(stays) else []
                kept = b"".join(raw[begins[r[0]] : block.ends[low + r[-1]]] for r in runs)
                texts.append(kept + raw[block.ends[high - 1] : end] if len(stays) else b"")
        yield pa.RecordBatch.from_arrays(
            [batch.column(3), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
            ["rest", "text", "n_words", "n_removed"],
        )


def remove_repeats(df: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Remove every word in a 20-word window whose words also start earlier in the corpus.

    Earlier means a smaller ``doc_id``, or an earlier start in the same document; all windows are
    judged on the texts as given. Returns the columns of ``df`` with the shortened ``text``, plus
    ``n_words`` (before) and ``n_removed``; columns of these names are replaced. A null text becomes
    empty, a null id is the earliest, and rows with one id are one document: equal windows at equal
    places in them keep each other.
    """
    others = [c for c in df.columns if c not in (text, "n_words", "n_removed")]
    rest = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    rows = df.select(F.coalesce(doc_id, F.lit(-(2**63))).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"), rest.alias("rest"))

    def beside_text(found: DataFrame, how: str) -> DataFrame:
        listed = found.groupBy("key").agg(F.collect_list("place").alias("places"))
        return rows.join(listed, "key", how).select("key", "text", F.coalesce("places", F.array().cast("array<int>")).alias("places"), "rest")

    parcels = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def settled(found: DataFrame, find: Callable, earliest_stays: bool, width: int) -> DataFrame:
        dealt = found.mapInArrow(_meet(find, earliest_stays, parcels, width), _PARCELS).repartitionById(parcels, "parcel")
        return dealt.mapInArrow(_settle(earliest_stays, width), _FOUND)

    # An anchor only points to passages to compare, so six bytes of its hash are enough.
    repeated = settled(rows.select("key", "text"), _anchors, earliest_stays=False, width=6)
    later = settled(beside_text(repeated, "inner"), _candidates, earliest_stays=True, width=8)
    kind = rows.schema["rest"].dataType.simpleString()
    done = beside_text(later, "left").mapInArrow(_cut, f"rest {kind}, text string, n_words long, n_removed long")
    place = {c: F.col(f"rest.c{i}") for i, c in enumerate(others)} | {text: F.col("text")}
    return done.select(*[place[c].alias(c) for c in df.columns if c in place], "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are gone, as counts and a digest."""
    done = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.regexp_replace(F.regexp_replace("text", SPACES, " "), "^ | $", "")
    return done.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
