"""Byte passages that also stand in an earlier document, found exactly.

Suffixes of a whole corpus do not fit one machine, so equal strings are first brought together.
Every string of the minimum length contains one k-mer whose hash is the smallest in it, its anchor,
and equal strings have equal anchors. A document is thus a row of anchors, each with the stretch of
text (its context) whose strings it stands for; rows are dealt out by anchor.

Where whole contexts are equal, nothing else has to be looked at. Contexts that only share their
anchor may still share strings: for these a Burrows-Wheeler transform is built per task, and its
intervals are expanded breadth-first by one preceding byte at a time. After ``length`` rounds each
interval holds exactly the places of one string of that length, and the search stops.

Where a common passage ends, every document goes on differently, so one anchor can have a context in
each of them. Contexts of such crowded anchors are cut into their single strings, which are dealt out
by their own hash. A sample tells which anchors are crowded; it moves work, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfin.llm import text as tx
from sparkfin.llm.store import stored

LENGTH, ANCHOR = 50, 20
#: Contexts are transformed together up to about this many bytes.
TRANSFORM_BYTES = 3_000_000
#: Bytes of text whose contexts one task judges.
TASK_BYTES = 8_000_000
#: An anchor is crowded from about this many different contexts; one document in ``SAMPLED`` is looked at.
CROWD, SAMPLED = 2_000, 50
_SIDE = (LENGTH - ANCHOR) // 2
_PLACE_BITS = np.uint64(31)
_DECIDED = 128


def _smallest(key: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        key, span = np.minimum(key[:-span], key[span:]), span * 2
    return np.minimum(key[:len(key) - (width - span)], key[width - span:]) if span < width else key


def anchors(data: np.ndarray, offsets: np.ndarray, crowded: np.ndarray):
    """Anchor key, context hash, row, first string and number of strings of every context.

    The key holds 40 bits of the anchor's hash and 12 bits each for the text on its left and right.
    Each string of a ``crowded`` anchor is a context of its own, with its own hash as the key.
    """
    n = len(data)
    empty = np.zeros(0, np.int64)
    if n < LENGTH:
        return empty.astype(np.uint64), empty.astype(np.uint64), empty, empty, empty
    sums = tx.byte_hashes(data)
    hashes = tx.span_hash(sums, slice(0, n - ANCHOR + 1), slice(ANCHOR, n + 1))
    low = np.uint64((1 << int(_PLACE_BITS)) - 1)
    place = (_smallest((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), LENGTH - ANCHOR + 1) & low).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(place)]
    whole = np.arange(len(place)) + LENGTH <= offsets[1:][row]
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (whole[1:] != whole[:-1]) | (row[1:] != row[:-1])
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(place)))
    start, count = start[whole[start]], count[whole[start]]
    row, place = row[start], place[start]
    context = tx.mix(tx.span_hash(sums, start, start + count + LENGTH - 1) + (place - start).astype(np.uint64))
    left = tx.span_hash(sums, np.maximum(place - _SIDE, offsets[row]), place + ANCHOR)
    right = tx.span_hash(sums, place, np.minimum(place + ANCHOR + _SIDE, offsets[row + 1]))
    key = (hashes[place] >> np.uint64(24) << np.uint64(24)) | (left >> np.uint64(52) << np.uint64(12)) | (right >> np.uint64(52))
    split = np.isin(key >> np.uint64(24), crowded)
    if split.any():
        size = count[split]
        single = np.repeat(start[split] - np.cumsum(size) + size, size) + np.arange(size.sum())
        string = tx.span_hash(sums, single, single + LENGTH)
        key, context = np.append(key[~split], string), np.append(context[~split], tx.mix(string))
        row, start = np.append(row[~split], np.repeat(row[split], size)), np.append(start[~split], single)
        count = np.append(count[~split], np.ones(len(single), np.int64))
    return key, context, row, start - offsets[row], count


def _heads(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def crowded_anchors(texts: DataFrame) -> np.ndarray:
    """Anchors that, going by a sample of the documents, have very many different contexts."""
    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in tx.pieces(batches):
            key, context, *_ = anchors(data, offsets, np.zeros(0, np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array((key >> np.uint64(24)).astype(np.int64)), pa.array(context.view(np.int64))], ["anchor", "context"])

    found = (texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).mapInArrow(sampled, "anchor long, context long")
             .distinct().groupBy("anchor").count().where(F.col("count") >= CROWD // SAMPLED).select("anchor").toArrow())
    return np.sort(found.column("anchor").to_numpy()).astype(np.uint64)


def context_rows(texts: DataFrame, crowded: np.ndarray) -> DataFrame:
    """One row per context and place; copies in later documents of the same piece are decided at once.

    Rows are to be dealt out by the key without its lowest 24 bits.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in tx.pieces(batches):
            key, context, row, start, count = anchors(data, offsets, crowded)
            doc = batch.column("doc_id").to_numpy()[row]
            order = np.lexsort((doc, context, key))
            key, context, doc, start, count = key[order], context[order], doc[order], start[order], count[order]
            head = np.flatnonzero(_heads(key, context))
            later = doc > np.repeat(doc[head], np.diff(np.append(head, len(doc))))
            key[later] = tx.mix(context[later] + start[later].astype(np.uint64) + doc[later].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (key.view(np.int64), context.view(np.int64), doc, start << 8 | count | later * _DECIDED)],
                ["key", "context", "doc_id", "place"])

    return texts.mapInArrow(rows, "key long, context long, doc_id long, place long")


def _shared(group: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Which members have the same ``side`` as another member of their group."""
    order = np.lexsort((side, group))
    head = _heads(group[order], side[order])
    alone = head & np.append(head[1:], True)
    result = np.empty(len(group), bool)
    result[order] = ~alone
    return result


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans covered because an earlier document has the whole context, and contexts left open."""
    parts = list(batches)
    if not parts:
        return
    key, context, doc, place = (np.concatenate([b.column(k).to_numpy() for b in parts]) for k in range(4))
    done = (place & _DECIDED) > 0
    place = place & ~_DECIDED
    known = [(doc[done], place[done])]
    key, context, doc, place = key[~done].view(np.uint64), context[~done], doc[~done], place[~done]
    anchor = key >> np.uint64(24)
    order = np.lexsort((place, doc, context, anchor))
    key, anchor, context, doc, place = key[order], anchor[order], context[order], doc[order], place[order]
    head = np.flatnonzero(_heads(anchor, context))
    size = np.diff(np.append(head, len(doc)))
    later = doc > np.repeat(doc[head], size)
    known.append((doc[later], place[later]))
    alike = _shared(anchor[head], (key[head] >> np.uint64(12)) & np.uint64(4095)) | _shared(anchor[head], key[head] & np.uint64(4095))
    alike = np.repeat(alike, size) & ~later  # every place of the first document that has the context
    for is_open, (d, p), a in ((False, [np.concatenate(x) for x in zip(*known)], None), (True, (doc[alike], place[alike]), anchor[alike])):
        yield pa.RecordBatch.from_arrays([pa.array(d), pa.array(p), pa.array(np.zeros(len(d), np.int64) if a is None else a.astype(np.int64)),
                                          pa.array(np.full(len(d), is_open))], ["doc_id", "place", "anchor", "open"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each open context."""
    for batch, data, offsets in tx.pieces(batches):
        lists = batch.column("places")
        at = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        places, anchor = (lists.flatten().field(k).to_numpy() for k in (0, 1))
        start = offsets[at] + (places >> 8)
        raw = data.tobytes()
        texts = [raw[a:b] for a, b in zip(start.tolist(), (start + (places & 127) + LENGTH - 1).tolist())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(at)), pa.array(places), pa.array(anchor), pa.array(texts, pa.binary())],
                                         ["doc_id", "place", "anchor", "context"])


def common_strings(symbols: np.ndarray, length: int) -> np.ndarray:
    """For each place, the number of its interval: places with equal ``length`` next symbols share one.

    ``symbols`` are byte values plus one, with 0 after each text. Places whose string occurs once get
    -1. Sorting tells the suffixes apart by prefixes of doubling length; the last prefix no longer than
    ``length`` gives the first intervals. These grow by one preceding symbol per round, and single
    places drop out.
    """
    n = len(symbols)
    depth = min(7, length)
    padded = np.concatenate([symbols.astype(np.uint64), np.zeros(8, np.uint64)])
    rank = np.zeros(n, np.uint64)
    for k in range(depth):
        rank = (rank << np.uint64(9)) | padded[k:n + k]
    order = np.argsort(rank)
    head = _heads(rank[order])
    known, start = depth, head
    while depth < length:  # only suffixes that are still alike have to be sorted further
        known, start = depth, head
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(head)
        alike = np.flatnonzero(~(head & np.append(head[1:], True)))
        place = order[alike]
        follow = np.where(place + depth < n, rank[np.minimum(place + depth, n - 1)], 0)
        both = (rank[place] << 32) | follow
        by = np.argsort(both)
        order[alike] = place[by]
        head = head.copy()
        head[alike] = _heads(both[by])
        depth *= 2
    inverse = np.empty(n, np.int32)
    inverse[order] = np.arange(n, dtype=np.int32)
    ends = np.append(0, np.cumsum(symbols == 0))
    whole = ends[np.minimum(order + known, n)] == ends[order]  # no string runs over the end of its text
    interval = np.where(whole & ~(start & np.append(start[1:], True)), np.cumsum(start, dtype=np.int32), 0)
    places = np.flatnonzero(interval)
    after = inverse[np.minimum(order[places] + 1, n - 1)]  # where the suffix without its first symbol stands
    for _ in range(length - known):
        follow, within = interval[after], interval[places]
        new = np.ones(len(places), bool)
        new[1:] = (follow[1:] != follow[:-1]) | (within[1:] != within[:-1])
        kept = (follow > 0) & ~(new & np.append(new[1:], True))
        interval[places] = np.where(kept, np.cumsum(new), 0)
        places, after = places[kept], after[kept]
    result = np.full(n, -1, np.int64)
    result[order[places]] = interval[places]
    return result


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of open contexts whose strings also stand in an earlier document's context."""
    parts = [batch for batch in batches if batch.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    table = table.sort_by([("anchor", "ascending"), ("doc_id", "ascending")]).combine_chunks()
    data, offsets = tx.text_bytes(table.column("context").chunk(0))
    anchor, doc, place = (table.column(k).to_numpy() for k in ("anchor", "doc_id", "place"))
    group = np.append(np.flatnonzero(_heads(anchor)), len(anchor))
    at = 0
    while at < len(group) - 1:  # contexts of one anchor stay together
        to = max(at + 1, int(np.searchsorted(offsets[group], offsets[group[at]] + TRANSFORM_BYTES, "right")) - 1)
        lo, hi = group[at], group[to]
        at = to
        size = np.diff(offsets[lo:hi + 1])
        text = np.repeat(np.arange(hi - lo), size + 1)
        symbols = np.insert(data[offsets[lo]:offsets[hi]].astype(np.uint16) + 1, np.cumsum(size), 0)
        interval = common_strings(symbols, LENGTH)
        found = np.flatnonzero(interval >= 0)
        found = found[np.argsort(interval[found], kind="stable")]
        if not len(found):
            continue
        owner = doc[lo:hi][text[found]]
        head = np.flatnonzero(_heads(interval[found]))
        least = np.minimum.reduceat(owner, head)
        later = np.sort(found[owner > np.repeat(least, np.diff(np.append(head, len(found))))])
        if not len(later):
            continue
        new = np.ones(len(later), bool)
        new[1:] = (np.diff(later) > 1) | (text[later[1:]] != text[later[:-1]])
        head = np.flatnonzero(new)
        of = text[later[head]]
        start = (place[lo:hi][of] >> 8) + later[head] - (np.cumsum(size + 1) - size - 1)[of]
        count = np.diff(np.append(head, len(later)))
        yield pa.RecordBatch.from_arrays([pa.array(doc[lo:hi][of]), pa.array(start << 8 | count)], ["doc_id", "place"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and touching spans of each document as one."""
    for batch in batches:
        lists = batch.column("places")
        row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        place = lists.flatten().to_numpy()
        order = np.lexsort((place, row))
        row, start = row[order], place[order] >> 8
        stop = start + (place[order] & 127) + LENGTH - 1
        base = row.astype(np.int64) << 32  # keeps the running maximum within its document
        reach = np.maximum.accumulate(stop + base) if len(row) else stop
        new = np.ones(len(row), bool)
        new[1:] = start[1:] + base[1:] > reach[:-1]
        head = np.flatnonzero(new)
        last = np.append(head[1:], len(row)) - 1
        spans = pa.StructArray.from_arrays([pa.array(start[head]), pa.array((reach - base)[last])], names=["start", "stop"])
        ends = np.searchsorted(row[head], np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), spans)], ["doc_id", "spans"])


def repeated_spans(documents: DataFrame) -> DataFrame:
    """doc_id and spans: the byte ranges of its UTF-8 text covered by strings of ``LENGTH`` bytes that
    also start in a document with a smaller doc_id.

    Ranges are merged and in order. Only documents with such ranges are returned; null, empty and
    short texts have none. Rows that repeat a doc_id do not count as earlier than one another.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # A stated number of partitions keeps adaptive execution from merging them by their small compressed size.
    tasks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TASK_BYTES + 1
    judged = stored(context_rows(texts, crowded_anchors(texts))
                    .repartition(tasks, F.shiftright("key", 24)).mapInArrow(_judge, "doc_id long, place long, anchor long, open boolean"), "anchors")
    open_ = judged.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("place", "anchor")).alias("places"))
    expanded = (texts.join(stored(open_, "open-contexts"), "doc_id")
                .mapInArrow(_contexts, "doc_id long, place long, anchor long, context binary")
                .repartition(tasks, "anchor").mapInArrow(_expand, "doc_id long, place long"))
    covered = judged.where("not open").select("doc_id", "place").unionByName(expanded)
    return (covered.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
            .mapInArrow(_merge, "doc_id long, spans array<struct<start: long, stop: long>>"))


def without_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and the remaining bytes (``kept``)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in tx.pieces(batches):
            lists = batch.column("spans").fill_null([])
            count = lists.value_lengths().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), count)
            start, stop = (lists.flatten().field(k).to_numpy() + offsets[row] for k in (0, 1))
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, start, 1)
            np.add.at(change, stop, -1)
            keep = np.cumsum(change[:-1]) == 0
            ends = np.append(0, np.cumsum(keep))[offsets].astype(np.int64)
            kept = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(data[keep])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(offsets) - np.diff(ends)), pa.array(count.astype(np.int64)), kept.cast(pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .join(stored(spans, "repeated-spans"), "doc_id", "left")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
