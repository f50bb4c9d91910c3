"""Near-duplicate documents: an exact similarity join on sets of word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Linked sets must share one of their rarest shingles, so only this
prefix of each set is indexed and joined. Documents that meet in the index and
could be long enough for each other form candidate groups; inside a group each
pair that may still change the result passes length, positional and suffix
filters and is then verified once. Pairs never become rows: a group reports
links that span its linked documents, from which components follow.

How many documents hold a shingle is counted exactly, by ranges of hashes. An
estimate would not do: with more data ever more shingles would seem common,
prefixes would fill with shared passages, and candidate groups would merge.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.llm.components import connected_components
from tabsift.llm.hashing import from_planes, mix, sequence_hash, text_slices, to_planes, window_hashes, word_hashes
from tabsift.operators import bloom
from tabsift.session import scratch_path
from tabsift.sources.tables import read_table

#: Bytes of text whose shingles one range of hashes counts, and the shingles that a task deals out together.
RANGE_TEXT, BATCH_SHINGLES = 16 << 20, 2 << 20
#: A shingle that so many documents of such a batch hold is sent once, with their number.
COMMON = 64
#: Stands for "many documents" where a shingle names its document in the batch.
_MANY = 2**16 - 1
_DEALT = ["place", "batch", "docs", "shingles", "counts", "about"]
_DEALT_SQL = "place long, batch long, docs binary, shingles binary, counts binary, about binary"
#: Bytes of prefix shingles that one index range takes.
RANGE_BYTES = 12 << 20
#: Documents of one candidate group, and their shingles, that a verification task compares with as many others.
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 4 << 20
#: Bits of the filter that tells which texts to compare (at most 262,144 words, whatever the data).
FILTER_BITS = 1 << 24


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per text, its row and its distinct shingle hashes; a text of fewer words is one shingle, one without words none."""
    for row, data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets, lower=True)
        hashes, text = window_hashes(words, first, width)
        bounds = np.searchsorted(text, np.arange(len(offsets)))
        for k in range(len(offsets) - 1):
            own = hashes[bounds[k] : bounds[k + 1]]
            if not len(own) and first[k + 1] > first[k]:
                own = sequence_hash(words[first[k] : first[k + 1]])
            yield row + k, np.unique(own)


def _prefix_length(n: np.ndarray, percent: int) -> np.ndarray:
    """A set of ``n`` that shares ``percent`` of itself has one shared shingle among so many, in any order."""
    return n - -(-n * percent // 100) + 1


def _planes(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _unplaned(blobs: list[bytes], kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.concatenate([np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(width, -1).T).view(kind).ravel() for x in blobs])


def _deal_shingles(ranges: int, width: int, batch_shingles: int, common_from: int):
    """Deal the shingles of each batch of documents by hash range, and describe the batch in a row of its own.

    Within its range a shingle is known by 32 bits: counts only order shingles,
    and two that share a key merely share a count. What many documents of the
    batch hold is sent once; the batch's own row remembers by which.
    """
    def deal(number: int, ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(x) for x in sets])
        digests = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets]
        label = pickle.dumps((TaskContext.get().partitionId(), number, ids, digests))
        batch = int.from_bytes(hashlib.blake2b(label, digest_size=7).digest(), "big")
        keys = np.concatenate(sets)
        keys = ((((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)) << np.uint64(32)) | (keys & np.uint64(2**32 - 1))
        order = np.argsort(keys, kind="stable")
        keys, docs = keys[order], np.repeat(np.arange(len(sets)), sizes)[order].astype(np.uint16)
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        held = np.diff(np.r_[starts, len(keys)])
        common = held >= common_from
        in_common = np.repeat(common, held)
        about = (ids, sizes, digests, keys[starts[common]], held[common], docs[in_common])
        counts = np.ones(len(keys), np.uint16)
        docs[starts[common]], counts[starts[common]] = _MANY, held[common]
        sent = ~in_common
        sent[starts[common]] = True
        keys, docs, counts = keys[sent], docs[sent], counts[sent]
        place = (keys >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.r_[True, place[1:] != place[:-1], True]) if len(place) else np.zeros(1, np.int64)
        spans = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        columns = ([_planes(x[s]) for s in spans] for x in (docs, keys.astype(np.uint32), counts))
        return pa.RecordBatch.from_arrays(
            [pa.array([~batch, *place[cuts[:-1]].tolist()], pa.int64()), pa.array([batch] * (1 + len(spans)), pa.int64()),
             *(pa.array([None, *x], pa.binary()) for x in columns), pa.array([pickle.dumps(about), *[None] * len(spans)], pa.binary())], _DEALT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total, ids, sets = 0, 0, [], []
        for batch in batches:
            own = batch.column(0).to_pylist()
            for row, hashes in shingle_sets(batch.column(1), width):
                ids.append(own[row])
                sets.append(hashes)
                total += len(hashes)
                if total >= batch_shingles or len(sets) == _MANY:
                    yield deal(number, ids, sets)
                    number, total, ids, sets = number + 1, 0, [], []
        if sets:
            yield deal(number, ids, sets)

    return run


def _count_range(table: pa.Table) -> pa.Table:
    """Count in how many documents each shingle of one hash range is, and send those of two or more back to their batches."""
    if table["place"][0].as_py() < 0:
        return table  # describes a batch
    docs, keys, counts = (_unplaned(table[c].to_pylist(), kind) for c, kind in (("docs", np.uint16), ("shingles", np.uint32), ("counts", np.uint16)))
    row = np.repeat(np.arange(len(table)), [len(x) // 4 for x in table["shingles"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
    totals = np.add.reduceat(counts[order].astype(np.int64), starts)
    found = np.empty(len(keys), np.int64)
    found[order] = np.repeat(totals, np.diff(np.r_[starts, len(keys)]))
    shared = found > 1
    docs, keys, row, found = docs[shared], keys[shared], row[shared], np.minimum(found[shared], 2**16 - 1).astype(np.uint16)
    cuts = np.searchsorted(row, np.arange(len(table) + 1))
    columns = [pa.array([_planes(x[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()) for x in (docs, keys, found)]
    return pa.table([table["place"], table["batch"], *columns, table["about"]], _DEALT)


def _rare_prefixes(percent: int):
    """Per document of a batch: its set's size and digest, and the prefix by which it can meet others.

    Shingles that no other document has are the rarest. They fill the prefix
    first and meet nobody, so only the shared ones after them are kept.
    """
    def run(table: pa.Table) -> pa.Table:
        described = np.array([x is not None for x in table["about"].to_pylist()])
        ids, sizes, digests, common, held, holders = pickle.loads(table["about"].to_pylist()[int(np.argmax(described))])
        prefixes = [None] * len(ids)
        table = table.filter(pa.array(~described))
        if len(table):
            docs, keys, counts = (_unplaned(table[c].to_pylist(), kind) for c, kind in (("docs", np.uint16), ("shingles", np.uint32), ("counts", np.uint16)))
            place = np.repeat(table["place"].to_numpy().astype(np.uint64), [len(x) // 4 for x in table["shingles"].to_pylist()])
            keys = place << np.uint64(32) | keys
            many = docs == _MANY
            of_common = counts[many][np.argsort(keys[many])]  # every one of them comes back, here in the order of `common`
            docs, keys, counts = np.r_[docs[~many], holders], np.r_[keys[~many], np.repeat(common, held)], np.r_[counts[~many], np.repeat(of_common, held)]
            order = np.lexsort((keys, counts, docs))
            docs, keys = docs[order], mix(keys[order])
            shared = np.bincount(docs, minlength=len(ids))
            taken = np.clip(_prefix_length(sizes, percent) - (sizes - shared), 0, shared)
            first = np.cumsum(shared) - shared
            prefixes = [keys[a : a + n].tobytes() if n else None for a, n in zip(first, taken, strict=True)]
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_shingles": pa.array(sizes, pa.int64()),
                         "digest": pa.array(digests, pa.binary()), "prefix": pa.array(prefixes, pa.binary())})

    return run


def _index_rows(ranges: int):
    """Deal prefix shingles by hash range: (shingle, document, set size), one row per range and batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = [np.frombuffer(x, np.uint64) for x in batch.column("prefix").to_pylist()]
            if not prefixes:
                continue
            row = np.repeat(np.arange(len(prefixes)), [len(x) for x in prefixes])
            shingles = np.concatenate(prefixes)
            order = np.argsort(shingles)
            shingles, row = shingles[order], row[order]
            docs = batch.column("doc_id").to_numpy()[row]
            sizes = batch.column("n_shingles").to_numpy()[row]
            place = ((shingles >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            cuts = np.r_[0, np.flatnonzero(np.diff(place)) + 1, len(place)]
            spans = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(place[s.start]) for s in spans], pa.int64()), *(pa.array([to_planes(x[s]) for s in spans], pa.binary()) for x in (shingles, docs, sizes))],
                ["place", "shingles", "docs", "sizes"])

    return run


def _meetings(percent: int):
    """Chain the documents that hold one shingle by set size, wherever the next larger set is not too large to link."""
    def run(table: pa.Table) -> pa.Table:
        shingles, docs, sizes = (np.concatenate([from_planes(x) for x in table[c].to_pylist()]).view(np.int64) for c in ("shingles", "docs", "sizes"))
        order = np.lexsort((docs, sizes, shingles))
        shingles, docs, sizes = shingles[order], docs[order], sizes[order]
        near = (shingles[1:] == shingles[:-1]) & (100 * sizes[:-1] >= percent * sizes[1:])
        pairs = np.unique(np.stack([docs[:-1][near], docs[1:][near]], 1), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(values)]
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def spanning_links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect every two sets with a chain of linked pairs, by index.

    ``side`` holds -1 to compare all sets with each other, else 0 or 1, and then
    only pairs of different sides are compared. A pair is verified only while
    its two sets are not connected yet, so a group of copies costs one pass.
    """
    sizes = np.array([len(x) for x in sets])
    every = np.sort(np.concatenate(sets))
    shared, held = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
    del every
    shared = shared[np.argsort(held, kind="stable")]  # by rank: from rare to common in this group
    by_hash = np.argsort(shared)
    ranks = [np.sort(by_hash[np.searchsorted(shared, x[np.isin(x, shared)], sorter=by_hash)]) for x in sets]
    flat, kept = np.concatenate(ranks), np.array([len(x) for x in ranks])
    starts, alone = np.cumsum(kept) - kept, sizes - kept
    # shingles that no other set holds are the rarest: they fill the prefix first and never match
    whole = np.array([_prefix_length(int(n), percent) for n in sizes])
    prefix = np.clip(whole - alone, 0, kept)
    last = np.where(prefix > 0, flat[np.clip(starts + prefix - 1, 0, None)] if len(flat) else -1, -1)
    parts = np.zeros((len(sets), 16), np.int32)
    np.add.at(parts, (np.repeat(np.arange(len(sets)), kept), mix(flat.astype(np.uint64)).astype(np.int64) & 15), 1)

    group, links, seen = np.arange(len(sets)), [], np.zeros(len(sets), bool)
    marked = np.zeros(len(shared), bool)
    for i in np.argsort(alone / sizes, kind="stable"):  # central sets first: they link to most others
        seen[i] = True
        other = (group != group[i]) & ~seen
        if side[i] >= 0:
            other = (group != group[i]) & (side != side[i]) & ~seen
        needed = -(-percent * (sizes + sizes[i]) // (100 + percent))  # shared shingles that make a link
        other &= np.minimum(sizes, sizes[i]) >= needed  # length filter
        j = np.flatnonzero(other)
        own = flat[starts[i] : starts[i] + kept[i]]
        if len(j):
            marked[own[: prefix[i]]] = True
            common = _sums(marked[flat[_ragged(starts[j], prefix[j])]].astype(np.int64), prefix[j])
            marked[own[: prefix[i]]] = False
            rest = np.where(last[j] <= last[i], sizes[j] - whole[j], sizes[i] - whole[i])
            j = j[(common > 0) & (common + rest >= needed[j])]  # positional filter
        if len(j):
            j = j[np.minimum(parts[i], parts[j]).sum(1) >= needed[j]]  # suffix filter, on sixteen parts of the sets
        if len(j):
            marked[own] = True
            overlap = _sums(marked[flat[_ragged(starts[j], kept[j])]].astype(np.int64), kept[j])
            marked[own] = False
            j = j[100 * overlap >= percent * (sizes[j] + sizes[i] - overlap)]
        if len(j):
            joined, at = np.unique(group[j], return_index=True)
            links += [(int(i), int(x)) for x in j[at]]
            group[np.isin(group, joined)] = group[i]
            if (group == group[i]).all():
                break
    return links


def _verify(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids, links = table["doc_id"].to_numpy(), []
        if len(ids) > 1:
            sets = [x for _, x in shingle_sets(table["text"], width)]
            within = table["i"][0].as_py() == table["j"][0].as_py()
            side = np.full(len(ids), -1) if within else (table["block"].to_numpy() != table["i"][0].as_py()).astype(int)
            links = spanning_links(sets, side, percent)
        return pa.table({"a": pa.array([ids[x] for x, _ in links], pa.int64()), "b": pa.array([ids[y] for _, y in links], pa.int64())})

    return run


def candidate_texts(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents that are a ``node`` of ``groups``, and few others, found without a shuffle of the texts."""
    nodes = bloom.build(groups, F.col("node"), FILTER_BITS)
    return bloom.probe(docs, F.col("doc_id"), nodes, FILTER_BITS).where("might_contain").select("doc_id", "text")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 75, batch_shingles: int | None = None) -> DataFrame:
    """Per document, its shingle set's size and the smallest ``doc_id`` that links reach.

    Words are runs without ASCII white space, with A-Z in lower case. A set holds
    the distinct ``width``-word shingles; fewer words are one shingle. Two
    documents link when their sets share at least ``percent`` per cent of their
    union. Reads ``doc_id`` and ``text`` alone and returns ``doc_id``,
    ``n_shingles`` and ``component_id``. A NULL or wordless text has an empty set
    and its own component; a row without ``doc_id`` has a NULL component and
    links with nothing. Rows that share a ``doc_id`` share its component.
    ``batch_shingles`` (``BATCH_SHINGLES`` by default) are dealt out together: fewer
    take less memory and more rows, with the same result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    path = scratch_path(spark, "shingle-sets")
    ranges = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_TEXT
    counted = docs.mapInArrow(_deal_shingles(ranges, width, batch_shingles or BATCH_SHINGLES, COMMON), _DEALT_SQL).groupBy("place").applyInArrow(_count_range, _DEALT_SQL)
    counted.groupBy("batch").applyInArrow(_rare_prefixes(percent), "doc_id long, n_shingles long, digest binary, prefix binary").write.parquet(path)
    sets = spark.read.parquet(path)

    # equal sets link with each other and with the same others: the smallest document stands for all
    firsts = sets.where("doc_id IS NOT NULL AND digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first"))
    distinct = sets.join(firsts.select(F.col("first").alias("doc_id"), F.col("digest").alias("of")), "doc_id").where("digest = of")
    distinct = distinct.where("prefix IS NOT NULL")
    ranges = 1 + (sets.agg(F.sum(F.octet_length("prefix"))).first()[0] or 0) // RANGE_BYTES
    index = distinct.select("doc_id", "n_shingles", "prefix").mapInArrow(_index_rows(ranges), "place long, shingles binary, docs binary, sizes binary")
    groups = connected_components(index.groupBy("place").applyInArrow(_meetings(percent), "a long, b long"))

    # a large group is compared block by block, every two blocks in a task of their own
    sizes = sets.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("node")).agg(F.max("n_shingles").alias("n"))
    blocks = groups.join(sizes, "node").groupBy("component").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = groups.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.col("node").alias("doc_id"), "component", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    links = candidate_texts(docs, groups).join(dealt, "doc_id").groupBy("component", "i", "j").applyInArrow(_verify(width, percent), "a long, b long")
    reached = connected_components(links).withColumnsRenamed({"node": "first", "component": "reached"})

    labels = firsts.join(reached, "first", "left").select("digest", F.coalesce("reached", "first").alias("component"))
    return sets.join(labels, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: five-word shingles, similarity of at least 0.75."""
    return similar_documents(read_table(spark, data_dir, "documents"))
