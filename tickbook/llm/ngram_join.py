"""Similarity join of documents on their word shingles, by grouped prefixes.

Two documents are linked when their sets of shingles have a Jaccard similarity
of at least ``percent`` / 100.  With the shingles of all documents in one
common order, rare ones first, linked documents must share a shingle among the
first few of each (their prefixes).  The join therefore

1. counts shingles in a sketch of fixed size, which gives the order;
2. collapses documents with equal sets into a class, and classes with equal
   prefix and size into a group, so that copies are handled once;
3. pairs groups that share a prefix shingle.  Linked sets share more of their
   prefixes the closer they are in size, so both may leave out that many of the
   shingles with the longest lists and still meet in one;
4. expands the remaining groups to their classes and verifies the sets.

Groups that share a shingle are not all paired: first each is verified against
the most central one of its list and the preceding one.  Central groups are those whose prefix
shingles have the longest lists, such as the text that others are edited copies of; copies
resemble it more than each other.  Then only pairs that are still in
different components are left to verify, so a group of thousands of near
copies takes about as many comparisons as it has members, and no link
between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.llm.components import components
from tickbook.llm.rows import with_row_key
from tickbook.llm.textops import mix, small_batches, words
from tickbook.session import shared_dir, shuffles_freed

SHINGLE = 5
_HASH = np.uint64((1 << 48) - 1)
_FACTORS = mix(np.arange(1, SHINGLE + 2, dtype=np.uint64)) | np.uint64(1)
_CELL_BITS = 22
_CELLS = 1 << _CELL_BITS
_BLOCK = 1 << 16
_PARITY = [f"parity{i}" for i in range(8)]  # of a set's shingles in 512 cells, 64 cells a column


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """48-bit hashes of all shingles and the text number of each.

    A text with fewer than ``SHINGLE`` words has its whole sequence as one."""
    hashes, bounds = words(texts)
    count = np.diff(bounds)
    out, doc = [], []
    for size in range(1, SHINGLE + 1):
        of = np.flatnonzero(count >= size if size == SHINGLE else count == size)
        each = count[of] - size + 1
        first = np.repeat(bounds[of] - np.cumsum(each) + each, each) + np.arange(each.sum())
        total = np.full(len(first), size, dtype=np.uint64) * _FACTORS[SHINGLE]
        for i in range(size):
            total += hashes[first + i] * _FACTORS[i]
        out.append(mix(total) & _HASH)
        doc.append(np.repeat(of, each))
    return np.concatenate(out), np.concatenate(doc)


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(48 - _CELL_BITS)).astype(np.int64)


def _pack(counts: np.ndarray) -> bytes:
    return pa.compress(counts.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, _BLOCK * 8, "zstd", asbytes=True), np.int64)


def _counted(batches: Iterator[pa.RecordBatch], cells: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Count cells over a whole task; a row of packed counts for each block of cells that has any."""
    total = np.zeros(_CELLS, dtype=np.int64)
    for found in cells:
        at, count = np.unique(found, return_counts=True)
        total[at] += count
    blocks = [(i, _pack(b)) for i, b in enumerate(total.reshape(-1, _BLOCK)) if b.any()]
    yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in blocks], pa.int32()),
                                      pa.array([b for _, b in blocks], pa.binary())], names=["block", "counts"])


def _collect_counts(counted: DataFrame) -> np.ndarray:
    """The sum of all tasks' counts: an array of fixed size."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[block] = sums.get(block, 0) + _unpack(counts)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()),
                                          pa.array([_pack(x) for x in sums.values()], pa.binary())],
                                         names=["block", "counts"])

    total = np.zeros((_CELLS // _BLOCK, _BLOCK), dtype=np.int64)
    for row in counted.repartition("block").mapInArrow(add, counted.schema).collect():
        total[row["block"]] += _unpack(bytes(row["counts"]))
    return total.ravel()


def _frequency_ranks(texts: DataFrame) -> np.ndarray:
    """For every cell of shingles how far its count stands out, from 0 to 15."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counted(batches, (_cells(_shingles(b.column(0))[0]) for b in small_batches(batches, "text")))

    counts = _collect_counts(texts.select("text").mapInArrow(count, "block int, counts binary"))
    usual = counts.mean() + 5 * np.sqrt(counts.mean()) + 2
    return np.clip(1 + np.log2(np.maximum(counts - usual, 0.5)), 0, 15).astype(np.uint8)


def _sets(texts: pa.Array, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in the common order, and the texts' bounds in them."""
    shingles, doc = _shingles(texts)
    keys = np.sort(doc.astype(np.uint64) << np.uint64(52) | ranks[_cells(shingles)].astype(np.uint64) << np.uint64(48)
                   | shingles)
    keys = keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]
    return keys & _HASH, np.searchsorted(keys >> np.uint64(52), np.arange(len(texts) + 1))


def _digest(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit value for each run of values, the same for the same set."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values + _FACTORS[0]))))
    return mix(sums[ends] - sums[starts] + (ends - starts).astype(np.uint64) * _FACTORS[1]).view(np.int64)


def _describe(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Per document its set's size, class, counts of shingles by their last byte, and parities in smaller cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            values, bounds = _sets(batch.column(1), ranks)
            size = np.diff(bounds)
            doc = np.repeat(np.arange(len(size)), size)
            counts = np.bincount(doc * 256 + (values & np.uint64(255)).astype(np.int64), minlength=256 * len(size))
            data = np.minimum(counts, 255).astype(np.uint8).tobytes()
            cells = 64 * len(_PARITY)
            odd = np.bincount(doc * cells + (values % np.uint64(cells)).astype(np.int64), minlength=cells * len(size)) & 1
            parity = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, len(_PARITY))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size), pa.array(_digest(values, bounds[:-1], bounds[1:])),
                 pa.array([data[i:i + 256] for i in range(0, len(data), 256)], pa.binary()),
                 *(pa.array(column) for column in parity.T)],
                names=["id", "n", "class", "counts", *_PARITY])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {id_type}, n long, class long, counts binary, " + ", ".join(f"{c} long" for c in _PARITY))


def _prefixes(docs: DataFrame, ranks: np.ndarray, percent: int) -> DataFrame:
    """The classes of every group, ``grp, n, class``, with the group's prefix once in each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: set[int] = set()
        classes: set[int] = set()
        for batch in small_batches(batches, "text"):
            values, bounds = _sets(batch.column(0), ranks)
            size = np.diff(bounds)
            prefix = size - (percent * size + 99) // 100 + 1
            group = (_digest(values, bounds[:-1], np.minimum(bounds[:-1] + prefix, bounds[1:])) ^ size).tolist()
            kind = _digest(values, bounds[:-1], bounds[1:]).tolist()
            rows = []
            for i in np.flatnonzero(size).tolist():
                if kind[i] in classes:
                    continue
                classes.add(kind[i])
                tokens = None if group[i] in groups else values[bounds[i]:bounds[i] + prefix[i]].view(np.int64)
                groups.add(group[i])
                rows.append((group[i], size[i], kind[i], tokens))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]),
                                              pa.array(columns[3], pa.list_(pa.int64()))],
                                             names=["grp", "n", "class", "prefix"])

    return docs.select("text").mapInArrow(run, "grp long, n long, class long, prefix array<long>")


def _worth_verifying(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose counts by last byte leave too few common shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, 256) for i in (4, 5))
            n, m = (batch.column(i).to_numpy() for i in (2, 3))
            common = np.minimum(x, y).sum(axis=1, dtype=np.int64)
            full = np.maximum(x.max(axis=1, initial=0), y.max(axis=1, initial=0)) == 255  # counts end there
            enough = (100 + percent) * common >= percent * (n + m)
            yield batch.select([0, 1]).filter(pa.array(full | enough))

    return (pairs.join(classes.select(F.col("class").alias("a"), "n", F.col("counts").alias("x")), "a")
            .join(classes.select(F.col("class").alias("b"), F.col("n").alias("m"), F.col("counts").alias("y")), "b")
            .select("a", "b", "n", "m", "x", "y").mapInArrow(run, "a long, b long"))


def _verify(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those pairs of classes ``a``, ``b`` whose sets are similar enough.

    The texts are read again; a filter of fixed size keeps only sets that may be in a pair."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counted(batches, (b.column(0).to_numpy() & (_CELLS - 1) for b in batches))

    wanted = _collect_counts(ends.mapInArrow(count, "block int, counts binary")) > 0
    no_ranks = np.zeros(_CELLS, np.uint8)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in small_batches(batches, "text"):
            values, bounds = _sets(batch.column(0), no_ranks)
            kind = _digest(values, bounds[:-1], bounds[1:])
            at = [i for i in np.flatnonzero(wanted[kind & (_CELLS - 1)]).tolist() if kind[i] not in seen]
            seen.update(kind[at].tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(kind[at]), pa.array([values[bounds[i]:bounds[i + 1]].tobytes() for i in at], pa.binary())],
                names=["class", "items"])

    sets = (docs.select("text").mapInArrow(fetch, "class long, items binary").join(ends, "class", "left_semi")
            .groupBy("class").agg(F.first("items").alias("items")).checkpoint())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                common = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
                similar.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    return (pairs.join(sets.withColumnsRenamed({"class": "a", "items": "x"}), "a")
            .join(sets.withColumnsRenamed({"class": "b", "items": "y"}), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))


def similar_documents(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``n_shingles`` and ``component_id``, the
    smallest id that can be reached over links.

    Words are runs of characters other than white space, in lower case (A-Z).
    A null or empty text has no shingles and links with nothing, itself its
    component.  Equal sets are linked.  Repeated rows each give a row.  An empty
    table gives none; other columns are ignored.  Sets are told apart by 64-bit values.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    with shuffles_freed(docs.sparkSession):
        ranks = _frequency_ranks(texts)
        described = _describe(texts, ranks).checkpoint()
        classes = described.where("n > 0").select("class", "n", "counts", *_PARITY).distinct()
        lists = _lists(_prefixes(texts, ranks, percent), percent).checkpoint()

        near = _worth_verifying(_near_in_list(lists, percent), classes, percent).checkpoint()
        joined = components(_verify(texts, near, percent), "a", "b").checkpoint()
        left = _worth_verifying(_still_apart(lists, joined, classes, percent), classes, percent).join(near, ["a", "b"], "left_anti")
        whole = _merge(joined, _verify(texts, left.checkpoint(), percent))

    labelled = described.select("id", "n", "class").join(whole.withColumnRenamed("node", "class"), "class", "left") \
        .withColumn("component", F.coalesce("component", "class"))
    lowest = labelled.where("n > 0").groupBy("component").agg(F.min("id").alias("lowest"))
    linked = labelled.where("n > 0").join(lowest, "component").select(
        "id", "n", F.coalesce("lowest", "id").alias("low"))
    return linked.unionByName(labelled.where("n = 0").select("id", "n", F.col("id").alias("low"))).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("low").alias("component_id"))


def _merge(joined: DataFrame, links: DataFrame) -> DataFrame:
    """The components after further links, which are usually few: only components are linked anew."""
    root = joined.select("node", F.col("component").alias("root"))
    ends = (links.join(root.withColumnsRenamed({"node": "a", "root": "x"}), "a", "left")
            .join(root.withColumnsRenamed({"node": "b", "root": "y"}), "b", "left")
            .select(F.coalesce("x", "a").alias("x"), F.coalesce("y", "b").alias("y")))
    above = components(ends, "x", "y").select(
        F.col("node").alias("component"), F.col("component").alias("above")).checkpoint()
    moved = joined.join(above, "component", "left").select("node", F.coalesce("above", "component").alias("component"))
    new = above.select(F.col("component").alias("node"), F.col("above").alias("component"))
    alone = new.join(joined, "node", "left_anti")
    return moved.unionByName(alone)


def one_of_similar(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all columns, without those whose component has one of smaller id.

    Null and empty texts all stay; of repeated rows with a text one stays; an empty table stays empty.
    """
    keyed, key = with_row_key(docs, id_col)
    groups = similar_documents(keyed, percent, key, text_col)
    return keyed.join(groups.where(F.col(key) == F.col("component_id")).select(key), key, "left_semi").drop(key)


def _spare(n: Column, m: Column, percent: int) -> Column:
    """How many common prefix shingles linked sets of sizes ``n`` and ``m`` have beyond one, at least.

    They have ``percent * (n + m) / (100 + percent)`` shingles in common.  Of the
    prefix that ends first, all but those missing in the other set are in both prefixes.
    """
    common = F.ceil(F.lit(percent) * (n + m) / (100 + percent))
    return common - F.ceil(F.lit(percent) * F.greatest(n, m) / 100)


def _lists(prefixes: DataFrame, percent: int) -> DataFrame:
    """For each prefix shingle that several groups share, their classes: ``token, n, place, central, class``.

    ``place`` counts the group's prefix shingles with longer lists, ``central`` adds up the lengths' logarithms.  Classes of one group are a list of their own."""
    postings = prefixes.where("prefix IS NOT NULL").select("grp", "n", F.explode("prefix").alias("token"))
    of_token = Window.partitionBy("token")
    shared = (postings.withColumns({"low": F.min("grp").over(of_token), "high": F.max("grp").over(of_token),
                                    "length": F.count("grp").over(of_token),
                                    "small": F.min("n").over(of_token), "large": F.max("n").over(of_token)})
              .where("low < high").drop("low", "high").distinct())
    longest = Window.partitionBy("grp").orderBy(F.desc("length"), "token")
    n = F.col("n")
    least = F.least(_spare(n, F.greatest("small", F.ceil(n * percent / 100)), percent),
                    _spare(n, F.least("large", F.floor(n * 100 / percent)), percent))
    useful = (shared.withColumns({"place": (F.row_number().over(longest) - 1).cast("long"),
                                  "central": F.sum(F.round(1000 * F.log("length")).cast("long")).over(Window.partitionBy("grp"))})
              .where(F.col("place") >= least - 1)  # sizes in between may round to one less
              .select("grp", "token", "place", "central"))
    members = prefixes.select("grp", "n", "class").distinct().checkpoint()
    several = members.groupBy("grp").count().where("count > 1").select("grp")
    alike = members.join(several, "grp").select(F.col("grp").alias("token"), "n", F.col("n").alias("place"),
                                               F.lit(0).cast("long").alias("central"), "class")
    return useful.join(members, "grp").select("token", "n", "place", "central", "class").unionByName(alike)


def _may_match(percent: int) -> Column:
    """Whether entries ``n, place`` and ``m, at`` of a list can be of linked sets that don't meet in a shorter list."""
    near = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    return near & (F.least("place", "at") >= _spare(F.col("n"), F.col("m"), percent))


def _pairs(found: DataFrame) -> DataFrame:
    return found.select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b")) \
        .where("a < b").distinct()


def _near_in_list(lists: DataFrame, percent: int) -> DataFrame:
    """Each entry with the most central of its list and the one before it in that order."""
    order = Window.partitionBy("token").orderBy(F.desc("central"), "n", "class")
    entry = F.struct(F.col("n").alias("m"), F.col("place").alias("at"), F.col("class").alias("other"))
    near = lists.withColumn("near", F.array(F.first(entry).over(order), F.lag(entry).over(order)))
    return _pairs(near.select("n", "place", "class", F.inline("near")).where(_may_match(percent)))


def _few_differences(percent: int) -> Column:
    """Whether sets of sizes ``n`` and ``m`` can be linked by their parities.

    Each cell of different parity holds a shingle that only one set has.  Linked sets
    have at most ``(100 - percent) / (100 + percent)`` of their shingles on one side only."""
    differ = reduce(Column.__add__, [F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in _PARITY])
    return differ * (100 + percent) <= (F.col("n") + F.col("m")) * (100 - percent)


def _still_apart(lists: DataFrame, joined: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """All pairs of a list's entries that can match and are in different components so far.

    Many texts may share a passage and little else; their parities keep them from being paired."""
    placed = lists.join(joined.withColumnRenamed("node", "class"), "class", "left") \
        .withColumn("component", F.coalesce("component", "class"))
    spread = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("token")
    left = placed.join(spread, "token").join(classes.select("class", *_PARITY), "class").checkpoint()
    right = left.select("token", F.col("n").alias("m"), F.col("place").alias("at"), F.col("class").alias("other"),
                        F.col("component").alias("beyond"), *[F.col(c).alias(f"other_{c}") for c in _PARITY])
    return _pairs(left.join(right, "token").where(
        (F.col("component") < F.col("beyond")) & _may_match(percent) & _few_differences(percent)))
