"""N-gram Jaccard join by vertical partitioning.

A document is the set of its word n-grams, each a 64-bit hash.  The order of
all hashes is cut into fragments, the same for all documents of about one
size.  Two sets whose Jaccard similarity reaches the threshold differ in at
most ``(1 - threshold) / threshold`` of the smaller set's members, and there are
more fragments than that, so some fragments are equal in both.  Only documents
that such fragments tie together are compared: their common n-grams are counted
fragment by fragment and summed per pair.  As linked documents have several equal
fragments, each may leave out its most frequent ones; so a passage that many
documents quote doesn't tie these together.

Equal sets are reduced to one before anything is compared, so thousands of
copies cost as much as one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.graph import connected_components
from hirelens.llm.idfilter import key_filter, may_hold
from hirelens.llm.textbytes import U, mix, text_bytes, text_slices, word_hashes
from hirelens.sources.tables import pin

_GROWTH = 1.5
_SIGNED = "doc_id long, n_shingles long, name long, marks array<long>, lengths array<int>, spares array<int>"
#: A comparison holds two blocks, each of about so many sets and n-grams.
BLOCK_SETS, BLOCK_SHINGLES = 1000, 2_000_000


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted hashes.

    A text of fewer words is one shingle of all its words; one without words has none.
    """
    hashes, limits = word_hashes(*text_bytes(texts))
    factors = mix(np.arange(101, 101 + width, dtype=U)) | U(1)
    rolled = np.zeros(max(0, len(hashes) - width + 1), U)
    for i in range(width):
        rolled += hashes[i : i + len(rolled)] * factors[i]
    rolled = mix(rolled)
    for lo, hi in zip(limits[:-1].tolist(), limits[1:].tolist()):
        if hi - lo >= width:
            yield np.unique(rolled[lo : hi - width + 1])
        elif hi > lo:
            yield mix((hashes[lo:hi] * factors[: hi - lo]).sum(keepdims=True) + U(hi - lo))
        else:
            yield hashes[:0]


def _level_edges(largest: int = 1 << 40) -> list[int]:
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, int(edges[-1] * _GROWTH)))
    return edges


_EDGES = np.array(_level_edges())


def _differ(n: int, percent: int) -> int:
    """The most n-grams in which a set of ``n`` can differ from a linked set that is no smaller."""
    return n * (100 - percent) // percent


def _spare(percent: int) -> float:
    """The share of extra fragments that outnumbers the fragments left empty by chance."""
    each = percent / max(1, 100 - percent)
    return next(x / 20 for x in range(2, 40) if x / (20 + x) > 1.3 * math.exp(-each / (1 + x / 20)))


def signatures(shingles: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """The signatures of a set for each way it is cut, and how many of these it can spare.

    Any two sets that reach the threshold have a cut in which they share more signatures than either can spare.
    A fragment's signature stands for all its members; empty fragments have none.
    Should so many be empty that linked sets might agree in these alone, the set is
    cut again in another order, as then its partner is, until enough have members.
    """
    n = len(shingles)
    level = int(np.searchsorted(_EDGES, n, side="right")) - 1
    found = []
    for at in (level, level - 1):
        # A pair meets at the smaller set's level, so a set also takes the level below if partners may lie there.
        if at < level and (at < 0 or (_EDGES[level] - 1) * 100 < percent * n):
            continue
        most = _differ(int(_EDGES[at + 1]) - 1, percent)
        parts = 1 + int(most * (1 + _spare(percent))) if most else 1
        order, turn = shingles, 0
        while True:
            part = ((order >> U(32)) * U(parts)) >> U(32)
            starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            name = U((at * 1_000_003 + turn) * 0x9E3779B97F4A7C15 % (1 << 64))
            marks = mix(np.add.reduceat(mix(order), starts) + mix(part[starts] + name))
            sure = len(starts) - min(most, _differ(n, percent))
            found.append((marks, max(0, sure - 1)))
            if sure > 0:
                break
            turn += 1
            order = np.sort(mix(shingles + U(turn)))
    return found


def _name(shingles: np.ndarray) -> int:
    """A 64-bit name that equal sets share."""
    return int(mix(shingles + U(1)).sum().view(np.int64)) if len(shingles) else 0


def _lists(rows: list, kind: pa.DataType) -> pa.ListArray:
    ends = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int64), *rows]).astype(np.int64), kind))


def _signed(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = list(shingle_sets(part.column("text"), width))
                cuts = [signatures(s, percent) if len(s) else [] for s in sets]
                marks = [np.concatenate([np.empty(0, np.int64), *(m.view(np.int64) for m, _ in c)]) for c in cuts]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(map(_name, sets), pa.int64()),
                        _lists(marks, pa.int64()), _lists([[len(m) for m, _ in c] for c in cuts], pa.int32()),
                        _lists([[spare for _, spare in c] for c in cuts], pa.int32()),
                    ],
                    names=["doc_id", "n_shingles", "name", "marks", "lengths", "spares"],
                )

    return run


def _marks_in(wanted: Broadcast):
    """The (mark, name, cut, spare) rows whose mark may be in the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(at, 1000) for batch in batches for at in range(0, batch.num_rows, 1000)):
            name, marks, lengths, spares = (part.column(c) for c in ("name", "marks", "lengths", "spares"))
            values = marks.flatten().to_numpy()
            at = np.flatnonzero(may_hold(wanted.value, values))
            # The cut that a mark is of, counted over all rows, then the row of that cut.
            cut = np.searchsorted(np.cumsum(lengths.flatten().to_numpy()), at, side="right")
            first = lengths.offsets.to_numpy() - lengths.offsets[0].as_py()
            row = np.searchsorted(first, cut, side="right") - 1
            columns = values[at], name.to_numpy()[row], cut - first[row], spares.flatten().to_numpy()[cut]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                names=["mark", "name", "cut", "spare"],
            )

    return run


def _tied(held: DataFrame) -> DataFrame:
    """Edges (u, v) between sets that share a signature, without the most frequent ones that each set can spare.

    All sets leave out signatures in the same order, so of those that two linked sets share the rarest stays in both.
    """
    ties = pin(held.distinct())
    holders = ties.groupBy("mark").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    common_first = Window.partitionBy("name", "cut").orderBy(F.desc("holders"), F.desc("mark"))
    ranked = ties.join(holders, "mark").withColumn("rank", F.row_number().over(common_first))
    kept = pin(ranked.where("rank > spare").select("mark", "name"))
    shared = kept.groupBy("mark").agg(F.min("name").alias("v"), F.max("name").alias("last")).where("v < last")
    return kept.join(shared, "mark").select(F.col("name").alias("u"), "v")


def _sets_of(width: int, wanted: Broadcast):
    """The shingle sets of the documents whose id may be in the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = may_hold(wanted.value, batch.column("doc_id").to_numpy())
            for part in text_slices(batch.filter(pa.array(hit))):
                sets = list(shingle_sets(part.column("text"), width))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(_name, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["name", "shingles"],
                )

    return run


def link_sets(sets: list[np.ndarray], percent: int, width: int = 4096) -> np.ndarray:
    """Which pairs reach the threshold, as a matrix.

    The common n-grams are counted by fragments of ``width`` n-grams, each a small
    matrix product, and the counts are summed per pair.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(n), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate(([True], values[1:] != values[:-1]))
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1  # an n-gram of one set alone adds to no pair
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.concatenate(([0], np.diff(column) > 0))) if len(column) else column
    common = np.zeros((n, n), np.float32)
    fragments = np.searchsorted(column, np.arange(0, column[-1] + 1 + width, width)) if len(column) else []
    for lo, hi in zip(fragments[:-1], fragments[1:]):
        held = np.zeros((n, width), np.float32)
        held[owner[lo:hi], column[lo:hi] % width] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    linked = common * (100 + percent) >= percent * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(linked, False)
    return linked


def _smallest_linked(linked: np.ndarray) -> np.ndarray:
    """For each row the first row that links lead to."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label[None, :], len(label)).min(axis=1)
        nxt = np.minimum(label, near)
        nxt = nxt[nxt]
        if (nxt == label).all():
            return label
        label = nxt


def _compare_groups(percent: int):
    """Compare the sets of each group; the rows of a group follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, out = None, [], []

        def finish() -> None:
            if len(rows) > 1:
                names, blocks, copies, larger, sets = zip(*rows)
                linked = link_sets(list(sets), percent)
                # Each pair counts in one group only: that of its blocks and of its smaller size class.
                blocks, larger = np.array(blocks), np.array(larger)
                linked &= ~(larger[:, None] & larger[None, :])
                if key[-2] != key[-1]:
                    linked &= blocks[:, None] != blocks[None, :]
                out.extend(zip(names, (names[i] for i in _smallest_linked(linked)), (linked @ np.array(copies)).tolist()))

        def packed() -> pa.RecordBatch:
            columns = [pa.array([row[i] for row in out], pa.int64()) for i in range(3)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, names=["name", "first", "links"])

        for batch in batches:
            for row in zip(*batch.columns):  # one row at a time, as sets are large
                *group, name, block, copies, larger, shingles = (x.as_py() for x in row)
                if group != key:
                    finish()
                    key, rows = group, []
                rows.append((name, block, copies, larger, np.frombuffer(shingles, U)))
            if len(out) > 10_000:
                yield packed()
        finish()
        yield packed()

    return run


def _dealt(near: DataFrame, percent: int) -> DataFrame:
    """Deal each component's sets to groups of like size, and these to blocks that fit in memory.

    Linked sets are of one size class or of neighbouring ones, so a set joins the group of its own class and, as a
    ``larger`` member, that of the class below.
    """
    step = 1.001 * max(math.log(100 / percent), 0.01)  # a little wide, so that rounding can't part a pair
    own = F.floor(F.log("n_shingles") / step).cast("int")
    classed = near.withColumn("own", own).withColumn("size_class", F.explode(F.array(F.col("own"), F.col("own") - 1)))
    weight = F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)
    blocks = classed.groupBy("component", "size_class").agg(F.ceil(weight).cast("int").alias("blocks"))
    return (
        classed.withColumn("larger", F.col("size_class") < F.col("own")).drop("own")
        .join(blocks, ["component", "size_class"])
        .withColumn("block", F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int"))
    )


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Compare all sets of a component, one pair of blocks at a time."""
    paired = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", "size_class", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"),
        "name", "block", "copies", "larger", "shingles",
    )
    grouped = paired.repartition("component", "size_class", "a", "b").sortWithinPartitions("component", "size_class", "a", "b", "name")
    return pin(grouped.mapInArrow(_compare_groups(percent), "name long, first long, links long"))


def jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored.
    Returns for each row its ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to, its own included) and ``links`` (the number
    of rows that it links with).  Words are separated by blanks, tabs and line
    ends; A-Z count as lower case.  Null, empty and blank texts have an empty
    set and link with nothing.  Rows without an id are left out.
    ``percent`` is 70 to 100: below that, fragments get too small to tell texts apart.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must be 70 to 100")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signed = pin(rows.mapInArrow(_signed(width, percent), _SIGNED))
    sets = (
        signed.where("n_shingles > 0")
        .groupBy("name")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.max("n_shingles").alias("n_shingles"))
    )

    # Sets that share a signature may be linked; each is tied to the signature's smallest set.
    # Counting comes first, as few signatures occur twice and only these need their sets beside them.
    repeated = signed.select(F.explode("marks").alias("mark")).groupBy("mark").count().where("count > 1").select("mark")
    held = signed.select("name", "marks", "lengths", "spares").mapInArrow(
        _marks_in(key_filter(repeated)), "mark long, name long, cut int, spare int"
    )
    near = connected_components(_tied(held))

    near = pin(_dealt(near.withColumnRenamed("node", "name").join(sets, "name"), percent))
    found = rows.mapInArrow(_sets_of(width, key_filter(near.select("doc_id"))), "name long, shingles binary")
    links = _links(found.join(near, "name").dropDuplicates(["name", "size_class"]), percent)

    merged = connected_components(links.select(F.col("name").alias("u"), F.col("first").alias("v")))
    merged = merged.withColumnRenamed("node", "name").join(sets.select("name", "doc_id"), "name")
    lowest = merged.groupBy("component").agg(F.min("doc_id").alias("lowest"))
    linked = links.groupBy("name").agg(F.sum("links").alias("links")).join(
        merged.join(lowest, "component").select("name", "lowest"), "name"
    )
    groups = (
        sets.join(linked, "name", "left")
        .where("copies > 1 or lowest is not null")
        .select("name", F.coalesce("lowest", "doc_id").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    return signed.join(groups, "name", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"), F.coalesce("links", F.lit(0)).alias("links")
    )


def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns as they are, without all but the first of each group of near copies.

    The smallest ``doc_id`` stays.  Rows without an id stay, and so do texts without words.  Rows that repeat
    an id stay or go together.
    """
    groups = jaccard_groups(docs, width, percent)
    others = pin(groups.where("component_id < doc_id").select(F.col("doc_id").alias("_copy")).distinct())
    return docs.join(others, docs["doc_id"] == others["_copy"], "left_anti")


def run_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return jaccard_groups(spark.read.parquet(f"{root}/documents.parquet"), width=3, percent=90)
