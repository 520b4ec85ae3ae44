"""Exact Jaccard join of documents on word n-grams.

Two documents link when their sets of distinct n-grams have a Jaccard similarity of
at least ``percent`` / 100. The join never compares all pairs:

1. Documents with equal sets form a class; only its smallest id goes on.
2. Sets are banded by size. In a band, a set is dealt into one group of n-grams more
   than linked sets can differ in n-grams, so linked sets agree on a whole group.
   Each group's digest is a key; sets that share a key meet in a tile.
3. Each set carries a hashed bitmap. Bits set in one bitmap only are n-grams the other
   set lacks, which bounds the overlap from above and rules most pairs out.
4. The pairs left are decided by intersecting their sorted hash arrays.

As components are wanted, sets already connected aren't compared again: the first
round tries each set against the key holder it meets most often, which settles groups of
near copies at a cost in proportion to their size. Later rounds try the rest. Similar sets
share many keys, so keys with the same smallest id make one tile, and a pair is proposed only
in the tile of the smallest such id that it has in common: once. Refused pairs don't return.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components
from ratewise.llm.tables import join_narrow, map_batches, staged
from ratewise.llm.words import blocks, mix, shingle_hashes, text_buffers, word_hashes

#: Ratio between the ends of a size band; near 1.5 the number of keys is smallest.
BAND_RATIO = 1.5
#: Sets in a tile; a larger one is split into pairs of blocks.
TILE_ROWS = 1024
#: Partners a set may propose in one tile, by round; the last round proposes all.
PARTNERS = (1, 1 << 30)
#: Least and most bits of a bitmap, which has eight or more for each n-gram where it may.
BITS = (1024, 1 << 18)


def _band_tops(largest: int) -> np.ndarray:
    """Largest set size of each band, up to the band that holds ``largest``."""
    tops = [1]
    while tops[-1] < largest:
        tops.append(max(tops[-1] + 1, int(tops[-1] * BAND_RATIO)))
    return np.array(tops)


def _distinct(grams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's hashes and drop repeats."""
    grams = grams.copy()
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        grams[start:stop].sort()
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = grams[1:] != grams[:-1]
    starts = bounds[:-1]
    fresh[starts[starts < bounds[1:]]] = True
    return grams[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]


def _sets(column: pa.Array, n_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """For blocks of texts: their sorted distinct n-gram hashes, each text's bounds, and the block's range."""
    data, ends = text_buffers(column)
    for low, high in blocks(ends):
        yield *_distinct(*shingle_hashes(*word_hashes(data, ends, low, high), n_words)), low, high


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _profile(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    """Size and 128-bit digest of each text's set."""
    for batch in batches:
        sizes, first, second = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
        for grams, bounds, low, high in _sets(batch.column("text"), n_words):
            sizes[low:high] = np.diff(bounds)
            first[low:high] = _sums(mix(grams + np.uint64(1)), bounds).view(np.int64)
            second[low:high] = _sums(mix(grams + np.uint64(2)), bounds).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, (sizes, first, second))], ["id", "n", "d1", "d2"])


def group_keys(grams: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all sets, and for each key the set it belongs to.

    Linked sets share a key unless they are equal. Of linked sets, neither holds more
    than ``(100 - percent) / percent`` times its size in n-grams on which the two
    differ, and the smaller one is in the larger one's band or a lower one.
    """
    sizes = np.diff(bounds)
    tops = _band_tops(int(sizes.max(initial=1)))
    own = np.searchsorted(tops, sizes)
    keys, owners = [], []
    for step in range(len(tops)):
        band = own - step
        # A set also enters the lower bands that its smallest partner can be in.
        member = np.flatnonzero((band >= 0) & (sizes > 0) & (-(-percent * sizes // 100) <= tops[np.maximum(band, 0)]))
        if not len(member):
            break
        band = band[member]
        groups = tops[band] * (100 - percent) // percent + 1
        member, band, groups = (x[groups > 1] for x in (member, band, groups))
        if not len(member):
            continue
        base = np.concatenate([[0], np.cumsum(groups)])
        size = sizes[member]
        at = np.arange(size.sum()) + np.repeat(bounds[member] - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
        dealt = mix(grams[at] ^ np.uint64(0x5851F42D4C957F2D))
        slot = (dealt % np.repeat(groups, size).astype(np.uint64)).astype(np.int64) + np.repeat(base[:-1], size)
        digests = np.zeros(base[-1], np.uint64)
        np.add.at(digests, slot, mix(dealt))
        filled = np.bincount(slot, minlength=base[-1]) > 0
        owner = np.repeat(np.arange(len(member)), groups)
        # Sets can agree on empty groups alone only if they leave that many empty.
        empty = np.bincount(owner[~filled], minlength=len(member))
        risky = empty >= groups - np.minimum(size * (100 - percent) // percent, groups - 1)
        keep = filled | risky[owner]
        number = np.arange(base[-1]) - base[:-1][owner]
        digest = mix(digests + mix((band[owner] << 32 | number).astype(np.uint64)))
        keys.append(digest[keep])
        owners.append(member[owner[keep]])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def _keys(batches: Iterator[pa.RecordBatch], n_words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for grams, bounds, low, _ in _sets(batch.column("text"), n_words):
            keys, owners = group_keys(grams, bounds, percent)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("id").take(pa.array(low + owners))], ["key", "id"])


def _bitmap(grams: np.ndarray) -> bytes:
    """One bit for each hash, in a power of two of bits within ``BITS``."""
    width = min(BITS[1], max(BITS[0], 1 << int(8 * len(grams) - 1).bit_length()))
    bits = np.zeros(width, dtype=bool)
    bits[(grams & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def _arrays(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    """The sorted hash array and the bitmap of each text."""
    for batch in batches:
        for grams, bounds, low, high in _sets(batch.column("text"), n_words):
            parts = [grams[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            hashes, bits = pa.array([x.tobytes() for x in parts], pa.binary()), pa.array([_bitmap(x) for x in parts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(low, high - low), hashes, bits], ["id", "hashes", "bits"])


def _folded(bits: list[np.ndarray], width: int) -> np.ndarray:
    """Bitmaps brought to one width; halving a bitmap by OR gives the one of half as many buckets."""
    rows = np.zeros((len(bits), width // 8), np.uint8)
    for i, raw in enumerate(bits):
        rows[i] = np.bitwise_or.reduce(raw.reshape(-1, width // 8), axis=0)
    return rows.view(np.uint64)


def _in_common(owner: np.ndarray, key: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` sets share a key, from (owner, key) rows, by products of indicator blocks."""
    _, key, times = np.unique(key, return_inverse=True, return_counts=True)
    owner, key = owner[times[key] > 1], key[times[key] > 1]
    shared = np.zeros((n, n), dtype=bool)
    if len(key):
        key = np.unique(key, return_inverse=True)[1]
        for low in range(0, int(key.max()) + 1, TILE_ROWS):
            inside = (key >= low) & (key < low + TILE_ROWS)
            held = np.zeros((n, TILE_ROWS), np.float32)
            held[owner[inside], key[inside] - low] = 1
            shared |= held @ held.T > 0
    return shared


def _overlaps(sizes: np.ndarray, bits: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Upper bounds of the n-grams that the sets of each pair share, at the smaller width of the two bitmaps."""
    widths = np.array([len(x) * 8 for x in bits])
    bound = np.zeros(pairs.shape[1], np.int64)
    narrow = widths[pairs].min(axis=0)
    for width in np.unique(narrow).tolist():
        wide = np.flatnonzero(widths >= width)
        rows = _folded([bits[i] for i in wide], width)
        chosen = np.flatnonzero(narrow == width)
        for part in np.array_split(chosen, len(chosen) * width // (1 << 26) + 1):
            i, j = pairs[:, part]
            x, y = (rows[np.searchsorted(wide, side)] for side in (i, j))
            lacking, extra = (np.bitwise_count(u & ~v).sum(1, dtype=np.int64) for u, v in ((x, y), (y, x)))
            bound[part] = np.minimum(sizes[i] - lacking, sizes[j] - extra)
    return bound


def propose_pairs(members: pa.StructArray, home: int, across: bool, percent: int, partners: int) -> tuple[np.ndarray, bool]:
    """Pairs of a tile's sets in different components whose bitmaps allow a link.

    A pair whose sets also share a key of a tile with a smaller ``home`` is left to that
    tile, and pairs tried before are left out. Each set proposes its ``partners`` most
    promising ones; the flag tells whether any were left out. With ``across``, only sets of
    different blocks are compared.
    """
    ids, sizes, component, block = (members.field(name).to_numpy() for name in ("id", "n", "component", "block"))
    n = len(ids)
    keys, tried = members.field("keys"), members.field("tried")
    owner = np.repeat(np.arange(n), keys.value_lengths().to_numpy())
    key, at_home = keys.flatten().field("key").to_numpy(), keys.flatten().field("home").to_numpy()
    here, before = at_home == home, at_home < home
    open_ = _in_common(owner[here], key[here], n) & ~_in_common(owner[before], key[before], n)
    open_ &= component[:, None] != component
    if across:
        open_ &= block[:, None] != block
    order = np.argsort(ids)
    who, other = np.repeat(np.arange(n), tried.value_lengths().to_numpy()), tried.flatten().to_numpy()
    place = order[np.minimum(np.searchsorted(ids, other, sorter=order), n - 1)]
    known = ids[place] == other
    open_[who[known], place[known]] = open_[place[known], who[known]] = False
    pairs = np.stack(np.nonzero(np.tril(open_)))
    overlap = _overlaps(sizes, [np.frombuffer(x.as_buffer(), np.uint8) for x in members.field("bits")], pairs)
    union = sizes[pairs].sum(axis=0) - overlap
    fits = 100 * overlap >= percent * union
    pairs, share = pairs[:, fits], overlap[fits] / union[fits]
    best = np.lexsort([-share, pairs[0]])
    pairs = pairs[:, best]
    rank = np.arange(len(best)) - np.searchsorted(pairs[0], pairs[0])
    return ids[pairs[:, rank < partners]], bool((rank >= partners).any())


def _propose(batches: Iterator[pa.RecordBatch], percent: int, partners: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for members, home, across in zip(batch.column("members"), batch.column("home").to_pylist(), batch.column("across").to_pylist()):
            (a, b), more = propose_pairs(members.values, home, across, percent, partners)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array([more] * len(a), pa.bool_())], ["a", "b", "more"])


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sorted hash arrays intersect enough."""
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left"), batch.column("right")):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
            both = np.sort(np.concatenate([x, y]), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= percent * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def shingle_arrays(texts: DataFrame, n_words: int) -> DataFrame:
    """(id, hashes, bits) of texts with a long id."""
    return map_batches(texts.select("id", "text"), partial(_arrays, n_words=n_words), "id long, hashes binary, bits binary")


def verified_links(pairs: DataFrame, arrays: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, written once."""
    left = join_narrow(arrays.select(F.col("id").alias("a"), F.col("hashes").alias("left")), pairs, "a")
    right = join_narrow(arrays.select(F.col("id").alias("b"), F.col("hashes").alias("right")), pairs.select("b").distinct(), "b", "left_semi")
    both = left.join(right, "b")
    return staged(map_batches(both.select("a", "b", "left", "right"), partial(_linked, percent=percent), "a long, b long"), "verified")


def _open_tiles(meetings: DataFrame, components: DataFrame, tried: DataFrame, arrays: DataFrame, sizes: DataFrame) -> DataFrame:
    """Tiles of sets that share a key but aren't yet connected."""
    rows = meetings.join(components, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    by_key = rows.groupBy("key").agg(
        F.count("*").alias("n_sets"), F.min("component").alias("low"), F.max("component").alias("high"), F.min("id").alias("home"),
        F.bit_xor(F.xxhash64("id")).alias("same"), F.sum(F.xxhash64(F.lit(1), "id").cast("decimal(38,0)")).alias("also"),
    )
    # Of the keys shared by exactly the same sets, one is enough.
    shared = by_key.where("low < high").groupBy("n_sets", "same", "also").agg(F.min(F.struct("key", "home")).alias("first")).select("first.*")
    held = staged(rows.join(shared, "key"), "open_keys")
    places = held.select("home", "id").distinct()
    blocks_ = places.groupBy("home").agg(F.ceil(F.count("*") / (TILE_ROWS // 2)).cast("int").alias("n_blocks"))
    placed = places.join(blocks_, "home").withColumn("block", F.pmod(F.xxhash64(F.lit(2), "id"), "n_blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    # A set has no more keys than n-grams, and no more tried partners than keys and tiles.
    known = held.groupBy("id", "component").agg(F.collect_list(F.struct("home", "key")).alias("keys"))
    known = known.join(tried.groupBy(F.col("a").alias("id")).agg(F.collect_list("b").alias("tried")), "id", "left")
    known = known.withColumn("tried", F.coalesce("tried", F.array().cast("array<long>"))).join(arrays.select("id", "bits"), "id").join(sizes, "id")
    members = F.collect_list(F.struct("id", "n", "component", "block", "bits", "keys", "tried")).alias("members")  # TILE_ROWS or so
    grouped = placed.join(known, "id").groupBy("home", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")).agg(members)
    return grouped.where(F.size("members") > 1).select("members", "home", (F.col("x") != F.col("y")).alias("across"))


def meeting_components(meetings: DataFrame, arrays: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """(id, component) after trying all sets that share a key.

    ``meetings`` has (key, id, leader) for each key of each set, the leader being the key's
    smallest id.
    """
    often = meetings.where("leader < id").groupBy("id", "leader").agg(F.count("*").alias("times"))
    first = often.groupBy(F.col("id").alias("a")).agg(F.max(F.struct("times", (-F.col("leader")).alias("b"))).alias("most"))
    tried = staged(first.select("a", (-F.col("most.b")).alias("b")), "pairs")
    links = verified_links(tried, arrays, percent)
    components = connected_components(links)
    for partners in PARTNERS:
        tiles = _open_tiles(meetings, components, tried, arrays, sizes)
        pairs = staged(map_batches(tiles, partial(_propose, percent=percent, partners=partners), "a long, b long, more boolean"), "pairs")
        found = verified_links(pairs.select("a", "b"), arrays, percent)
        if not found.isEmpty():
            links = staged(links.union(found), "links")
            components = connected_components(links)
        if pairs.where("more").isEmpty():
            break
        tried = tried.union(pairs.select("a", "b"))
    return components


def jaccard_components(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", n_words: int = 3, percent: int = 90
) -> DataFrame:
    """Sets and link components of all documents.

    Returns one row per document row: the id column, ``n_shingles`` (size of its set of
    distinct ``n_words``-word n-grams) and ``component_id``, the smallest id that links
    lead to. Words end at white space and are compared with A-Z lower-cased. A text
    with fewer words than ``n_words`` has its whole word sequence as its only n-gram.
    A null or blank text has none, and its row is a component of its own. Repeated
    rows are linked like copies. Ids are whole numbers; rows with a null id get a null
    component and link nothing. Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = staged(map_batches(texts, partial(_profile, n_words=n_words), "id long, n long, d1 long, d2 long"), "sets")
    known = profiles.where("n > 0 and id is not null")
    classes = staged(known.groupBy("n", "d1", "d2").agg(F.min("id").alias("class_id")), "first_of_class")  # written, so that Spark can split a large class
    members = staged(
        profiles.join(classes, ["n", "d1", "d2"], "left").select("id", "n", F.coalesce("class_id", "id").alias("class_id")), "classes"
    )
    skipped = members.where("id is null or n = 0 or id <> class_id").select("id").distinct()
    unique = join_narrow(texts.where("id is not null"), skipped, "id", "left_anti")
    keys = map_batches(unique, partial(_keys, n_words=n_words, percent=percent), "key long, id long")
    by_key = Window.partitionBy("key")
    met = keys.select("key", "id", F.min("id").over(by_key).alias("leader"), F.max("id").over(by_key).alias("last"))
    meetings = staged(met.where("leader < last").select("key", "id", "leader"), "meetings")
    arrays = staged(shingle_arrays(join_narrow(texts, meetings.select("id").distinct(), "id", "left_semi"), n_words), "arrays")
    components = meeting_components(meetings, arrays, members.where("id = class_id").select("id", "n").distinct(), percent)
    placed = members.join(components.withColumnRenamed("id", "class_id"), "class_id", "left")
    return placed.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "class_id").alias("component_id"))
