"""Audits how the sources of each language differ in the terms they use.

Comparing every pair of sources term by term would price the same two frequencies over and
over: most terms are rare, so few different counts occur. Instead the terms are rows of an
indicator matrix with one column for each (source, frequency) that occurs. The matrix times
its transpose counts, for every two columns, the terms that have both: all joint frequency
tables of all pairs of sources at once. Each cell is then priced once.

The product is taken in blocks of terms with similar totals, which have few columns. Terms
that a source lacks have no column; what they add follows from the number of terms that
each source has at each frequency.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.tables import map_batches, staged

#: Shares are whole numbers of this many parts.
PARTS = 1_000_000_000
#: Characters between terms: all of ASCII but letters.
GAPS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Columns of the matrix that are multiplied at once; bounds the memory of a product.
TILE = 1024
#: Rows (term, source) in a block of terms.
BLOCK_ROWS = 4096


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term by language and source, and the documents that hold it."""
    for batch in batches:
        words = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), GAPS)
        terms = pc.list_flatten(words).dictionary_encode()
        row = pc.list_parent_indices(words).to_numpy().astype(np.int64)
        lang, source = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
        n_sources, n_terms = max(1, len(source.dictionary)), max(1, len(terms.dictionary))
        group = lang.indices.to_numpy().astype(np.int64) * n_sources + source.indices.to_numpy()
        in_document, times = np.unique(row * n_terms + terms.indices.to_numpy(), return_counts=True)
        cell, place = np.unique(group[in_document // n_terms] * n_terms + in_document % n_terms, return_inverse=True)
        n = np.zeros(len(cell), np.int64)
        np.add.at(n, place, times)
        group = cell // n_terms
        keys = [(lang, group // n_sources), (source, group % n_sources), (terms, cell % n_terms)]
        found = pa.RecordBatch.from_arrays(
            [*(x.dictionary.take(pa.array(at)) for x, at in keys), pa.array(n), pa.array(np.bincount(place, minlength=len(cell)))],
            ["lang", "source", "term", "n", "docs"],
        )
        yield found.filter(pc.not_equal(found.column("term"), ""))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(PARTS * (count + 1) / (total + terms)), exactly."""
    wide = [x.cast("decimal(19,0)") for x in (count + 1, total + terms)]
    return F.lit(1) + F.call_function("div", F.lit(PARTS).cast("decimal(10,0)") * wide[0], wide[1])


def _price(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _prices(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def joint_prices(term: np.ndarray, source: np.ndarray, p: np.ndarray, absent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all ordered pairs of different sources, what the terms that both have add to the price.

    Rows are (term, source, share p, the share of an absent term in that source). What a
    term adds is its price less what is counted for it as absent from either source.
    """
    columns, column = np.unique(np.stack([source, p, absent]), axis=1, return_inverse=True)
    column, row = column.ravel(), np.unique(term, return_inverse=True)[1]
    n_sources, n_terms = int(source.max()) + 1, int(row.max()) + 1
    total = {}
    tiles = []
    for low in range(0, columns.shape[1], TILE):
        inside = (column >= low) & (column < low + TILE)
        tile = np.zeros((n_terms, min(TILE, columns.shape[1] - low)), np.float32)  # exact: counts stay below 2 ** 24
        tile[row[inside], column[inside] - low] = 1
        tiles.append((low, tile))
    for low, left in tiles:
        for start, right in tiles:
            table = left.T @ right
            i, j = np.nonzero(table)
            a, b = columns[:, i + low], columns[:, j + start]
            other = a[0] != b[0]
            count, a, b = table[i, j].astype(np.int64)[other], a[:, other], b[:, other]
            price = _prices(a[1], b[1]) - _prices(a[1], b[2]) - _prices(a[2], b[1]) + _prices(a[2], b[2])
            pair, place = np.unique(a[0] * n_sources + b[0], return_inverse=True)
            value = np.zeros(len(pair), np.int64)
            np.add.at(value, place, count * price)
            for key, more in zip(pair.tolist(), value.tolist()):
                total[key] = total.get(key, 0) + more
    pairs = np.array(list(total), np.int64)
    return pairs // n_sources, pairs % n_sources, np.array(list(total.values()), np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by language and term, in tables that never part the rows of a term."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]).combine_chunks() if held else table
        lang, term = held["lang"], held["term"]
        last = pc.and_(pc.equal(lang, lang[-1]), pc.equal(term, term[-1]))
        cut = pc.index(last, True).as_py()
        if cut:
            yield held.slice(0, cut)
            held = held.slice(cut)
    if held:
        yield held


def _joint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batch for batch in batches if batch.num_rows):
        for lang in pc.unique(block["lang"]):
            part = block.filter(pc.equal(block["lang"], lang)).combine_chunks()
            terms, sources = (part[name].combine_chunks().dictionary_encode() for name in ("term", "source"))
            a, b, value = joint_prices(terms.indices.to_numpy(), sources.indices.to_numpy().astype(np.int64), part["p"].to_numpy(), part["absent"].to_numpy())
            names = sources.dictionary
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.as_py()] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(value)],
                ["lang", "source", "item", "value"],
            )


def _pair_values(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) of every ordered pair of different sources of a language."""
    # Terms with similar totals lie together, so that a block has few different shares.
    dealt = kept.select("lang", "total", "term", "source", "p", "absent").repartitionByRange("lang", "total", "term")
    both = map_batches(dealt.sortWithinPartitions("lang", "total", "term"), _joint, "lang string, source string, item string, value long", BLOCK_ROWS)
    levels = staged(kept.groupBy("lang", "source", "p", "absent").agg(F.count("*").alias("n_at")), "levels")
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("missing"))
    met = levels.join(other, "lang").where("source <> item")
    # Terms of one source alone: once seen from that source, once from the other.
    own = met.select("lang", "source", "item", (F.col("n_at") * (_price(F.col("p"), F.col("missing")) - _price(F.col("absent"), F.col("missing")))).alias("value"))
    others = met.select(
        "lang", F.col("item").alias("source"), F.col("source").alias("item"),
        (F.col("n_at") * (_price(F.col("missing"), F.col("p")) - _price(F.col("missing"), F.col("absent")))).alias("value"),
    )
    pairs = groups.join(other, "lang").where("source <> item")
    neither = pairs.select("lang", "source", "item", F.coalesce(F.col("n_terms") * _price(F.col("absent"), F.col("missing")), F.lit(0)).alias("value"))
    return both.union(own).union(others).union(neither).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(
    documents: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least_documents: int = 3, top: int = 200
) -> DataFrame:
    """How far each source is from the others of its language, and which terms set it apart.

    Terms are runs of letters and of characters beyond ASCII, with A-Z lower-cased; a
    language keeps those in at least ``least_documents`` of its documents. A term's share
    ``p`` of a source, or of the language, is smoothed by one occurrence and counted in
    whole billionths plus one. The price of p against q is floor((p - q)^2 / q).

    Returns (lang, source, part, item, value, rank), ranked by falling value, then item:

    * part ``pair``: every other source of the language, with the prices of all kept terms
      against that source's shares added up;
    * part ``term``: the ``top`` terms that occur in the source and have a larger share
      there than in the language, with their prices against the language's shares.

    Null texts, languages and sources count as empty strings. A source without any kept
    term takes part; if its language has none either, its values are 0. Repeated rows count
    as often as they occur. Other columns are ignored.
    """
    rows = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))))
    counted = map_batches(rows, _count_terms, "lang string, source string, term string, n long, docs long")
    counts = staged(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term_counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents)
    terms = staged(terms.select("lang", "term", "total"), "kept_terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("lang_total"))
    found = counts.select("lang", "source", "term", "n").join(terms, ["lang", "term"])
    sums = found.groupBy("lang", "source").agg(F.sum("n").alias("n_all"))
    groups = rows.select("lang", "source").distinct().join(langs, "lang", "left").join(sums, ["lang", "source"], "left")
    groups = groups.select("lang", "source", F.coalesce("n_terms", F.lit(0)).alias("n_terms"), "lang_total", F.coalesce("n_all", F.lit(0)).alias("n_all"))
    absent = F.when(F.col("n_terms") > 0, _share(F.lit(0), F.col("n_all"), F.col("n_terms")))
    groups = staged(groups.withColumn("absent", absent), "sources")
    kept = found.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("n_all"), F.col("n_terms")))
    kept = staged(kept.withColumn("q", _share(F.col("total"), F.col("lang_total"), F.col("n_terms"))), "shares")

    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    pair = _pair_values(kept, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked)
    apart = kept.where("p > q").select("lang", "source", F.col("term").alias("item"), _price(F.col("p"), F.col("q")).alias("value"))
    term = apart.select("lang", "source", F.lit("term").alias("part"), "item", "value", ranked).where(F.col("rank") <= top)
    return pair.union(term)
