"""Find benchmark items inside training documents.

Containment search: an item is found in a document that holds at least 80 %
of the item's distinct five-word shingles, however long the document is. Items
are partitioned by their number of shingles n, and each partition keeps its
own MinHash size: the floor(0.2 n) + 1 smallest shingle hashes of an item. A
document that holds 80 % of the item lacks at most floor(0.2 n) of its
shingles, so it must hold one of these; the search therefore misses nothing,
and a long document is looked up with its own shingles only. Candidates are
verified by counting the shared shingles exactly.

The whole path runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.llm.storage import free_name, numbered, saved, saved_alone, table

SHINGLE_WORDS = 5
BROADCAST_SHINGLES = 1_000_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")


def shingle_hashes(text: Column, *widths: int) -> Column:
    """Distinct hashes of the lower-cased shingles of a text, of as many words as each of ``widths``.

    A text with fewer words is one shingle, with the hash that its words have
    as a shingle of their own number; a text without words, or null, has none.
    """
    words = _words(text)

    def of_width(codes: Column, width: int) -> Column:
        starts = F.slice(codes, F.lit(1), F.greatest(F.size(codes) - (width - 1), F.least(F.size(codes), F.lit(1))))
        return F.transform(starts, lambda _, at: F.xxhash64(*[F.get(codes, at + step) for step in range(width)]))

    def shingles(codes: Column) -> Column:
        return F.array_distinct(F.concat(*[of_width(codes, width) for width in widths]))

    # each array binds what is inside it, so a text is split, and a word hashed, once
    codes = F.transform(F.array(words), lambda found: F.transform(found, lambda word: F.xxhash64(word)))
    return F.transform(codes, shingles)[0]


def _sized(small: DataFrame) -> DataFrame:
    """Send a stored table of hashes to every task only if it is known to be small."""
    return F.broadcast(small) if small.count() <= BROADCAST_SHINGLES else small


def find_items(documents: DataFrame, items: DataFrame, percent: int = 80, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, item_id, shared, n_shingles): items of which a document holds ``percent`` or more.

    Items of equal shingle sets are reported once, by their smallest item_id.
    Items without words are found nowhere. An item shorter than a shingle is
    one shingle of its own width, and documents are searched for shingles of
    that width too. Documents without an id are
    searched like others; rows that share an id count as one document.
    """
    sets = (
        items.select(F.col("item_id"), F.array_sort(shingle_hashes(F.col("text"), width)).alias("hashes"), F.least(F.size(_words(F.col("text"))), F.lit(width)).alias("width"))
        .where(F.size("hashes") > 0)
        .groupBy("hashes")
        .agg(F.min("item_id").alias("item_id"), F.min("width").alias("width"))
        .withColumn("n_shingles", F.size("hashes"))
    )
    sets = saved(sets, "benchmark-sets")
    widths = sorted({width, *(row["width"] for row in sets.select("width").distinct().collect())})
    # MinHash sketch: the smallest hashes, as many as the size partition needs
    sketch_size = F.floor(F.col("n_shingles") * (100 - percent) / 100).cast("int") + 1
    sketch = saved(sets.select(F.explode(F.slice("hashes", F.lit(1), sketch_size)).alias("hash")).distinct(), "benchmark-sketch")
    texts = documents.select("doc_id", "text")
    candidates = (
        texts.select("doc_id", F.explode(shingle_hashes(F.col("text"), *widths)).alias("hash"))
        .join(_sized(sketch), "hash", "left_semi")
        .select("doc_id")
        .distinct()
    )
    candidates = saved(candidates, "contamination-candidates")
    shingles = saved(sets.select("item_id", "n_shingles", F.explode("hashes").alias("hash")), "benchmark-shingles")
    return (
        texts.join(candidates, texts["doc_id"].eqNullSafe(candidates["doc_id"]), "left_semi")
        .select("doc_id", F.explode(shingle_hashes(F.col("text"), *widths)).alias("hash"))
        .distinct()
        .join(_sized(shingles), "hash")
        .groupBy("doc_id", "item_id", "n_shingles")
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") * 100 >= F.col("n_shingles") * percent)
        .select("doc_id", "item_id", "shared", "n_shingles")
    )


def decontaminated(documents: DataFrame, items: DataFrame, percent: int = 80, stored: bool = False) -> DataFrame:
    """The rows of ``documents`` that hold no item, with all their columns.

    Every row is judged by its own text, whether or not it has an id of its own.
    Say ``stored`` if ``documents`` is a table as read from files; it need not be copied then.
    """
    number = free_name(documents, "row_number")
    rows = numbered(documents, number, stored)

    def found_rows() -> DataFrame:
        found = find_items(rows.select(F.col(number).alias("doc_id"), "text"), items, percent)
        return found.select(F.col("doc_id").alias(number)).distinct()

    found = saved_alone(documents.sparkSession, found_rows, "contaminated")
    return rows.join(found, number, "left_anti").select(*documents.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of ``benchmark`` found in any of the ``documents``."""
    return find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
