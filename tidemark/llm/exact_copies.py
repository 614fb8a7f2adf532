"""Exact duplicate texts through an extendible-hash index on shared files.

Every document gets a 64-bit key of its text without white space.  One index entry
per key holds the group's size and the row that stays.  A directory maps the leading
key bits to buckets: it starts with one bucket, and a bucket that holds too many
entries is split by one more bit, doubling the directory where needed.  The entries
lie in files by bucket, in key order, so that one task owns a range of keys.

Equal keys don't prove equal texts.  The texts of each key are compared byte by byte;
where a key has more than one text, these are chained apart by grouping on the texts
themselves.

Copies are combined before each shuffle, so a text that makes up a third of all rows
costs each task one entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, shared_folder, stored

#: Entries that a bucket may hold before it is split.
BUCKET_CAPACITY = 1_000_000
#: Most leading key bits that the directory distinguishes; it has 2**MAX_DEPTH slots at most.
MAX_DEPTH = 14
#: Characters that don't count when texts are compared: space and \t \n \v \f \r.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def split_buckets(slot_sizes: dict[int, int], max_depth: int, capacity: int) -> list[int]:
    """The directory: for each slot of ``max_depth`` leading bits, its bucket's number.

    ``slot_sizes`` has the entries per slot.  Buckets are numbered in key order.
    """
    total = [0]
    for slot in range(2**max_depth):
        total.append(total[-1] + slot_sizes.get(slot, 0))
    directory, waiting, buckets = [0] * 2**max_depth, [(0, 2**max_depth)], 0
    while waiting:
        first, end = waiting.pop()
        if total[end] - total[first] > capacity and end - first > 1:
            middle = (first + end) // 2
            waiting += [(middle, end), (first, middle)]
        else:
            directory[first:end] = [buckets] * (end - first)
            buckets += 1
    return directory


def _compared(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _first_to_keep() -> Column:
    """Most code points first, then the smallest id (null last), then any one row."""
    return F.min(F.struct((-F.col("length")).alias("length"), F.col("id").isNull().alias("no_id"), "id", "row"))


def write_index(entries: DataFrame, capacity: int = BUCKET_CAPACITY, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Build the index of ``entries`` (key, id, length, row) and return it as a table.

    Columns: bucket, key, group_size, first (the row that stays).
    """
    spark = entries.sparkSession
    groups = stored(entries.groupBy("key").agg(F.count("*").alias("group_size"), _first_to_keep().alias("first")),
                    "copies-groups")
    slot = F.shiftrightunsigned("key", 64 - max_depth).cast("int")
    sizes = {r["slot"]: r["count"] for r in groups.groupBy(slot.alias("slot")).count().collect()}
    directory = split_buckets(sizes, max_depth, capacity)
    bucket = F.element_at(F.lit(directory), slot + 1) if directory[-1] else F.lit(0)
    path = shared_folder(spark, "copies-index")
    (groups.withColumn("bucket", bucket).repartitionByRange(F.col("bucket"), F.col("key"))
     .sortWithinPartitions("bucket", "key").write.partitionBy("bucket").parquet(path))
    return spark.read.schema("key long, group_size long, first struct<length: int, no_id: boolean, id: "
                             f"{entries.schema['id'].dataType.simpleString()}, row: long>, bucket int").parquet(path)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = BUCKET_CAPACITY,
                 max_depth: int = MAX_DEPTH, key_bits: int = 64) -> DataFrame:
    """Say for each row of ``docs`` which row of its group of equal texts stays.

    Texts are equal if they are identical without white space.  The row with the most
    code points stays, then the one with the smallest id; of rows that agree in both,
    exactly one stays.  A null text counts as empty, a null id sorts last, other columns
    are ignored, and an empty table gives an empty result.

    Returns ``id_col``, keep_id, group_size, kept and text_sha256.  Fewer ``key_bits``
    make the index smaller and collisions more frequent; the result stays the same.
    """
    text = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    text = text.withColumn("compared", _compared(F.col("text")))
    key = F.shiftleft(F.shiftrightunsigned(F.xxhash64("compared"), 64 - key_bits), 64 - key_bits)
    text = text.withColumn("key", key)
    entries = stored(text.select("id", F.length("text").alias("length"), "key", F.sha2("compared", 256).alias("sha"),
                                 F.monotonically_increasing_id().alias("row")), "copies-entries")
    index = write_index(entries, capacity, max_depth)

    mixed = stored(text.select("key", "compared").distinct().groupBy("key").count().filter("count > 1").select("key"),
                   "copies-mixed")
    if mixed.isEmpty():
        return _result(entries.join(index, "key"), id_col)
    chained = stored(text.join(mixed, "key", "left_semi").select(
        "id", F.length("text").alias("length"), "compared", F.sha2("compared", 256).alias("sha"),
        F.monotonically_increasing_id().alias("row")), "copies-chained")
    chains = chained.groupBy("compared").agg(F.count("*").alias("group_size"), _first_to_keep().alias("first"))
    plain = entries.join(mixed, "key", "left_anti").join(index, "key")
    return _result(plain, id_col).unionByName(_result(chained.join(chains, "compared"), id_col))


def _result(rows: DataFrame, id_col: str) -> DataFrame:
    return rows.select(F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
                       (F.col("row") == F.col("first.row")).alias("kept"), F.col("sha").alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(read_table(spark, data_dir, "documents"))
