"""Fingerprints of documents that tell reordered and edited texts apart.

Order MinHash looks at runs of ``WORDS`` words. Runs that repeat are told apart
by the number of their occurrence, and each gets a random number. A fingerprint
has ``ENTRIES`` entries: from evenly spread starting points, each takes the next
``TUPLE`` runs by random number, puts them back in the order of the text and
hashes them. Entries agree only where two texts share the runs *and* their
order, so the share of equal entries falls with the edit distance.

All of it is built-in expressions over arrays of 64-bit numbers that hold the
hash of a run above its place in the text, so that arrays sort as plain numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.common import read_corpus

WORDS = 2
TUPLE = 2
ENTRIES = 64
PLACE_BITS = 28  # places up to 2**28; 36 bits are left for the hash
PLACE = (1 << PLACE_BITS) - 1
POWERS = [1 << b for b in range(PLACE_BITS, -1, -1)]
# Documents that stay together when each looks at the next one, and most of such pieces.
PIECE_ROWS = 32
MAX_PIECES = 100_000


def farthest(limit: Column, holds) -> Column:
    """The largest step count up to ``limit`` for which ``holds``, if it holds for all below and none above."""
    bits = F.length(F.bin(limit))
    return F.aggregate(F.slice(F.lit(POWERS), -bits, bits), F.lit(0),
                       lambda r, b: F.when((r + b <= limit) & holds(r + b), r + b).otherwise(r))


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, an array of ``ENTRIES`` numbers, for the column ``text`` (no nulls).

    Equal texts have equal fingerprints; white space only separates words. A
    text of fewer than ``WORDS`` words is one run."""
    last = F.greatest(F.size("__words") - WORDS, F.lit(0))
    df = df.withColumn("__words", F.filter(F.split(F.translate(text, "\t\n\x0b\f\r", "     "), " "), lambda w: w != ""))
    # Each step is a column of its own and is read more than once, so Spark computes it once.
    df = df.withColumn("__runs", F.sort_array(F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *[F.get("__words", i + j) for j in range(WORDS)]).bitwiseAND(F.lit(~PLACE)).bitwiseOR(i.cast("long")))))

    def same(i: Column, x: Column) -> Column:
        return F.shiftright(F.get("__runs", i), PLACE_BITS) == F.shiftright(x, PLACE_BITS)

    def numbered(x: Column, i: Column) -> Column:
        earlier = farthest(i, lambda back: same(i - back, x))
        again = F.xxhash64(F.shiftright(x, PLACE_BITS), earlier).bitwiseAND(F.lit(~PLACE)).bitwiseOR(x.bitwiseAND(F.lit(PLACE)))
        return F.when(same(i - 1, x), again).otherwise(x)

    df = df.withColumn("__runs", F.sort_array(F.transform("__runs", numbered)))
    size = F.size("__runs")
    starts = F.lit([(i - ENTRIES // 2) * (2 ** 64 // ENTRIES) for i in range(ENTRIES)])
    df = df.withColumn("__first", F.transform(starts, lambda start: farthest(size, lambda n: F.get("__runs", n - 1) < start)))

    def entry(first: Column) -> Column:
        # With the place on top, runs sort by place; shifted back, only the hash is left.
        runs = F.transform(F.array(*[F.get("__runs", (first + j) % size) for j in range(TUPLE)]), lambda x:
                           F.shiftleft(x, 64 - PLACE_BITS).bitwiseOR(F.shiftrightunsigned(x, PLACE_BITS)))
        return F.xxhash64(F.transform(F.array_sort(runs), lambda x: F.shiftleft(x, PLACE_BITS))).bitwiseAND(F.lit(0xFFFF)).cast("int")

    return df.withColumn(out, F.transform("__first", entry)).drop("__words", "__runs", "__first")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of entries in which two fingerprints agree, 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(ENTRIES))


def fingerprint_text(entries: Column | str) -> Column:
    """A fingerprint as text: four hexadecimal digits for each entry."""
    return F.concat_ws("", F.transform(entries, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")))


def in_pieces(docs: DataFrame) -> DataFrame:
    """Deal documents into pieces of neighbours by ``order``, and copy the first document of the next piece to each.

    Adds ``piece`` and ``guest``, true for the copies, which come last in their
    piece; the last piece gets the first document of all. So every document
    finds the next one in its own piece, and no task needs the whole order."""
    rows = docs.count()
    pieces = min(rows // PIECE_ROWS + 1, MAX_PIECES)
    cuts = docs.agg(F.percentile_approx("order", [i / pieces for i in range(1, pieces)] or [1.0], 10 * pieces)).first()[0] or [0]
    cuts = F.split(F.lit(",".join(map(str, sorted(set(cuts))))), ",").cast("array<long>")
    docs = docs.withColumn("piece", farthest(F.size(cuts), lambda n: F.get(cuts, n - 1) < F.col("order")))
    firsts = sorted(docs.groupBy("piece").agg(F.min("order")).collect())  # at most MAX_PIECES
    homes = docs.sparkSession.createDataFrame(
        [(first, piece) for (_, first), (piece, _) in zip(firsts, firsts[-1:] + firsts[:-1])], "order long, home int")
    places = F.array_compact(F.array(F.struct("piece", F.lit(False).alias("guest")),
                                     F.when(F.col("home").isNotNull(), F.struct(F.col("home").alias("piece"), F.lit(True).alias("guest")))))
    return (docs.join(F.broadcast(homes), "order", "left").withColumn("__place", F.explode(places))
            .drop("piece", "home").select("*", "__place.*").drop("__place"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs`` (doc_id, text; others are ignored) and an edited copy.

    The copy has the last half of its characters replaced by as many from the
    start of the next document by doc_id; the first one follows the last. A
    null text is empty. Documents without doc_id come first; those that share
    one are ordered by text. Returns doc_id, n_chars, edited (the text),
    entries, edited_entries and next_entries, one row per document."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("order"))
    following = Window.partitionBy("piece").orderBy("guest", "order", "text")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = (in_pieces(docs).withColumn("n_chars", F.length("text"))
            .withColumn("next", F.coalesce(F.lead("text").over(following), F.lit("")))
            .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), F.substring("next", F.lit(1), half)))
            .drop("next"))
    rows = with_fingerprint(with_fingerprint(rows, "text", "entries"), "edited", "edited_entries")
    return (rows.withColumn("next_entries", F.lead("entries").over(following)).where(~F.col("guest"))
            .select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited", "entries", "edited_entries", "next_entries"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies, and how alike they are."""
    rows = edited_fingerprints(read_corpus(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprint_text("entries").alias("fingerprint"),
                       fingerprint_text("edited_entries").alias("edited_fingerprint"),
                       likeness("entries", "edited_entries").alias("near_edited"),
                       likeness("entries", "next_entries").alias("near_next"))
