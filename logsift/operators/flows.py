"""Network-flow preparation: cleaning, class statistics, rebalancing,
label encoding, scaling, splitting and sampling.

A flow row holds ``flow_id``, ``capture``, 78 positional features ``f0`` ..
``f77`` (``f14`` and ``f15`` still as text) and the class ``label``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.numeric import is_finite_decimal, text_to_double
from logsift.operators.ordering import hash_prefix_bucket

N_FEATURES = 78
FEATURES = [f"f{i}" for i in range(N_FEATURES)]
TEXT_FEATURES = ("f14", "f15")
OVERSAMPLE_FLOOR = 3000
MAX_CLASSES = 10_000  # class tables up to this many rows are sent to the flows


def feature_value(name: str) -> Column:
    """Feature ``name`` as a double (text features converted)."""
    return text_to_double(F.col(name)) if name in TEXT_FEATURES else F.col(name).cast("double")


def feature_array() -> Column:
    """The 78 features in position order as ``array<double>``."""
    return F.array(*[feature_value(c) for c in FEATURES])


def literal_dirty() -> Column:
    """Rows the capture scripts treat as dirty: f14 exactly ``Nan`` or f15
    exactly ``Infinity``. Never NULL."""
    return F.col("f14").eqNullSafe(F.lit("Nan")) | F.col("f15").eqNullSafe(F.lit("Infinity"))


def nonfinite_dirty() -> Column:
    """Rows whose f14 or f15 is not a finite decimal number (NULL and empty included)."""
    return ~(is_finite_decimal(F.col("f14")) & is_finite_decimal(F.col("f15")))


def clean(flows: DataFrame, mode: str = "finite") -> DataFrame:
    """Drop dirty rows: ``literal`` keeps the scripts' exact-string rule,
    ``finite`` drops every non-finite or missing rate value."""
    if mode == "literal":
        return flows.where(~literal_dirty())
    if mode == "finite":
        return flows.where(~nonfinite_dirty())
    raise ValueError(f"unknown cleaning mode {mode!r}")


def labelled(flows: DataFrame) -> DataFrame:
    return flows.where(F.col("label").isNotNull())


def as_vectors(flows: DataFrame, *keep: str) -> DataFrame:
    """``flow_id``, the kept columns, ``features`` (array<double>) and ``label``."""
    return flows.select("flow_id", *keep, feature_array().alias("features"), "label")


def class_counts(flows: DataFrame) -> DataFrame:
    """Rows per non-NULL class, raw and after each cleaning mode, most frequent first."""
    return (labelled(flows).groupBy("label")
            .agg(F.count(F.lit(1)).alias("raw"),
                 F.count_if(~literal_dirty()).alias("kept_literal"),
                 F.count_if(~nonfinite_dirty()).alias("kept_finite"))
            .orderBy(F.desc("raw"), F.asc("label")))


def capture_class_counts(flows: DataFrame) -> DataFrame:
    return (labelled(flows).groupBy("capture", "label")
            .agg(F.count(F.lit(1)).alias("flows")))


def dirt_by_capture(flows: DataFrame) -> DataFrame:
    return (flows.groupBy("capture")
            .agg(F.count(F.lit(1)).alias("flows"),
                 F.count_if(literal_dirty()).alias("dropped_literal"),
                 F.count_if(nonfinite_dirty()).alias("dropped_finite"),
                 F.count_if(F.col("label").isNull()).alias("null_labels")))


def duplicate_groups(flows: DataFrame) -> DataFrame:
    """Groups of two or more flows with equal features and label (text rates
    compared as text, NULL equal to NULL).

    Most flows are alone. Counting hashes finds those that may not be, and only
    they are compared by all columns."""
    flows = flows.select("flow_id", *FEATURES, "label").withColumn("_hash", F.xxhash64(*FEATURES, "label"))
    repeated = flows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_hash")
    return (flows.join(repeated, "_hash", "left_semi").groupBy(*FEATURES, "label")
            .agg(F.min("flow_id").alias("first_flow_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("first_flow_id", "copies", "label"))


def join_classes(flows: DataFrame, classes: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Join flows with a table of one row per class.

    One class may hold most flows, so they stay where they are and the class
    table, once its size is checked, goes to them. A larger one is joined by shuffle."""
    few = classes.head(MAX_CLASSES + 1)
    if len(few) <= MAX_CLASSES:
        classes = F.broadcast(classes.sparkSession.createDataFrame(few, classes.schema))
    return flows.join(classes, on, how)


def doubling_copies(n: Column, floor: int = OVERSAMPLE_FLOOR) -> Column:
    """Smallest power of two c with n * c >= floor (1 when n >= floor)."""
    exact = F.ceil(F.log2(F.lit(float(floor)) / n))
    c = F.pow(F.lit(2), F.greatest(exact, F.lit(0))).cast("long")
    # Guard the floating-point log at exact powers of two.
    c = F.when((c > 1) & (n * (c / 2) >= floor), (c / 2).cast("long")).otherwise(c)
    return F.when(n * c < floor, c * 2).otherwise(c)


def oversample_plan(flows: DataFrame, floor: int = OVERSAMPLE_FLOOR) -> DataFrame:
    """Per class: kept rows n, doubling factor and rows after oversampling."""
    sizes = flows.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return (sizes.withColumn("copies", doubling_copies(F.col("rows"), floor))
            .withColumn("rows_after", F.col("rows") * F.col("copies")))


def oversample(flows: DataFrame, floor: int = OVERSAMPLE_FLOOR) -> DataFrame:
    """Repeat every row of a small class ``copies`` times (``copy_no`` 1..copies).

    Each row expands where it is, so no class is gathered in one task."""
    plan = oversample_plan(flows, floor).select("label", "copies")
    return (join_classes(flows, plan, "label")
            .withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .drop("copies"))


def encode_first_seen(flows: DataFrame, order_col: str = "flow_id") -> tuple[DataFrame, DataFrame]:
    """Code classes 0, 1, ... by first appearance along ``order_col``.

    Returns (encoded rows, dictionary). The dictionary is one row per class."""
    first = labelled(flows).groupBy("label").agg(F.min(order_col).alias("_first"))
    # One row per class: ranking them on one partition is cheap.
    dictionary = first.select("label", (F.row_number().over(Window.orderBy("_first")) - 1)
                              .cast("int").alias("code"))
    encoded = join_classes(flows, dictionary, "label", "left")
    return encoded, dictionary


def distinct_labels(flows: DataFrame) -> DataFrame:
    """The set of non-NULL class names."""
    return labelled(flows).select("label").distinct()


def decode_labels(rows: DataFrame, dictionary: DataFrame, code_col: str, out_col: str) -> DataFrame:
    """Replace class codes by names through a (label, code) dictionary; codes
    missing from the dictionary give NULL. The dictionary has one row per class."""
    names = dictionary.select(F.col("code").alias("__code"), F.col("label").alias(out_col))
    return join_classes(rows, names, F.col(code_col) == F.col("__code"), "left").drop("__code")


def encode_sorted(flows: DataFrame) -> DataFrame:
    """Dictionary of classes coded 0..K-1 in code-point order."""
    labels = distinct_labels(flows)
    return labels.select("label", (F.row_number().over(Window.orderBy("label")) - 1)
                         .cast("int").alias("code"))


def feature_moments(flows: DataFrame) -> DataFrame:
    """Mean and population standard deviation of every feature, one row each.

    The features are unpivoted and grouped by position: partial aggregation
    leaves 78 small rows per task, and the generated code stays small (one
    wide aggregate of 156 statistics compiles poorly)."""
    return (flows.select(F.posexplode(feature_array()).alias("i", "v")).groupBy("i")
            .agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("stddev"))
            .select(F.concat(F.lit("f"), F.col("i").cast("string")).alias("feature"), "mean", "stddev"))


def standardize(flows: DataFrame, moments: DataFrame | None = None,
                keep: tuple[str, ...] = ("flow_id", "label")) -> DataFrame:
    """Z-score every feature by mean and population deviation (0 where the
    deviation is 0), as ``z`` array<double>. ``moments`` (default: those of
    ``flows``) come from :func:`feature_moments`; the 78 pairs of statistics
    are fetched to the driver and inlined as literals, so scoring stays a
    narrow projection."""
    stats = (moments if moments is not None else feature_moments(flows)).collect()
    by_name = {r["feature"]: (r["mean"], r["stddev"]) for r in stats}
    zs = []
    for name in FEATURES:
        mean, std = by_name.get(name, (None, None))
        x = feature_value(name)
        if std is None or std == 0 or std != std:
            zs.append(F.when(x.isNotNull(), F.lit(0.0)))
        else:
            zs.append((x - F.lit(mean)) / F.lit(std))
    return flows.select(*keep, F.array(*zs).alias("z"))


def split_key(seed: int, key: str = "flow_id") -> Column:
    """A seeded 64-bit random sort key of a row."""
    return F.xxhash64(F.lit(seed), F.col(key))


def class_cuts(flows: DataFrame, ends: Callable[[Column], Column], seed: int, key: str) -> DataFrame:
    """Per class, ``cuts``: its rows at the places ``ends(n)`` of a seeded random order of its n rows.

    ``ends`` gives an array of places from 1; those below 1 have no cut. Counts
    per piece of the order tell in which pieces the rows lie, so only those
    pieces of each class are ranked, and only keys and labels are read."""
    keys = labelled(flows).select("label", split_key(seed, key).alias("_h"), F.col(key).alias("_key"))
    keys = keys.withColumn("_piece", hash_prefix_bucket(F.col("_h"), 16))
    pieces = keys.groupBy("label", "_piece").agg(F.count(F.lit(1)).alias("_rows"))
    upto, whole = Window.partitionBy("label").orderBy("_piece"), Window.partitionBy("label")
    holding = (pieces.withColumns({"_ends": ends(F.sum("_rows").over(whole)),
                                   "_ahead": F.sum("_rows").over(upto) - F.col("_rows")})
               .withColumn("_rests", F.expr("filter(transform(_ends, e -> e - _ahead), r -> r between 1 and _rows)"))
               .where(F.size("_rests") > 0).select("label", "_piece", "_rests"))
    place = F.row_number().over(Window.partitionBy("label", "_piece").orderBy("_h", "_key"))
    return (join_classes(keys, holding, ["label", "_piece"]).withColumn("_place", place.cast("long"))
            .where(F.array_contains("_rests", F.col("_place")))
            .groupBy("label").agg(F.collect_list(F.struct("_h", "_key")).alias("cuts")))


def stratified_parts(flows: DataFrame, ends: Callable[[Column], Column], seed: int, key: str = "flow_id",
                     out: str = "part") -> DataFrame:
    """Add ``out``: how many cuts of its class (see :func:`class_cuts`) lie at or behind each labelled row.

    The flows stay where they are: each compares its seeded hash with the cuts of its class."""
    rows = join_classes(labelled(flows), class_cuts(flows, ends, seed, key), "label", "left")
    own = F.struct(split_key(seed, key).alias("_h"), F.col(key).alias("_key"))
    behind = F.size(F.filter(F.coalesce("cuts", F.array()), lambda cut: own <= cut))
    return rows.withColumn(out, behind).drop("cuts")


def stratified_split(flows: DataFrame, train_share: float = 0.8, seed: int = 42,
                     key: str = "flow_id") -> DataFrame:
    """Per class exactly floor(share * n) rows are ``train``, the rest ``test``."""
    rows = stratified_parts(flows, lambda n: F.array(F.floor(n * F.lit(train_share))), seed, key)
    return rows.withColumn("part", F.when(F.col("part") == 1, "train").otherwise("test"))


def stratified_folds(flows: DataFrame, k: int, seed: int, key: str = "flow_id") -> DataFrame:
    """Add ``fold`` (0 to k-1): the rows of a class in k random parts whose sizes differ by one at most."""
    def ends(n: Column) -> Column:
        return F.array(*[F.floor(n * i / k) for i in range(1, k)])

    return stratified_parts(flows, ends, seed, key, "fold")


def sample(flows: DataFrame, fraction: float, seed: int = 42, key: str = "flow_id") -> DataFrame:
    """Bernoulli sample: each row kept with probability ``fraction``.

    The draw is a seeded hash of the row key, so it does not depend on how
    the input is partitioned."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return flows.where(u < F.lit(fraction))


def capture_drift(flows: DataFrame) -> DataFrame:
    """Per capture and feature, the greatest distance between its distribution and that of all other captures.

    Equal values are counted first. Running counts go in two levels: within
    pieces of the number line, which are finer near zero, and over the pieces.
    Distributions only need comparing at, and right before, values of the capture."""
    values = flows.select("capture", F.posexplode(feature_array()).alias("i", "x")).where(F.abs("x") < float("inf"))
    piece = F.floor(F.signum("x") * F.log1p(F.abs("x")) * 64)
    cells = values.groupBy("i", piece.alias("piece"), "x", "capture").agg(F.count(F.lit(1)).alias("n"))
    pieces = cells.groupBy("i", "piece", "capture").agg(F.sum("n").alias("n"))

    def upto(order: str, *group: str) -> Column:
        return F.sum("n").over(Window.partitionBy(*group).orderBy(order).rangeBetween(Window.unboundedPreceding, 0))

    def within(*group: str) -> Column:
        return F.sum("n").over(Window.partitionBy(*group))

    ahead = pieces.select("i", "piece", "capture", (upto("piece", "i", "capture") - F.col("n")).alias("own_ahead"),
                          (upto("piece", "i") - within("i", "piece")).alias("all_ahead"),
                          within("i", "capture").alias("flows"), (within("i") - within("i", "capture")).alias("others"))
    at = cells.select("i", "piece", "capture", "n", within("i", "piece", "x").alias("alike"),
                      upto("x", "i", "piece", "capture").alias("own"), upto("x", "i", "piece").alias("all"))
    own, every = F.col("own") + F.col("own_ahead"), F.col("all") + F.col("all_ahead")
    apart = [F.abs(a / F.col("flows") - (b - a) / F.when(F.col("others") > 0, F.col("others")))
             for a, b in ((own, every), (own - F.col("n"), every - F.col("alike")))]
    found = (at.join(ahead, ["i", "piece", "capture"]).groupBy("capture", "i")
             .agg(F.max("flows").alias("flows"), F.max(F.greatest(*apart)).alias("distance")))
    total = values.groupBy("i").agg(F.count(F.lit(1)).alias("total"))
    grid = flows.select("capture").distinct().withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(N_FEATURES - 1))))
    counted = grid.join(found, (grid["capture"].eqNullSafe(found["capture"])) & (grid["i"] == found["i"]), "left").select(
        grid["capture"], grid["i"], F.coalesce("flows", F.lit(0)).alias("flows"), "distance").join(total, "i", "left")
    return counted.select("capture", F.concat(F.lit("f"), F.col("i").cast("string")).alias("feature"), "flows",
                          (F.coalesce("total", F.lit(0)) - F.col("flows")).alias("others"), "distance")
