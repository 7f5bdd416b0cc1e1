r"""Mix sources of a corpus to target weights.

Each source gets a share of the mix by weight, but no more than
``max_epochs`` times its own size: sources above that are clamped, and what
they leave goes to the others by weight until none is above.  A source's
target is then met by whole repetitions of all its documents and one
fractional repetition: documents in a seeded random order until the target
is reached.  Documents are never cut: the one that crosses the target is taken
whole if that brings the source nearer to it, and else left out.  If a long
document leaves a source short of its target, further rounds fill the gap with
documents that fit it, as long as none is taken more than ``max_epochs`` times.

The random order is cut into 4,096 slices per source.  Sums by slice tell where
a source's target falls; only the documents of that slice are put in order, so
a source with a third of all rows is still numbered by many tasks.

Defined results: a null text has no words; null is a source like any other;
rows that repeat are documents of their own, but those with the same id and
size are taken or left together; sources without words get a target of 0; an
empty table gives an empty result; extra columns pass through, whatever their
names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carenet.llm.storage import read_table, stage
from carenet.operators.sequence import assign_ids

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BITS = 12
ROUNDS, NEAR = 6, 0.01  # rounds end early when no source is further than this share from its target


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources (``size``, ``weight``): shares of ``total`` by weight, clamped.

    ``level`` is the target of weight 1.  Each round clamps the sources that
    the level lifts above their cap and shares the rest anew; the level only
    rises, so the rounds end.  Only sums over the sources reach the driver.
    """
    cap, clamped, level = F.col("size") * F.lit(float(max_epochs)), 0, 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        n, held, weight = sources.agg(F.count_if(full), F.sum(F.when(full, cap)),
                                      F.sum(F.when(~full, F.col("weight")))).first()
        if not weight or (n == clamped and level):
            break
        clamped, level = n, (total - (held or 0.0)) / weight
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def copies(max_epochs: float) -> Column:
    """How often a document is taken, from its source's ``epochs`` and ``rounds``."""
    def took(cut: Column) -> Column:
        return (F.col("words") <= cut["limit"]) & ((F.col("slice") < cut["slice"]) | ((F.col("slice") == cut["slice"]) & (F.col("at") <= cut["at"])))

    return F.aggregate("rounds", F.col("epochs"), lambda n, cut: n + F.when((n < int(max_epochs)) & took(cut), 1).otherwise(0))


def add_round(docs: DataFrame, sources: DataFrame, max_epochs: float) -> DataFrame:
    """``sources`` with one more of ``rounds``: up to where in the order their documents are taken once more to fill the ``gap``."""
    own = F.col("source").eqNullSafe(F.col("s"))
    fits = docs.join(sources.withColumnRenamed("source", "s"), own).where((F.col("words") > 0) & (F.col("words") <= 2 * F.col("gap")) & (copies(max_epochs) < int(max_epochs)))
    fits = fits.select("source", "slice", "at", "words", "gap")
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = fits.groupBy("source", "slice").agg(F.sum("words").alias("n"), F.first("gap").alias("gap"))
    reached = (slices.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).where("before < gap")
                     .groupBy(F.col("source").alias("s")).agg(F.max_by(F.struct("slice", "before"), "slice").alias("last")))
    last = fits.join(reached, own & (F.col("slice") == F.col("last.slice")))
    run = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    room = F.col("gap") - F.col("last.before") - F.col("run")
    taken = 2 * room >= F.col("words")
    cuts = (last.withColumn("run", run).groupBy(F.col("source").alias("s"))
                .agg(F.first("last.slice").alias("slice"), F.max(F.when(taken, F.col("at"))).alias("at"),
                     (F.first("last.before") + F.coalesce(F.sum(F.when(taken, F.col("words"))), F.lit(0))).alias("gain")))
    cut = F.struct((2 * F.col("gap")).alias("limit"), "slice", "at")
    return stage(sources.join(cuts, own, "left").select(
        "source", "size", "target", "epochs", (F.col("gap") - F.coalesce("gain", F.lit(0))).alias("gap"),
        F.when(F.col("gain") > 0, F.array_append("rounds", cut)).otherwise(F.col("rounds")).alias("rounds")), "mix-round")


def draw(docs: DataFrame, sources: DataFrame, max_epochs: float) -> DataFrame:
    """``sources`` (``source``, ``size``, ``target``) with what :func:`copies` needs to tell how often a document is taken.

    ``docs`` has ``source``, ``words``, and its place in the random order: ``slice`` and ``at``.
    """
    epochs = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0).cast("long")
    cut = "array<struct<limit bigint, slice bigint, at bigint>>"
    sources = sources.select("source", "size", "target", epochs.alias("epochs"), F.array().cast(cut).alias("rounds"))
    sources = sources.withColumn("gap", F.round("target").cast("long") - F.col("epochs") * F.col("size"))
    for _ in range(ROUNDS):
        if not sources.where(F.col("gap") > F.col("target") * NEAR).limit(1).count():
            break
        sources = add_round(docs, sources, max_epochs)
    return sources


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Sources with ``size`` and ``weight``: the weights of ``cycle`` repeat in the order of source names, null last."""
    sizes = docs.groupBy("source").agg(F.sum("words").alias("size"))
    ranked = assign_ids(sizes, [F.col("source").isNull(), F.col("source")], "rank", start=0)
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return stage(ranked.select("source", "size", F.get(weights, F.pmod("rank", F.lit(len(cycle))).cast("int")).alias("weight")),
                 "sources")


def plan_mix(docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 0, text_col: str = "text",
             source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """How often each document goes into a mix of ``share`` times all words, with cycled weights.

    Returns ``row`` (all columns of ``docs``), ``words`` (its size), ``source_size``, ``target`` and ``copies``.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), F.col(id_col).alias("id"), word_count(F.col(text_col)).alias("words"))
    rows = rows.withColumn("at", F.xxhash64(F.lit(seed), "id", "words")).withColumn("slice", F.shiftrightunsigned("at", 64 - SLICE_BITS))
    sizes = stage(rows.select("source", "words", "at", "slice"), "sizes")
    sources = cycled_weights(sizes)
    total = (sources.agg(F.sum("size")).first()[0] or 0) * share
    drawn = draw(sizes, water_fill(sources, total, max_epochs), max_epochs).withColumnRenamed("source", "s")
    return (rows.join(drawn, F.col("source").eqNullSafe(F.col("s")))
                .select("row", "words", F.col("size").alias("source_size"), "target", copies(max_epochs).alias("copies")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: whole documents, repeated as planned, with the columns of ``docs``."""
    return (plan_mix(docs, **options).select("row", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int"))))
            .select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns]))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 150 % of all words takes of each document; no source above twice its size."""
    return plan_mix(read_table(spark, folder, "documents").select("doc_id", "source", "text")).select(
        F.col("row.doc_id").alias("doc_id"), F.col("words").alias("size"), "source_size", "target",
        (F.col("copies") * F.col("words")).alias("taken"))
