"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate: how many copies of it the mix should hold on average,
from 0 to ``MAX_RATE``.  Among all rates that give each source its target number of
words, entropy balancing takes those closest to equal treatment.  They are an
exponential tilt, ``MAX_RATE / (1 + exp(-tilt * size))``, with one tilt per source,
which solves a convex problem with one unknown per source.  Newton steps find all
tilts at once; each step is one aggregation over the sizes.

Rates depend on source and size only, so the aggregations run over the number of
documents per source and size.  Rounding to whole copies carries the fractions from
one size to the next and settles what is left with single documents of about that
size.  The hash of their key says which documents get one copy more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import work_root

MAX_RATE = 2.0
#: Groups of equal source and size are dealt out over so many parts.
PARTS = 1024


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def target_sizes(sources: DataFrame, share: float = 1.5, max_rate: float = MAX_RATE) -> DataFrame:
    """Add ``target`` to rows of (source, ``source_size``, ``weight``): together ``share`` times
    all sizes, dealt by weight; what a source has above ``max_rate`` times its size goes to
    the others by weight."""
    most = F.lit(max_rate) * F.col("source_size")
    level, budget = 0.0, None
    while True:
        full = most <= F.lit(level) * F.col("weight")
        sums = sources.agg(
            F.sum("source_size").alias("size"),
            F.sum(F.when(full, most)).alias("full"),
            F.sum(F.when(~full & (most > 0), F.col("weight"))).alias("open"),
        ).first()
        budget = share * (sums["size"] or 0)
        if not sums["open"]:
            break
        higher = (budget - (sums["full"] or 0.0)) / sums["open"]
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn("target", F.least(most, F.lit(level) * F.col("weight")).cast("double"))


def solve_tilts(cells: DataFrame, sources: DataFrame, max_rate: float = MAX_RATE, tolerance: float = 1e-6, steps: int = 100) -> DataFrame:
    """The tilt of every source (``tag``, ``tilt``), from ``cells`` of (``tag``, ``size``, ``n``) and
    ``sources`` with ``source_size`` and ``target``.  A Newton step that leaves the range known to
    hold the solution is replaced by halving that range, so every source gets there."""
    # Tilts are solved in units of the mean size, which makes them of order one.
    state = sources.select(
        "tag", "target", (F.col("source_size") / F.col("docs")).alias("unit"),
        F.lit(0.0).alias("tilt"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(False).alias("done"),
    ).checkpoint()
    for _ in range(steps):
        size = F.col("size") / F.col("unit")
        rate = _rate(F.col("tilt") * size, max_rate)
        words = F.col("n") * F.col("size") * rate
        sums = cells.join(state.select("tag", "unit", "tilt"), "tag").groupBy("tag").agg(
            F.sum(words).alias("words"), F.sum(words * size * (1 - rate / max_rate)).alias("slope")
        )
        gap = F.col("words") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - gap / F.when(F.col("slope") > 0, F.col("slope"))
        done = F.abs(gap) <= tolerance * F.col("target")
        moved = F.when(done, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = state.join(sums, "tag").select("tag", "target", "unit", moved.alias("tilt"), low.alias("low"), high.alias("high"), done.alias("done")).checkpoint()
        if state.filter(~F.col("done")).isEmpty():
            break
    return state.select("tag", (F.col("tilt") / F.col("unit")).alias("tilt"))


def _rate(tilt: Column, max_rate: float) -> Column:
    return F.lit(max_rate) / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), tilt))))


def cyclic_weights(docs: DataFrame, weights: tuple[float, ...], source: str = "source") -> DataFrame:
    """Rows of (source, weight): the sources by code point, null last, take the weights in
    turn.  The ordering sees one row per source."""
    named = docs.select(source).distinct()
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    return named.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def mix(docs: DataFrame, weights: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", share: float = 1.5, max_rate: float = MAX_RATE, into: str = "mix") -> DataFrame:
    """``docs`` with a struct column ``into``: ``size`` (words), ``source_size``, ``target`` and
    ``copies``, the number of times the mix takes the document.

    ``weights`` holds a weight above 0 for each source, null included.  Documents with equal
    key and text are treated alike.  Texts without words keep one copy, or none where their
    source has no words at all and nothing to take.  An existing column ``into`` is replaced."""
    work_root(docs.sparkSession)
    tag = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    draw = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit("mix")), 1)
    facts = F.struct(tag.alias("tag"), word_count(F.col(text)).alias("size"), draw.alias("draw"))
    sized = docs.select(facts.alias("f")).select("f.*").checkpoint()

    cells = sized.groupBy("tag", "size").agg(F.count("*").alias("n")).checkpoint()
    totals = cells.groupBy("tag").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("docs"))
    sources = target_sizes(totals.join(weights.select(tag.alias("tag"), F.col("weight")), "tag").checkpoint(), share, max_rate)
    full = F.col("target") >= max_rate * F.col("source_size") * (1 - 1e-12)
    tilts = solve_tilts(cells.filter("size > 0"), sources.filter(~full), max_rate)

    rate = F.when(F.col("size") == 0, 1.0).when(full, max_rate).otherwise(_rate(F.col("tilt") * F.col("size"), max_rate))
    rated = cells.join(sources.join(tilts, "tag", "left"), "tag").withColumn("rate", rate)
    # Whole copies go to all documents of a cell; the fractions add up along the sizes of
    # the source, and each time they pass a whole number one more document gets a copy.
    fraction = F.col("n") * (F.col("rate") - F.floor("rate"))
    upto = F.sum(fraction).over(Window.partitionBy("tag").orderBy("size"))
    more = F.floor(F.col("upto") + 0.5) - F.coalesce(F.lag(F.floor(F.col("upto") + 0.5)).over(Window.partitionBy("tag").orderBy("size")), F.lit(0))
    rated = rated.withColumn("upto", upto).withColumn("more", more)
    rated = rated.select("tag", "size", "n", "source_size", "target", F.floor("rate").alias("each"), "more").checkpoint()
    for _ in range(3):
        rated = _settle(rated, max_rate).checkpoint()

    limits = _nth_draw(sized, rated.filter("more > 0 and more < n"))
    chosen = rated.join(limits, ["tag", "size"], "left").select(
        F.col("tag").alias("_tag"), F.col("size").alias("_size"), "source_size", "target", "each",
        F.when(F.col("more") <= 0, -1).when(F.col("more") >= F.col("n"), (1 << 63) - 1).otherwise(F.col("limit")).alias("limit"),
    )
    columns = [F.col(c) for c in docs.columns if c != into]
    rows = docs.select(F.struct(*columns).alias("row"), facts.alias("f"))
    joined = rows.join(chosen, (F.col("f.tag") == F.col("_tag")) & (F.col("f.size") == F.col("_size")))
    copies = (F.col("each") + (F.col("f.draw") <= F.col("limit")).cast("int")).cast("int")
    return joined.select("row.*", F.struct(F.col("f.size").alias("size"), "source_size", "target", copies.alias("copies")).alias(into))


def _settle(rated: DataFrame, max_rate: float) -> DataFrame:
    """Bring each source's words closer to the target by one copy more, or less, of a document
    about as long as what is missing, or too much."""
    gap = F.col("target") - F.col("words")
    sums = rated.groupBy("tag").agg(F.sum(F.col("size") * (F.col("n") * F.col("each") + F.col("more"))).alias("words"))
    room = F.when(gap > 0, (F.col("more") < F.col("n")) & (F.col("each") < max_rate)).otherwise(F.col("more") > 0)
    near = rated.join(sums, "tag").filter(room & (F.col("size") > 0) & (F.col("size") < 2 * F.abs(gap)))
    off = F.struct(F.abs(F.col("size") - F.abs(gap)).alias("off"), F.col("size").alias("size"), F.signum(gap).cast("bigint").alias("by"))
    best = near.groupBy("tag").agg(F.min(off).alias("best")).select("tag", F.col("best.size").alias("size"), F.col("best.by").alias("by"))
    return rated.join(best, ["tag", "size"], "left").withColumn("more", F.col("more") + F.coalesce("by", F.lit(0))).drop("by")


def _nth_draw(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each cell of ``wanted``, the draw that exactly ``more`` of its documents do not exceed.

    A cell's documents are counted by the leading bits of their draws first; only those that
    share the leading bits of the one looked for are put in order."""
    part = F.shiftrightunsigned("draw", 63 - PARTS.bit_length() + 1)
    inside = sized.join(wanted.select("tag", "size", "more"), ["tag", "size"]).withColumn("part", part)
    counts = inside.groupBy("tag", "size", "more", "part").agg(F.count("*").alias("here"))
    upto = F.sum("here").over(Window.partitionBy("tag", "size").orderBy("part"))
    hit = counts.withColumn("upto", upto).filter((F.col("upto") >= F.col("more")) & (F.col("upto") - F.col("here") < F.col("more")))
    hit = hit.select("tag", "size", "part", (F.col("more") - F.col("upto") + F.col("here")).alias("place"))
    place = F.row_number().over(Window.partitionBy("tag", "size").orderBy("draw"))
    near = inside.drop("more").join(hit, ["tag", "size", "part"]).withColumn("at", place)
    return near.filter(F.col("at") == F.col("place")).select("tag", "size", F.col("draw").alias("limit"))


def repeat_rows(mixed: DataFrame, mix_column: str = "mix") -> DataFrame:
    """The mixed corpus itself: each row of ``mix``'s result as often as it is taken, without
    the column that says so."""
    kept = mixed.filter(F.col(f"{mix_column}.copies") > 0)
    copies = F.explode(F.sequence(F.lit(1), F.col(f"{mix_column}.copies")))
    return kept.withColumn("_copy", copies).drop("_copy", mix_column)
