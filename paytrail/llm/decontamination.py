"""Finds benchmark questions in documents, re-parameterised ones included.

Numbers, units and names are replaced by typed placeholders, so a question asked with
other values still has the same template. Windows of template words and of the words
themselves are hash-joined between documents and benchmark. Where one lines up, the words
around it are compared: either they are equal, or they have the same template and one
benchmark value always stands for the same document value. Everything here is built from
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER, NAME, UNIT = "#number", "#name", "#unit"
#: Unit words that count as such behind a number.
UNITS = (
    "percent|mm|cm|m|km|inches|inch|feet|foot|yards|yard|miles|mile|mg|g|kg|grams|gram|tons|ton|"
    "pounds|pound|ounces|ounce|ml|l|litres|litre|liters|liter|gallons|gallon|seconds|second|"
    "minutes|minute|hours|hour|days|day|weeks|week|months|month|years|year|dollars|dollar|"
    "cents|cent|euros|euro|degrees|degree|mph|kmh"
)
#: Most benchmark windows that are sent to every executor; beyond it both sides shuffle.
BROADCAST_ROWS = 2_000_000


def word_text(text: Column) -> Column:
    """The text's words and numbers, each between spaces; everything else goes."""
    number_or_gap = r"(\p{N}+(?:[.,:/]\p{N}+)*)|[^\p{L}\p{N}]+"
    return F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), number_or_gap, " $1 ")


def template_words(words: Column, names: bool = True) -> Column:
    """Words of ``word_text`` with placeholders for numbers, units and, if asked, names."""
    template = F.regexp_replace(words, r"(?<= )\p{N}[^ ]*", NUMBER)
    if names:
        template = F.regexp_replace(template, r"(?<= )\p{Lu}\p{Ll}+(?= )", NAME)
    template = F.regexp_replace(F.lower(template), f"(?<={NUMBER} {{1,2}})(?:{UNITS})(?= )", UNIT)
    return F.split(F.trim(template), " +")


def plain_words(words: Column) -> Column:
    """Words of ``word_text`` in lower case."""
    return F.split(F.trim(F.lower(words)), " +")


def window_hashes(words: Column, size: int | Column, step: int = 1) -> Column:
    """Hashes of the windows of ``size`` words that start at every ``step``-th word.

    Null if there are fewer words.
    """
    size = F.lit(size)

    def of(known: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(known) - size + 1, F.lit(1)), F.lit(step))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(known, i, size)))
        return F.when(F.size(known) >= size, hashes)

    # As a lambda's argument the words are worked out once, not anew for every window.
    return F.transform(F.array(words), of)[0]


def _runs(pairs: Column, agree: str) -> Column:
    """``first`` and ``end`` of every stretch of word pairs between those that do not ``agree``."""
    breaks = F.filter(pairs, lambda p: ~p[agree])["i"]
    firsts = F.concat(F.array(F.lit(0)), F.transform(breaks, lambda i: i + 1))
    ends = F.concat(breaks, F.array(F.size(pairs)))
    return F.zip_with(
        firsts, ends, lambda a, b: F.struct(a.alias("first"), b.alias("end"), F.lit(agree).alias("kind"))
    )


def _consistent_length(run: Column) -> Column:
    """Words of a template run whose values agree; 0 if values between its ordinary words clash.

    Placeholders at the edges may belong to the text around a copy, so the run ends
    before the first of them that clashes.
    """
    values = F.filter(run, lambda p: p["value"])
    fixed = F.filter(run, lambda p: ~p["value"])["i"]
    first, last = F.array_min(fixed), F.array_max(fixed)

    def clashes(x: Column, low: Column, high: Column) -> Column:
        def clash(y: Column) -> Column:
            return y["i"].between(low, high) & (x["ours"] == y["ours"]) & (x["theirs"] != y["theirs"])

        return F.exists(values, clash)

    inner = F.filter(values, lambda x: x["i"].between(first, last))
    inner = F.array_distinct(F.transform(inner, lambda x: F.struct(x["ours"], x["theirs"])))
    known = F.array_distinct(F.transform(inner, lambda x: x["ours"]))
    after = F.filter(values, lambda x: (x["i"] > last) & clashes(x, first, x["i"]))["i"]
    end = F.coalesce(F.array_min(after), F.array_max(run["i"]) + 1)
    before = F.filter(values, lambda x: (x["i"] < first) & clashes(x, x["i"], end - 1))["i"]
    begin = F.coalesce(F.array_max(before) + 1, F.array_min(run["i"]))
    return F.when(F.size(inner) == F.size(known), end - begin).otherwise(0)


def _small(table: DataFrame, rows: int) -> DataFrame:
    """``table`` marked for broadcast if its counted rows are few enough."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    work_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 8,
    least_words: int = 13,
    least_literals: int = 4,
) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id``, ``item_ids`` and ``matched_words``.

    An item is found where ``least_words`` of its words in a row, or all of a shorter
    item, stand in the document, whatever the words are. It is also found where that
    many words in a row have the same template with consistent values, if ``window`` of
    them hold ``least_literals`` words that are not placeholders. ``matched_words`` is the
    longest such run. Null or empty texts and null ids match nothing; repeated rows are
    reported once. Tables go to ``work_dir``.
    """
    spark = docs.sparkSession
    # A copy in lower case has no visible names, so items are also kept with names as words.
    items = (
        benchmark.select(
            F.col(item_col).alias("item_id"), word_text(F.col(item_text_col)).alias("item_words")
        )
        .where("item_id is not null and trim(item_words) <> ''")
        .select(
            "item_id",
            plain_words(F.col("item_words")).alias("ours"),
            template_words(F.col("item_words")).alias("named"),
            template_words(F.col("item_words"), names=False).alias("unnamed"),
        )
        .withColumn("needed", F.least(F.lit(least_words), F.size("ours")))
        .withColumn("width", F.least(F.lit(window), F.col("needed")))
    )
    marks = F.array(F.lit(NUMBER), F.lit(NAME), F.lit(UNIT))
    templates = (
        items.select("item_id", F.explode(F.array("named", "unnamed")).alias("t"))
        .select("item_id", "t", F.posexplode(window_hashes(F.col("t"), window)))
        .withColumn("part", F.slice("t", F.col("pos") + 1, F.lit(window)))
        .where(F.size(F.filter("part", lambda w: ~F.array_contains(marks, w))) >= least_literals)
        .select("item_id", "pos", "col")
    )
    exact = items.select("item_id", F.posexplode(window_hashes(F.col("ours"), F.col("width"))))
    windows = templates.union(exact).distinct().toDF("item_id", "item_pos", "hash")
    windows.write.parquet(f"{work_dir}/windows")
    windows = spark.read.parquet(f"{work_dir}/windows")

    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), word_text(F.col(text_col)).alias("words")
    )
    hashes = [(1, window_hashes(template_words(F.col("words")), window))]
    # Of n equal words in a row, one of every n - width + 1 windows lies wholly inside.
    for width, needed in items.groupBy("width").agg(F.min("needed")).collect():
        step = needed - width + 1
        hashes.append((step, window_hashes(plain_words(F.col("words")), width, step)))
    found = (
        rows.select(
            "doc_id",
            F.inline(F.array(*(F.struct(F.lit(s).alias("step"), h.alias("hashes")) for s, h in hashes))),
        )
        .select("doc_id", "step", F.posexplode("hashes").alias("place", "hash"))
        .join(_small(windows, windows.count()), "hash")
        .select("doc_id", "item_id", (F.col("place") * F.col("step") - F.col("item_pos")).alias("shift"))
        .distinct()
    )
    found.write.parquet(f"{work_dir}/found")
    found = spark.read.parquet(f"{work_dir}/found")

    # Words are compared only in documents with a match.
    matches = found.count()
    begin = F.greatest("shift", F.lit(0))

    def pair(i: Column) -> Column:
        ours, theirs = i + begin - F.col("shift"), i + begin
        word, known = F.get("theirs", theirs), F.get("ours", ours)
        template = F.get("template", theirs)
        alike = (template == F.get("named", ours)) | (template == F.get("unnamed", ours))
        return F.struct(
            i.alias("i"),
            known.alias("ours"),
            word.alias("theirs"),
            F.array_contains(marks, template).alias("value"),
            (word == known).alias("equal"),
            (alike | (word == known)).alias("alike"),
        )

    def has_literals(run: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(run) - window + 1, F.lit(1)))
        enough = F.exists(
            starts,
            lambda i: F.size(F.filter(F.slice(run, i, F.lit(window)), lambda p: ~p["value"]))
            >= least_literals,
        )
        return (F.size(run) >= window) & enough

    run = F.col("run")
    compared = (
        rows.join(_small(found.select("doc_id").distinct(), matches), "doc_id", "left_semi")
        .select(
            "doc_id",
            plain_words(F.col("words")).alias("theirs"),
            template_words(F.col("words")).alias("template"),
        )
        .join(_small(found, matches), "doc_id")
        .join(_small(items, windows.count()), "item_id")
        .withColumn(
            "shared", F.least(F.size("theirs") - begin, F.size("ours") - begin + F.col("shift"))
        )
        .where("shared >= needed")
        .select(
            "doc_id",
            "item_id",
            "needed",
            F.transform(F.sequence(F.lit(0), F.col("shared") - 1), pair).alias("pairs"),
        )
        .select(
            "*", F.inline(F.concat(_runs(F.col("pairs"), "equal"), _runs(F.col("pairs"), "alike")))
        )
        .where(F.col("end") - F.col("first") >= F.col("needed"))
        .withColumn("run", F.slice("pairs", F.col("first") + 1, F.col("end") - F.col("first")))
        .withColumn(
            "length",
            F.when(F.col("kind") == "equal", F.size(run))
            .when(has_literals(run), _consistent_length(run))
            .otherwise(0),
        )
        .where("length >= needed")
    )
    return compared.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("length").cast("long").alias("matched_words"),
    )
