"""Documents that hold benchmark questions, also with other numbers or names.

Texts are reduced to templates: numbers, units after a number and names
(capitalised words after another word) become typed placeholders, the rest
lower-case words.  Windows of template words of the benchmark are joined
with those of all documents by hash.  Where enough windows of an item
fall on alignments a few words apart, its names are compared: a
re-parameterised question replaces every name by the same other name
throughout, and text that only looks alike does not.  Numbers and units may
change freely, as different values are often equal by chance.

Items too short or too full of placeholders for telling windows are looked
for as written.

Everything runs as built-in SQL functions.  The repeated groups of the
patterns are possessive, as Java would otherwise recurse once per repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import FILTER_CELLS, read_table, staged

# Units of measure that are slots when they follow a number.
UNITS = ["kilometers", "kilometres", "centimeters", "centimetres", "millimeters", "millimetres",
         "meters", "metres", "miles", "inches", "feet", "yards", "kilograms", "grams", "pounds",
         "ounces", "liters", "litres", "gallons", "seconds", "minutes", "hours", "days", "weeks",
         "months", "years", "dollars", "euros", "cents", "percent", "degrees",
         "km", "cm", "mm", "m", "kg", "g", "mg", "lb", "oz", "l", "ml", "s", "min", "h"]
# Placeholders: characters for private use, which count as letters here.
NAME, NUMBER, UNIT = "\ue001", "\ue002", "\ue003"
SLOTS = "[\ue001-\ue003]"
WORD_OF_TEMPLATE = r"[\p{L}\p{M}\ue001-\ue003]+"
# Names in a row, as in first and last name, are one slot.
NAMES = r"\p{Lu}(?<=[\p{L}\p{N},;.!?:] \p{Lu})\p{Ll}+(?![\p{L}\p{M}])(?: \p{Lu}\p{Ll}+(?![\p{L}\p{M}]))*+"
NUMBERS = r"\p{Nd}+(?:[.,]\p{Nd}+)*+"
WORD_OF_TEXT = f"{NAMES}|{NUMBERS}|{WORD_OF_TEMPLATE}"
# Bytes of letters and digits that an item looked for as written needs.
LEAST_WRITTEN = 12


def template_words(text: Column) -> Column:
    """The words of a text with placeholders; as many as ``text_words`` gives."""
    named = F.regexp_replace(text, NAMES, NAME)
    numbered = F.regexp_replace(F.lower(named), NUMBERS, f" {NUMBER} ")
    measured = F.regexp_replace(
        numbered, rf"{NUMBER}\s+(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{M}}])", f"{NUMBER} {UNIT}")
    return F.regexp_extract_all(measured, F.lit(WORD_OF_TEMPLATE), 0)


def text_words(text: Column) -> Column:
    """The words and numbers of a text as written, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_OF_TEXT), 0), F.lower)


def _windows(words: Column, lengths: list[int]) -> Column:
    """``(hash, place)`` of every run of words of the given lengths."""
    def runs(w: Column) -> Column:
        return F.concat(*(
            F.when(F.size(w) >= n, F.transform(
                F.sequence(F.lit(1), F.greatest(F.size(w) - n + 1, F.lit(1))),
                lambda i: F.struct(F.xxhash64(F.slice(w, i, n)).alias("hash"), i.alias("place"))))
            .otherwise(F.array().cast("array<struct<hash:bigint,place:int>>")) for n in lengths))

    # The outer array makes Spark compute the words once a text, not once a window.
    return F.flatten(F.transform(F.array(words), runs))


def benchmark_windows(benchmark: DataFrame, width: int, least_literals: int) -> DataFrame:
    """``(item, length, written, hash, item_place, n_windows)`` of the windows that identify an item.

    An item shorter than ``width`` is one window.  Windows with fewer than
    ``least_literals`` words outside slots say too little and are left out.
    An item left without any has windows of its words as written instead,
    unless they hold fewer than LEAST_WRITTEN bytes.
    """
    items = (benchmark.select(F.col("item_id").alias("item"), template_words(F.col("text")).alias("words"),
                              text_words(F.col("text")).alias("as_written"))
             .withColumn("length", F.least(F.size("words"), F.lit(width))).where("length > 0"))
    places = items.withColumn("item_place", F.explode(F.sequence(F.lit(1), F.expr("size(words) - length + 1"))))
    cut = places.select("item", "length", "item_place", *(
        F.slice(words, F.col("item_place"), F.col("length")).alias(words) for words in ("words", "as_written")))
    found = (cut.withColumn("written", F.size(F.filter("words", lambda w: ~w.rlike(SLOTS))) < least_literals)
             .where(f"not written or octet_length(concat_ws('', as_written)) >= {LEAST_WRITTEN}")
             .select("item", "length", "written", "item_place",
                     F.xxhash64(F.when(F.col("written"), F.col("as_written")).otherwise(F.col("words"))).alias("hash")))
    kinds = found.groupBy("item").agg(F.min("written").alias("written"))
    chosen = found.join(kinds, ["item", "written"])
    return chosen.join(chosen.groupBy("item").agg(F.count("*").alias("n_windows")), "item")


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 8, least_literals: int = 4,
               least_share: float = 0.5, most_inserted: int = 4) -> DataFrame:
    """``(doc_id, item_id, share, reparameterised)`` for every benchmark item that a document holds.

    An item is held when at least ``least_share`` of its windows occur at
    alignments that lie at most ``most_inserted`` words apart, as words may
    be added or removed in between, and its names map one to one onto those of the
    document.  ``reparameterised`` tells that some value differs.  Missing
    and empty texts hold nothing and are held by nothing; rows without an
    id are left out; repeated rows count once.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    benchmark = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    wanted = staged(benchmark_windows(benchmark, width, least_literals), "benchmark-windows")
    # At most ``width`` different lengths of either kind.
    kinds = wanted.groupBy("written").agg(F.sort_array(F.collect_set("length")).alias("lengths")).collect()
    windows = [_windows((text_words if k["written"] else template_words)(F.col("text")), k["lengths"]) for k in kinds]
    if not windows:
        windows = [_windows(template_words(F.col("text")), [width])]

    cell = F.expr(f"pmod(hash, {FILTER_CELLS})").alias("cell")
    seen = (docs.select("doc_id", F.explode(F.concat(*windows)).alias("w"))
            .select("doc_id", "w.hash", "w.place").withColumn("cell", cell)
            .join(F.broadcast(wanted.select(cell).distinct()), "cell", "left_semi"))
    by_shift = Window.partitionBy("doc_id", "item").orderBy("shift")
    apart = F.coalesce(F.col("shift") - F.lag("shift").over(by_shift) > most_inserted, F.lit(False)).cast("int")
    # Alignments a few words apart belong to one copy; the one with the most windows comes first.
    aligned = (seen.join(wanted, "hash")
               .groupBy("doc_id", "item", (F.col("place") - F.col("item_place")).alias("shift"))
               .agg(F.collect_set("item_place").alias("met"), F.first("n_windows").alias("n_windows"),
                    F.min("item_place").alias("first"), F.max(F.expr("item_place + length - 1")).alias("last"))
               .withColumn("apart", apart).withColumn("copy", F.sum("apart").over(by_shift))
               .groupBy("doc_id", "item", "copy")
               .agg(F.size(F.array_distinct(F.flatten(F.collect_list("met")))).alias("met"),
                    F.first("n_windows").alias("n_windows"),
                    F.sort_array(F.collect_list(F.struct((-F.size("met")).alias("order"), "shift", "first", "last"))).alias("runs"))
               .where(F.col("met") >= least_share * F.col("n_windows")))
    aligned = staged(aligned, "aligned-items")

    id_cell = F.expr(f"pmod(xxhash64(doc_id), {FILTER_CELLS})").alias("cell")
    texts = (docs.withColumn("cell", id_cell)
             .join(F.broadcast(aligned.select(id_cell).distinct()), "cell", "left_semi")
             .select("doc_id", text_words(F.col("text")).alias("doc_words")))
    items = benchmark.select(F.col("item_id").alias("item"), text_words(F.col("text")).alias("item_words"),
                             template_words(F.col("text")).alias("template"))
    slots = F.filter(F.sequence(F.lit(1), F.size("template")), lambda i: F.element_at("template", i).rlike(SLOTS))
    placed = F.filter(F.transform(slots, lambda i: F.struct(i.alias("i"), F.get(F.filter(
        "runs", lambda r: i.between(r["first"], r["last"])), F.lit(0))["shift"].alias("shift"))), lambda s: s["shift"].isNotNull())
    values = F.transform(placed, lambda s: F.struct(
        F.element_at("item_words", s["i"]).alias("asked"), F.get("doc_words", s["i"] + s["shift"] - 1).alias("found"),
        (F.element_at("template", s["i"]) == NAME).alias("named")))
    compared = (aligned.join(texts, "doc_id").join(items, "item")
                .select("doc_id", "item", (F.col("met") / F.col("n_windows")).alias("share"),
                        F.array_distinct(values).alias("values")))
    names = F.filter("values", lambda v: v["named"])
    kinds = [F.size(F.array_distinct(names[side])) for side in ("asked", "found")]
    return (compared.where((F.size(names) == kinds[0]) & (F.size(names) == kinds[1]))
            .groupBy("doc_id", F.col("item").alias("item_id"))
            .agg(F.max("share").alias("share"),
                 F.min(F.exists("values", lambda v: ~v["asked"].eqNullSafe(v["found"]))).alias("reparameterised")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay, and so do rows without an id."""
    leaks = staged(find_leaks(docs, benchmark, **settings).select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored benchmark item found in a stored document."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
