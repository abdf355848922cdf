"""Scan of texts for license notices.

Overlapping windows, as long as a notice, are reduced to MinHash values over
their word shingles and grouped in bands. A window that shares a band with a
template is compared with it exactly: the share of the template's shingles
that the window contains decides. With the default bands a window that is one
fifth apart from its template is retrieved with a chance above 0.999.

A passage that contains a given share of a template's shingles can lack only
so many of them; one shingle more than that must leave a trace. Windows are
therefore taken only around words that such a set of shingles cannot do
without. This loses nothing and leaves most texts after one search for a few
words. All steps are built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from controlscope.llm.license_wordings import WORDINGS

_BEFORE, _AFTER = 6, 8  # words around a window that a mark may reach
_DETAILS = {"mark": "string", "family": "string", "general": "boolean"}

@dataclass(frozen=True)
class ScanConfig:
    """``reach`` is how many words after a general wording the part that tells
    the variant may begin."""

    shingle_words: int = 5
    containment: float = 0.8
    bands: int = 20
    rows: int = 2
    reach: int = 40


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates: license, text, mark, family, general."""
    return spark.createDataFrame(WORDINGS, "license string, text string, mark string, family string, general boolean")


def _words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda word: word != "")


def _shingles(words: Column, width: int) -> Column:
    """Distinct runs of ``width`` words; all words where there are fewer."""
    last = F.greatest(F.size(words) - width, F.lit(0))
    return F.array_distinct(F.transform(F.sequence(F.lit(0), last), lambda i: F.array_join(F.slice(words, i + 1, F.lit(width)), " ")))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for the row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _bands(shingles: Column, config: ScanConfig) -> Column:
    """A key for each band: a hash of ``rows`` MinHash values. Every value
    hashes the shingles anew with a seed of its own, so that their orders are
    independent."""

    def keys(hashes: Column) -> Column:
        least = lambda seed: F.array_min(F.transform(hashes, lambda value: F.xxhash64(value, F.lit(seed))))
        return F.array(*[F.xxhash64(F.lit(band), *[least(band * config.rows + row) for row in range(config.rows)]) for band in range(config.bands)])

    return _let(F.transform(shingles, lambda shingle: F.xxhash64(shingle)), keys)


def window_lengths(templates: list[int], spread: float = 1.12) -> list[int]:
    """Few lengths, of which one is as long as any template or at most
    ``spread`` times longer."""
    lengths: list[int] = []
    for length in sorted(templates, reverse=True):
        if not lengths or length * spread < lengths[-1]:
            lengths.append(length)
    return lengths


def prepared_templates(templates: DataFrame, config: ScanConfig = ScanConfig()) -> DataFrame:
    """license, mark, family, general, shingles, n_words and anchors of every
    template with at least one word. Anchors are one word each of as many
    shingles as a match can't all lack: license or cc if it has them, or else
    the longest, as long words are rare."""
    shingles = F.col("shingles")
    needed = F.floor(F.size(shingles) * (1 - config.containment) + 1e-9).cast("int") + 1
    longest = lambda shingle: F.array_max(F.transform(F.split(shingle, " "), lambda word: F.struct(word.isin("license", "cc").alias("named"), F.char_length(word).alias("length"), word.alias("word"))))
    details = [(F.col(name) if name in templates.columns else F.lit(None)).cast(kind).alias(name) for name, kind in _DETAILS.items()]
    return (
        templates.where("text is not null")
        .select("license", *details, _words(F.col("text")).alias("words"))
        .where("size(words) > 0")
        .select("license", *_DETAILS, _shingles(F.col("words"), config.shingle_words).alias("shingles"), F.size("words").alias("n_words"))
        .withColumn("anchors", F.array_distinct(F.slice(F.sort_array(F.transform(shingles, longest), asc=False), F.lit(1), needed)["word"]))
    )


def scan(documents: DataFrame, templates: DataFrame, config: ScanConfig = ScanConfig()) -> DataFrame:
    """Find the notices of ``templates`` (license, text) in every whole text.

    Returns a row per place: doc_id, license, first_word and last_word (numbers
    of words from 0) and containment, of the best window where several overlap.
    Templates may also have ``mark``, a regular expression that the words in and
    around a match must contain (in lower case, one space apart); and ``family``
    and ``general``: a general template doesn't count where another of its family
    is found with it or soon after.
    Null and empty texts have no matches; rows with one id count as one
    document. Templates are a library of notices: they pass through the driver
    and are broadcast. Other columns are not read.
    """
    spark = documents.sparkSession
    known = prepared_templates(templates, config).collect()
    anchors = sorted({word for row in known for word in row.anchors})
    if not known:
        return spark.createDataFrame([], f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, license string, first_word int, last_word int, containment double")
    library = spark.createDataFrame([(row.license, row.mark or "", row.family or "", bool(row.general), row.shingles) for row in known], "license string, mark string, family string, general boolean, template array<string>")
    library = library.withColumn("band", F.explode(_bands(F.col("template"), config)))
    bands = [row.band for row in library.select("band").distinct().collect()]

    # short anchors are parts of many words, so they are looked for as whole words
    long, short = [word for word in anchors if len(word) > 5], [word for word in anchors if len(word) <= 5]
    found_in = lambda lower: [F.contains(lower, F.lit(word)) for word in long] + ([lower.rlike(f"(?<![\\p{{L}}\\p{{N}}])(?:{'|'.join(short)})(?![\\p{{L}}\\p{{N}}])")] if short else [])
    mentions = _let(F.lower("text"), lambda lower: reduce(Column.__or__, found_in(lower)))

    def windows_of(words: Column) -> Column:
        """All windows around anchors, as structs."""
        places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i).isin(anchors))

        def of_length(places: Column, length: int) -> Column:
            step = max(length // 8, 1)
            length += step - 1  # so that one window holds the whole of any passage
            first = lambda place: F.greatest(place - length + 1, F.lit(0))
            starts = F.array_distinct(F.flatten(F.transform(places, lambda place: F.sequence(first(place) - F.pmod(first(place), F.lit(step)), place, F.lit(step)))))
            before = lambda start: F.greatest(start - _BEFORE, F.lit(0))
            around = lambda start: F.slice(words, before(start) + 1, start + length + _AFTER - before(start))
            return F.transform(starts, lambda start: F.struct(start.alias("first_word"), F.slice(words, start + 1, F.lit(length)).alias("words"), around(start).alias("around")))

        return _let(places, lambda places: F.concat(*[of_length(places, length) for length in window_lengths([row.n_words for row in known])]))

    windows = (
        documents.where(mentions)
        .select("doc_id", F.inline(_let(_words(F.col("text")), windows_of)))
        .select("doc_id", "first_word", (F.col("first_word") + F.size("words") - 1).alias("last_word"), _shingles(F.col("words"), config.shingle_words).alias("shingles"), "around")
    )
    contained = F.size(F.array_intersect("template", "shingles")) / F.size("template")
    matches = (
        windows.withColumn("band", F.explode(F.filter(_bands(F.col("shingles"), config), lambda band: band.isin(bands))))
        .join(F.broadcast(library), "band")
        .where(contained >= config.containment)
        .where(F.rlike(F.concat(F.lit(" "), F.array_join("around", " "), F.lit(" ")), F.col("mark")))
        .select("doc_id", "license", "family", "general", "first_word", "last_word", contained.alias("containment"), F.size("template").alias("extent"))
        .distinct()
    )
    begins = F.when(F.col("general"), F.col("last_word") + config.reach).otherwise(F.col("first_word"))
    told = F.max(F.when(~F.col("general"), F.col("last_word"))).over(Window.partitionBy("doc_id", "family").orderBy(begins).rangeBetween(Window.unboundedPreceding, 0))
    matches = matches.withColumn("told", told).where(~F.col("general") | (F.coalesce("told", F.lit(-1)) < F.col("first_word")))
    of_license = Window.partitionBy("doc_id", "license").orderBy("first_word", "last_word")
    reached = F.max("last_word").over(of_license.rowsBetween(Window.unboundedPreceding, -1))
    place = F.sum((F.coalesce(reached, F.lit(-1)) < F.col("first_word")).cast("int")).over(of_license)
    best = F.max(F.struct("containment", "extent", (F.col("first_word") - F.col("last_word")).alias("shortness"), (-F.col("first_word")).alias("earliness"))).alias("best")
    return (
        matches.withColumn("place", place).groupBy("doc_id", "license", "place").agg(best)
        .select("doc_id", "license", (-F.col("best.earliness")).alias("first_word"), (-F.col("best.earliness") - F.col("best.shortness")).alias("last_word"), "best.containment")
    )
